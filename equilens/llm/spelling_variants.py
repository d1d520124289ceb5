"""Words that differ by one letter, and the common form of each.

Every word becomes the vector of its letter counts. Words of one length that
differ by one replaced letter have one count more and one less; a word with a
letter inserted has one count more: a Manhattan distance of at most two. Near
words are therefore found by range searches over these vectors, for each pair
of lengths, and their letters are then compared in order.

The vectors of each length are kept in a k-d tree. Its upper splits, taken
from a bounded sample of words, divide the words into cells, which Spark deals
to tasks; a word is also sent to each cell whose box its range reaches. Within
a cell the tree is continued down to small leaves, with boxes drawn tightly
around their words. Splits only decide where words are compared, so every near
pair is found whatever the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.llm.common import settled

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_OCCURRENCES = 3

#: Letters are counted in classes, by code point modulo this number; that never makes a distance longer.
CLASSES = 32
#: About as many words are sent to Spark's driver to choose the upper splits.
SAMPLE_WORDS = 100_000
CELL_WORDS = 20_000
_LEAF_WORDS = 64
_LEAST_SAMPLE = 32
_BYTES = 1 << 25


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters, with A to Z in lower case; a null text has none."""
    lower = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 0)).alias("word"))


def code_points(words: np.ndarray, length: int) -> np.ndarray:
    """One row of code points for each of some words of equal length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """The vector of each row: how many letters of each class it has."""
    cells = points % CLASSES + np.arange(len(points))[:, None] * CLASSES
    return np.bincount(cells.ravel(), minlength=len(points) * CLASSES).reshape(-1, CLASSES).astype(np.int32)


def in_reach(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, more: int) -> np.ndarray:
    """Whether words with these vectors can have a near word of ``more`` (0 or 1) further letters in a box.

    The near word has at most one letter that the word lacks, and the word
    one that the near word lacks if both are of one length.
    """
    gained = np.maximum(low - vectors, 0).sum(axis=1)
    lost = np.maximum(vectors - high, 0).sum(axis=1)
    return (gained <= 1) & (lost <= 1 - more)


def split_at(vectors: np.ndarray) -> tuple[int, int] | None:
    """The class and count that part the vectors most evenly: up to the count, and above; None if all are equal."""
    best, middle = None, len(vectors)
    for axis in np.flatnonzero(vectors.min(axis=0) < vectors.max(axis=0)).tolist():
        upto = np.cumsum(np.bincount(vectors[:, axis]))[:-1]
        apart = np.abs(2 * upto - len(vectors))
        at = int(apart.argmin())
        if apart[at] < middle and 0 < upto[at]:
            best, middle = (axis, at), apart[at]
    return best


@dataclass
class Node:
    """A box of the upper tree: its corners, and either two halves or the number of a cell."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple[Node, Node] | None = None
    cell: int = 0

    def cells_near(self, vectors: np.ndarray, rows: np.ndarray, more: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell with those of the ``rows`` whose range reaches it."""
        rows = rows[in_reach(vectors[rows], self.low, self.high, more)]
        if not len(rows):
            return
        if self.halves is None:
            yield self.cell, rows
        else:
            for half in self.halves:
                yield from half.cells_near(vectors, rows, more)

    def own_cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell that holds each vector."""
        own = np.zeros(len(vectors), np.int32)
        nodes = [(self, np.arange(len(vectors)))]
        while nodes:
            node, rows = nodes.pop()
            if node.halves is None:
                own[rows] = node.cell
            else:
                left = (vectors[rows] <= node.halves[0].high).all(axis=1)
                nodes += [(node.halves[0], rows[left]), (node.halves[1], rows[~left])]
        return own


def upper_tree(vectors: np.ndarray, cells: int) -> Node:
    """Boxes that part all of space into about ``cells`` cells with equally many of the vectors."""
    highest = np.iinfo(np.int32).max
    root = Node(np.zeros(CLASSES, np.int32), np.full(CLASSES, highest, np.int32))
    found, nodes = 0, [(root, vectors, cells)]
    while nodes:
        node, inside, wanted = nodes.pop()
        split = split_at(inside) if wanted > 1 and len(inside) >= 2 * _LEAST_SAMPLE else None
        if split is None:
            node.cell, found = found, found + 1
            continue
        axis, at = split
        left, right = Node(node.low, node.high.copy()), Node(node.low.copy(), node.high)
        left.high[axis], right.low[axis] = at, at + 1
        node.halves = left, right
        below = inside[:, axis] <= at
        nodes += [(left, inside[below], wanted // 2), (right, inside[~below], wanted - wanted // 2)]
    return root


WHOLE = upper_tree(np.zeros((0, CLASSES), np.int32), 1)


def signatures(vectors: np.ndarray) -> np.ndarray:
    """64 bits for each vector: whether each class occurs, and whether it occurs twice.

    Two signatures never differ in more bits than the Manhattan distance of the vectors.
    """
    bits = np.packbits(np.concatenate([vectors > 0, vectors > 1], axis=1), axis=1)
    return np.ascontiguousarray(bits).view(np.uint64).ravel()


def candidate_pairs(members: np.ndarray, queries: np.ndarray, more: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, member) of vectors within reach: a k-d tree over the members, searched by all queries together."""
    member_bits, query_bits = signatures(members), signatures(queries)
    nodes = [(np.arange(len(members)), np.arange(len(queries)))]
    while nodes:
        m, q = nodes.pop()
        inside = members[m]
        q = q[in_reach(queries[q], inside.min(axis=0), inside.max(axis=0), more)]
        if not len(q):
            continue
        split = split_at(inside) if len(m) > _LEAF_WORDS else None
        if split is not None:
            left = inside[:, split[0]] <= split[1]
            nodes += [(m[left], q), (m[~left], q)]
            continue
        # Words with equal counts share a leaf, however many they are, so the distances are taken in blocks.
        step = max(1, _BYTES // (8 * len(m)))
        for at in range(0, len(q), step):
            some = q[at : at + step]
            apart = np.bitwise_count(query_bits[some][:, None] ^ member_bits[m][None, :])
            near_q, near_m = np.nonzero(apart <= 2 - more)
            yield some[near_q], m[near_m]


def one_letter_apart(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For rows of code points: whether one letter replaced (equal lengths) or inserted turns one into the other."""
    length = shorter.shape[1]
    if longer.shape[1] == length:
        return (shorter != longer).sum(axis=1) == 1
    begin = np.cumprod(shorter == longer[:, :-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    end = np.cumprod((shorter == longer[:, 1:])[:, ::-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    return begin + end >= length


def _verified(pairs: Iterator[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, members: np.ndarray):
    """The pairs whose letters are one edit apart; long words are compared a few at a time."""
    step = max(1, _BYTES // (16 * members.shape[1]))
    for q, m in pairs:
        for at in range(0, len(q), step):
            some_q, some_m = q[at : at + step], m[at : at + step]
            good = one_letter_apart(queries[some_q], members[some_m])
            yield some_q[good], some_m[good]


#: What a word is to a cell: a member, or a visitor of the same length or one letter shorter.
_MEMBER, _SAME, _SHORTER = -1, 0, 1


def _dealt(trees: dict[int, Node]):
    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in batch.groupby("length", sort=False):
                texts = words["word"].to_numpy(object)
                step = max(1, _BYTES // (8 * length))
                for at in range(0, len(words), step):
                    some = words.iloc[at : at + step]
                    vectors = letter_counts(code_points(texts[at : at + step], length))
                    every = np.arange(len(some))
                    tree = trees.get(length, WHOLE)
                    own = tree.own_cells(vectors)
                    yield some.assign(cell=own, role=_MEMBER)
                    for cell, rows in tree.cells_near(vectors, every, 0):
                        # Two cells of one length meet in the later one only.
                        yield some.iloc[rows[own[rows] < cell]].assign(cell=cell, role=_SAME)
                    for cell, rows in trees.get(length + 1, WHOLE).cells_near(vectors, every, 1):
                        yield some.iloc[rows].assign(length=length + 1, cell=cell, role=_SHORTER)

    return dealt


def _near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """For each word with near words in the cell: their number, and the most frequent of them."""
    length = int(cell["length"].iloc[0])
    cell = cell.sort_values("role", kind="stable")
    words, n, role = cell["word"].to_numpy(object), cell["n"].to_numpy(), cell["role"].to_numpy()
    ends = []
    members = code_points(words[role == _MEMBER], length)
    vectors = letter_counts(members)
    first = 0
    for kind in (_MEMBER, _SAME, _SHORTER):
        some = words[role == kind]
        if len(some) and len(members):
            more = int(kind == _SHORTER)
            points = members if kind == _MEMBER else code_points(some, length - more)
            counts = vectors if kind == _MEMBER else letter_counts(points)
            pairs = candidate_pairs(vectors, counts, more)
            if kind == _MEMBER:
                pairs = ((q[q < m], m[q < m]) for q, m in pairs)
            ends += [(q + first, m) for q, m in _verified(pairs, points, members)]
        first += len(some)
    a = np.concatenate([np.concatenate(e) for e in ends] or [np.empty(0, np.int64)])
    b = np.concatenate([np.concatenate(e[::-1]) for e in ends] or [np.empty(0, np.int64)])
    place = np.empty(len(words), np.int64)
    place[np.argsort(words, kind="stable")] = np.arange(len(words))
    order = np.lexsort((place[b], -n[b], a))
    found, at, near = np.unique(a[order], return_index=True, return_counts=True)
    best = b[order][at]
    return pd.DataFrame({"word": words[found], "n_near": near, "near_n": n[best], "near": words[best]})


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct words that has some: ``word, n_near``, and its most frequent near word with its ``near_n``.

    ``words`` has the columns ``word, n``. Ties go to the word that is first in code-point order.
    """
    spark = words.sparkSession
    words = words.withColumn("length", F.length("word"))
    sizes = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    share = min(1.0, SAMPLE_WORDS / max(1, sum(sizes.values())))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 32)) < int(share * (1 << 32))).select("word", "length").toPandas()
    trees, cells = {}, 0
    for length, some in sample.groupby("length"):
        wanted = -(-sizes[length] // CELL_WORDS)
        cells += wanted
        if wanted > 1:
            trees[length] = upper_tree(letter_counts(code_points(some["word"].to_numpy(object), length)), wanted)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), cells)
    dealt = words.mapInPandas(_dealt(trees), "word string, n long, length int, cell int, role int")
    found = dealt.repartition(tasks, "length", "cell").groupBy("length", "cell").applyInPandas(
        _near_in_cell, "word string, n_near long, near_n long, near string"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near")
    )


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: the word reached by following ``form`` to the last one; the word itself if it has none.

    Each word's form occurs at least twice as often as the word, so chains are
    no longer than the binary logarithm of the largest ``n``; each round doubles
    the steps taken.
    """
    roots = settled(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    steps, most = 1, forms.agg(F.max("n")).first()[0] or 1
    while steps < int(most).bit_length():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = settled(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        steps *= 2
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(
    occurrences: DataFrame,
    word_col: str = "word",
    least_letters: int = LEAST_LETTERS,
    least_occurrences: int = LEAST_OCCURRENCES,
) -> DataFrame:
    """Group the words of a column by spelling: ``word, form, root, n, n_near, form_n``, one row per distinct word.

    Takes words of ``least_letters`` code points and ``least_occurrences`` rows
    at least; nulls are ignored. Two words are near if they differ by one
    inserted, deleted or replaced code point. ``form`` is the near word with the
    most occurrences (ties: the first in code-point order) if it has twice as
    many as the word or more, else null; ``form_n`` are its occurrences,
    ``n_near`` the number of near words, ``root`` the last of the chain of forms.
    """
    words = settled(
        occurrences.where(F.length(word_col) >= least_letters)
        .groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_occurrences)
    )
    common = F.col("near_n") >= 2 * F.col("n")
    forms = settled(words.join(near_words(words), "word", "left").select(
        "word", F.when(common, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("near_n")).alias("form_n"),
    ))
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
