"""Language-model scores by context-tree weighting over bytes.

Each byte is eight binary decisions. For every context of up to ``DEPTH``
preceding bytes, a Krichevsky-Trofimov estimate predicts each decision from
the training counts, and the contexts' weights follow from how well they
coded the training texts compared with their longer contexts (Willems,
Shtarkov and Tjalkens, 1995). The mixture of all depths codes new texts.

Counts and weights cover all training texts and are computed by aggregations
and joins. The predictions stay in a table as large as the texts make it, and
are joined to the distinct sequences of ``DEPTH`` + 1 bytes of all texts. Only
the frequent sequences' results are sent to the executors; the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.common import discard, fold, written
from equilens.sources.tables import read_table

DEPTH = 5
#: Byte sequences whose probabilities are sent to the executors; those of all others are joined.
FREQUENT_CODES = 1 << 20
#: Tokens whose counts are sent to the executors; the counts of all others are joined.
FREQUENT_TOKENS = 1 << 18
#: Bytes of text counted at once; larger blocks send fewer counts to be summed.
COUNTED_BYTES = 4_000_000
#: Bytes of text scored at once, which takes over ten numbers a byte.
SCORED_BYTES = 1_000_000
_MEMO_BITS = 21
#: The bits of a code's byte before ``bit``, after a leading one, and that bit itself.
_KNOWN = "shiftright(code & 255, 8 - bit) | shiftleft(1L, bit)"
_ONE = "shiftright(code & 255, 7 - bit) & 1"

_START = b"\n" * DEPTH
_MIX = np.uint64(0x9E3779B97F4A7C15)
_END_TOKEN = np.uint64(1)
_BYTE_KEYS = np.random.default_rng(7).integers(1, 2**63, 256, np.int64).astype(np.uint64) | np.uint64(1)


def _line(text: str | None) -> bytes:
    """The lower-case words of a text, each with a blank after it, and a line end."""
    words = (text or "").encode().lower().split()
    return b" ".join([*words, b"\n"])


def _blocks(texts: pd.Series, most: int) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append(_line(text))
        size += len(block[-1])
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def _codes(block: list[bytes]) -> np.ndarray:
    """For each byte of the lines: the byte itself and, in higher bytes, those before it, the nearest lowest."""
    data = np.frombuffer(b"".join([_START + line for line in block]), np.uint8)
    code = data[DEPTH:].astype(np.int64)
    for back in range(1, DEPTH + 1):
        code |= data[DEPTH - back : len(data) - back].astype(np.int64) << 8 * back
    lengths = np.array([len(line) for line in block])
    keep = np.ones(len(code), bool)
    starts = np.cumsum(lengths + DEPTH)[:-1]
    keep[(starts[:, None] - DEPTH + np.arange(DEPTH)).ravel()] = False
    return code[keep]


def _tokens(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token, and the number of tokens of each line; the line end is a token."""
    data = np.frombuffer(b"".join(block), np.uint8)
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate(([0], ends[:-1] + 1))
    sizes = ends - starts
    place = np.arange(len(data)) - np.repeat(starts, sizes + 1)
    powers = np.cumprod(np.full(int(sizes.max(initial=0)) + 1, _MIX), dtype=np.uint64)
    hashes = np.add.reduceat(np.where((data == 32) | (data == 10), np.uint64(0), _BYTE_KEYS[data] * powers[place]), starts)
    hashes = np.where(data[ends] == 10, _END_TOKEN, hashes ^ hashes >> np.uint64(29))
    return hashes.view(np.int64), np.diff(np.searchsorted(ends, np.cumsum([0, *map(len, block)])))


def corpus_counts(docs: DataFrame, text_col: str = "text", training: Column | None = None) -> DataFrame:
    """How often each byte follows each context of full depth, and each token occurs: ``token, code, n, seen``.

    ``n`` counts the rows where ``training`` holds (all by default), ``seen``
    all rows. Tokens are only counted in training rows.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for learned, texts in batch.groupby("training")["text"]:
                for block in _blocks(texts, COUNTED_BYTES):
                    for token in (False, True) if learned else (False,):
                        code, seen = np.unique(_tokens(block)[0] if token else _codes(block), return_counts=True)
                        yield pd.DataFrame({"token": token, "code": code, "n": seen * int(learned), "seen": seen})

    learned = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    rows = docs.select(F.col(text_col).alias("text"), learned.alias("training"))
    rows = rows.mapInPandas(count, "token boolean, code long, n long, seen long")
    return written(rows.groupBy("token", "code").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "byte-counts")


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x > 0, by Stirling's series at x + 8."""
    x = x.cast("double")
    y = x + 8
    product = x
    for k in range(1, 8):
        product = product * (x + k)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - F.log(product)


def _log_estimate(zeros: Column, ones: Column) -> Column:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def weighted_predictions(counts: DataFrame) -> list[DataFrame]:
    """Chance of a one at each node of the context tree, mixed over its own and all shorter contexts.

    ``counts`` has ``code, n``. A node is a context and the bits of the next
    byte already known. Returns a table ``node, p`` for each depth from 0 to
    ``DEPTH``. Each level of counts is deleted once its predictions are written.
    """
    bits = F.explode(F.sequence(F.lit(0), F.lit(7)))
    level = (
        counts.select("code", "n", bits.alias("bit"))
        .select(
            F.col("code").bitwiseAND(F.lit(~255)).bitwiseOR(F.expr(_KNOWN)).alias("node"),
            F.expr(_ONE).alias("one"),
            "n",
        )
        .groupBy("node")
        .agg(F.sum(F.expr("n * (1 - one)")).alias("zeros"), F.sum(F.expr("n * one")).alias("ones"))
    )
    own = _log_estimate(F.col("zeros"), F.col("ones"))
    deepest = level.select("node", "zeros", "ones", own.alias("coded"), F.lit(1.0).alias("share"))
    levels = [written(deepest, "contexts")]
    for depth in range(DEPTH - 1, -1, -1):
        shorter = F.col("node").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1))
        level = levels[-1].groupBy(shorter.alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("coded").alias("longer")
        )
        level = level.withColumn("own", own)
        top = F.greatest("own", "longer")
        coded = top + F.log((F.exp(F.col("own") - top) + F.exp(F.col("longer") - top)) / 2)
        level = level.withColumn("coded", coded)
        share = F.exp(F.col("own") - F.col("coded")) / 2
        levels.append(written(level.select("node", "zeros", "ones", "coded", share.alias("share")), "contexts"))
    chance = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    # ``mixed`` is what the shorter contexts contribute, ``left`` the weight that remains for this one and longer ones.
    results = []
    for depth, level in enumerate(reversed(levels)):
        rows = level.withColumn("chance", chance)
        if not results:
            rows = rows.withColumns({"mixed": F.lit(0.0), "left": F.lit(1.0)})
        else:
            above = results[-1].select(F.col("node").alias("parent"), "mixed", "left")
            rows = rows.withColumn("parent", F.col("node").bitwiseAND(F.lit((1 << 8 * depth) - 1))).join(above, "parent")
        predictions = rows.select(
            "node",
            (F.col("mixed") + F.col("left") * F.col("chance")).alias("p"),
            (F.col("mixed") + F.col("left") * F.col("share") * F.col("chance")).alias("mixed"),
            (F.col("left") * (1 - F.col("share"))).alias("left"),
        )
        # Nothing is longer than the deepest contexts, which are most of the tree.
        results.append(written(predictions if depth < DEPTH else predictions.select("node", "p"), "predictions"))
        discard(level)
    return results


class ContextModel:
    """The predictions of all nodes of a context tree: a table ``node, p`` for each depth."""

    def __init__(self, tables: list[DataFrame]):
        self.tables = tables
        levels = [t.select(F.lit(depth).alias("depth"), "node", "p") for depth, t in enumerate(tables)]
        self.predictions = reduce(DataFrame.union, levels)

    def discard(self) -> None:
        """Delete the tables; the model cannot be used after that."""
        discard(*self.tables)

    def code_logs(self, codes: DataFrame) -> DataFrame:
        """Log10 probability of each byte after its context, the product of its eight decisions: ``code, n, log``.

        ``codes`` has distinct rows ``code, n, seen``; ``n`` is 0 for codes
        that the model has not learned, and ``seen`` is returned as ``n``. Each
        decision is predicted by the longest context that the model knows.
        """
        depths = F.when(F.col("n") > 0, F.array(F.lit(DEPTH))).otherwise(F.array(*map(F.lit, range(DEPTH + 1))))
        nodes = (
            codes.select("code", "seen", depths.alias("depths"), F.explode(F.sequence(F.lit(0), F.lit(7))).alias("bit"))
            .select("code", "seen", "bit", F.explode("depths").alias("depth"))
            .withColumn("node", F.expr(f"code & (shiftleft(1L, 8 * (depth + 1)) - 256) | {_KNOWN}"))
        )
        # A chance is below one, so the largest sum is that of the greatest depth.
        best = F.max(F.col("depth") + F.col("p"))
        decisions = nodes.join(self.predictions, ["depth", "node"], "left").groupBy("code", "seen", "bit").agg(best.alias("best"))
        chance = F.coalesce(F.col("best") - F.floor("best"), F.lit(0.5))
        log = F.log10(F.when(F.expr(_ONE) == 1, chance).otherwise(1 - chance))
        return decisions.groupBy("code", F.col("seen").alias("n")).agg(F.sum(log).alias("log"))

    def byte_logs(self, codes: np.ndarray) -> np.ndarray:
        """As ``code_logs``, for a few distinct codes."""
        rows = self.predictions.sparkSession.createDataFrame([(int(c), 0, 1) for c in codes], "code long, n long, seen long")
        logs = {r.code: r.log for r in self.code_logs(rows).collect()}
        return np.array([logs[int(c)] for c in codes])


class FrequentCodes:
    """Log-probabilities of the frequent codes, in the order of the codes."""

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.values = codes[order], values[order]
        self.memo: tuple[np.ndarray, np.ndarray] | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memo": None}

    def _find(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.codes):
            return np.full(len(codes), np.nan)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.values[at], np.nan)

    def logs(self, codes: np.ndarray) -> np.ndarray:
        """The log-probability of each code, not a number for those that are not frequent."""
        if self.memo is None:
            self.memo = np.full(1 << _MEMO_BITS, -1, np.int64), np.zeros(1 << _MEMO_BITS)
        keys, values = self.memo
        cell = (codes.astype(np.uint64) * _MIX >> np.uint64(64 - _MEMO_BITS)).astype(np.int64)
        logs = values[cell]
        new = np.flatnonzero(keys[cell] != codes)
        if len(new):
            distinct, back = np.unique(codes[new], return_inverse=True)
            found = self._find(distinct)
            logs[new] = found[back]
            cell = (distinct.astype(np.uint64) * _MIX >> np.uint64(64 - _MEMO_BITS)).astype(np.int64)
            # Where several codes meet in a cell, both arrays keep the last one.
            keys[cell], values[cell] = distinct, found
        return logs


def fit_contexts(counts: DataFrame) -> ContextModel:
    """The context tree of ``corpus_counts``, with every context that occurs."""
    return ContextModel(weighted_predictions(counts.where("NOT token AND n > 0").select("code", "n")))


def frequent_tokens(tokens: DataFrame, most: int | None = None) -> DataFrame:
    """The most frequent rows of ``code, n``, ``most`` at most.

    A histogram of counts in steps of an eighth of a power of two gives the
    least count, so that only the rows themselves leave the executors.
    """
    level = F.floor(F.log2("n") * 8)
    rows, least = 0, None
    for step in tokens.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).orderBy(F.desc("level")).collect():
        rows += step.rows
        if rows > (most or FREQUENT_TOKENS):
            break
        least = step.level
    return tokens.where(F.lit(False) if least is None else level >= least)


def model_scores(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Scores of every row by two models learned from the rows where ``training`` holds.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: the log10 probability of the text's tokens by smoothed token
    frequencies (``base_score``) and of its bytes by context-tree weighting
    (``score``), and ``code_bits``, the latter's code length per byte. A null
    text is empty: its only token is the end. Repeated rows are returned as often as they occur.
    """
    spark = docs.sparkSession
    counts = corpus_counts(docs, text_col, training)
    tokens = counts.where("token").select("code", "n")
    total = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    often = frequent_tokens(tokens).toPandas().sort_values("code")
    model = fit_contexts(counts)
    code_logs = written(model.code_logs(counts.where("NOT token")), "code-logs")
    model.discard()
    sent = frequent_tokens(code_logs, FREQUENT_CODES).select("code", "log").toArrow()
    frequent = FrequentCodes(sent["code"].to_numpy(), sent["log"].to_numpy())
    shared = spark.sparkContext.broadcast((frequent, often["code"].to_numpy(), often["n"].to_numpy()))

    @F.pandas_udf("n_tokens long, n_bytes long, known long, logs double, score double, rare array<long>, rare_codes array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        model, codes, numbers = shared.value
        rows = []
        for block in _blocks(texts, SCORED_BYTES):
            edges = np.cumsum([0, *map(len, block)])
            sequences = _codes(block)
            values = model.logs(sequences)
            open_codes = np.isnan(values)
            scores = np.add.reduceat(np.where(open_codes, 0.0, values), edges[:-1])
            found, sizes = _tokens(block)
            first = np.cumsum(sizes) - sizes
            at = np.minimum(np.searchsorted(codes, found), max(len(codes) - 1, 0))
            hit = codes[at] == found if len(codes) else np.zeros(len(found), bool)
            logs = np.where(hit, np.log10((numbers[at] if len(codes) else 0) + 1.0), 0.0)
            sums, known = np.add.reduceat(logs, first), np.add.reduceat(hit.astype(np.int64), first)
            for i, (a, b) in enumerate(zip(first, first + sizes, strict=True)):
                own = slice(edges[i], edges[i + 1])
                rare_codes = sequences[own][open_codes[own]]
                rows.append((sizes[i], len(block[i]), known[i], sums[i], scores[i], found[a:b][~hit[a:b]], rare_codes))
        return pd.DataFrame(rows, columns=["n_tokens", "n_bytes", "known", "logs", "score", "rare", "rare_codes"])

    scored = written(
        docs.select(F.col(id_col).alias("doc_id"), (~training).alias("held_out"), score(F.col(text_col)).alias("s"))
        .select("doc_id", "held_out", "s.*")
        .withColumn("row", F.monotonically_increasing_id()),
        "scores",
    )
    rest = (
        scored.select("row", F.explode("rare").alias("code"))
        .join(tokens, "code")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    coded = (
        scored.select("row", F.explode("rare_codes").alias("code"))
        .join(code_logs, "code")
        .groupBy("row")
        .agg(F.sum("log").alias("more_score"))
    )
    smooth = math.log10(total["n"] + total["distinct"] + 1)
    scored = scored.join(rest, "row", "left").join(coded, "row", "left")
    return scored.withColumn("score", F.col("score") + F.coalesce("more_score", F.lit(0.0))).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total["n"]).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * smooth).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("code_bits"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from six of seven folds; one fold is held out."""
    return model_scores(read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 7) != 2)
