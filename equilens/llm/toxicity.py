"""Toxicity of texts, seen through leetspeak, spacing and repetition.

Disguised words are read as noisy copies of plain ones: every character of a
suspicious run opens the letters it may stand for, and a Viterbi pass under a
character language model picks the likeliest plain word. Words that mark toxic
texts are learned from labelled texts and looked up in the restored ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.common import fold, settled
from equilens.sources.tables import read_table

#: Labelled texts from which the words are learned, at most.
TRAINING_ROWS = 20_000
#: Share of toxic texts among those with a word, from which on the word is a sign.
LEAST_PRECISION = 0.8
#: Texts whose smallest word hashes agree in this number count as copies of one text.
SKETCH_WORDS = 4
#: Share of words that copies have in common.
COPY_LIKENESS = 0.8

#: Letters that digits and signs stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}

_WORD = regex.compile(r"\p{L}+")
#: Signs of a disguise inside a token: a lookalike on either side of a letter, or a letter three times in a row.
_DISGUISED = regex.compile(r"[\d@$!|+]\p{L}|\p{L}[\d@$!|+]|(\p{L})\1\1")
#: A word whose letters or lookalikes are set apart by blanks or signs; punctuation may stand around it.
_SPACED = regex.compile(r"""(?<![^\s"'(\[{<])[\p{L}\d@$!|+](?:[ .\-_*][\p{L}\d@$!|+]){2,}(?=[.,;:?!"')\]}>]*(?!\S))""")
_CHARACTERS = 1024
_REMEMBERED_TOKENS = 400_000
#: Characters of text counted at once.
_BLOCK = 4_000_000


@dataclass
class CharacterModel:
    """Log-probabilities of a character after another; characters are folded into a fixed number of cells."""

    logs: np.ndarray
    memo: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def _log(self, before: str, after: str) -> float:
        return self.logs[ord(before) % _CHARACTERS, ord(after) % _CHARACTERS]

    def restore(self, run: str, copies: int = 1) -> str:
        """The likeliest plain word for a lower-case run of characters.

        Three or more equal characters in a row stand for ``copies`` of them.
        """
        letters = regex.sub(r"(.)\1\1+", r"\1" * copies, regex.sub(r"[ .\-_*]", "", run))
        paths = {" ": (0.0, "")}
        for letter in letters:
            paths = {
                plain: max((value + self._log(last, plain), path + plain) for last, (value, path) in paths.items())
                for plain in LOOKALIKES.get(letter, letter)
            }
        return max((value + self._log(last, " "), path) for last, (value, path) in paths.items())[1]

    def _words_in(self, token: str) -> tuple[str, ...]:
        words = _WORD.findall(token)
        if _DISGUISED.search(token):
            core = token.strip(".,;:?%&#*\"'()[]{}<>")
            # An exclamation mark at the end is either a letter or none.
            words += [self.restore(run, copies) for run in {core, core.rstrip("!.,;:?")} for copies in (1, 2)]
        return tuple(words)

    def words(self, text: str | None) -> set[str]:
        """Distinct words of a text, the restored ones included."""
        lowered = (text or "").lower()
        if len(self.memo) > _REMEMBERED_TOKENS:
            self.memo.clear()
        found: set[str] = set()
        for token in set(lowered.split()):
            words = self.memo.get(token)
            if words is None:
                words = self.memo[token] = self._words_in(token)
            found.update(words)
        for spaced in _SPACED.findall(lowered):
            if _WORD.search(spaced):
                found.update(self.restore(run) for run in {spaced, spaced.rstrip(" !")})
        return found


def fit_characters(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """Count pairs of neighbouring characters over all texts; the table has a fixed size."""

    def blocks(texts: pd.Series) -> Iterator[str]:
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size > _BLOCK:
                yield " ".join(block)
                block, size = [], 0
        yield " ".join(block)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_CHARACTERS**2, np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                codes = np.frombuffer(f" {block.lower()} ".encode("utf-32-le"), np.uint32) % _CHARACTERS
                total += np.bincount(codes[:-1] * np.uint32(_CHARACTERS) + codes[1:], minlength=_CHARACTERS**2)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"pair": used, "n": total[used]})

    rows = (
        docs.select(F.col(text_col).alias("text"))
        .where("text IS NOT NULL")
        .mapInPandas(count, "pair int, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    table = np.full(_CHARACTERS**2, 0.01)
    table[rows["pair"]] += rows["n"]
    table = table.reshape(_CHARACTERS, _CHARACTERS)
    return CharacterModel(np.log(table / table.sum(axis=1, keepdims=True)))


@dataclass
class ToxicityModel:
    """Words with the share of toxic texts among those that hold them, and the share among all other texts."""

    characters: CharacterModel
    signs: dict[str, float]
    rest: float

    def score(self, text: str | None) -> float:
        """Chance that a text is toxic, taking its words as independent signs."""
        clean = 1 - self.rest
        for word in self.characters.words(text) & self.signs.keys():
            clean *= 1 - self.signs[word]
        return 1 - clean


def _surprise(toxic: int, clean: int, rate: float) -> float:
    """How unlikely it is that so many of a word's texts are toxic by chance: n times the relative entropy."""
    return toxic * math.log(toxic / (toxic + clean) / rate) + (clean and clean * math.log(clean / (toxic + clean) / (1 - rate)))


def without_copies(sample: DataFrame) -> DataFrame:
    """``sample`` (``row, toxic, words``) without texts that copy an earlier one with the same label.

    Texts are compared with the first of those that share their smallest word
    hashes; a copy has ``COPY_LIKENESS`` of all words of both in common.
    """
    hashes = F.array_sort(F.transform("words", lambda w: F.xxhash64(w)))
    sample = sample.withColumn("sketch", F.hash(F.slice(hashes, 1, SKETCH_WORDS)))
    firsts = sample.groupBy("sketch", "toxic").agg(
        F.min("row").alias("first"), F.min_by("words", "row").alias("first_words")
    )
    shared = F.size(F.array_intersect("words", "first_words"))
    copy = shared >= COPY_LIKENESS * F.size(F.array_union("words", "first_words"))
    return sample.join(firsts, ["sketch", "toxic"]).where((F.col("row") == F.col("first")) | ~copy).select("row", "toxic", "words")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Learn a model from ``docs`` and their ``labels`` (columns ``id_col`` and ``toxic``, 0 or 1).

    The character model counts all of ``docs``. Words are learned from
    ``rows`` labelled texts at most, an even choice by hashed id, whose labels
    are small enough to be broadcast. Near copies count once. A word is a sign
    if its texts are mostly toxic and that is no accident among as many words
    as there are. Without labels of both kinds every score is the rate of toxic labels.
    """
    spark = docs.sparkSession
    characters = fit_characters(docs, text_col)
    shared = spark.sparkContext.broadcast(characters)
    known = labels.where("toxic IS NOT NULL").select(F.col(id_col).alias("id"), (F.col("toxic") == 1).cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(rows)

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(shared.value.words(t)) for t in texts], dtype=object)

    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")
    sample = sample.select("toxic", words("text").alias("words"), F.monotonically_increasing_id().alias("row"))
    # The empty word stands for the text itself.
    counted = (
        without_copies(settled(sample))
        .select("toxic", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    counted = settled(counted)
    different = counted.count()
    precise = F.col("toxic") >= LEAST_PRECISION * (F.col("toxic") + F.col("clean"))
    counts = {r.word: (r.toxic, r.clean) for r in counted.where(((F.col("toxic") > 1) & precise) | (F.col("word") == "")).collect()}
    toxic, clean = counts.pop("", (0, 0))
    if not toxic or not clean:
        return ToxicityModel(characters, {}, toxic / max(1, toxic + clean))
    least = math.log(different)
    signs = {w: (t + 1) / (t + c + 2) for w, (t, c) in counts.items() if _surprise(t, c, toxic / (toxic + clean)) > least}
    return ToxicityModel(characters, signs, 1 / (toxic + clean))


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that each text is toxic; null and empty texts get the rate of texts without any sign."""
    shared = spark.sparkContext.broadcast(model)
    return F.pandas_udf(lambda texts: pd.Series([shared.value.score(t) for t in texts], dtype="float64"), "double")(text)


def fit_on_training_folds(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model of four of five folds of the documents; the fifth is held out."""
    training = fold(F.col("doc_id"), 5) != 0
    return fit_toxicity(docs.where(training), labels.where(training))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_training_folds(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), toxicity(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
