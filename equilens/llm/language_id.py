"""Language identification for texts that may mix languages.

Each word gets a score per language from its byte trigrams. The script of its
first letter narrows the candidates to languages written in that script. A
Viterbi pass with a penalty for each switch then labels spans of words, and
the text's language is that of most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.common import fold
from equilens.sources.tables import read_table

TABLE_BITS = 16
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
#: A language is a candidate for a script if at least this share of its words begins with it.
SCRIPT_SHARE = 0.001
#: Bytes of text scored at once.
BLOCK_BYTES = 2_000_000

_LETTER = regex.compile(r"\p{L}")
_WORDS = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Script ranges by the first byte of a letter: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic, South Asian, kana, Han, Hangul.
_RANGES = [(0x61, 0x7A), (0xC2, 0xCA), (0xCD, 0xCF), (0xD0, 0xD4), (0xD5, 0xD7), (0xD8, 0xDF), (0xE0, 0xE1), (0xE3, 0xE3), (0xE4, 0xE9), (0xEA, 0xED)]
_SCRIPT = np.zeros(256, np.int64)
for _number, (_low, _high) in enumerate(_RANGES):
    _SCRIPT[_low : _high + 1] = max(_number, 1)
SCRIPTS = len(_RANGES)


def _blocks(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """Lower-case texts as bytes with everything but letters blanked, in blocks, with each block's first number."""
    block, size, first = [], 0, 0
    for i, text in enumerate(texts):
        block.append(b" " + (text or "").lower().encode().translate(_WORDS) + b" ")
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield first, block
            block, size, first = [], 0, i + 1
    if block:
        yield first, block


def _trigrams(block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigram at each byte, start and end of each word, and the text each word is in."""
    data = np.frombuffer(b"".join(block), np.uint8)
    blank = data == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    code = data.astype(np.uint32)
    code = (code[:-2] << np.uint32(16) | code[1:-1] << np.uint32(8) | code[2:]) * np.uint32(2654435761) >> np.uint32(32 - TABLE_BITS)
    texts = np.searchsorted(np.cumsum([len(b) for b in block]), starts, side="right")
    return code, starts, ends, texts


@dataclass
class LanguageModel:
    """Log-probabilities of hashed trigrams by language, and the languages allowed for each script."""

    languages: list[str]
    weights: np.ndarray
    allowed: np.ndarray

    def word_scores(self, block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores [word, language], the text each word is in, and its start and end there in code points."""
        code, starts, ends, texts = _trigrams(block)
        if not len(starts):
            return np.zeros((0, len(self.languages)), np.float32), texts, np.zeros((0, 2), np.int64)
        # A word's trigrams begin at the blank before it and end at the blank after it.
        edges = np.stack([starts - 1, ends - 1], axis=1).ravel()
        code = np.append(code, 0)
        scores = np.stack([np.add.reduceat(w[code], edges)[::2] for w in self.weights], axis=1)
        data = np.frombuffer(b"".join(block), np.uint8)
        # Code points before each byte; a text begins after the blank put before it.
        points = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))
        begins = points[np.cumsum([0, *map(len, block)])[texts]] + 1
        places = np.stack([points[starts] - begins, points[ends] - begins], axis=1)
        return scores + np.where(self.allowed[_SCRIPT[data[starts]]], 0, -1e4).astype(np.float32), texts, places


def spans_of(scores: np.ndarray, lengths: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best language number of each word; ``scores`` holds the words of all texts in order, ``lengths`` their numbers.

    Each step advances all texts by one word, the longest texts last.
    """
    order = np.argsort(-lengths, kind="stable")
    offsets = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    value = np.zeros((len(sizes), scores.shape[1]), np.float64)
    switched = np.zeros(scores.shape, bool)
    best = np.zeros(len(scores), np.int16)
    for t, k in enumerate(alive):
        at, v = offsets[:k] + t, value[:k]
        if t:
            top = v.argmax(axis=1)
            jump = v[np.arange(k), top][:, None] - penalty
            best[at] = top
            switched[at] = jump > v
            np.maximum(v, jump, out=v)
        v += scores[at]
    state, labels = value.argmax(axis=1), np.zeros(len(scores), np.int16)
    for t in range(len(alive) - 1, -1, -1):
        k = alive[t]
        at, s = offsets[:k] + t, state[:k]
        labels[at] = s
        if t:
            state[:k] = np.where(switched[at, s], best[at], s)
    return labels


def _passages(texts: list[str], owner: np.ndarray, labels: np.ndarray, places: np.ndarray, languages: list[str]) -> list[list[dict]]:
    """For each text, its neighbouring words of one language as ``start, end, lang``."""
    found: list[list[dict]] = [[] for _ in texts]
    if len(owner):
        first = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (labels[1:] != labels[:-1]))))
        last = np.append(first[1:], len(owner)) - 1
        for i, label, start, end in zip(owner[first], labels[first], places[first, 0], places[last, 1], strict=True):
            found[i].append({"start": int(start), "end": int(end), "lang": languages[label]})
    for text, spans in zip(texts, found, strict=True):
        if spans and len(text.lower()) != len(text):
            # Some letters have two code points in lower case.
            origin = [i for i, letter in enumerate(text) for _ in letter.lower()]
            for span in spans:
                span["start"], span["end"] = origin[span["start"]], origin[span["end"] - 1] + 1
    return found


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Count trigrams and scripts by language over all rows with a text and a language.

    The counts per language have a fixed number of cells, which bounds what is
    gathered however many texts there are.
    """
    cells = (1 << TABLE_BITS) + SCRIPTS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                total = np.zeros(cells, np.int64)
                for _, block in _blocks(group["text"].tolist()):
                    code, starts, _, _ = _trigrams(block)
                    total[:-SCRIPTS] += np.bincount(code, minlength=1 << TABLE_BITS)
                    first = np.frombuffer(b"".join(block), np.uint8)[starts]
                    total[-SCRIPTS:] += np.bincount(_SCRIPT[first], minlength=SCRIPTS)
                used = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "cell": used, "n": total[used]})

    rows = (
        docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .where("lang IS NOT NULL AND text IS NOT NULL")
        .mapInPandas(count, "lang string, cell int, n long")
        .groupBy("lang", "cell")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    table = np.zeros((len(languages), cells))
    table[np.searchsorted(languages, rows["lang"]), rows["cell"]] = rows["n"]
    grams, scripts = table[:, :-SCRIPTS] + 0.5, table[:, -SCRIPTS:]
    allowed = (scripts > SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)).T
    allowed[~allowed.any(axis=1)] = True
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32), allowed)


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct ``lang, score, spans`` for each text.

    ``score`` is the share of words in that language. ``spans`` are the
    passages of all languages in order, as structs ``start, end, lang`` in
    code points of the text, end exclusive. Texts that are null or
    hold no letter are ``und`` with score 0 and no spans; so are all texts if the model knows no language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, spans array<struct<start: int, end: int, lang: string>>")
    def label(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        width = len(known.languages)
        if not width:
            return pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "spans": [[] for _ in texts]}, index=texts.index)
        scores, owners, places = [np.zeros((0, width), np.float32)], [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
        for first, block in _blocks(texts.tolist()):
            values, inside, at = known.word_scores(block)
            places.append(at)
            scores.append(values)
            owners.append(inside + first)
        owner = np.concatenate(owners)
        lengths = np.bincount(owner, minlength=len(texts))
        labels = spans_of(np.concatenate(scores), lengths)
        votes = np.bincount(owner * width + labels, minlength=len(texts) * width).reshape(-1, width)
        top = votes.argmax(axis=1)
        written = np.array([bool(t) and _LETTER.search(t) is not None for t in texts], bool)
        share = np.where(written, votes.max(axis=1) / np.maximum(lengths, 1), 0.0)
        spans = _passages(texts.tolist(), owner, labels, np.concatenate(places), known.languages)
        spans = [own if has_letters else [] for own, has_letters in zip(spans, written, strict=True)]
        return pd.DataFrame({"lang": np.where(written, np.array(known.languages, object)[top], UNKNOWN), "score": share, "spans": spans})

    return label(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four of five folds; the fifth is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")
