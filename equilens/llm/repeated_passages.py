"""Removal of passages that occur more than once in a collection.

A passage is a window of consecutive words. Hashing every window would shuffle
one row per word, so only short anchors at the positions of a difference cover
are hashed: positions whose remainder by a period lies in a small set that has
every difference. Two equal windows, wherever they start, then have an anchor
at the same distance from their starts.

1. Anchors are counted by hash. The aggregation also keeps one place for each
   hash, which is the anchor's own place if it occurs once; so the anchors that
   occur once are known by place without joining hashes back.
2. Anchors that occur more often are extended: every whole window around them
   is hashed and counted in the same way.
3. Words covered by a window that occurs more than once are removed.

A passage that very many documents share is reduced by partial aggregations
and never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.common import written
from equilens.sources.tables import read_table

WINDOW_WORDS = 35

#: Perfect difference sets by period: each difference but zero occurs exactly once.
COVERS = {1: (0,), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

_ROWS_PER_BATCH = 1 << 18


def cover_period(window: int) -> int:
    """The largest period that leaves anchors of at least two fifths of the window."""
    return max(p for p in COVERS if p == 1 or 5 * p <= 3 * window + 3)


class Words:
    """The words of one text, joined by single spaces, with their byte offsets."""

    def __init__(self, text: bytes | None):
        words = (text or b"").split()
        self.count = len(words)
        self.joined = b" ".join(words)
        if words:
            self.ends = np.append(np.flatnonzero(np.frombuffer(self.joined, np.uint8) == 32), len(self.joined))
            self.starts = np.concatenate(([0], self.ends[:-1] + 1))

    def spans(self, positions: np.ndarray, length: int) -> Iterator[bytes]:
        """The bytes of ``length`` words from each position."""
        joined = self.joined
        for a, b in zip(self.starts[positions].tolist(), self.ends[positions + length - 1].tolist(), strict=True):
            yield joined[a:b]


def anchor_positions(n_words: int, window: int) -> np.ndarray:
    """Where anchors start in a text of so many words; none if it is shorter than a window."""
    period = cover_period(window)
    if n_words < window:
        return np.empty(0, np.int64)
    at = np.arange(n_words - (window - period + 1) + 1)
    return at[np.isin(at % period, COVERS[period])]


def candidate_windows(n_words: int, single_anchors: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that hold an anchor which occurs more than once."""
    if n_words < window:
        return np.empty(0, np.int64)
    period = cover_period(window)
    repeated = np.zeros(n_words + 1, np.int64)
    repeated[anchor_positions(n_words, window) + 1] = 1
    repeated[single_anchors + 1] = 0
    upto = np.cumsum(repeated)
    starts = np.arange(n_words - window + 1)
    return starts[upto[starts + period] > upto[starts]]


def covered_words(n_words: int, starts: np.ndarray, window: int) -> np.ndarray:
    """True for each word that lies in one of the windows with these starts."""
    edges = np.zeros(n_words + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1  # Starts are distinct, so no index repeats.
    return np.cumsum(edges[:-1]) > 0


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    return (value.as_py() for value in batch.column("text"))


def _places(batch: pa.RecordBatch, column: str) -> Iterator[np.ndarray]:
    for value in batch.column(column):
        yield np.asarray(value.values) if value.is_valid else np.empty(0, np.int64)


class _Rows:
    """Collects hashes with their places and gives them out in batches of bounded size."""

    def __init__(self, names: list[str]):
        self.names, self.parts, self.size = names, [], 0

    def add(self, hashes: np.ndarray, row: int, positions: np.ndarray) -> None:
        self.parts.append([*hashes, np.full(len(positions), row), positions.astype(np.int32)])
        self.size += len(positions)

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        if self.size >= max(least, 1):
            columns = [np.concatenate(c) for c in zip(*self.parts, strict=True)]
            self.parts, self.size = [], 0
            whole = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=self.names)
            for at in range(0, len(whole), _ROWS_PER_BATCH):
                yield whole.slice(at, _ROWS_PER_BATCH)


def _anchors(window: int):
    length = window - cover_period(window) + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _Rows(["hash", "row", "position"])
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), _texts(batch), strict=True):
                words = Words(text)
                at = anchor_positions(words.count, window)
                if len(at):
                    digests = b"".join(map(xxhash.xxh3_64_digest, words.spans(at, length)))
                    rows.add([np.frombuffer(digests, np.int64)], row, at)
                yield from rows.batches(_ROWS_PER_BATCH)
        yield from rows.batches(0)

    return anchors


def _windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _Rows(["hash", "hash2", "row", "position"])
        for batch in batches:
            places = _places(batch, "single_anchors")
            for row, text, single in zip(batch.column("row").to_pylist(), _texts(batch), places, strict=True):
                words = Words(text)
                at = candidate_windows(words.count, single, window)
                if len(at):
                    digests = b"".join(map(xxhash.xxh3_128_digest, words.spans(at, window)))
                    halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
                    rows.add([halves[:, 0], halves[:, 1]], row, at)
                yield from rows.batches(_ROWS_PER_BATCH)
        yield from rows.batches(0)

    return windows


def _kept(window: int):
    def kept_of(text: bytes | None, single_anchors: np.ndarray, single_windows: np.ndarray) -> tuple[int, int, bytes]:
        words = Words(text)
        candidates = candidate_windows(words.count, single_anchors, window)
        removed = covered_words(words.count, np.setdiff1d(candidates, single_windows, assume_unique=True), window)
        if not removed.any():
            return words.count, 0, words.joined
        edges = np.flatnonzero(np.diff(np.concatenate(([True], removed, [True]))))
        runs = [words.joined[words.starts[a] : words.ends[b - 1]] for a, b in edges.reshape(-1, 2).tolist()]
        return words.count, int(removed.sum()), b" ".join(runs)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(_places(batch, "single_anchors"), _places(batch, "single_windows"), strict=True)
            found = [kept_of(text, *singles) for text, singles in zip(_texts(batch), places, strict=True)]
            counts, removed, texts = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return kept


def single_places(hashes: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``row`` and the array ``name`` of its positions whose hash occurs nowhere else."""
    # With one occurrence the smallest row and position are those of the occurrence.
    counted = hashes.groupBy(*keys).agg(
        F.count("*").alias("n"), F.min("row").alias("row"), F.min("position").alias("position")
    )
    places = counted.where("n = 1").select("row", "position").repartition("row")
    return places.groupBy("row").agg(F.collect_list("position").alias(name))


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words which occurs more than once.

    Words are runs of characters other than blanks, tabs and line breaks.
    All occurrences go, the first included; windows are judged on the input,
    also those within one text. Returns one row per row of ``docs``:
    ``doc_id, n_words, n_removed`` and ``kept``, the remaining words joined by
    one space. A null text has no words; texts shorter than a window stay
    whole. Repeated rows repeat each other's passages, so they lose them all;
    ids may be missing or repeated. Other columns are not read.

    ``docs`` is read several times and must give the same rows in the same
    order each time, as a table does; write computed frames first.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    anchors = rows.select("row", "text").mapInArrow(_anchors(window), "hash long, row long, position int")
    single_anchors = written(single_places(anchors, ["hash"], "single_anchors"), "single-anchors")
    # Both readers of ``marked`` take all of its columns, so the texts are shuffled once.
    marked = rows.join(single_anchors, "row", "left")
    windows = marked.mapInArrow(
        _windows(window), "hash long, hash2 long, row long, position int"
    )
    single_windows = single_places(windows, ["hash", "hash2"], "single_windows")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return marked.join(single_windows, "row", "left").drop("row").mapInArrow(
        _kept(window), f"doc_id {id_type}, n_words long, n_removed long, kept string"
    )


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the digest of what is left."""
    kept = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
