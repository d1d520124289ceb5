"""Locality-sensitive document digests from hashed byte triplets.

A digest counts the text's byte triplets in hashed buckets and keeps, for
each bucket, only the quartile in which its count lies, beside a logarithmic
length code and a checksum byte. Small edits move few buckets across a
quartile, so the difference of two digests grows with the difference of the
texts. The score is bounded: everything beyond ``DIFFERENCE_BOUND`` is unlike.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.sources.tables import read_table

BUCKETS = 256
DIFFERENCE_BOUND = 600
LENGTH_BOUND = 60

_PAIR_CODES = [(code >> 6 & 3, code >> 4 & 3, code >> 2 & 3, code & 3) for code in range(256)]
_STEP = np.array([0, 1, 2, 6])
#: Difference of the four quartiles packed in two bytes.
_BYTE_DIFFERENCE = np.array(
    [[sum(_STEP[abs(x - y)] for x, y in zip(a, b, strict=True)) for b in _PAIR_CODES] for a in _PAIR_CODES], np.int16
)


def digest_of(text: str | None) -> str:
    """The digest of a text in hex digits: checksum, length code, quartiles. Null is the empty text."""
    data = (text or "").encode()
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    triplets = raw[:-2] << np.uint32(16) | raw[1:-1] << np.uint32(8) | raw[2:]
    counts = np.bincount(triplets * np.uint32(2654435761) >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(axis=1).reshape(-1, 4)
    body = (codes << np.array([6, 4, 2, 0])).sum(axis=1).astype(np.uint8)
    length = min(255, round(math.log1p(len(data)) * 8))
    return bytes([zlib.crc32(data) & 255, length]).hex() + body.tobytes().hex()


def likeness_of(a: str, b: str) -> float:
    """Likeness of two digests, from 0 (unlike) to 1 (equal)."""
    x, y = bytes.fromhex(a), bytes.fromhex(b)
    apart = int(_BYTE_DIFFERENCE[np.frombuffer(x, np.uint8, offset=2), np.frombuffer(y, np.uint8, offset=2)].sum())
    apart += min(LENGTH_BOUND, 4 * max(0, abs(x[1] - y[1]) - 1)) + (x[0] != y[0])
    return 1 - min(apart, DIFFERENCE_BOUND) / DIFFERENCE_BOUND


def digest(text: Column) -> Column:
    """Digest column of a text column."""
    return F.pandas_udf(lambda texts: pd.Series([digest_of(t) for t in texts], dtype=object), "string")(text)


def with_following(docs: DataFrame, id_col: str, text_col: str, compare, schema: str, ranges: int | None = None) -> DataFrame:
    """Apply ``compare(text, digest, next_text, next_digest)`` to each row and the next one by id.

    After the last row comes the first. ``compare`` returns a tuple for the
    columns of ``schema``; the result also has ``doc_id``. Ids are whole
    numbers; a null id sorts first, and rows with equal ids by their digests.

    Rows are dealt to ranges of ids whose bounds are ids of the table. The
    first row of each range also goes to the range before it, so every pair
    meets in one task, and the texts are moved once, compressed.
    """
    spark = docs.sparkSession
    parts = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    steps = [i / parts for i in range(1, parts)]
    row = docs.agg(F.min(place).alias("first"), F.percentile_approx(place, steps, 100 * parts).alias("steps")).first()
    bounds = np.unique(np.array([row["first"], *(row["steps"] or [])], np.int64)) if row["first"] is not None else np.zeros(1, np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            place = batch.column("place").to_numpy()
            texts = batch.column("text").to_pylist()
            span = np.searchsorted(bounds, place, side="right") - 1
            again = np.flatnonzero(bounds[span] == place)
            rows = np.concatenate([np.arange(len(place)), again])
            packed = [pack((t or "").encode()) for t in texts]
            digests = [digest_of(t) for t in texts]
            yield pa.RecordBatch.from_pydict({
                "span": np.concatenate([span, (span[again] - 1) % len(bounds)]).astype(np.int64),
                "ahead": np.arange(len(rows)) >= len(place),
                "place": place[rows],
                "doc_id": batch.column("doc_id").take(pa.array(rows)),
                "digest": [digests[i] for i in rows],
                "packed": pa.array([packed[i] for i in rows], pa.binary()),
            })

    fields = [f.split() for f in schema.split(",")]
    arrow = {"string": pa.string(), "long": pa.int64(), "double": pa.float64()}

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        last = None
        for batch in batches:
            ids, results = [], []
            for span, ahead, doc_id, code, packed in zip(
                *(batch.column(c).to_pylist() for c in ("span", "ahead", "doc_id", "digest", "packed")), strict=True
            ):
                text = unpack(packed).decode()
                if last and last[0] == span:
                    ids.append(last[1])
                    results.append(compare(last[2], last[3], text, code))
                # Of the rows borrowed from the next range only the first is compared.
                last = None if ahead else (span, doc_id, text, code)
            columns = zip(*results, strict=True) if results else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(c, arrow[kind]) for c, (_, kind) in zip(columns, fields, strict=True))],
                names=["doc_id", *(name for name, _ in fields)],
            )

    return (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), place.alias("place"))
        .mapInArrow(deal, "span long, ahead boolean, place long, doc_id long, digest string, packed binary")
        .repartition("span")
        .sortWithinPartitions("span", "ahead", "place", "digest")
        .mapInArrow(follow, f"doc_id long, {schema}")
    )


def edited_like(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare_with_edit(text: str, code: str, following: str, next_code: str) -> tuple:
    edited = edited_like(text, following)
    edited_code = digest_of(edited)
    sha = hashlib.sha256(edited.encode()).hexdigest()
    return len(text), sha, code, edited_code, likeness_of(code, edited_code), likeness_of(code, next_code)


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document and of an edited copy, with their likeness and that to the next document."""
    return with_following(
        read_table(spark, data_dir, "documents"),
        "doc_id",
        "text",
        _compare_with_edit,
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
