"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority of that bit over the hashes
of the text's word shingles, so texts that share most shingles differ in few
bits. Pairs within a given number of bits are found in three steps:

1. Each fingerprint is mapped to 32 counts, the set bits of its two-bit
   segments. The Manhattan distance of these vectors never exceeds the number
   of differing bits.
2. The counts form a grid of eight axes of four segments. Vectors within
   distance ``d`` < 8 differ on ``d`` axes at most, so they share a cell of
   the grid on some ``8 - d`` axes: an equality join, split by Spark if a cell
   is crowded.
3. Candidates are verified on the fingerprints themselves.

Equal fingerprints are merged first, so copies never meet in the join.

Tables with a row for each fingerprint are joined by merge joins. Spark would
broadcast them while they are small, and hold each in its driver's memory.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.common import connected_components, settled
from equilens.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
AXES = 8

_BIT_ROWS = 1 << 16


def fingerprint_of(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 if it is null or has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(words_per_shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_digest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.frombuffer(b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BIT_ROWS):
        ones += np.unpackbits(hashes[at : at + _BIT_ROWS], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def simhash(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column (bigint) of a text column; whole texts, Arrow batches."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words_per_shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _segment_counts(fingerprint: Column) -> Column:
    """The 32 two-bit counts of set bits, packed into one long: one byte holds the four counts of an axis."""
    low = F.lit(0x5555555555555555)
    shifted = F.shiftrightunsigned(fingerprint, 1)
    pairs = F.shiftleft(fingerprint.bitwiseAND(shifted).bitwiseAND(low), 1)
    return pairs.bitwiseOR(fingerprint.bitwiseXOR(shifted).bitwiseAND(low))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def near_pairs(fingerprints: DataFrame, column: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of different values of the bigint ``column`` that differ in ``max_bits`` bits at most.

    ``fingerprints`` must hold each value once. Each pair is returned once.
    """
    if not 0 <= max_bits < AXES:
        raise ValueError(f"max_bits must lie between 0 and {AXES - 1}")
    shared = AXES - max_bits
    grids = F.array(*[
        F.struct(
            F.lit(_signed(sum(0xFF << 8 * axis for axis in axes))).alias("mask"),
            F.lit(_signed((1 << 8 * (axes[-1] + 1)) - 1)).alias("upto"),
        )
        for axes in combinations(range(AXES), shared)
    ])
    cells = (
        fingerprints.select(F.col(column).alias("fp"), F.explode(grids).alias("grid"))
        .select("fp", "grid.mask", "grid.upto", F.col("grid.mask").bitwiseAND(_segment_counts(F.col("fp"))).alias("cell"))
    )
    # Spark sizes the cells by the fingerprints before they are repeated for every grid, and would broadcast them.
    a, b = cells.alias("a"), cells.hint("merge").alias("b")
    # A pair may share cells of several grids; it counts only in the first, whose axes are the lowest that agree.
    apart = _segment_counts(F.col("a.fp")).bitwiseXOR(_segment_counts(F.col("b.fp")))
    for shift in (4, 2, 1):
        apart = apart.bitwiseOR(F.shiftrightunsigned(apart, shift))
    earlier = apart.bitwiseAND(F.lit(0x0101010101010101)).bitwiseAND(F.col("a.upto"))
    axes_upto = F.bit_count(F.col("a.upto")) / 8
    return a.join(
        b,
        (F.col("a.mask") == F.col("b.mask"))
        & (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.fp") < F.col("b.fp"))
        & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits)
        & (F.bit_count(earlier) + shared == axes_upto),
    ).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def _fingerprinted(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """``doc_id, row, fp``: the rows' ids, numbers of their own, and fingerprints."""
    fingerprint = simhash(F.col(text_col), words_per_shingle).alias("fp")
    return settled(docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), fingerprint))


def _with_roots(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints``, one row per fingerprint ``fp``, with a common ``root`` for those that are linked."""
    roots = connected_components(near_pairs(prints.select("fp"), "fp", max_bits), "a", "b")
    joined = prints.join(roots.hint("merge"), prints["fp"] == roots["node"], "left")
    return joined.withColumn("root", F.coalesce("root", "fp")).drop("node")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in ``max_bits`` bits at most. Null texts and
    texts without words have fingerprint zero, which links like any other.
    Rows with a null id are kept and join groups, but never name one; a group
    of only such rows has a null ``component_id``. Repeated rows are returned
    as often as they occur. Other columns are not read.
    """
    rows = _fingerprinted(docs, id_col, text_col, words_per_shingle)
    classes = _with_roots(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), max_bits)
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = classes.join(smallest.hint("merge"), "root").select("fp", "component_id")
    return rows.join(groups.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id, nulls last.

    Rows are told apart by their place, not their id, so ids may be missing or
    repeated; of rows with equal ids the first stays. ``docs`` is read twice and
    must give the same rows in the same order, as a table does.
    """
    rows = _fingerprinted(docs, id_col, text_col, words_per_shingle)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    classes = _with_roots(rows.groupBy("fp").agg(first), max_bits)
    stays = classes.groupBy("root").agg(F.min("first").alias("stays"))
    stays = classes.join(stays.hint("merge"), "root").select("fp", F.col("stays.row").alias("stays"))
    extra = rows.join(stays.hint("merge"), "fp").where("row != stays").select(F.col("row").alias("_near_row"))
    numbered = docs.withColumn("_near_row", F.monotonically_increasing_id())
    return numbered.join(extra, "_near_row", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprint and smallest linked document of each."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
