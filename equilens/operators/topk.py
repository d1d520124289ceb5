"""Row selection by ranking: top row per group, top-k overall, first and last known values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_row_per_group(df: DataFrame, groups: Sequence[str], value: str, tie_break: str, columns: Sequence[str]) -> DataFrame:
    """The row with each group's largest non-null ``value``; ties go to the smaller ``tie_break``.

    One aggregation with partial aggregation (``max_by``), so a group holding
    a third of all rows is reduced map-side before the shuffle.
    """
    order = F.struct(F.col(value), -F.col(tie_break))
    picked = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups)
        .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_r"))
    )
    return picked.select(*[F.col(f"_r.{c}").alias(c) for c in columns])


def top_rows_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, spread_by: str, parts: int = 64
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, which must not leave ties.

    Spark cuts groups to n rows before the shuffle only up to a threshold
    (``spark.sql.optimizer.windowGroupLimitThreshold``). Beyond it, each group
    is first split into ``parts`` by the hash of ``spread_by`` and each part cut
    to n rows, so no task sorts a whole group.
    """
    def first(rows: DataFrame, keys: list[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return rows.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")

    if n > int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = first(df.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts))), [*groups, "_part"]).drop("_part")
    return first(df, list(groups))


def place_in_group(
    df: DataFrame, groups: Sequence[str], value: str, tie_breaks: Sequence[str], buckets: int = 32
) -> DataFrame:
    """Adds each row's ``place`` (from 1, smallest non-null ``value`` first) and its group's ``group_rows``.

    Each group is split into value ranges that an approximate sketch finds, and
    their row counts give every range its offset, so a very large group is
    sorted by many tasks. The places are exact.
    """
    groups = list(groups)
    edges = df.groupBy(*groups).agg(F.percentile_approx(value, [i / buckets for i in range(1, buckets)]).alias("_edges"))
    rows = df.join(edges, groups).withColumn("_range", F.size(F.filter("_edges", lambda e: e < F.col(value)))).drop("_edges")
    by_range = Window.partitionBy(*groups).orderBy("_range")
    offsets = rows.groupBy(*groups, "_range").agg(F.count("*").alias("_n")).select(
        *groups, "_range",
        (F.sum("_n").over(by_range) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("group_rows"),
    )
    within = F.row_number().over(Window.partitionBy(*groups, "_range").orderBy(value, *tie_breaks))
    placed = rows.withColumn("_within", within).join(offsets, [*groups, "_range"])
    return placed.withColumn("place", F.col("_before") + F.col("_within")).drop("_range", "_within", "_before")


def largest(df: DataFrame, value: str, k: int, tie_break: str) -> DataFrame:
    """The k rows with the largest ``value`` (NULLs excluded); ties to the smaller ``tie_break``.

    Spark plans this as TakeOrderedAndProject: each task keeps its own top k.
    """
    return df.where(F.col(value).isNotNull()).orderBy(F.col(value).desc(), F.col(tie_break).asc()).limit(k)


def first_known(c: str, time: str) -> Column:
    """Value of ``c`` on the earliest row where it is non-null (NULL if never)."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(time)))


def last_known(c: str, time: str) -> Column:
    """Value of ``c`` on the latest row where it is non-null (NULL if never)."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(time)))
