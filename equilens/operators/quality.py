"""Data-quality reports and checks over keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from equilens.functions.columns import month_index


class DuplicateKeyError(ValueError):
    """Raised when a table that must be unique on its key is not."""


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Keys seen in more than one row, with their row counts; rows with a NULL key are ignored."""
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return (
        keyed.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def is_unique(df: DataFrame, keys: Sequence[str]) -> bool:
    """True when no key occurs twice. Runs one small aggregation job."""
    return duplicate_keys(df, keys).limit(1).count() == 0


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    """Fail the job when ``keys`` do not identify the rows of ``df``."""
    dupes = duplicate_keys(df, keys).limit(5).collect()
    if dupes:
        raise DuplicateKeyError(f"{what} is not unique on {list(keys)}; examples: {dupes}")


def split_duplicates(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (keys seen once, keys seen more than once).

    The repeated keys come from a partially aggregated count, and the rows
    are split by an anti and a semi join against them, so a key holding a
    large share of the rows is counted map-side and its rows can be split
    over tasks by adaptive skew-join handling. Rows with a NULL key land in
    the first table.
    """
    repeated = duplicate_keys(df, keys).select(*keys)
    once = df.join(repeated, list(keys), "left_anti")
    many = df.join(repeated, list(keys), "left_semi")
    return once, many


def continuity_summary(df: DataFrame, entity: str, time: str, max_gap_months: int = 1) -> DataFrame:
    """Per entity: largest gap, number of gaps above the limit, first and last date, repeated dates.

    Gaps are calendar months between consecutive rows, so a missing month
    gives a gap of 2 and a date seen twice gives a gap of 0.
    """
    idx = month_index(F.col(time))
    w = Window.partitionBy(entity).orderBy(time)
    gaps = df.select(entity, time, (idx - F.lag(idx).over(w)).alias("_gap"))
    return gaps.groupBy(entity).agg(
        F.max("_gap").cast("long").alias("largest_gap"),
        F.count(F.when(F.col("_gap") > max_gap_months, True)).alias("gap_count"),
        F.min(time).alias("first_month"),
        F.max(time).alias("last_month"),
        F.count(F.when(F.col("_gap") == 0, True)).alias("repeated_dates"),
    )


def continuity_report(
    df: DataFrame, entity: str, time: str, max_gap_months: int = 1
) -> DataFrame:
    """Entities whose consecutive dates are more than ``max_gap_months`` apart."""
    summary = continuity_summary(df, entity, time, max_gap_months)
    return summary.where(F.col("gap_count") > 0).drop("repeated_dates")


def checked_continuity(
    df: DataFrame, entity: str, time: str, max_gap_months: int, what: str
) -> tuple[DataFrame, Observation]:
    """The continuity report, observed so that writing it also checks that (entity, time) is unique.

    Call :func:`raise_if_repeated` with the observation after the report has
    been written; the check costs no job of its own.
    """
    observation = Observation(what)
    summary = continuity_summary(df, entity, time, max_gap_months).observe(
        observation,
        F.coalesce(F.sum("repeated_dates"), F.lit(0)).alias("repeated_dates"),
        F.count(F.when(F.col("gap_count") > 0, True)).alias("entities_with_gaps"),
    )
    return summary.where(F.col("gap_count") > 0).drop("repeated_dates"), observation


def raise_if_repeated(observation: Observation, keys: Sequence[str], what: str) -> int:
    """Fail when the observed report saw a repeated key; return the number of entities with gaps."""
    metrics = observation.get
    if metrics.get("repeated_dates", 0):
        raise DuplicateKeyError(f"{what} is not unique on {list(keys)}: {metrics['repeated_dates']} repeated keys")
    return int(metrics.get("entities_with_gaps", 0))


def column_differences(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """For keys with several rows: the columns holding two or more distinct non-null values.

    One row per (key, column) with ``distinct_values`` and ``has_null``.
    Identical repeated rows cannot make a column differ, so rows are first
    de-duplicated (map-side, before any shuffle) and only keys left with two
    or more distinct rows are kept, by a semi join against their partially
    aggregated counts. Their cells are unpivoted to narrow rows, reduced to
    distinct ones and counted; both steps combine map-side, so no step holds a
    key's rows in one task.
    """
    distinct_rows = df.select(*keys, *columns).dropDuplicates()
    multi = distinct_rows.join(duplicate_keys(distinct_rows, keys).select(*keys), list(keys), "left_semi")
    numbers = {name for name, kind in df.dtypes if kind in ("double", "float")}
    # Adding zero makes the two zeros of floating-point numbers one text.
    text = {c: (F.col(c) + 0.0 if c in numbers else F.col(c)).cast("string") for c in columns}
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), text[c].alias("value")) for c in columns])
    distinct_cells = multi.select(*keys, F.explode(cells).alias("cell")).select(*keys, "cell.*").distinct()
    return distinct_cells.groupBy(*keys, "column_name").agg(
        F.count("value").alias("distinct_values"), F.bool_or(F.col("value").isNull()).alias("has_null")
    ).where(F.col("distinct_values") >= 2)


def size_summary(df: DataFrame, dataset: str, keys: Sequence[str] | None = None) -> DataFrame:
    """One row of row, column, cell and null counts for ``df``, plus key uniqueness.

    Everything comes from one aggregation: the key is unique when the number
    of rows with a complete key equals the number of distinct keys.
    ``key_unique`` is NULL when no key is given.
    """
    ncols = len(df.columns)
    nulls = sum((F.sum(F.col(c).isNull().cast("long")) for c in df.columns), F.lit(0).cast("long"))
    aggs = [F.count(F.lit(1)).alias("row_count"), nulls.alias("null_cells")]
    if keys:
        complete = F.lit(True)
        for k in keys:
            complete = complete & F.col(k).isNotNull()
        aggs.append(
            (F.count(F.when(complete, True)) == F.count_distinct(*[F.col(k) for k in keys])).alias("key_unique")
        )
    else:
        aggs.append(F.lit(None).cast("boolean").alias("key_unique"))
    return df.agg(*aggs).select(
        F.lit(dataset).alias("dataset"),
        F.col("row_count").cast("long"),
        F.lit(ncols).cast("long").alias("column_count"),
        (F.col("row_count") * ncols).cast("long").alias("cell_count"),
        F.coalesce(F.col("null_cells"), F.lit(0)).cast("long").alias("null_cells"),
        "key_unique",
    )
