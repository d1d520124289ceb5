"""The market index series: parsed from whitespace-delimited text lines.

The index file is one header line and one line per month: a trading day and
the value-weighted market return. The series is one row per month, so it is
small and bounded by the calendar span; joins against it broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.functions.columns import decimal_from_text, month_index
from equilens.sources.tables import split_on_blanks

INDEX_TABLE = "index_lines"
INDEX_SCHEMA = "line_no long, line string"


def read_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index file's lines with their declared two-column schema."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{data_dir}/{INDEX_TABLE}.parquet")


def parse_market_lines(lines: DataFrame) -> DataFrame:
    """(month_end, market_return) per month from (line_no, line) text.

    Lines are trimmed and split on runs of blanks or tabs. Empty lines, the
    header and lines whose first field is not a yyyy/MM/dd date are skipped.
    Returns are read as written (a value above 1 stays). When a month has
    several lines, the smallest line number wins, which also makes identical
    repeated lines count once.
    """
    fields = lines.select("line_no", split_on_blanks("line").alias("_f"))
    day = F.try_to_date(F.get(F.col("_f"), 0), "yyyy/MM/dd")
    parsed = fields.select(
        "line_no",
        F.last_day(day).alias("month_end"),
        decimal_from_text(F.get(F.col("_f"), 1)).alias("market_return"),
    ).where(F.col("month_end").isNotNull())
    return parsed.groupBy("month_end").agg(F.min_by("market_return", "line_no").alias("market_return"))


def with_next_return(monthly: DataFrame) -> DataFrame:
    """Attach next calendar month's market return; keep months that have one."""
    cur = monthly.withColumn("_m", month_index("month_end"))
    nxt = monthly.select(
        (month_index("month_end") - 1).alias("_m"), F.col("market_return").alias("next_return")
    )
    return (
        cur.join(F.broadcast(nxt), "_m", "inner")
        .where(F.col("next_return").isNotNull())
        .select("month_end", "market_return", "next_return")
    )


def market_series_from_lines(lines: DataFrame) -> DataFrame:
    return with_next_return(parse_market_lines(lines))


def market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly market return series with next month's return."""
    return market_series_from_lines(read_index_lines(spark, data_dir))


def missing_months(series: DataFrame, time: str = "month_end") -> DataFrame:
    """Calendar month ends strictly between a series' first and last month that have no row."""
    idx = month_index(time)
    bounds = series.agg(F.min(idx).alias("_lo"), F.max(idx).alias("_hi")).where("_hi - _lo > 1")
    months = bounds.select(F.explode(F.sequence(F.col("_lo") + 1, F.col("_hi") - 1)).alias("_m")).where(
        F.col("_m").isNotNull()
    )
    present = series.select(idx.alias("_m"))
    missing = months.join(present, "_m", "left_anti")
    return missing.select(
        F.last_day(F.make_date((F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1))).alias(time)
    )


def market_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months missing from the market series between its first and last month."""
    return missing_months(market_series(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MARKET_SERIES_SQL = """
WITH fields AS (
  SELECT line_no, string_split_regex(trim(line, E' \\t'), '[ \\t]+') AS f FROM index_lines
),
parsed AS (
  SELECT line_no, last_day(CAST(try_strptime(f[1], '%Y/%m/%d') AS DATE)) AS month_end,
    CASE WHEN isfinite(try_cast(f[2] AS DOUBLE)) THEN try_cast(f[2] AS DOUBLE) END AS market_return
  FROM fields
),
monthly AS (
  SELECT month_end, arg_min(market_return, line_no) AS market_return
  FROM parsed WHERE month_end IS NOT NULL GROUP BY month_end
)
SELECT m.month_end, m.market_return, n.market_return AS next_return
FROM monthly m JOIN monthly n ON n.month_end = last_day(m.month_end + INTERVAL 1 MONTH)
WHERE n.market_return IS NOT NULL
"""

MARKET_SERIES_GAPS_SQL = f"""
WITH s AS ({MARKET_SERIES_SQL}),
b AS (SELECT min(year(month_end) * 12 + month(month_end) - 1) AS lo,
             max(year(month_end) * 12 + month(month_end) - 1) AS hi FROM s),
m AS (SELECT unnest(range(lo + 1, hi)) AS i FROM b)
SELECT last_day(make_date(CAST(i // 12 AS INTEGER), CAST(i % 12 + 1 AS INTEGER), 1)) AS month_end FROM m
WHERE i NOT IN (SELECT year(month_end) * 12 + month(month_end) - 1 FROM s)
"""
