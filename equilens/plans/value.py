"""Book-to-market study: accounts as they were known at the time, and portfolios sorted on them.

A record is known from the month in which it was reported. Of competing
records for one period, the best of those known counts, so a record can be
replaced by a later and more complete one. The last record of a period
counts from its month on; a replaced one is spread over the few months in
which it counted. One window over each company's months then finds the
latest values, with at most a few rows per company and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.functions.columns import month_index, safe_divide
from equilens.operators.windows import entity_window
from equilens.plans import fundamentals, portfolios, securities, stagecache
from equilens.sources.stages import write_stage

KEY = securities.KEY
VALUES = ["assets", "sales", "net_income", "book_equity"]
RAW_TABLES = (securities.RAW_TABLE, fundamentals.RAW_TABLE)
SIGNAL = "book_to_market"


# ---------------------------------------------------------------- accounts as known at the time

def record_versions(typed: DataFrame) -> DataFrame:
    """The record that counts for each company and period end, from one month until another.

    ``first_month`` and ``next_month`` are month numbers; ``next_month`` is
    NULL for the record that is never replaced. Records without a readable
    report date are never known.
    """
    reported = F.try_to_date("report_date", "yyyy/MM/dd")
    records = fundamentals.add_fundamentals_features(fundamentals.ranked_records(typed).where(reported.isNotNull()))
    best = records.groupBy(
        "company_id",
        F.col("month_end").alias("period_end"),
        month_index(F.greatest("month_end", reported)).alias("first_month"),
    ).agg(F.min(F.struct("record_order", *VALUES)).alias("record"))
    by_month = Window.partitionBy("company_id", "period_end").orderBy("first_month")
    return (
        best.withColumn("best_so_far", F.min("record").over(by_month))
        .where(F.col("record").eqNullSafe(F.col("best_so_far")))
        .withColumn("next_month", F.lead("first_month").over(by_month))
        .select("company_id", "period_end", "first_month", "next_month", *[f"record.{c}" for c in VALUES])
    )


def attach_known_accounts(panel: DataFrame, typed: DataFrame) -> DataFrame:
    """Panel rows with the latest accounts known by their month, and the book-to-market ratio."""
    versions = record_versions(typed)
    replaced = F.col("next_month").isNotNull()
    months = F.when(replaced, F.sequence("first_month", F.col("next_month") - 1)).otherwise(F.array("first_month"))
    accounts = versions.select(
        "company_id", "period_end", replaced.alias("replaced"), *VALUES, F.explode(months).alias("month")
    )
    rows = panel.select(*KEY, "market_cap", month_index("month_end").alias("month"))
    by_month = Window.partitionBy("company_id").orderBy("month")
    so_far = by_month.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    now = by_month.rangeBetween(Window.currentRow, Window.currentRow)

    def latest(name: str):
        entry = F.when(F.col(name).isNotNull(), F.struct("period_end", F.col(name).alias("value")))
        lasting = F.max(F.when(~F.col("replaced"), entry)).over(so_far)
        return F.greatest(lasting, F.max(F.when(F.col("replaced"), entry)).over(now))["value"]

    known = rows.unionByName(accounts, allowMissingColumns=True).select(
        *KEY, "market_cap", F.max("period_end").over(so_far).alias("period_end"), *[latest(c).alias(c) for c in VALUES]
    )
    # Book equity is in millions, market cap in billions.
    ratio = F.when(F.col("market_cap") > 0, safe_divide(F.col("book_equity"), 1000 * F.col("market_cap")))
    return known.where(F.col("month_end").isNotNull()).withColumn(SIGNAL, ratio)


# ---------------------------------------------------------------- jobs

def build_point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = securities.security_panel_stage(spark, data_dir)
    known = attach_known_accounts(panel, fundamentals.typed_account_quarters(spark, data_dir))
    out = write_stage(known, "point_in_time_panel", data_dir)
    stagecache.remember(spark, data_dir, "point_in_time_panel", RAW_TABLES, out)
    return out


def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-months with only those accounts that had been reported by then (written as a stage)."""
    return build_point_in_time_panel(spark, data_dir)


def value_signals(momentum: DataFrame, known: DataFrame) -> DataFrame:
    """Lagged cap, exchange and return of every company-month, with book-to-market of the company's row before."""
    before = F.lag(SIGNAL).over(entity_window("company_id", "month_end"))
    return momentum.drop("momentum").join(known.select(*KEY, before.alias(SIGNAL)), KEY)


def value_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and cumulative log returns of the three long-short portfolios sorted on book-to-market.

    The monthly holdings are written as a table.
    """
    known = stagecache.stage_or_build(spark, data_dir, "point_in_time_panel", RAW_TABLES, build_point_in_time_panel)
    signals = value_signals(portfolios.momentum_signal_panel(spark, data_dir), known)
    signals = write_stage(signals, "value_signal_panel", data_dir)
    held = portfolios.holdings(signals, portfolios.breakpoints(signals, SIGNAL), SIGNAL)
    held = write_stage(held, "value_portfolio_holdings", data_dir)
    return portfolios.strategy_series(held, known.select("month_end").distinct())


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Every panel month joined to all records known by then.

_REPORTED = "CAST(try_strptime(report_date, '%Y/%m/%d') AS DATE)"

POINT_IN_TIME_PANEL_SQL = f"""
WITH p AS ({securities.SECURITY_PANEL_SQL}),
typed AS ({fundamentals.TYPED_ACCOUNT_QUARTERS_SQL}),
records AS (
  SELECT *, {" + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in fundamentals.NON_KEY_COLUMNS)} AS missing_count,
    coalesce(shareholder_equity, common_equity + preferred_equity, assets - liabilities)
      + deferred_tax - preferred_equity AS book_equity,
    {_REPORTED} AS reported
  FROM typed WHERE month_end IS NOT NULL AND {_REPORTED} IS NOT NULL
),
ranked AS (
  SELECT p.company_id, p.month_end, r.month_end AS period_end, {", ".join(f"r.{c}" for c in VALUES)},
    row_number() OVER (PARTITION BY p.company_id, p.month_end, r.month_end ORDER BY r.missing_count, r.security_id,
      r.filer_id, {", ".join(f"r.{c} ASC NULLS LAST" for c in fundamentals.NON_KEY_COLUMNS)}) AS place
  FROM p JOIN records r ON r.company_id = p.company_id AND r.month_end <= p.month_end AND r.reported <= p.month_end
),
known AS (
  SELECT company_id, month_end, max(period_end) AS period_end,
    {", ".join(f"arg_max({c}, period_end) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in VALUES)}
  FROM ranked WHERE place = 1 GROUP BY company_id, month_end
)
SELECT p.company_id, p.month_end, p.market_cap, period_end, {", ".join(VALUES)},
  CASE WHEN p.market_cap > 0 THEN book_equity / (1000 * p.market_cap) END AS book_to_market
FROM p LEFT JOIN known k ON k.company_id = p.company_id AND k.month_end = p.month_end
"""

# The portfolio statement with the other signal in the place of momentum.
VALUE_STRATEGY_RETURNS_SQL = portfolios.STRATEGY_RETURNS_SQL.replace(
    portfolios.MOMENTUM_SIGNAL_PANEL_SQL,
    f"SELECT m.* EXCLUDE (momentum), b.signal AS momentum FROM ({portfolios.MOMENTUM_SIGNAL_PANEL_SQL}) m "
    "JOIN (SELECT company_id, month_end, lag(book_to_market) OVER (PARTITION BY company_id ORDER BY month_end) AS signal "
    f"FROM ({POINT_IN_TIME_PANEL_SQL})) b ON b.company_id = m.company_id AND b.month_end = m.month_end",
)
