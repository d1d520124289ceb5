"""Event study of earnings reports: returns around the report, by size of the surprise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.functions.columns import month_index, safe_divide
from equilens.operators.topk import place_in_group
from equilens.plans import fundamentals, securities
from equilens.sources.stages import write_stage

KEY = securities.KEY
GROUPS = 5
FIRST_MONTH, LAST_MONTH = -3, 6


def earnings_surprises(accounts: DataFrame, panel: DataFrame) -> DataFrame:
    """Reports with their surprise: the change of net income over a year, as a share of the cap before the report."""
    year_before = Window.partitionBy("company_id").orderBy(month_index("month_end")).rangeBetween(-12, -12)
    reports = accounts.select(
        *KEY,
        F.last_day(F.try_to_date("report_date", "yyyy/MM/dd")).alias("report_month"),
        (F.col("net_income") - F.max("net_income").over(year_before)).alias("change"),
    ).where(F.col("report_month").isNotNull() & F.col("change").isNotNull())
    caps = panel.where(F.col("market_cap") > 0).select(
        "company_id", F.last_day(F.add_months("month_end", 1)).alias("report_month"), "market_cap"
    )
    # Net income is in millions, market cap in billions.
    surprise = safe_divide(F.col("change"), 1000 * F.col("market_cap"))
    return reports.join(caps, ["company_id", "report_month"]).select(*KEY, "report_month", surprise.alias("surprise")).dropna()


def surprise_groups(surprises: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Reports of each month split into equal groups, from the smallest surprise up."""
    ranked = place_in_group(surprises, ["report_month"], "surprise", ["company_id", "month_end"])
    group = F.floor(groups * (F.col("place") - 1) / F.col("group_rows")) + 1
    return ranked.select("company_id", "report_month", group.cast("long").alias("surprise_group"))


def returns_around_reports(reports: DataFrame, panel: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Mean and cumulative abnormal return of each group in every month around the report."""
    # One row per month: broadcast.
    means = panel.groupBy("month_end").agg(F.avg("ret").alias("mean_ret"))
    abnormal = panel.join(F.broadcast(means), "month_end").select(*KEY, (F.col("ret") - F.col("mean_ret")).alias("abnormal"))
    event_months = F.explode(F.sequence(F.lit(FIRST_MONTH), F.lit(LAST_MONTH))).alias("event_month")
    events = reports.select("company_id", "report_month", "surprise_group", event_months).withColumn(
        "month_end", F.last_day(F.add_months("report_month", F.col("event_month")))
    )
    found = events.join(abnormal, KEY).groupBy("surprise_group", "event_month").agg(
        F.count("*").alias("reports"), F.avg("abnormal").alias("mean_abnormal_return")
    )
    grid = reports.sparkSession.range(1, groups + 1).select(F.col("id").alias("surprise_group"), event_months)
    so_far = Window.partitionBy("surprise_group").orderBy("event_month")
    mean = F.col("mean_abnormal_return")
    complete = F.count(mean).over(so_far) == F.count("*").over(so_far)
    return grid.join(found, ["surprise_group", "event_month"], "left").select(
        "surprise_group", F.col("event_month").cast("long").alias("event_month"),
        F.coalesce("reports", F.lit(0)).cast("long").alias("reports"), "mean_abnormal_return",
        F.when(complete, F.sum(mean).over(so_far)).alias("cumulative_abnormal_return"),
    )


def earnings_surprise_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal returns from three months before to six after earnings reports, by size of the surprise."""
    panel = securities.security_panel_stage(spark, data_dir)
    surprises = earnings_surprises(fundamentals.fundamentals_panel_stage(spark, data_dir), panel)
    # The surprises feed the ranking and its offsets; writing them once cuts the lineage.
    surprises = write_stage(surprises, "earnings_surprises", data_dir)
    return returns_around_reports(surprise_groups(surprises), panel)


# ---------------------------------------------------------------- reference SQL (DuckDB)

EARNINGS_SURPRISE_STUDY_SQL = f"""
WITH panel AS ({securities.SECURITY_PANEL_SQL}),
accounts AS (
  SELECT company_id, month_end, net_income, last_day(CAST(try_strptime(report_date, '%Y/%m/%d') AS DATE)) AS r
  FROM ({fundamentals.FUNDAMENTALS_PANEL_SQL})
),
surprises AS (
  SELECT a.company_id, a.month_end, a.r, (a.net_income - b.net_income) / (1000 * p.market_cap) AS surprise
  FROM accounts a
  JOIN accounts b ON b.company_id = a.company_id AND b.month_end = last_day(a.month_end - INTERVAL 12 MONTH)
  JOIN panel p ON p.company_id = a.company_id AND p.month_end = last_day(a.r - INTERVAL 1 MONTH)
  WHERE p.market_cap > 0 AND a.net_income IS NOT NULL AND b.net_income IS NOT NULL
),
grouped AS (
  SELECT *, CAST(floor(5 * (row_number() OVER (PARTITION BY r ORDER BY surprise, company_id, month_end) - 1)
    / count(*) OVER (PARTITION BY r)) AS BIGINT) + 1 AS surprise_group
  FROM surprises
),
abnormal AS (SELECT company_id, month_end, ret - avg(ret) OVER (PARTITION BY month_end) AS abnormal FROM panel),
grid AS (SELECT g.range AS surprise_group, e.range AS event_month FROM range(1, 6) g, range(-3, 7) e),
found AS (
  SELECT surprise_group, event_month, count(*) AS reports, avg(abnormal) AS mean
  FROM (SELECT g.*, e.range AS event_month FROM grouped g, range(-3, 7) e) g
  JOIN abnormal a ON a.company_id = g.company_id AND a.month_end = last_day(g.r + to_months(CAST(event_month AS INTEGER)))
  GROUP BY surprise_group, event_month
)
SELECT surprise_group, event_month, coalesce(reports, 0) AS reports, mean AS mean_abnormal_return,
  CASE WHEN count(mean) OVER w = count(*) OVER w THEN sum(mean) OVER w END AS cumulative_abnormal_return
FROM grid LEFT JOIN found USING (surprise_group, event_month) WINDOW w AS (PARTITION BY surprise_group ORDER BY event_month)
"""
