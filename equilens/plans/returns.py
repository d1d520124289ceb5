"""Return studies on the security file: delisting losses, and a check against the published index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.functions.columns import decimal_from_text, month_index, safe_divide
from equilens.operators.windows import entity_window
from equilens.plans import market, securities

KEY = securities.KEY


# ---------------------------------------------------------------- delisting returns

def with_delisting_returns(raw: DataFrame, panel: DataFrame) -> DataFrame:
    """Company-month returns that include the return on delisting.

    A share class's total return compounds its monthly and its delisting
    return, or is the one it has. Classes are combined as in the security
    panel. ``delisted`` tells whether any class has an entry for the delisting
    return, letter codes included. ``panel`` gives ``ret``, the return without it.
    """
    entry = F.col("dlret").cast("string")
    rows = securities.panel_input_rows(
        securities.type_security_months(
            raw, {"delisting_return": decimal_from_text("dlret"), "delisted": F.coalesce(entry != "", F.lit(False))}
        )
    )
    ret, last = F.col("ret"), F.col("delisting_return")
    total = F.coalesce((1 + ret) * (1 + last) - 1, ret, last)
    combined = securities.combine_classes(rows.drop("delisted").dropDuplicates().withColumn("ret", total))
    delisted = rows.where("delisted").select(*KEY, "delisted").distinct()
    return (
        combined.where(ret.isNotNull())
        .select(*KEY, ret.alias("adjusted_ret"))
        .join(panel.select(*KEY, "ret"), KEY, "left")
        .join(delisted, KEY, "left")
        .select(*KEY, "ret", "adjusted_ret", F.coalesce("delisted", F.lit(False)).alias("delisted"))
    )


def delisting_adjusted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-month returns with delisting returns, so that the last losses of failed companies count."""
    raw = securities.raw_security_months(spark, data_dir)
    return with_delisting_returns(raw, securities.security_panel_stage(spark, data_dir))


# ---------------------------------------------------------------- check against the index

def compare_with_market(panel: DataFrame, series: DataFrame) -> DataFrame:
    """Per month, the panel's return weighted by last month's caps beside the market return.

    A company counts if it has a positive cap in the calendar month before.
    """
    by_company = entity_window("company_id", "month_end")
    follows = F.lag(month_index("month_end")).over(by_company) == month_index("month_end") - 1
    before = F.lag("market_cap").over(by_company)
    weighted = panel.select("month_end", "ret", F.when(follows & (before > 0), before).alias("weight"))
    monthly = weighted.groupBy("month_end").agg(
        F.count("weight").alias("companies"),
        safe_divide(F.sum(F.col("ret") * F.col("weight")), F.sum("weight")).alias("panel_return"),
    )
    return monthly.join(series.select("month_end", "market_return"), "month_end", "full").select(
        "month_end",
        F.coalesce("companies", F.lit(0)).cast("long").alias("companies"),
        "panel_return",
        "market_return",
        (F.col("panel_return") - F.col("market_return")).alias("difference"),
    )


def market_return_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap-weighted return of all panel companies next to the published market return."""
    return compare_with_market(securities.security_panel_stage(spark, data_dir), market.market_series(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MARKET_RETURN_CHECK_SQL = f"""
WITH p AS ({securities.SECURITY_PANEL_SQL}),
held AS (
  SELECT p.month_end, p.ret, b.market_cap AS weight
  FROM p LEFT JOIN p b ON b.company_id = p.company_id AND b.market_cap > 0
    AND b.month_end = last_day(p.month_end - INTERVAL 1 MONTH)
),
m AS (
  SELECT month_end, count(weight) AS companies, sum(ret * weight) / sum(weight) AS panel_return
  FROM held GROUP BY month_end
)
SELECT month_end, coalesce(companies, 0) AS companies, panel_return, market_return,
  panel_return - market_return AS difference
FROM m FULL JOIN ({market.MARKET_SERIES_SQL}) s USING (month_end)
"""
