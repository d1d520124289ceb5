"""Risk of each company, estimated from the months before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.functions.columns import month_index
from equilens.plans import market, securities
from equilens.sources.stages import write_stage

MONTHS = 60
LEAST_OBSERVATIONS = 24
#: A larger market return is one that was written in percent.
LARGEST_MARKET_RETURN = 1.0


def add_market_beta(panel: DataFrame, series: DataFrame, months: int = MONTHS, least: int = LEAST_OBSERVATIONS) -> DataFrame:
    """Beta and company-specific volatility at each company-month, from the calendar months before it.

    Fits ``ret`` on the market return over the company's rows in the last
    ``months`` months, this one excluded; months without a valid market return
    do not count. Both are NULL with fewer than ``least`` observations or a
    constant market. The frame is a range of months, so gaps never stretch it,
    and a panel clustered by company is not shuffled.
    """
    valid = series.where(F.col("market_return") <= LARGEST_MARKET_RETURN).select("month_end", "market_return")
    rows = panel.select(*securities.KEY, "ret").join(F.broadcast(valid), "month_end", "left")
    before = Window.partitionBy("company_id").orderBy(month_index("month_end")).rangeBetween(-months, -1)
    y, x = F.col("ret"), F.col("market_return")
    fitted = rows.select(
        *securities.KEY,
        F.regr_count(y, x).over(before).alias("observations"),
        F.regr_sxx(y, x).over(before).alias("sxx"),
        F.regr_sxy(y, x).over(before).alias("sxy"),
        F.regr_syy(y, x).over(before).alias("syy"),
        (F.min(F.when(y.isNotNull(), x)).over(before) < F.max(F.when(y.isNotNull(), x)).over(before)).alias("varies"),
    )
    known = F.col("varies") & (F.col("observations") >= least)
    residual = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    return fitted.select(
        *securities.KEY,
        "observations",
        F.when(known, F.col("sxy") / F.col("sxx")).alias("market_beta"),
        F.when(known, F.sqrt(residual / (F.col("observations") - 2))).alias("own_volatility"),
    )


def market_beta_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market beta and company-specific volatility of every company-month, written as a stage."""
    betas = add_market_beta(securities.security_panel_stage(spark, data_dir), market.market_series(spark, data_dir))
    return write_stage(betas, "market_betas", data_dir, cluster_by=securities.KEY)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each company-month joined to its own observations.

MARKET_BETA_PANEL_SQL = f"""
WITH panel AS ({securities.SECURITY_PANEL_SQL}),
series AS ({market.MARKET_SERIES_SQL}),
observed AS (
  SELECT p.company_id, p.month_end, p.ret, s.market_return
  FROM panel p JOIN series s ON p.month_end = s.month_end WHERE s.market_return <= 1
)
SELECT p.company_id, p.month_end, count(o.ret) AS observations,
  CASE WHEN count(o.ret) >= 24 AND min(o.market_return) < max(o.market_return)
    THEN regr_slope(o.ret, o.market_return) END AS market_beta,
  CASE WHEN count(o.ret) >= 24 AND min(o.market_return) < max(o.market_return)
    THEN sqrt(greatest(regr_syy(o.ret, o.market_return) - regr_sxy(o.ret, o.market_return) ^ 2 / regr_sxx(o.ret, o.market_return), 0)
      / (count(o.ret) - 2)) END AS own_volatility
FROM panel p LEFT JOIN observed o ON o.company_id = p.company_id
  AND date_diff('month', o.month_end, p.month_end) BETWEEN 1 AND 60
GROUP BY p.company_id, p.month_end
"""
