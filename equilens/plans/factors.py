"""Returns by company traits: size and value factors, and monthly cross-section regressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.operators.quantiles import quantiles_by_group
from equilens.operators.regression import three_regressor_fit
from equilens.operators.windows import entity_window
from equilens.plans import portfolios, securities, stagecache, value
from equilens.sources.stages import write_stage

KEY = securities.KEY
GROUPS = [f"{size}_{ratio}" for size in ("small", "big") for ratio in ("low", "middle", "high")]
TERMS = ["constant", "size", "value", "momentum"]
LEAST_COMPANIES = 10


def _known_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stagecache.stage_or_build(
        spark, data_dir, "point_in_time_panel", value.RAW_TABLES, value.build_point_in_time_panel
    )


# ---------------------------------------------------------------- size and value factors

def june_groups(known: DataFrame, panel: DataFrame) -> DataFrame:
    """Each June, every company's group by size and book-to-market, cut at quantiles of the NYSE companies."""
    sortable = known.where((F.month("month_end") == 6) & (F.col("market_cap") > 0) & (F.col("book_to_market") > 0))
    rows = sortable.select(*KEY, "market_cap", "book_to_market").join(panel.select(*KEY, "exchange_code"), KEY)
    nyse = {"nyse": F.when(F.col("exchange_code") == portfolios.NYSE, F.lit(1.0))}
    sizes = quantiles_by_group(rows, ["month_end"], "market_cap", nyse, [("median_cap", "nyse", 0.5)])
    ratios = quantiles_by_group(
        rows, ["month_end"], "book_to_market", nyse, [("low_edge", "nyse", 0.33), ("high_edge", "nyse", 0.67)]
    )
    # One row per June: broadcast.
    cuts = sizes.drop("value_count").join(ratios.drop("value_count"), "month_end").where(F.col("median_cap").isNotNull())
    size = F.when(F.col("market_cap") <= F.col("median_cap"), "small").otherwise("big")
    ratio = F.when(F.col("book_to_market") <= F.col("low_edge"), "low").when(
        F.col("book_to_market") > F.col("high_edge"), "high"
    ).otherwise("middle")
    return rows.join(F.broadcast(cuts), "month_end").select(
        "company_id", F.col("month_end").alias("june"), F.concat_ws("_", size, ratio).alias("group")
    )


def group_returns(panel: DataFrame, groups: DataFrame) -> DataFrame:
    """Monthly returns of the six groups, weighted by each company's cap on its row before, and the two factors.

    A group holds from July to the next June.
    """
    weight = F.lag("market_cap").over(entity_window("company_id", "month_end"))
    june = F.make_date(F.year("month_end") - (F.month("month_end") <= 6).cast("int"), F.lit(6), F.lit(30))
    rows = panel.select(*KEY, "ret", weight.alias("weight"), june.alias("june"))
    rows = rows.join(groups, ["company_id", "june"], "left")

    def mean_return(group: str) -> Column:
        counts = (F.col("group") == group) & (F.col("weight") > 0) & F.col("ret").isNotNull()
        return F.try_divide(F.sum(F.when(counts, F.col("ret") * F.col("weight"))), F.sum(F.when(counts, F.col("weight"))))

    returns = rows.groupBy("month_end").agg(*[mean_return(g).alias(g) for g in GROUPS])
    small, big = sum(F.col(g) for g in GROUPS[:3]) / 3, sum(F.col(g) for g in GROUPS[3:]) / 3
    high, low = (F.col("small_high") + F.col("big_high")) / 2, (F.col("small_low") + F.col("big_low")) / 2
    return returns.withColumns({"size_factor": small - big, "value_factor": high - low})


def size_value_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly small-minus-big and high-minus-low returns from yearly sorts."""
    panel = securities.security_panel_stage(spark, data_dir)
    groups = write_stage(june_groups(_known_accounts(spark, data_dir), panel), "size_value_groups", data_dir)
    return group_returns(panel, groups)


# ---------------------------------------------------------------- return premia

def monthly_premia(signals: DataFrame, least: int = LEAST_COMPANIES) -> DataFrame:
    """Per month: coefficients of returns on log cap, log book-to-market and momentum across companies.

    Months with fewer than ``least`` complete rows or without a unique solution are left out.
    """
    def log_of(name: str) -> Column:
        return F.when(F.col(name) > 0, F.ln(name))

    rows = signals.select(
        "month_end", "ret", log_of("lagged_market_cap").alias("size"), log_of("book_to_market").alias("value"), "momentum"
    ).dropna()
    return three_regressor_fit(rows, ["month_end"], "ret", TERMS[1:], "constant").where(F.col("row_count") >= least)


def average_premia(monthly: DataFrame) -> DataFrame:
    """Mean of each coefficient over the months, with its standard error and t statistic."""
    terms = monthly.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, TERMS))).alias("term"))
    found = monthly.unpivot("month_end", TERMS, "term", "coefficient").groupBy("term").agg(
        F.count("*").alias("months"),
        F.avg("coefficient").alias("mean_coefficient"),
        (F.stddev_samp("coefficient") / F.sqrt(F.count("*"))).alias("standard_error"),
    )
    return terms.join(found, "term", "left").select(
        "term", F.coalesce("months", F.lit(0)).cast("long").alias("months"), "mean_coefficient", "standard_error",
        F.try_divide("mean_coefficient", "standard_error").alias("t_statistic"),
    )


def return_premia_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which traits earn higher returns: monthly regressions, written as a table, averaged over time."""
    before = F.lag("book_to_market").over(entity_window("company_id", "month_end"))
    known = _known_accounts(spark, data_dir).select(*KEY, before.alias("book_to_market"))
    signals = portfolios.momentum_signal_panel(spark, data_dir).join(known, KEY)
    return average_premia(write_stage(monthly_premia(signals), "monthly_return_premia", data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_GROUP_RETURNS = ", ".join(
    f"sum(ret * weight) FILTER (WHERE grp = '{g}' AND weight > 0) / sum(weight) FILTER (WHERE grp = '{g}' AND weight > 0) AS {g}"
    for g in GROUPS
)

SIZE_VALUE_FACTORS_SQL = f"""
WITH panel AS ({securities.SECURITY_PANEL_SQL}),
june AS (
  SELECT k.company_id, k.month_end, k.market_cap, k.book_to_market, p.exchange_code
  FROM ({value.POINT_IN_TIME_PANEL_SQL}) k JOIN panel p ON p.company_id = k.company_id AND p.month_end = k.month_end
  WHERE month(k.month_end) = 6 AND k.market_cap > 0 AND k.book_to_market > 0
),
cuts AS (
  SELECT month_end, quantile_disc(market_cap, 0.5) AS cap, quantile_disc(book_to_market, 0.33) AS lo,
    quantile_disc(book_to_market, 0.67) AS hi
  FROM june WHERE exchange_code = 1 GROUP BY month_end
),
sorted AS (
  SELECT company_id, year(june.month_end) AS formed, CASE WHEN market_cap <= cap THEN 'small_' ELSE 'big_' END
    || CASE WHEN book_to_market <= lo THEN 'low' WHEN book_to_market > hi THEN 'high' ELSE 'middle' END AS grp
  FROM june JOIN cuts ON cuts.month_end = june.month_end
),
weighted AS (SELECT *, lag(market_cap) OVER (PARTITION BY company_id ORDER BY month_end) AS weight FROM panel),
returns AS (
  SELECT month_end, {_GROUP_RETURNS}
  FROM weighted w LEFT JOIN sorted s ON s.company_id = w.company_id
    AND s.formed = CASE WHEN month(month_end) >= 7 THEN year(month_end) ELSE year(month_end) - 1 END
  GROUP BY month_end
)
SELECT *, (small_low + small_middle + small_high) / 3 - (big_low + big_middle + big_high) / 3 AS size_factor,
  (small_high + big_high) / 2 - (small_low + big_low) / 2 AS value_factor
FROM returns
"""
