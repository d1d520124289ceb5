"""What the momentum portfolios trade, and what is left of their returns after trading costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.functions.columns import log_return
from equilens.operators.windows import running_sum_resuming
from equilens.plans import merged, portfolios
from equilens.sources.stages import write_stage

COST = 0.001
WEIGHTS = dict(zip(portfolios.STRATEGIES, ["unweighted_weight", "weighted_weight", "linear_weight"]))


def traded_weights(held: DataFrame, months: DataFrame) -> DataFrame:
    """Per month and strategy: the sum of all changes of weight, against last month's holdings after their returns.

    Each holding counts once in its month and once, with its return and the
    other sign, in the next; adding both up per company needs no join of the
    holdings with themselves. ``months`` has one row per month and is broadcast.
    """
    calendar = months.select("month_end", F.lead("month_end").over(Window.orderBy("month_end")).alias("next_month"))
    rows = held.join(F.broadcast(calendar), "month_end")
    weights = {s: F.coalesce(F.col(c), F.lit(0.0)) for s, c in WEIGHTS.items()}
    grown = 1 + F.coalesce(F.col("ret"), F.lit(0.0))
    both = F.array(
        F.struct(F.col("month_end").alias("month"), *[w.alias(s) for s, w in weights.items()]),
        F.struct(F.col("next_month").alias("month"), *[(-w * grown).alias(s) for s, w in weights.items()]),
    )
    changes = rows.select("company_id", F.inline(both)).where(F.col("month").isNotNull())
    changes = changes.groupBy("company_id", "month").agg(*[F.abs(F.sum(s)).alias(s) for s in WEIGHTS])
    sums = changes.groupBy(F.col("month").alias("month_end")).agg(*[F.sum(s).alias(s) for s in WEIGHTS])
    return sums.unpivot("month_end", list(WEIGHTS), "strategy", "traded")


def returns_after_costs(series: DataFrame, traded: DataFrame, cost: float = COST) -> DataFrame:
    """Monthly and cumulative log returns of each strategy, less ``cost`` per unit traded."""
    rows = series.select("month_end", "strategy", "portfolio_return").join(traded, ["month_end", "strategy"], "left")
    rows = rows.withColumn("traded", F.coalesce("traded", F.lit(0.0)))
    net = rows.withColumn("net_return", F.col("portfolio_return") - cost * F.col("traded"))
    by_month = Window.partitionBy("strategy").orderBy("month_end")
    total = running_sum_resuming(log_return("net_return"), by_month)
    return net.withColumn("net_cumulative_return", total)


def strategy_trading_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each momentum portfolio trades every month, and its returns after costs."""
    held = write_stage(portfolios.portfolio_holdings(spark, data_dir), "portfolio_holdings", data_dir)
    months = merged.merged_panel_stage(spark, data_dir).select("month_end").distinct()
    return returns_after_costs(portfolios.strategy_series(held, months), traded_weights(held, months))


# ---------------------------------------------------------------- reference SQL (DuckDB)

STRATEGY_TRADING_STUDY_SQL = f"""
WITH series AS ({portfolios.STRATEGY_RETURNS_SQL}),
held AS ({portfolios.PORTFOLIO_HOLDINGS_SQL}),
long AS ({" UNION ALL ".join(f"SELECT month_end, company_id, ret, '{s}' AS strategy, coalesce({c}, 0) AS w FROM held" for s, c in WEIGHTS.items())}),
calendar AS (SELECT month_end, lead(month_end) OVER (ORDER BY month_end) AS next_month FROM (SELECT DISTINCT month_end FROM series)),
before AS (SELECT c.next_month AS month_end, company_id, strategy, w * (1 + coalesce(ret, 0)) AS w FROM long JOIN calendar c USING (month_end)),
traded AS (
  SELECT month_end, strategy, sum(abs(coalesce(n.w, 0) - coalesce(b.w, 0))) AS traded
  FROM long n FULL JOIN before b USING (month_end, company_id, strategy) GROUP BY month_end, strategy
),
net AS (
  SELECT month_end, strategy, portfolio_return, coalesce(traded, 0) AS traded,
    portfolio_return - {COST} * coalesce(traded, 0) AS net_return
  FROM series LEFT JOIN traded USING (month_end, strategy)
)
SELECT *, CASE WHEN net_return > -1 THEN sum(CASE WHEN net_return > -1 THEN ln(1 + net_return) END)
  OVER (PARTITION BY strategy ORDER BY month_end) END AS net_cumulative_return
FROM net
"""
