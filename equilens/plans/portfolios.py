"""Size distribution and long-short momentum portfolios on the merged panel.

Signals are per company (lags over its months); breakpoints and weights
are per month (cross-sections). Cross-sectional quantiles use the bucketed
exact operator, so a large month is sorted by many tasks; per-month
breakpoints and side sums are one row per month and are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.functions.columns import bucket_between_edges, clip_between, log_return
from equilens.operators.quantiles import histogram_quantiles_by_group, quantiles_by_group
from equilens.operators.windows import entity_window, running_sum_resuming
from equilens.plans import merged
from equilens.sources.stages import write_stage

SIZE_PROBABILITIES = [0.05, 0.10, 0.25, 0.5, 0.75, 0.90, 0.95, 0.99, 1.0]
NYSE = 1
MIN_STOCK_COUNT = 100
TERCILE_EDGES = [0.0, 0.33, 0.67, 1.0]
STRATEGIES = ["unweighted_sort", "weighted_sort", "linear_factor"]


# ---------------------------------------------------------------- size distribution

def _january_nyse(panel: DataFrame) -> DataFrame:
    return panel.where(
        (F.month("month_end") == 1) & (F.col("exchange_code") == NYSE) & F.col("market_cap").isNotNull()
    ).select("month_end", "market_cap")


def _long_by_probability(wide: DataFrame, ew: str, cw: str) -> DataFrame:
    entries = F.array(
        *[
            F.struct(
                F.lit(q).alias("probability"),
                F.col(f"{ew}{i}").alias("equal_weighted"),
                F.col(f"{cw}{i}").alias("cap_weighted"),
            )
            for i, q in enumerate(SIZE_PROBABILITIES)
        ]
    )
    return wide.select("month_end", F.explode(entries).alias("_e")).select("month_end", "_e.*")


def size_quantiles(panel: DataFrame) -> DataFrame:
    """NYSE January caps: interpolated (equal-weighted) and cap-weighted quantiles."""
    rows = _january_nyse(panel)
    wide = quantiles_by_group(
        rows,
        ["month_end"],
        "market_cap",
        weights={"cap": F.col("market_cap")},
        cuts=[(f"cw{i}", "cap", q) for i, q in enumerate(SIZE_PROBABILITIES)],
        interpolated=[(f"ew{i}", q) for i, q in enumerate(SIZE_PROBABILITIES)],
    )
    return _long_by_probability(wide, "ew", "cw")


def approx_size_quantiles(panel: DataFrame) -> DataFrame:
    """As size_quantiles, from a histogram of each month's caps instead of a sort of all rows."""
    return histogram_quantiles_by_group(_january_nyse(panel), ["month_end"], "market_cap", SIZE_PROBABILITIES)


# ---------------------------------------------------------------- signals

def add_momentum(panel: DataFrame) -> DataFrame:
    """Lagged cap and momentum = cumulative return 3 rows back minus 13 rows back, per company."""
    w = entity_window("company_id", "month_end")
    return panel.select(
        "company_id", "month_end", "company_name", "exchange_code", "ret",
        F.lag("market_cap", 1).over(w).alias("lagged_market_cap"),
        (F.lag("cumulative_return", 3).over(w) - F.lag("cumulative_return", 13).over(w)).alias("momentum"),
    )


# ---------------------------------------------------------------- portfolios

def breakpoints(signals: DataFrame, signal: str = "momentum", min_stock_count: int = MIN_STOCK_COUNT) -> DataFrame:
    """Per month with enough eligible stocks: weighted signal cuts and tercile edges of the centered signal."""
    eligible = signals.where(F.col(signal).isNotNull() & F.col("lagged_market_cap").isNotNull())
    cuts = [("cut_05", "cap", 0.05), ("cut_50", "cap", 0.5), ("cut_95", "cap", 0.95)]
    cuts += [(f"nyse_edge_{i}", "nyse", q) for i, q in enumerate(TERCILE_EDGES)]
    cuts += [(f"cap_edge_{i}", "cap", q) for i, q in enumerate(TERCILE_EDGES)]
    table = quantiles_by_group(
        eligible,
        ["month_end"],
        signal,
        weights={
            "cap": F.col("lagged_market_cap"),
            "nyse": F.when(F.col("exchange_code") == NYSE, F.lit(1.0)),
        },
        cuts=cuts,
    ).where(F.col("value_count") >= min_stock_count)
    # Edges of the centered signal: shifting every value by cut_50 keeps their order.
    centered = {
        f"{side}_edge_{i}": F.col(f"{side}_edge_{i}") - F.col("cut_50")
        for side in ("nyse", "cap")
        for i in range(len(TERCILE_EDGES))
    }
    return table.withColumns(centered).select(
        "month_end", F.col("value_count").alias("stock_count"), "cut_05", "cut_50", "cut_95",
        *[f"nyse_edge_{i}" for i in range(4)], *[f"cap_edge_{i}" for i in range(4)],
    )


def _scaled_by_side(raw: str, pos: str, neg: str) -> F.Column:
    r = F.col(raw)
    return F.when(r > 0, r / F.col(pos)).when(r < 0, r / -F.col(neg)).otherwise(r)


def holdings(signals: DataFrame, cuts: DataFrame, signal: str = "momentum") -> DataFrame:
    """Value-weighted long-short holdings of the three strategies, with contributions.

    Exposures: NYSE-breakpoint and cap-weighted tercile sorts (-1, 0, +1) and
    the centered signal clipped at its weighted 5% and 95% cuts. Each side of
    a portfolio is scaled to +1 and -1 of lagged cap.
    """
    eligible = signals.where(F.col(signal).isNotNull() & F.col("lagged_market_cap").isNotNull())
    # One row per month: broadcast.
    rows = eligible.join(F.broadcast(cuts), "month_end")
    centered = F.col(signal) - F.col("cut_50")
    rows = rows.withColumn("centered_signal", centered)
    labels = [-1.0, 0.0, 1.0]
    exposures = {
        "unweighted": bucket_between_edges(F.col("centered_signal"), [F.col(f"nyse_edge_{i}") for i in range(4)], labels),
        "weighted": bucket_between_edges(F.col("centered_signal"), [F.col(f"cap_edge_{i}") for i in range(4)], labels),
        "linear": clip_between(
            F.col("centered_signal"), F.col("cut_05") - F.col("cut_50"), F.col("cut_95") - F.col("cut_50")
        ),
    }
    raws = rows.withColumns({f"_raw_{k}": v * F.col("lagged_market_cap") for k, v in exposures.items()})
    sums = raws.groupBy("month_end").agg(
        *[
            agg
            for k in exposures
            for agg in (
                F.sum(F.when(F.col(f"_raw_{k}") > 0, F.col(f"_raw_{k}"))).alias(f"_pos_{k}"),
                F.sum(F.when(F.col(f"_raw_{k}") < 0, F.col(f"_raw_{k}"))).alias(f"_neg_{k}"),
            )
        ]
    )
    weighted = raws.join(F.broadcast(sums), "month_end")
    weights = {f"{k}_weight": _scaled_by_side(f"_raw_{k}", f"_pos_{k}", f"_neg_{k}") for k in exposures}
    out = weighted.withColumns(weights)
    out = out.withColumns({f"{k}_contribution": F.col(f"{k}_weight") * F.col("ret") for k in exposures})
    return out.select(
        "month_end", "company_id", "company_name", "lagged_market_cap", "ret", "centered_signal",
        "unweighted_weight", "weighted_weight", "linear_weight",
        "unweighted_contribution", "weighted_contribution", "linear_contribution",
    )


def strategy_series(held: DataFrame, months: DataFrame) -> DataFrame:
    """Monthly and cumulative log returns of each strategy over every given month (0 when no holdings)."""
    contributions = held.select(
        "month_end",
        F.explode(
            F.array(
                F.struct(F.lit("unweighted_sort").alias("strategy"), F.col("unweighted_contribution").alias("c")),
                F.struct(F.lit("weighted_sort").alias("strategy"), F.col("weighted_contribution").alias("c")),
                F.struct(F.lit("linear_factor").alias("strategy"), F.col("linear_contribution").alias("c")),
            )
        ).alias("_e"),
    ).select("month_end", "_e.strategy", "_e.c")
    sums = contributions.groupBy("month_end", "strategy").agg(F.sum("c").alias("_r"))
    grid = months.select("month_end", F.explode(F.array(*[F.lit(s) for s in STRATEGIES])).alias("strategy"))
    series = grid.join(sums, ["month_end", "strategy"], "left").withColumn(
        "portfolio_return", F.coalesce(F.col("_r"), F.lit(0.0))
    )
    series = series.withColumn("log_return", log_return(F.col("portfolio_return")))
    w = Window.partitionBy("strategy").orderBy("month_end")
    return series.select(
        "month_end", "strategy", "portfolio_return", "log_return",
        running_sum_resuming("log_return", w).alias("cumulative_return"),
    )


def cumulative_wide(series: DataFrame) -> DataFrame:
    """One row per month with each strategy's cumulative log return as a column."""
    return series.groupBy("month_end").pivot("strategy", STRATEGIES).agg(F.first("cumulative_return"))


# ---------------------------------------------------------------- jobs

def size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYSE January size distribution at nine probabilities."""
    return size_quantiles(merged.merged_panel_stage(spark, data_dir))


def approx_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate NYSE January size distribution for very large panels."""
    return approx_size_quantiles(merged.merged_panel_stage(spark, data_dir))


def momentum_signal_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company-month with lagged cap and ten-month momentum."""
    return add_momentum(merged.merged_panel_stage(spark, data_dir))


def portfolio_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: weighted momentum cuts and tercile edges."""
    return breakpoints(momentum_signal_panel(spark, data_dir))


def _holdings(spark, data_dir) -> DataFrame:
    signals = write_stage(momentum_signal_panel(spark, data_dir), "momentum_signal_panel", data_dir)
    return holdings(signals, breakpoints(signals))


def portfolio_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly holdings of the three long-short momentum portfolios."""
    return _holdings(spark, data_dir)


def _months(spark, data_dir) -> DataFrame:
    return merged.merged_panel_stage(spark, data_dir).select("month_end").distinct()


def strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and cumulative log returns of the three portfolios over every panel month."""
    return strategy_series(_holdings(spark, data_dir), _months(spark, data_dir))


def strategy_cumulative_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole size-and-momentum study, ending in one row per month of cumulative returns.

    Writes the holdings, the long strategy returns and the size distribution
    of the same merged panel as tables.
    """
    panel = merged.merged_panel_stage(spark, data_dir)
    write_stage(size_quantiles(panel), "size_distribution", data_dir)
    held = write_stage(_holdings(spark, data_dir), "portfolio_holdings", data_dir)
    series = write_stage(strategy_series(held, panel.select("month_end").distinct()), "strategy_returns", data_dir)
    return cumulative_wide(series)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _size_distribution_sql() -> str:
    from equilens.plans.merged import MERGED_PANEL_SQL

    parts = []
    for q in SIZE_PROBABILITIES:
        parts.append(
            f"SELECT month_end, CAST({q} AS DOUBLE) AS probability, quantile_cont(market_cap, {q}) AS equal_weighted, "
            f"CASE WHEN max(cum) > 0 THEN min(market_cap) FILTER (WHERE cum / tot >= {q}) END AS cap_weighted "
            f"FROM r GROUP BY month_end"
        )
    return (
        f"WITH m AS ({MERGED_PANEL_SQL}), "
        "j AS (SELECT month_end, market_cap FROM m WHERE month(month_end) = 1 AND exchange_code = 1 AND market_cap IS NOT NULL), "
        "c AS (SELECT *, sum(market_cap) OVER (PARTITION BY month_end ORDER BY market_cap "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM j), "
        "r AS (SELECT *, max(cum) OVER (PARTITION BY month_end) AS tot FROM c) "
        + " UNION ALL ".join(parts)
    )


def _momentum_sql() -> str:
    from equilens.plans.merged import MERGED_PANEL_SQL

    return (
        "SELECT company_id, month_end, company_name, exchange_code, ret, "
        "lag(market_cap) OVER w AS lagged_market_cap, "
        "lag(cumulative_return, 3) OVER w - lag(cumulative_return, 13) OVER w AS momentum "
        f"FROM ({MERGED_PANEL_SQL}) WINDOW w AS (PARTITION BY company_id ORDER BY month_end)"
    )


SIZE_DISTRIBUTION_SQL = _size_distribution_sql()
MOMENTUM_SIGNAL_PANEL_SQL = _momentum_sql()


def _portfolio_sql() -> dict[str, str]:
    from equilens.plans.merged import MERGED_PANEL_SQL

    nyse_q = ", ".join(
        f"min(momentum) FILTER (WHERE exchange_code = 1 AND nw / nt >= {q}) AS n{i}" for i, q in enumerate(TERCILE_EDGES)
    )
    cap_q = ", ".join(f"min(momentum) FILTER (WHERE cw / ct >= {q}) AS k{i}" for i, q in enumerate(TERCILE_EDGES))
    cuts = (
        f"WITH ms AS ({MOMENTUM_SIGNAL_PANEL_SQL}), "
        "e AS (SELECT * FROM ms WHERE momentum IS NOT NULL AND lagged_market_cap IS NOT NULL), "
        "c AS (SELECT *, sum(lagged_market_cap) OVER run AS cw, "
        "sum(CASE WHEN exchange_code = 1 THEN 1.0 END) OVER run AS nw FROM e "
        "WINDOW run AS (PARTITION BY month_end ORDER BY momentum ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
        "t AS (SELECT *, max(cw) OVER (PARTITION BY month_end) AS ct, max(nw) OVER (PARTITION BY month_end) AS nt FROM c), "
        "raw AS (SELECT month_end, count(*) AS stock_count, "
        "min(momentum) FILTER (WHERE cw / ct >= 0.05) AS cut_05, min(momentum) FILTER (WHERE cw / ct >= 0.5) AS cut_50, "
        f"min(momentum) FILTER (WHERE cw / ct >= 0.95) AS cut_95, {nyse_q}, {cap_q} "
        f"FROM t GROUP BY month_end HAVING count(*) >= {MIN_STOCK_COUNT}), "
        "bp AS (SELECT month_end, stock_count, cut_05, cut_50, cut_95, "
        + ", ".join(f"n{i} - cut_50 AS nyse_edge_{i}" for i in range(4))
        + ", "
        + ", ".join(f"k{i} - cut_50 AS cap_edge_{i}" for i in range(4))
        + " FROM raw) "
    )

    def bucket(prefix: str) -> str:
        return (
            f"CASE WHEN centered_signal > {prefix}_edge_0 AND centered_signal <= {prefix}_edge_1 THEN -1.0 "
            f"WHEN centered_signal > {prefix}_edge_1 AND centered_signal <= {prefix}_edge_2 THEN 0.0 "
            f"WHEN centered_signal > {prefix}_edge_2 AND centered_signal <= {prefix}_edge_3 THEN 1.0 END"
        )

    def weight(k: str) -> str:
        return (
            f"CASE WHEN raw_{k} > 0 THEN raw_{k} / sum(raw_{k}) FILTER (WHERE raw_{k} > 0) OVER m "
            f"WHEN raw_{k} < 0 THEN raw_{k} / -(sum(raw_{k}) FILTER (WHERE raw_{k} < 0) OVER m) ELSE raw_{k} END"
        )

    holdings = (
        cuts
        + ", x AS (SELECT e.*, e.momentum - bp.cut_50 AS centered_signal, bp.* EXCLUDE (month_end) "
        "FROM e JOIN bp ON bp.month_end = e.month_end), "
        f"y AS (SELECT *, ({bucket('nyse')}) * lagged_market_cap AS raw_unweighted, "
        f"({bucket('cap')}) * lagged_market_cap AS raw_weighted, "
        "(CASE WHEN centered_signal < cut_05 - cut_50 THEN cut_05 - cut_50 WHEN centered_signal > cut_95 - cut_50 "
        "THEN cut_95 - cut_50 ELSE centered_signal END) * lagged_market_cap AS raw_linear FROM x), "
        f"z AS (SELECT *, {weight('unweighted')} AS unweighted_weight, {weight('weighted')} AS weighted_weight, "
        f"{weight('linear')} AS linear_weight FROM y WINDOW m AS (PARTITION BY month_end)) "
        "SELECT month_end, company_id, company_name, lagged_market_cap, ret, centered_signal, "
        "unweighted_weight, weighted_weight, linear_weight, unweighted_weight * ret AS unweighted_contribution, "
        "weighted_weight * ret AS weighted_contribution, linear_weight * ret AS linear_contribution FROM z"
    )
    strategies = (
        f"WITH h AS ({holdings}), months AS (SELECT DISTINCT month_end FROM ({MERGED_PANEL_SQL})), "
        "c AS (SELECT month_end, 'unweighted_sort' AS strategy, unweighted_contribution AS v FROM h "
        "UNION ALL SELECT month_end, 'weighted_sort', weighted_contribution FROM h "
        "UNION ALL SELECT month_end, 'linear_factor', linear_contribution FROM h), "
        "sums AS (SELECT month_end, strategy, sum(v) AS r FROM c GROUP BY ALL), "
        "grid AS (SELECT month_end, unnest(['unweighted_sort', 'weighted_sort', 'linear_factor']) AS strategy FROM months), "
        "pr AS (SELECT g.month_end, g.strategy, coalesce(s.r, 0.0) AS portfolio_return FROM grid g "
        "LEFT JOIN sums s ON s.month_end = g.month_end AND s.strategy = g.strategy), "
        "lr AS (SELECT *, CASE WHEN portfolio_return > -1 THEN ln(1 + portfolio_return) END AS log_return FROM pr) "
        "SELECT *, CASE WHEN log_return IS NOT NULL THEN sum(log_return) OVER (PARTITION BY strategy ORDER BY month_end "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumulative_return FROM lr"
    )
    wide = (
        f"WITH sr AS ({strategies}) SELECT month_end, "
        "max(cumulative_return) FILTER (WHERE strategy = 'unweighted_sort') AS unweighted_sort, "
        "max(cumulative_return) FILTER (WHERE strategy = 'weighted_sort') AS weighted_sort, "
        "max(cumulative_return) FILTER (WHERE strategy = 'linear_factor') AS linear_factor FROM sr GROUP BY month_end"
    )
    return {
        "portfolio_breakpoints": cuts + "SELECT * FROM bp",
        "portfolio_holdings": holdings,
        "strategy_returns": strategies,
        "strategy_cumulative_wide": wide,
    }


PORTFOLIO_SQL = _portfolio_sql()
PORTFOLIO_BREAKPOINTS_SQL = PORTFOLIO_SQL["portfolio_breakpoints"]
PORTFOLIO_HOLDINGS_SQL = PORTFOLIO_SQL["portfolio_holdings"]
STRATEGY_RETURNS_SQL = PORTFOLIO_SQL["strategy_returns"]
STRATEGY_CUMULATIVE_WIDE_SQL = PORTFOLIO_SQL["strategy_cumulative_wide"]
