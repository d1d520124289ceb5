"""Evaluation of the factor forecasts: out-of-sample R², refits, backtest, correlations.

The input is the factor history, one row per month. Every refit-per-date of
the study is written as a window frame instead of a loop: the moments of a
least-squares fit are aggregates, and Spark evaluates aggregates over
growing frames incrementally. The tables here are bounded by the number of
months in the calendar, so their windows run without a partition key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.functions.columns import clip_between, log_return, month_index, safe_divide
from equilens.operators.regression import guarded_correlation, ols_aggregates
from equilens.operators.windows import rolling_mean_complete, running_sum_resuming
from equilens.plans import forecast
from equilens.sources.stages import write_stage

MIN_ROWS = 120
ROLLING_MONTHS = 480
SPLIT_SAMPLE_END = dt.date(2010, 12, 31)
BASE_MONTH = dt.date(1970, 1, 31)
STUDY_WINDOWS = [3, 5, 10, 20]
CORRELATED = ["rolling_forecast", "expanding_forecast", "prior_mean", "next_return"]


def _by_month(desc: bool = False):
    return Window.orderBy(F.col("month_end").desc() if desc else F.col("month_end"))


def split_date_r2_column(fh: DataFrame, min_rows: int = MIN_ROWS, sample_end: dt.date | None = None, name: str = "oos_r2") -> DataFrame:
    """Out-of-sample R² of a fit on the months before each split month, scored from it onward.

    Training moments come from a growing frame over earlier months, scoring
    moments from a growing frame in descending month order; the R² follows
    from them without a refit:
    1 - (Syy - 2b Sxy + b² Sxx + n(ȳ - a - b x̄)²) / (Syy + n(ȳ - m)²).
    With ``sample_end``, only months up to it are usable; every month still
    gets a row.
    """
    usable = F.col("factor").isNotNull() & F.col("next_return").isNotNull()
    if sample_end is not None:
        usable = usable & (F.col("month_end") <= F.lit(sample_end))
    x = F.when(usable, F.col("factor"))
    y = F.when(usable, F.col("next_return"))
    before = _by_month().rowsBetween(Window.unboundedPreceding, -1)
    after = _by_month(desc=True).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tmp = fh.withColumns(
        {
            "_bn": F.regr_count(y, x).over(before),
            "_bb": F.regr_slope(y, x).over(before),
            "_ba": F.regr_intercept(y, x).over(before),
            "_bsxx": F.regr_sxx(y, x).over(before),
            "_bm": F.regr_avgy(y, x).over(before),
        }
    ).withColumns(
        {
            "_an": F.regr_count(y, x).over(after),
            "_ax": F.regr_avgx(y, x).over(after),
            "_ay": F.regr_avgy(y, x).over(after),
            "_asxx": F.regr_sxx(y, x).over(after),
            "_asxy": F.regr_sxy(y, x).over(after),
            "_asyy": F.regr_syy(y, x).over(after),
        }
    )
    a, b, n = F.col("_ba"), F.col("_bb"), F.col("_an")
    sse = (
        F.col("_asyy") - 2 * b * F.col("_asxy") + b * b * F.col("_asxx")
        + n * F.pow(F.col("_ay") - a - b * F.col("_ax"), 2)
    )
    sst = F.col("_asyy") + n * F.pow(F.col("_ay") - F.col("_bm"), 2)
    ok = (F.col("_bn") >= min_rows) & (F.col("_an") >= min_rows) & (F.col("_bsxx") > 0) & (sst != 0)
    r2 = F.when(ok, 1 - sse / sst)
    return tmp.withColumn(name, r2).drop(*[c for c in tmp.columns if c.startswith("_")])


def _fit_forecast(frame, count_frame, min_rows: int) -> Column:
    usable = F.col("factor").isNotNull() & F.col("next_return").isNotNull()
    x = F.when(usable, F.col("factor"))
    y = F.when(usable, F.col("next_return"))
    n_fit = F.regr_count(y, x).over(frame)
    sxx = F.regr_sxx(y, x).over(frame)
    ok = (F.count(F.lit(1)).over(count_frame) >= min_rows) & F.col("factor").isNotNull() & (n_fit >= 2) & (sxx > 0)
    return F.when(ok, F.regr_intercept(y, x).over(frame) + F.regr_slope(y, x).over(frame) * F.col("factor"))


def add_forecasts(fh: DataFrame, window_months: int = ROLLING_MONTHS, min_rows: int = MIN_ROWS) -> DataFrame:
    """Rolling (calendar window) and expanding forecasts of next month's return from the factor."""
    by_index = Window.orderBy(month_index("month_end"))
    rolling_fit = by_index.rangeBetween(1 - window_months, -1)
    rolling_count = by_index.rangeBetween(1 - window_months, 0)
    expanding_fit = _by_month().rowsBetween(Window.unboundedPreceding, -1)
    expanding_count = _by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return fh.withColumns(
        {
            "rolling_forecast": _fit_forecast(rolling_fit, rolling_count, min_rows),
            "expanding_forecast": _fit_forecast(expanding_fit, expanding_count, min_rows),
        }
    )


def add_rolling_r2(df: DataFrame, rows: int = MIN_ROWS) -> DataFrame:
    """Prior-mean benchmark, 120-row mean squared errors and rolling out-of-sample R²."""
    earlier = _by_month().rowsBetween(Window.unboundedPreceding, -1)
    prior = F.when(F.count("next_return").over(earlier) >= rows, F.avg("next_return").over(earlier))
    with_prior = df.withColumn("prior_mean", prior)
    errs = with_prior.withColumns(
        {
            "_er": F.pow(F.col("next_return") - F.col("rolling_forecast"), 2),
            "_ee": F.pow(F.col("next_return") - F.col("expanding_forecast"), 2),
            "_eb": F.pow(F.col("next_return") - F.col("prior_mean"), 2),
        }
    )
    w = _by_month()
    mses = errs.withColumns(
        {
            "rolling_mse": rolling_mean_complete("_er", w, rows),
            "expanding_mse": rolling_mean_complete("_ee", w, rows),
            "benchmark_mse": rolling_mean_complete("_eb", w, rows),
        }
    ).drop("_er", "_ee", "_eb")
    return mses.withColumns(
        {
            "oos_r2_rolling": 1 - safe_divide(F.col("rolling_mse"), F.col("benchmark_mse")),
            "oos_r2_expanding": 1 - safe_divide(F.col("expanding_mse"), F.col("benchmark_mse")),
        }
    )


def add_timing(df: DataFrame, base: dt.date = BASE_MONTH) -> DataFrame:
    """Forecast-scaled market position and cumulative log returns rebased at ``base``."""
    position = clip_between(safe_divide(F.col("expanding_forecast"), F.col("prior_mean")), F.lit(0.0), F.lit(2.0))
    with_pos = df.withColumn("position", position).withColumns(
        {
            "_bh": log_return(F.col("next_return")),
            "_tm": log_return(F.col("position") * F.col("next_return")),
        }
    )
    w = _by_month()
    cum = with_pos.withColumns({"_cbh": running_sum_resuming("_bh", w), "_ctm": running_sum_resuming("_tm", w)})
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    at_base = F.col("month_end") == F.lit(base)
    out = cum.withColumns(
        {
            "buy_hold_cumulative": F.col("_cbh") - F.max(F.when(at_base, F.col("_cbh"))).over(whole),
            "timed_cumulative": F.col("_ctm") - F.max(F.when(at_base, F.col("_ctm"))).over(whole),
        }
    ).withColumn("difference", F.col("timed_cumulative") - F.col("buy_hold_cumulative"))
    return out.drop("_bh", "_tm", "_cbh", "_ctm")


def evaluation_frame(fh: DataFrame) -> DataFrame:
    """Every evaluation column on the factor history, one row per month."""
    base = fh.withColumnRenamed("target_month", "month_end")
    full = split_date_r2_column(base, name="oos_r2_full")
    full = split_date_r2_column(full, sample_end=SPLIT_SAMPLE_END, name="oos_r2_2010")
    return add_timing(add_rolling_r2(add_forecasts(full)))


def correlation_matrix(df: DataFrame, columns: list[str] = CORRELATED) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` over rows where both are non-null."""
    aggs = []
    pairs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            p = f"_{len(pairs)}"
            pairs.append((a, b, p))
            aggs += [
                F.regr_count(F.col(b), F.col(a)).alias(p + "n"),
                F.regr_sxx(F.col(b), F.col(a)).alias(p + "xx"),
                F.regr_syy(F.col(b), F.col(a)).alias(p + "yy"),
                F.regr_sxy(F.col(b), F.col(a)).alias(p + "xy"),
            ]
    moments = df.agg(*aggs)
    entries = []
    for a, b, p in pairs:
        ok = (F.col(p + "n") >= 2) & (F.col(p + "xx") > 0) & (F.col(p + "yy") > 0)
        value = F.lit(1.0) if a == b else F.col(p + "xy") / F.sqrt(F.col(p + "xx") * F.col(p + "yy"))
        corr = F.when(ok, value)
        entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), corr.alias("correlation")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), corr.alias("correlation")))
    return moments.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def forecast_quality(fh: DataFrame) -> DataFrame:
    """One row on a factor history: how it moves with next month's return, and how well it forecasts it.

    The expanding forecast is scored against the prior mean over all months that have both.
    """
    scored = add_rolling_r2(add_forecasts(fh.withColumnRenamed("target_month", "month_end")))
    both = F.col("expanding_forecast").isNotNull() & F.col("prior_mean").isNotNull() & F.col("next_return").isNotNull()

    def squares(forecast_column: str) -> Column:
        return F.sum(F.when(both, F.pow(F.col("next_return") - F.col(forecast_column), 2)))

    return scored.agg(
        F.count("factor").alias("factor_months"),
        F.count(F.when(both, True)).alias("scored_months"),
        (1 - safe_divide(squares("expanding_forecast"), squares("prior_mean"))).alias("oos_r2"),
        *ols_aggregates(F.col("next_return"), F.col("factor"), "_f"),
    ).select("factor_months", guarded_correlation("_f").alias("factor_return_correlation"), "scored_months", "oos_r2")


# ---------------------------------------------------------------- jobs

def split_date_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-sample R² for every split month."""
    fh = forecast.factor_history_stage(spark, data_dir).withColumnRenamed("target_month", "month_end")
    return split_date_r2_column(fh).select("month_end", "oos_r2")


def split_date_r2_to_2010(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-month out-of-sample R² on the sample ending in December 2010."""
    fh = forecast.factor_history_stage(spark, data_dir).withColumnRenamed("target_month", "month_end")
    return split_date_r2_column(fh, sample_end=SPLIT_SAMPLE_END).select("month_end", "oos_r2")


def rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from a refit on the previous rows of a 480-month window."""
    fh = forecast.factor_history_stage(spark, data_dir).withColumnRenamed("target_month", "month_end")
    return add_forecasts(fh).select("month_end", "rolling_forecast")


def expanding_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from a refit on all earlier rows."""
    fh = forecast.factor_history_stage(spark, data_dir).withColumnRenamed("target_month", "month_end")
    return add_forecasts(fh).select("month_end", "expanding_forecast")


def rolling_oos_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 120-month out-of-sample R² of both forecasts against the prior mean."""
    fh = forecast.factor_history_stage(spark, data_dir).withColumnRenamed("target_month", "month_end")
    return add_rolling_r2(add_forecasts(fh)).select(
        "month_end", "prior_mean", "rolling_mse", "expanding_mse", "benchmark_mse", "oos_r2_rolling", "oos_r2_expanding"
    )


def timing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-timing backtest against buy-and-hold, rebased at January 1970."""
    fh = forecast.factor_history_stage(spark, data_dir).withColumnRenamed("target_month", "month_end")
    return add_timing(add_rolling_r2(add_forecasts(fh))).select(
        "month_end", "position", "buy_hold_cumulative", "timed_cumulative", "difference"
    )


def forecast_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of the two forecasts, the prior mean and the realized return."""
    fh = forecast.factor_history_stage(spark, data_dir).withColumnRenamed("target_month", "month_end")
    return correlation_matrix(add_rolling_r2(add_forecasts(fh)))


EVALUATION_COLUMNS = [
    "month_end", "factor", "next_return", "loading_signal_correlation", "oos_r2_full", "oos_r2_2010",
    "rolling_forecast", "expanding_forecast", "prior_mean", "rolling_mse", "expanding_mse", "benchmark_mse",
    "oos_r2_rolling", "oos_r2_expanding", "position", "buy_hold_cumulative", "timed_cumulative", "difference",
]


def forecast_evaluation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole forecasting study as one evaluation row per month (factor history rebuilt)."""
    fh = forecast.build_factor_history(spark, data_dir)
    return write_stage(evaluation_frame(fh).select(*EVALUATION_COLUMNS), "forecast_evaluation", data_dir)


def estimation_window_study(spark: SparkSession, data_dir: str, windows: Sequence[int] = STUDY_WINDOWS) -> DataFrame:
    """The forecasting study for several estimation windows, one row of forecast quality for each.

    The factor history of every window is written as a table.
    """
    rows = []
    for years in windows:
        fh = write_stage(forecast.factor_table(spark, data_dir, years), f"factor_history_{years}_years", data_dir)
        rows.append(forecast_quality(fh).select(F.lit(years).cast("long").alias("window_years"), "*"))
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Split-date R² by refitting on every prefix: a self-join of the months.

def _split_sql(sample_end: str | None) -> str:
    from equilens.plans.forecast import FACTOR_HISTORY_SQL

    limit = f" AND target_month <= DATE '{sample_end}'" if sample_end else ""
    return (
        f"WITH fh AS ({FACTOR_HISTORY_SQL.replace('SELECT * FROM fh', 'SELECT * FROM fh')}), "
        f"u AS (SELECT target_month AS m, factor AS x, next_return AS y FROM fh "
        f"WHERE factor IS NOT NULL AND next_return IS NOT NULL{limit}), "
        "b AS (SELECT fh.target_month AS s, regr_count(u.y, u.x) AS nb, regr_slope(u.y, u.x) AS slope, "
        "regr_intercept(u.y, u.x) AS icpt, regr_sxx(u.y, u.x) AS sxx, avg(u.y) AS mean_y "
        "FROM fh LEFT JOIN u ON u.m < fh.target_month GROUP BY fh.target_month), "
        "a AS (SELECT b.s, count(u.m) AS na, sum(power(u.y - b.icpt - b.slope * u.x, 2)) AS sse, "
        "sum(power(u.y - b.mean_y, 2)) AS sst FROM b LEFT JOIN u ON u.m >= b.s GROUP BY b.s) "
        "SELECT b.s AS month_end, CASE WHEN b.nb >= 120 AND a.na >= 120 AND b.sxx > 0 AND a.sst <> 0 "
        "THEN 1 - a.sse / a.sst END AS oos_r2 FROM b JOIN a ON a.s = b.s"
    )


SPLIT_DATE_R2_SQL = _split_sql(None)
SPLIT_DATE_R2_TO_2010_SQL = _split_sql("2010-12-31")


def _evaluation_sql() -> dict[str, str]:
    from equilens.plans.forecast import FACTOR_HISTORY_SQL

    base = (
        f"WITH fh AS ({FACTOR_HISTORY_SQL}), "
        "e AS (SELECT target_month AS month_end, factor, next_return, loading_signal_correlation, "
        "year(target_month) * 12 + month(target_month) AS mi, "
        "CASE WHEN factor IS NOT NULL AND next_return IS NOT NULL THEN factor END AS x, "
        "CASE WHEN factor IS NOT NULL AND next_return IS NOT NULL THEN next_return END AS y FROM fh), "
        "f AS (SELECT *, "
        "CASE WHEN count(*) OVER (ORDER BY mi RANGE BETWEEN 479 PRECEDING AND CURRENT ROW) >= 120 AND factor IS NOT NULL "
        "AND regr_count(y, x) OVER rw >= 2 AND regr_sxx(y, x) OVER rw > 0 "
        "THEN regr_intercept(y, x) OVER rw + regr_slope(y, x) OVER rw * factor END AS rolling_forecast, "
        "CASE WHEN count(*) OVER (ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) >= 120 "
        "AND factor IS NOT NULL AND regr_count(y, x) OVER ew >= 2 AND regr_sxx(y, x) OVER ew > 0 "
        "THEN regr_intercept(y, x) OVER ew + regr_slope(y, x) OVER ew * factor END AS expanding_forecast, "
        "CASE WHEN count(next_return) OVER ew >= 120 THEN avg(next_return) OVER ew END AS prior_mean "
        "FROM e WINDOW rw AS (ORDER BY mi RANGE BETWEEN 479 PRECEDING AND 1 PRECEDING), "
        "ew AS (ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), "
        "g AS (SELECT *, power(next_return - rolling_forecast, 2) AS er, power(next_return - expanding_forecast, 2) AS ee, "
        "power(next_return - prior_mean, 2) AS eb FROM f), "
        "h AS (SELECT *, "
        "CASE WHEN count(er) OVER l120 = 120 THEN avg(er) OVER l120 END AS rolling_mse, "
        "CASE WHEN count(ee) OVER l120 = 120 THEN avg(ee) OVER l120 END AS expanding_mse, "
        "CASE WHEN count(eb) OVER l120 = 120 THEN avg(eb) OVER l120 END AS benchmark_mse "
        "FROM g WINDOW l120 AS (ORDER BY month_end ROWS BETWEEN 119 PRECEDING AND CURRENT ROW)), "
        "k AS (SELECT *, CASE WHEN benchmark_mse <> 0 THEN 1 - rolling_mse / benchmark_mse END AS oos_r2_rolling, "
        "CASE WHEN benchmark_mse <> 0 THEN 1 - expanding_mse / benchmark_mse END AS oos_r2_expanding, "
        "CASE WHEN prior_mean <> 0 AND expanding_forecast IS NOT NULL THEN greatest(0.0, least(2.0, expanding_forecast / prior_mean)) END AS position FROM h), "
        "lg AS (SELECT *, CASE WHEN next_return > -1 THEN ln(1 + next_return) END AS bh, "
        "CASE WHEN position * next_return > -1 THEN ln(1 + position * next_return) END AS tm FROM k), "
        "cu AS (SELECT *, CASE WHEN bh IS NOT NULL THEN sum(bh) OVER run END AS cbh, "
        "CASE WHEN tm IS NOT NULL THEN sum(tm) OVER run END AS ctm FROM lg "
        "WINDOW run AS (ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
        "tb AS (SELECT *, cbh - max(cbh) FILTER (WHERE month_end = DATE '1970-01-31') OVER () AS buy_hold_cumulative, "
        "ctm - max(ctm) FILTER (WHERE month_end = DATE '1970-01-31') OVER () AS timed_cumulative FROM cu), "
        "ev AS (SELECT *, timed_cumulative - buy_hold_cumulative AS difference FROM tb) "
    )
    names = CORRELATED
    pairs = []
    for a in names:
        for b in names:
            ok = (
                f"regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0"
            )
            value = "1.0" if a == b else f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))"
            pairs.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN {ok} THEN {value} END AS correlation FROM ev"
            )
    split_full = SPLIT_DATE_R2_SQL
    split_2010 = SPLIT_DATE_R2_TO_2010_SQL
    table = (
        base
        + f", s1 AS ({split_full}), s2 AS ({split_2010}) "
        + "SELECT ev.month_end, ev.factor, ev.next_return, ev.loading_signal_correlation, s1.oos_r2 AS oos_r2_full, "
        "s2.oos_r2 AS oos_r2_2010, rolling_forecast, expanding_forecast, prior_mean, rolling_mse, expanding_mse, "
        "benchmark_mse, oos_r2_rolling, oos_r2_expanding, position, buy_hold_cumulative, timed_cumulative, difference "
        "FROM ev JOIN s1 ON s1.month_end = ev.month_end JOIN s2 ON s2.month_end = ev.month_end"
    )
    scored = "expanding_forecast IS NOT NULL AND prior_mean IS NOT NULL AND next_return IS NOT NULL"
    study = " UNION ALL ".join(
        f"SELECT * FROM ({base.replace('< 5 * 365.2425', f'< {years} * 365.2425')} "
        f"SELECT CAST({years} AS BIGINT) AS window_years, count(factor) AS factor_months, "
        "CASE WHEN regr_count(next_return, factor) >= 2 AND regr_sxx(next_return, factor) > 0 AND regr_syy(next_return, factor) > 0 "
        "THEN corr(next_return, factor) END AS factor_return_correlation, "
        f"count(*) FILTER (WHERE {scored}) AS scored_months, "
        f"1 - sum(power(next_return - expanding_forecast, 2)) FILTER (WHERE {scored}) "
        f"/ nullif(sum(power(next_return - prior_mean, 2)) FILTER (WHERE {scored}), 0) AS oos_r2 FROM ev)"
        for years in STUDY_WINDOWS
    )
    return {
        "estimation_window_study": study,
        "rolling_forecast": base + "SELECT month_end, rolling_forecast FROM ev",
        "expanding_forecast": base + "SELECT month_end, expanding_forecast FROM ev",
        "rolling_oos_r2": base + "SELECT month_end, prior_mean, rolling_mse, expanding_mse, benchmark_mse, "
        "oos_r2_rolling, oos_r2_expanding FROM ev",
        "timing_backtest": base + "SELECT month_end, position, buy_hold_cumulative, timed_cumulative, difference FROM ev",
        "forecast_correlations": base + " UNION ALL ".join(pairs),
        "forecast_evaluation_table": table,
    }


EVALUATION_SQL = _evaluation_sql()
ROLLING_FORECAST_SQL = EVALUATION_SQL["rolling_forecast"]
EXPANDING_FORECAST_SQL = EVALUATION_SQL["expanding_forecast"]
ROLLING_OOS_R2_SQL = EVALUATION_SQL["rolling_oos_r2"]
TIMING_BACKTEST_SQL = EVALUATION_SQL["timing_backtest"]
FORECAST_CORRELATIONS_SQL = EVALUATION_SQL["forecast_correlations"]
FORECAST_EVALUATION_TABLE_SQL = EVALUATION_SQL["forecast_evaluation_table"]
ESTIMATION_WINDOW_STUDY_SQL = EVALUATION_SQL["estimation_window_study"]
