"""Forecasting study: the three-pass regression filter on the merged panel.

For each target month t:

1. the sample is the company-months of the forecasting panel in the five
   years ending at t (fewer than 5 x 365.2425 days before t);
2. the universe is the n companies with the largest last known cap in it;
3. pass 1 fits, per universe company, its signal (the moving-average gap)
   on next month's market return over months up to t - 2: the loading;
4. pass 2 regresses, per month, the signals on the loadings: the factor;
5. pass 3 regresses next month's market return on the training factors.

Plan shape (no loop over dates on the driver). The universe is found
before any window is expanded: a company's known cap stays its latest from
its own month until its next known cap, so only that span is exploded
(usually one month). The ranking is a per-target top-n, which Spark runs as
a partial group limit before the shuffle. The factor history and the training
factors take loadings and signals from sliding windows over each company's own
months, so a longer window adds no shuffled rows; so do the loadings of all
targets. Only the diagnostics of single targets expand universe companies into
their window months: at most targets x n x 61 rows whatever the panel size.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from equilens.functions.columns import month_index
from equilens.operators.regression import (
    guarded_correlation,
    guarded_intercept,
    guarded_slope,
    ols_aggregates,
)
from equilens.operators.topk import top_rows_per_group
from equilens.operators.windows import entity_window, rolling_mean_complete
from equilens.plans import market, merged, stagecache
from equilens.sources.stages import write_stage

SAMPLE_END = dt.date(2018, 6, 30)
MA_ROWS = 36
START = dt.date(1930, 1, 31)
YEARS = 5
DAYS_PER_YEAR = 365.2425
UNIVERSE_SIZE = 1000
DIAGNOSTIC_DATE = dt.date(2010, 1, 31)
DIAGNOSTIC_SIZE = 100
MISSING_THRESHOLD = 0.7
RAW_TABLES = merged.RAW_TABLES + (market.INDEX_TABLE,)

SAMPLE_COLUMNS = [
    "company_id", "month_end", "company_name", "cumulative_return", "market_cap", "market_return",
    "next_return", "ma_gap",
]


def window_days(years: float) -> F.Column:
    return F.lit(years * DAYS_PER_YEAR)


# ---------------------------------------------------------------- sample

def attach_market(panel: DataFrame, series: DataFrame, end: dt.date = SAMPLE_END) -> DataFrame:
    """Panel rows before ``end`` with the month's market return and next return (NULL if absent).

    The series has one row per month, so it is broadcast.
    """
    return panel.where(F.col("month_end") < F.lit(end)).join(
        F.broadcast(series.select("month_end", "market_return", "next_return")), "month_end", "left"
    )


def add_ma_gap(df: DataFrame, rows: int = MA_ROWS) -> DataFrame:
    """ma_gap = previous row's cumulative return minus the mean over this row and the rows - 1 before."""
    w = entity_window("company_id", "month_end")
    ma = rolling_mean_complete("cumulative_return", w, rows)
    return df.withColumn("ma_gap", F.lag("cumulative_return", 1).over(w) - ma)


def forecasting_rows(spark: SparkSession, data_dir: str, end: dt.date = SAMPLE_END, rows: int = MA_ROWS) -> DataFrame:
    """Merged-panel rows before ``end`` with the market series and ma_gap, before NULL signals are dropped."""
    panel = merged.merged_panel_stage(spark, data_dir)
    return add_ma_gap(attach_market(panel, market.market_series(spark, data_dir), end), rows)


def build_forecasting_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    sample = forecasting_rows(spark, data_dir).where(F.col("ma_gap").isNotNull()).select(*SAMPLE_COLUMNS)
    out = write_stage(sample, "forecasting_sample", data_dir, cluster_by=["company_id", "month_end"])
    stagecache.remember(spark, data_dir, "forecasting_sample", RAW_TABLES, out)
    return out


def forecasting_sample_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stagecache.stage_or_build(spark, data_dir, "forecasting_sample", RAW_TABLES, build_forecasting_sample)


def forecasting_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasting panel with the moving-average-gap signal (written as a stage)."""
    return build_forecasting_sample(spark, data_dir)


def invalid_market_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasting-study rows whose market return is missing or above 1 (reported, not removed)."""
    panel = merged.merged_panel_stage(spark, data_dir).select("company_id", "month_end")
    rows = attach_market(panel, market.market_series(spark, data_dir))
    return rows.where(F.col("market_return").isNull() | (F.col("market_return") > 1)).select(
        "company_id", "month_end", "market_return"
    )


def company_missing_share(spark: SparkSession, data_dir: str, threshold: float = MISSING_THRESHOLD) -> DataFrame:
    """Per company: share of forecasting rows lacking the signal, against the threshold."""
    rows = forecasting_rows(spark, data_dir)
    return rows.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(F.col("ma_gap").isNull().cast("double")).alias("missing_share"),
    ).withColumn("above_threshold", F.col("missing_share") > threshold)


# ---------------------------------------------------------------- universe

def target_months(sample: DataFrame, start: dt.date = START, only: dt.date | None = None) -> DataFrame:
    """Distinct sample months after ``start`` (or just ``only``) as ``target_month``."""
    t = sample.select(F.col("month_end").alias("target_month")).distinct().where(F.col("target_month") > F.lit(start))
    if only is not None:
        t = t.where(F.col("target_month") == F.lit(only))
    return t


def lookback_months(years: float) -> int:
    """Months to look back from a target so that no month end of its window is left out."""
    return math.ceil(12 * years)


def largest_universe(sample: DataFrame, targets: DataFrame, years: float = YEARS, n: int = UNIVERSE_SIZE) -> DataFrame:
    """Per target month: the n companies with the largest last known cap in its trailing window.

    ``targets`` has one row per month (bounded by the calendar), so it is
    broadcast. Ties go to the smaller company id.
    """
    known = sample.where(F.col("market_cap").isNotNull()).select("company_id", "month_end", "market_cap")
    w = entity_window("company_id", "month_end")
    nxt = F.lead("month_end").over(w)
    span = F.least(
        F.lit(lookback_months(years)),
        F.coalesce(month_index(nxt) - month_index("month_end") - 1, F.lit(lookback_months(years))),
    )
    spans = known.withColumn("_span", span)
    exploded = spans.select(
        "company_id", "month_end", "market_cap", F.explode(F.sequence(F.lit(0), F.col("_span"))).alias("_k")
    ).withColumn("target_month", F.last_day(F.add_months("month_end", F.col("_k"))))
    live = exploded.where(F.date_diff("target_month", "month_end") < window_days(years))
    candidates = live.join(F.broadcast(targets), "target_month")
    order = [F.col("market_cap").desc(), F.col("company_id")]
    return top_rows_per_group(candidates, ["target_month"], order, n, "company_id").select(
        "target_month", "company_id", F.col("market_cap").alias("ranking_cap")
    )


def universe_window_rows(universe: DataFrame, sample: DataFrame, years: float = YEARS) -> DataFrame:
    """Each universe company's sample rows inside its target's window, keyed by (target_month, company_id)."""
    months = universe.select(
        "target_month", "company_id", "ranking_cap",
        F.explode(F.sequence(F.lit(0), F.lit(lookback_months(years)))).alias("_j"),
    ).withColumn("month_end", F.last_day(F.add_months("target_month", -F.col("_j"))))
    months = months.where(F.date_diff("target_month", "month_end") < window_days(years)).drop("_j")
    rows = sample.select("company_id", "month_end", "company_name", "ma_gap", "next_return")
    return months.join(rows, ["company_id", "month_end"])


def _training(target: str = "target_month") -> F.Column:
    return F.col("month_end") <= F.last_day(F.add_months(target, -2))


def company_loadings(window_rows: DataFrame) -> DataFrame:
    """Pass 1, per (target_month, company_id): loading of ma_gap on next_return over training months.

    The same aggregation also keeps the company's signal on the target date,
    its last known name in the window and its ranking cap, so the factor on
    the target date needs no second pass over the window rows.
    """
    train = _training() & F.col("ma_gap").isNotNull() & F.col("next_return").isNotNull()
    y = F.when(train, F.col("ma_gap"))
    x = F.when(train, F.col("next_return"))
    agg = window_rows.groupBy("target_month", "company_id").agg(
        *ols_aggregates(y, x, "_p1"),
        F.max(F.when(F.col("month_end") == F.col("target_month"), F.col("ma_gap"))).alias("ma_gap"),
        F.max_by("company_name", F.when(F.col("company_name").isNotNull(), F.col("month_end"))).alias("company_name"),
        F.max("ranking_cap").alias("ranking_cap"),
    )
    return agg.select(
        "target_month", "company_id", "company_name", "ranking_cap",
        guarded_slope("_p1").alias("loading"),
        F.col("_p1_n").cast("long").alias("training_rows"),
        "ma_gap",
    )


def trailing_loadings(sample: DataFrame, years: float = YEARS) -> DataFrame:
    """Pass 1 at every company-month, over the company's own rows in the window before it.

    Nothing is expanded, so long windows cost no shuffled rows. A month end is
    at most 31 days after the last one and at least 59 after the one before
    that, so a frame that ends 45 days back leaves out just the last month.
    """
    oldest = math.ceil(years * DAYS_PER_YEAR) - 1
    earlier = Window.partitionBy("company_id").orderBy(F.unix_date("month_end")).rangeBetween(-oldest, -45)
    y, x = F.col("ma_gap"), F.col("next_return")
    fitted = (F.regr_count(y, x).over(earlier) >= 2) & (F.regr_sxx(y, x).over(earlier) > 0)
    loading = F.when(fitted, F.regr_slope(y, x).over(earlier))
    return sample.select("company_id", F.col("month_end").alias("target_month"), "ma_gap", loading.alias("loading"))


def factor_by_target(loadings: DataFrame) -> DataFrame:
    """Pass 2 on the target date: slope of the signals on the loadings, and their correlation."""
    agg = loadings.groupBy("target_month").agg(*ols_aggregates(F.col("ma_gap"), F.col("loading"), "_p2"))
    return agg.select(
        "target_month",
        guarded_slope("_p2").alias("factor"),
        guarded_correlation("_p2").alias("loading_signal_correlation"),
    )


def attach_next_return(df: DataFrame, series: DataFrame, on: str) -> DataFrame:
    nxt = series.select(F.col("month_end").alias(on), "next_return")
    return df.join(F.broadcast(nxt), on, "left")


def _months_and_targets(sample: DataFrame, universe: DataFrame) -> DataFrame:
    """Universe rows as extra rows among each company's own months, so that one window serves all targets."""
    months = sample.select("company_id", "month_end", "ma_gap", "next_return", F.lit(False).alias("is_target"))
    targets = universe.select("company_id", F.col("target_month").alias("month_end"), F.lit(True).alias("is_target"))
    return months.unionByName(targets, allowMissingColumns=True)


def _training_window(years: float) -> WindowSpec:
    """A company's training months; ends 45 days back, without the target month and the one before, as in trailing_loadings."""
    oldest = math.ceil(years * DAYS_PER_YEAR) - 1
    return Window.partitionBy("company_id").orderBy(F.unix_date("month_end")).rangeBetween(-oldest, -45)


def _loading_sums(earlier: WindowSpec) -> list[Column]:
    y, x = F.col("ma_gap"), F.col("next_return")
    return [
        F.regr_count(y, x).over(earlier).alias("_p1_n"),
        F.regr_sxx(y, x).over(earlier).alias("_p1_sxx"),
        F.regr_slope(y, x).over(earlier).alias("_p1_slope"),
    ]


def universe_loadings(sample: DataFrame, universe: DataFrame, years: float = YEARS) -> DataFrame:
    """Pass 1 per universe row: the company's loading and the number of its training rows.

    Each company-month is shuffled once at most, however many targets use it.
    """
    found = _months_and_targets(sample, universe).select(
        "company_id", F.col("month_end").alias("target_month"), "is_target", *_loading_sums(_training_window(years))
    )
    return found.where("is_target").select(
        "target_month", "company_id", guarded_slope("_p1").alias("loading"), F.col("_p1_n").cast("long").alias("training_rows")
    )


def windowed_signals(sample: DataFrame, universe: DataFrame, years: float = YEARS) -> DataFrame:
    """Per universe row: the company's loading, and its signals in the training months as one array.

    Each company-month is shuffled once, however many targets use it. An array
    holds at most one entry per month of the window.
    """
    earlier = _training_window(years)
    found = _months_and_targets(sample, universe).select(
        "company_id", F.col("month_end").alias("target_month"), "is_target",
        *_loading_sums(earlier),
        F.collect_list(F.when(~F.col("is_target"), F.struct("month_end", "ma_gap"))).over(earlier).alias("signals"),
    )
    return found.where("is_target").select("target_month", "company_id", guarded_slope("_p1").alias("loading"), "signals")


def training_month_factors(sample: DataFrame, universe: DataFrame, series: DataFrame, years: float = YEARS) -> DataFrame:
    """Pass 2 over each target's training months: the cross-sectional factor of every month.

    This is the product of the loadings (company by target) and the signals
    (company by month), kept to the months of each window. Every task adds up
    the products of its own companies, so only sums per target and month are
    shuffled.
    """
    pairs = windowed_signals(sample, universe, years).select("target_month", "loading", F.inline("signals"))
    both = F.col("loading").isNotNull() & F.col("ma_gap").isNotNull()
    agg = pairs.groupBy("target_month", "month_end").agg(
        *ols_aggregates(F.col("ma_gap"), F.col("loading"), "_p2"),
        F.count(F.when(both, True)).alias("companies"),
    )
    out = agg.select("target_month", "month_end", guarded_slope("_p2").alias("factor"), "companies")
    return attach_next_return(out, series, "month_end").select(
        "target_month", "month_end", "factor", "next_return", "companies"
    )


def predictive_fits(training: DataFrame) -> DataFrame:
    """Pass 3 per target: next month's market return on the training months' factors."""
    agg = training.groupBy("target_month").agg(*ols_aggregates(F.col("next_return"), F.col("factor"), "_p3"))
    return agg.select(
        "target_month",
        guarded_intercept("_p3").alias("intercept"),
        guarded_slope("_p3").alias("slope"),
        F.col("_p3_n").cast("long").alias("months_used"),
    )


# ---------------------------------------------------------------- jobs

def _factor_inputs(spark, data_dir, only=None, n=UNIVERSE_SIZE, years=YEARS, start=START):
    sample = forecasting_sample_stage(spark, data_dir)
    targets = target_months(sample, start, only)
    universe = largest_universe(sample, targets, years, n)
    return sample, targets, universe


def largest_company_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target month, the 1,000 companies with the largest last known cap in the five-year window."""
    _, _, universe = _factor_inputs(spark, data_dir)
    return universe


def factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass 1 loadings of every universe company for every target month."""
    sample, _, universe = _factor_inputs(spark, data_dir)
    return universe_loadings(sample, universe)


def factor_table(spark: SparkSession, data_dir: str, years: float = YEARS) -> DataFrame:
    """The factor of every target month, estimated over windows of ``years`` years."""
    sample, _, universe = _factor_inputs(spark, data_dir, years=years)
    # Companies without a row on the target date have no signal there and do not move the factor.
    loadings = universe.join(trailing_loadings(sample, years), ["target_month", "company_id"], "left")
    return attach_next_return(factor_by_target(loadings), market.market_series(spark, data_dir), "target_month").select(
        "target_month", "factor", "next_return", "loading_signal_correlation"
    )


def build_factor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = write_stage(factor_table(spark, data_dir), "factor_history", data_dir)
    stagecache.remember(spark, data_dir, "factor_history", RAW_TABLES, out)
    return out


def factor_history_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stagecache.stage_or_build(spark, data_dir, "factor_history", RAW_TABLES, build_factor_history)


def factor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly factor history (written as the stage the evaluation jobs read)."""
    return build_factor_history(spark, data_dir)


def factor_date_diagnostics(
    spark: SparkSession, data_dir: str, date: dt.date = DIAGNOSTIC_DATE, n: int = DIAGNOSTIC_SIZE, years: float = YEARS
) -> DataFrame:
    """Per universe company on one target date: ranking cap, loading, training rows and signal."""
    sample, _, universe = _factor_inputs(spark, data_dir, date, n, years)
    return company_loadings(universe_window_rows(universe, sample, years)).select(
        "company_id", "company_name", "ranking_cap", "loading", "training_rows", "ma_gap"
    )


def factor_on_date(
    spark: SparkSession, data_dir: str, date: dt.date = DIAGNOSTIC_DATE, n: int = DIAGNOSTIC_SIZE, years: float = YEARS
) -> DataFrame:
    """The factor on one target date, from the universe behind it, which is written as a stage."""
    companies = write_stage(factor_date_diagnostics(spark, data_dir, date, n, years), "factor_date_diagnostics", data_dir)
    found = factor_by_target(companies.withColumn("target_month", F.lit(date)))
    one = spark.range(1).select(F.lit(date).alias("target_month"))
    series = market.market_series(spark, data_dir)
    return attach_next_return(one.join(found, "target_month", "left"), series, "target_month").select(
        "target_month", "factor", "next_return", "loading_signal_correlation"
    )


def _training_factor_table(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    sample, _, universe = _factor_inputs(spark, data_dir)
    # The universe feeds the factors and the list of targets; writing it once cuts the lineage.
    universe = write_stage(universe, "largest_company_universe", data_dir)
    targets = universe.select("target_month").distinct()
    return targets, training_month_factors(sample, universe, market.market_series(spark, data_dir))


def training_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sectional factor of every training month of every target."""
    return _training_factor_table(spark, data_dir)[1]


def predictive_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass 3 coefficients per target month of the universe."""
    targets, training = _training_factor_table(spark, data_dir)
    fits = predictive_fits(training)
    return targets.join(fits, "target_month", "left").select(
        "target_month", "intercept", "slope",
        F.coalesce(F.col("months_used"), F.lit(0)).cast("long").alias("months_used"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The study stated directly: every target month joined to every sample row of
# its window (a range join), then the three passes as grouped regressions.

def _forecast_sql() -> dict[str, str]:
    from equilens.plans.market import MARKET_SERIES_SQL
    from equilens.plans.merged import MERGED_PANEL_SQL

    rows = (
        f"WITH m AS ({MERGED_PANEL_SQL}), s AS ({MARKET_SERIES_SQL}), "
        "j AS (SELECT m.company_id, m.month_end, m.company_name, m.cumulative_return, m.market_cap, "
        "s.market_return, s.next_return FROM m LEFT JOIN s ON s.month_end = m.month_end "
        "WHERE m.month_end < DATE '2018-06-30'), "
        "g AS (SELECT *, lag(cumulative_return) OVER w - CASE WHEN count(cumulative_return) OVER w36 = 36 "
        "THEN avg(cumulative_return) OVER w36 END AS ma_gap FROM j "
        "WINDOW w AS (PARTITION BY company_id ORDER BY month_end), "
        "w36 AS (PARTITION BY company_id ORDER BY month_end ROWS BETWEEN 35 PRECEDING AND CURRENT ROW))"
    )
    sample = rows + " SELECT * FROM g WHERE ma_gap IS NOT NULL"

    def universe_sql(n: int, target_filter: str) -> str:
        return (
            f"WITH fs AS ({sample}), "
            f"t AS (SELECT DISTINCT month_end AS target_month FROM fs WHERE month_end > DATE '1930-01-31' {target_filter}), "
            "w AS (SELECT t.target_month, fs.* FROM t JOIN fs ON fs.month_end <= t.target_month "
            "AND date_diff('day', fs.month_end, t.target_month) < 5 * 365.2425), "
            "c AS (SELECT target_month, company_id, arg_max(market_cap, month_end) FILTER (WHERE market_cap IS NOT NULL) "
            "AS ranking_cap FROM w GROUP BY target_month, company_id), "
            "u AS (SELECT target_month, company_id, ranking_cap FROM (SELECT *, row_number() OVER "
            "(PARTITION BY target_month ORDER BY ranking_cap DESC, company_id) AS rk FROM c WHERE ranking_cap IS NOT NULL) "
            f"WHERE rk <= {n}), "
            "train AS (SELECT w.* FROM w JOIN u ON w.target_month = u.target_month AND w.company_id = u.company_id "
            "WHERE w.month_end <= last_day(w.target_month - INTERVAL 2 MONTH)), "
            "p1 AS (SELECT target_month, company_id, regr_count(ma_gap, next_return) AS n, "
            "regr_slope(ma_gap, next_return) AS b, regr_sxx(ma_gap, next_return) AS sxx FROM train "
            "GROUP BY target_month, company_id), "
            "l AS (SELECT u.target_month, u.company_id, CASE WHEN p1.n >= 2 AND p1.sxx > 0 THEN p1.b END AS loading, "
            "coalesce(p1.n, 0) AS training_rows FROM u LEFT JOIN p1 ON p1.target_month = u.target_month "
            "AND p1.company_id = u.company_id), "
            "today AS (SELECT l.target_month, l.loading, fs.ma_gap FROM l JOIN fs ON fs.company_id = l.company_id "
            "AND fs.month_end = l.target_month), "
            "p2 AS (SELECT target_month, regr_count(ma_gap, loading) AS n, regr_slope(ma_gap, loading) AS b, "
            "regr_sxx(ma_gap, loading) AS sxx, regr_syy(ma_gap, loading) AS syy, regr_sxy(ma_gap, loading) AS sxy "
            "FROM today GROUP BY target_month), "
            f"s2 AS ({MARKET_SERIES_SQL}), "
            "fh AS (SELECT t.target_month, CASE WHEN p2.n >= 2 AND p2.sxx > 0 THEN p2.b END AS factor, "
            "s2.next_return, CASE WHEN p2.n >= 2 AND p2.sxx > 0 AND p2.syy > 0 THEN p2.sxy / sqrt(p2.sxx * p2.syy) END "
            "AS loading_signal_correlation FROM (SELECT DISTINCT target_month FROM u) t "
            "LEFT JOIN p2 ON p2.target_month = t.target_month LEFT JOIN s2 ON s2.month_end = t.target_month) "
        )

    full = universe_sql(UNIVERSE_SIZE, "")
    passes = (
        full
        + ", tr AS (SELECT train.target_month, train.month_end, regr_count(train.ma_gap, l.loading) AS n, "
        "regr_slope(train.ma_gap, l.loading) AS b, regr_sxx(train.ma_gap, l.loading) AS sxx "
        "FROM train JOIN l ON l.target_month = train.target_month AND l.company_id = train.company_id "
        "GROUP BY train.target_month, train.month_end), "
        "tf AS (SELECT tr.target_month, tr.month_end, CASE WHEN tr.n >= 2 AND tr.sxx > 0 THEN tr.b END AS factor, "
        "s2.next_return, tr.n AS companies FROM tr LEFT JOIN s2 ON s2.month_end = tr.month_end) "
    )
    on_date = universe_sql(DIAGNOSTIC_SIZE, "AND month_end = DATE '2010-01-31'")
    return {
        "training_factors": passes + "SELECT * FROM tf",
        "predictive_fit": passes
        + ", p3 AS (SELECT target_month, regr_count(next_return, factor) AS n, regr_slope(next_return, factor) AS b, "
        "regr_intercept(next_return, factor) AS a, regr_sxx(next_return, factor) AS sxx FROM tf GROUP BY target_month) "
        "SELECT t.target_month, CASE WHEN p3.n >= 2 AND p3.sxx > 0 THEN p3.a END AS intercept, "
        "CASE WHEN p3.n >= 2 AND p3.sxx > 0 THEN p3.b END AS slope, coalesce(p3.n, 0) AS months_used "
        "FROM (SELECT DISTINCT target_month FROM u) t LEFT JOIN p3 ON p3.target_month = t.target_month",
        "factor_date_diagnostics": on_date
        + ", names AS (SELECT target_month, company_id, arg_max(company_name, month_end) FILTER "
        "(WHERE company_name IS NOT NULL) AS company_name FROM w GROUP BY target_month, company_id) "
        "SELECT u.company_id, names.company_name, u.ranking_cap, l.loading, l.training_rows, fs.ma_gap "
        "FROM u JOIN l ON l.target_month = u.target_month AND l.company_id = u.company_id "
        "LEFT JOIN names ON names.target_month = u.target_month AND names.company_id = u.company_id "
        "LEFT JOIN fs ON fs.company_id = u.company_id AND fs.month_end = u.target_month",
        "forecasting_sample": sample.replace("SELECT * FROM g", "SELECT " + ", ".join(SAMPLE_COLUMNS) + " FROM g"),
        "invalid_market_returns": rows + " SELECT company_id, month_end, market_return FROM j "
        "WHERE market_return IS NULL OR market_return > 1",
        "company_missing_share": rows + " SELECT company_id, count(*) AS row_count, "
        "avg(CAST(ma_gap IS NULL AS DOUBLE)) AS missing_share, avg(CAST(ma_gap IS NULL AS DOUBLE)) > 0.7 "
        "AS above_threshold FROM g GROUP BY company_id",
        "largest_company_universe": full + "SELECT * FROM u",
        "factor_loadings": full + "SELECT target_month, company_id, loading, training_rows FROM l",
        "factor_history": full + "SELECT * FROM fh",
        "factor_on_date": universe_sql(DIAGNOSTIC_SIZE, "AND month_end = DATE '2010-01-31'")
        + "SELECT d.target_month, fh.factor, s2.next_return, fh.loading_signal_correlation "
        "FROM (SELECT DATE '2010-01-31' AS target_month) d LEFT JOIN fh ON fh.target_month = d.target_month "
        "LEFT JOIN s2 ON s2.month_end = d.target_month",
    }


FORECAST_SQL = _forecast_sql()
FORECASTING_SAMPLE_SQL = FORECAST_SQL["forecasting_sample"]
INVALID_MARKET_RETURNS_SQL = FORECAST_SQL["invalid_market_returns"]
COMPANY_MISSING_SHARE_SQL = FORECAST_SQL["company_missing_share"]
LARGEST_COMPANY_UNIVERSE_SQL = FORECAST_SQL["largest_company_universe"]
FACTOR_LOADINGS_SQL = FORECAST_SQL["factor_loadings"]
FACTOR_HISTORY_SQL = FORECAST_SQL["factor_history"]
FACTOR_ON_DATE_SQL = FORECAST_SQL["factor_on_date"]
TRAINING_FACTORS_SQL = FORECAST_SQL["training_factors"]
PREDICTIVE_FIT_SQL = FORECAST_SQL["predictive_fit"]
FACTOR_DATE_DIAGNOSTICS_SQL = FORECAST_SQL["factor_date_diagnostics"]
