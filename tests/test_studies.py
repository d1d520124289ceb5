"""Size-and-momentum and forecasting studies on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from equilens.plans import evaluation, forecast, market, portfolios

M = dt.date(2005, 6, 30)
SIGNAL_SCHEMA = (
    "company_id long, month_end date, company_name string, exchange_code long, ret double, "
    "lagged_market_cap double, momentum double"
)
SIX = [(-3.0, 10.0, 0.01), (-2.0, 10.0, 0.02), (-1.0, 20.0, -0.01), (1.0, 20.0, 0.00), (2.0, 20.0, 0.03), (4.0, 20.0, 0.04)]


def six_stocks(spark):
    rows = [(i, M, f"C{i}", 1, r, cap, s) for i, (s, cap, r) in enumerate(SIX)]
    return spark.createDataFrame(rows, SIGNAL_SCHEMA)


def test_six_stock_breakpoints(spark):
    b = portfolios.breakpoints(six_stocks(spark), min_stock_count=6).collect()[0]
    assert (b.stock_count, b.cut_05, b.cut_50, b.cut_95) == (6, -3.0, 1.0, 4.0)
    assert [b[f"nyse_edge_{i}"] for i in range(4)] == [-4.0, -3.0, 1.0, 3.0]
    assert [b[f"cap_edge_{i}"] for i in range(4)] == [-4.0, -2.0, 1.0, 3.0]
    assert portfolios.breakpoints(six_stocks(spark), min_stock_count=7).count() == 0


def test_six_stock_holdings_and_returns(spark):
    signals = six_stocks(spark)
    held = portfolios.holdings(signals, portfolios.breakpoints(signals, min_stock_count=6))
    rows = sorted(held.collect(), key=lambda r: r.company_id)
    unweighted = [r.unweighted_weight for r in rows]
    weighted = [r.weighted_weight for r in rows]
    linear = [r.linear_weight for r in rows]
    assert unweighted == [None, -1.0, 0.0, 0.0, 0.0, 1.0]
    assert weighted[0] is None and weighted[1:] == pytest.approx([-1 / 3, -2 / 3, 0.0, 0.0, 1.0])
    assert linear == pytest.approx([-4 / 11, -3 / 11, -4 / 11, 0.0, 1 / 4, 3 / 4])
    months = signals.select("month_end").distinct().unionByName(
        signals.select(F.lit(dt.date(2005, 7, 31)).alias("month_end"))
    )
    series = {(r.month_end, r.strategy): r for r in portfolios.strategy_series(held, months).collect()}
    assert series[(M, "unweighted_sort")].portfolio_return == pytest.approx(0.02)
    assert series[(M, "weighted_sort")].portfolio_return == pytest.approx(0.04)
    assert series[(M, "linear_factor")].portfolio_return == pytest.approx(0.032045, abs=1e-6)
    later = series[(dt.date(2005, 7, 31), "linear_factor")]
    assert later.portfolio_return == 0.0 and later.cumulative_return == pytest.approx(np.log1p(0.032045), abs=1e-6)
    wide = portfolios.cumulative_wide(portfolios.strategy_series(held, months)).where(F.col("month_end") == M).collect()[0]
    assert wide.unweighted_sort == pytest.approx(np.log1p(0.02))


def _month_end(i, start=dt.date(2000, 1, 1)):
    y, m = divmod(start.month - 1 + i, 12)
    first_next = dt.date(start.year + y + (m + 1) // 12, (m + 1) % 12 + 1, 1)
    return first_next - dt.timedelta(days=1)


def planted_sample(spark, months=40):
    """Signals equal to b x next return for b = 1, 2, 3 (a made-up factor)."""
    rng = random.Random(11)
    nxt = [rng.uniform(-0.05, 0.05) for _ in range(months)]
    rows = []
    for b in (1, 2, 3):
        for i in range(months):
            rows.append((b, _month_end(i), f"C{b}", 0.0, float(b), 0.0, nxt[i], b * nxt[i]))
    schema = ("company_id long, month_end date, company_name string, cumulative_return double, market_cap double, "
              "market_return double, next_return double, ma_gap double")
    return spark.createDataFrame(rows, schema), nxt


def test_planted_factor_is_recovered(spark):
    sample, nxt = planted_sample(spark)
    t = _month_end(39)
    targets = forecast.target_months(sample, dt.date(1999, 1, 31), only=t)
    universe = forecast.largest_universe(sample, targets, years=5, n=3)
    assert sorted(r.company_id for r in universe.collect()) == [1, 2, 3]
    rows = forecast.universe_window_rows(universe, sample, years=5)
    loadings = forecast.company_loadings(rows)
    got = {r.company_id: r for r in loadings.collect()}
    assert [got[b].loading for b in (1, 2, 3)] == pytest.approx([1.0, 2.0, 3.0])
    assert got[1].training_rows == 38
    factor = forecast.factor_by_target(loadings).collect()[0]
    assert factor.factor == pytest.approx(nxt[39]) and factor.loading_signal_correlation == pytest.approx(1.0)
    series = sample.select("month_end", "next_return").distinct()
    training = forecast.training_month_factors(sample, universe, series)
    fit = forecast.predictive_fits(training).collect()[0]
    assert fit.slope == pytest.approx(1.0) and fit.intercept == pytest.approx(0.0, abs=1e-12) and fit.months_used == 38


def test_universe_keeps_the_latest_known_cap_and_ranks(spark):
    rows = [
        (1, _month_end(0), 5.0), (1, _month_end(1), None), (1, _month_end(2), 1.0),
        (2, _month_end(0), 3.0), (3, _month_end(2), 3.0), (4, _month_end(2), 3.0),
    ]
    sample = spark.createDataFrame(
        [(c, m, "N", 0.0, cap, 0.0, 0.0, 0.0) for c, m, cap in rows],
        "company_id long, month_end date, company_name string, cumulative_return double, market_cap double, "
        "market_return double, next_return double, ma_gap double",
    )
    targets = forecast.target_months(sample, dt.date(1999, 1, 31))
    universe = {(r.target_month, r.company_id): r.ranking_cap for r in forecast.largest_universe(sample, targets, 5, 2).collect()}
    assert universe[(_month_end(1), 1)] == 5.0 and universe[(_month_end(1), 2)] == 3.0
    # At month 2 company 1's latest cap is 1.0; companies 2, 3 and 4 tie at 3.0 and the smaller ids win.
    assert {c for (t, c) in universe if t == _month_end(2)} == {2, 3}


def test_no_look_ahead(spark):
    sample, _ = planted_sample(spark)
    t = _month_end(30)
    changed = sample.withColumn(
        "ma_gap", F.when(F.col("month_end") > F.lit(t), F.lit(9.0)).otherwise(F.col("ma_gap"))
    ).withColumn("market_cap", F.when(F.col("month_end") > F.lit(t), F.lit(100.0) - F.col("market_cap")).otherwise(F.col("market_cap")))

    def factor_at(s):
        targets = forecast.target_months(s, dt.date(1999, 1, 31), only=t)
        loadings = forecast.company_loadings(forecast.universe_window_rows(forecast.largest_universe(s, targets, 5, 2), s, 5))
        return forecast.factor_by_target(loadings).collect()[0].factor

    assert factor_at(sample) == factor_at(changed)


def _history(spark, n=200, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        f = None if i % 17 == 3 else rng.gauss(0, 1)
        y = None if i % 23 == 5 else (0.01 + 0.02 * (f or 0) + rng.gauss(0, 0.02))
        rows.append((_month_end(i, dt.date(1990, 1, 1)), f, y, 0.0))
    return spark.createDataFrame(rows, "month_end date, factor double, next_return double, loading_signal_correlation double"), rows


def _fit(xs, ys):
    x, y = np.array(xs), np.array(ys)
    A = np.vstack([np.ones_like(x), x]).T
    (a, b), *_ = np.linalg.lstsq(A, y, rcond=None)
    return a, b


def test_split_date_r2_matches_refits(spark):
    df, rows = _history(spark)
    got = {r.month_end: r.oos_r2 for r in evaluation.split_date_r2_column(df, min_rows=30).collect()}
    usable = [(m, f, y) for m, f, y, _ in rows if f is not None and y is not None]
    for m, _, _, _ in rows[::7]:
        before = [(f, y) for mm, f, y in usable if mm < m]
        after = [(f, y) for mm, f, y in usable if mm >= m]
        if len(before) < 30 or len(after) < 30:
            assert got[m] is None
            continue
        a, b = _fit(*zip(*before))
        mean = np.mean([y for _, y in before])
        sse = sum((y - a - b * f) ** 2 for f, y in after)
        sst = sum((y - mean) ** 2 for _, y in after)
        assert got[m] == pytest.approx(1 - sse / sst, rel=1e-7, abs=1e-9)


def test_rolling_and_expanding_forecasts_match_refits(spark):
    df, rows = _history(spark)
    out = {r.month_end: r for r in evaluation.add_forecasts(df, window_months=48, min_rows=24).collect()}
    for i in range(0, len(rows), 5):
        m, f, _, _ = rows[i]
        window = [r for r in rows[max(0, i - 47): i]]
        fit_rows = [(ff, yy) for _, ff, yy, _ in window if ff is not None and yy is not None]
        if i + 1 < 24 or f is None or len(fit_rows) < 2:
            assert out[m].rolling_forecast is None
        else:
            a, b = _fit(*zip(*fit_rows))
            assert out[m].rolling_forecast == pytest.approx(a + b * f, rel=1e-7, abs=1e-10)
        every = [(ff, yy) for _, ff, yy, _ in rows[:i] if ff is not None and yy is not None]
        if i + 1 < 24 or f is None or len(every) < 2:
            assert out[m].expanding_forecast is None
        else:
            a, b = _fit(*zip(*every))
            assert out[m].expanding_forecast == pytest.approx(a + b * f, rel=1e-7, abs=1e-10)


def test_timing_position_and_rebase(spark):
    rows = [(_month_end(i, dt.date(1969, 11, 1)), f, 0.01, 0.02) for i, f in enumerate([0.03, -0.01, 0.005, None])]
    df = spark.createDataFrame(rows, "month_end date, expanding_forecast double, prior_mean double, next_return double")
    out = evaluation.add_timing(df).orderBy("month_end").collect()
    assert [r.position for r in out[:3]] == pytest.approx([2.0, 0.0, 0.5]) and out[3].position is None
    base = [r for r in out if r.month_end == dt.date(1970, 1, 31)][0]
    assert base.buy_hold_cumulative == pytest.approx(0.0) and base.timed_cumulative == pytest.approx(0.0)


def test_market_lines_parse(spark):
    # Made-up index lines with the dirty cases of the real file.
    lines = [
        (1, "caldt     vwretd"), (2, "  2000/01/31  0.01"), (3, "2000/02/29\t0.02"), (5, "2000/03/31   C"),
        (4, "2000/04/28  0.04"), (6, "2000/04/28  0.04"), (7, "2000/05/31  5.5"), (8, "2000/06/30 -0.01"), (9, ""),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    series = {r.month_end: r for r in market.market_series_from_lines(df).collect()}
    assert sorted(series) == [dt.date(2000, 1, 31), dt.date(2000, 3, 31), dt.date(2000, 4, 30), dt.date(2000, 5, 31)]
    assert series[dt.date(2000, 3, 31)].market_return is None and series[dt.date(2000, 4, 30)].next_return == 5.5
    gaps = [r.month_end for r in market.missing_months(market.market_series_from_lines(df)).collect()]
    assert gaps == [dt.date(2000, 2, 29)]
