"""Return premia, comovement and trading costs against plain numpy versions and hand-computed cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from equilens.operators.regression import three_regressor_fit
from equilens.operators.topk import place_in_group
from equilens.plans import comovement, factors, portfolios, securities, trading, value


def test_premia_equal_least_squares_of_each_month(spark, data_root):
    path = f"{data_root}/sf0.01"
    known = value.point_in_time_panel(spark, path).toPandas().sort_values(["company_id", "month_end"])
    known["bm"] = known.groupby("company_id")["book_to_market"].shift()
    rows = portfolios.momentum_signal_panel(spark, path).toPandas().merge(known[["company_id", "month_end", "bm"]])
    rows = rows[(rows["lagged_market_cap"] > 0) & (rows["bm"] > 0)].dropna(subset=["ret", "momentum"])
    fits = []
    for _, month in rows.groupby("month_end"):
        x = np.column_stack([np.ones(len(month)), np.log(month["lagged_market_cap"]), np.log(month["bm"]), month["momentum"]])
        if len(month) >= 10 and np.linalg.matrix_rank(x) == 4:
            fits.append(np.linalg.lstsq(x, month["ret"].to_numpy(), rcond=None)[0])
    fits = np.array(fits)
    assert len(fits) > 12
    got = factors.return_premia_study(spark, path).toPandas().set_index("term").loc[factors.TERMS]
    assert (got["months"] == len(fits)).all()
    error = fits.std(axis=0, ddof=1) / np.sqrt(len(fits))
    assert got["mean_coefficient"].to_numpy() == pytest.approx(fits.mean(axis=0), rel=1e-7, abs=1e-10)
    assert got["standard_error"].to_numpy() == pytest.approx(error, rel=1e-7)
    assert got["t_statistic"].to_numpy() == pytest.approx(fits.mean(axis=0) / error, rel=1e-6)


def test_groups_without_a_unique_solution_have_no_fit(spark):
    rows = [("same", float(i), 1.0, float(i * i), i % 3 + 0.0) for i in range(9)]
    rows += [("linked", float(i), float(i), float(i * i), i + 2.0 * i * i) for i in range(9)]
    rows += [("few", float(i), float(i), float(i * i), float(i**3)) for i in range(3)]
    rows += [("fit", 1.0 + 2 * i - 3 * i * i + i % 3, float(i), float(i * i), float(i % 3)) for i in range(9)]
    df = spark.createDataFrame(rows, "g string, y double, a double, b double, c double")
    got = [tuple(r) for r in three_regressor_fit(df, ["g"], "y", ["a", "b", "c"], "constant").collect()]
    assert [r[0] for r in got] == ["fit"] and got[0][1:] == pytest.approx((9, 1.0, 2.0, -3.0, 1.0))


def test_premia_without_months_still_list_every_term(spark):
    empty = spark.createDataFrame([], "month_end date, constant double, size double, value double, momentum double")
    assert sorted(tuple(r) for r in factors.average_premia(empty).collect()) == [
        (t, 0, None, None, None) for t in sorted(factors.TERMS)
    ]


def test_comovement_equals_singular_values(spark, data_root):
    path = f"{data_root}/sf0.01"
    panel = securities.security_panel_stage(spark, path).select("company_id", "month_end", "ret").toPandas()
    ends = pd.to_datetime(panel["month_end"])
    panel["month"] = ends.dt.year * 12 + ends.dt.month - 1
    want = {}
    for year in sorted(set(ends[ends.dt.month == 12].dt.year)):
        last = year * 12 + 11
        window = panel[(panel["month"] > last - 60) & (panel["month"] <= last)]
        table = window.pivot(index="company_id", columns="month", values="ret")
        table = table[table.notna().sum(axis=1) >= 48]
        if len(table):
            centred = table.sub(table.mean(axis=1), axis=0).fillna(0.0).to_numpy()
            squares = np.linalg.svd(centred, compute_uv=False) ** 2
            shares = np.pad(squares / squares.sum(), (0, 5))[:5]
            want |= {(year, k + 1): (len(table), share) for k, share in enumerate(shares)}
    got = {(r.year, r.component): (r.companies, r.explained_share) for r in comovement.return_comovement_study(spark, path).collect()}
    assert len(want) > 20 and got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], abs=1e-8) for k in want)


def test_comovement_of_one_company_and_of_constant_returns(spark):
    ends = [d.date() for d in pd.date_range("2000-01-31", periods=60, freq="ME")]
    for scale, shares in ((1e-9, [1.0, 0.0, 0.0, 0.0, 0.0]), (0.0, [None] * 5)):
        panel = spark.createDataFrame([(1, m, 0.1 + scale * (i % 7)) for i, m in enumerate(ends)], "company_id long, month_end date, ret double")
        got = comovement.explained_shares(comovement.month_products(comovement.windowed_returns(panel))).collect()
        last = sorted((r.component, r.companies, r.explained_share) for r in got if r.year == 2004)
        assert last == [(k + 1, 1, pytest.approx(s) if s else s) for k, s in enumerate(shares)]


def test_trading_after_returns(spark):
    """Weights 0.5, 0.5, -1 drift to 0.55, 0.5, -1.2; going back trades 0.25, and leaving the market sells all."""
    months = [dt.date(2000, 1, 31), dt.date(2000, 2, 29), dt.date(2000, 3, 31), dt.date(2000, 4, 30)]
    weights = {1: (0.5, 0.1), 2: (0.5, None), 3: (-1.0, 0.2)}
    held = spark.createDataFrame(
        [(m, c, r, w, None, 0.0) for m in months[:2] for c, (w, r) in weights.items()],
        "month_end date, company_id long, ret double, unweighted_weight double, weighted_weight double, linear_weight double",
    )
    calendar = spark.createDataFrame([(m,) for m in months], "month_end date")
    got = {(r.month_end, r.strategy): r.traded for r in trading.traded_weights(held, calendar).collect()}
    assert [got.get((m, "unweighted_sort")) for m in months] == [pytest.approx(2.0), pytest.approx(0.25), pytest.approx(2.25), None]
    assert got[months[1], "weighted_sort"] == 0.0


def test_places_equal_a_full_sort(spark):
    """A made-up group with a value that most rows share."""
    rows = [(i % 2, i, float(i * 31 % 17) if i % 5 == 0 else 3.0) for i in range(1500)]
    got = place_in_group(spark.createDataFrame(rows, "g int, id int, v double"), ["g"], "v", ["id"]).collect()
    for g in (0, 1):
        want = [i for _, i in sorted((v, i) for h, i, v in rows if h == g)]
        mine = sorted((r.place, r.id, r.group_rows) for r in got if r.g == g)
        assert mine == [(k + 1, i, 750) for k, i in enumerate(want)]
