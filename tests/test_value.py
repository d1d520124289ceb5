"""Hand-computed cases for accounts as known at the time, and for long estimation windows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equilens.plans import forecast, value
from equilens.plans import fundamentals as fund

DEC, MAR = dt.date(1999, 12, 31), dt.date(2000, 3, 31)
MONTHS = [dt.date(2000, 1, 31), dt.date(2000, 2, 29), dt.date(2000, 3, 31), dt.date(2000, 4, 30), dt.date(2000, 5, 31)]


def account_rows(spark, rows):
    """Typed records of the given (company_id, month_end, values by column); all other cells are NULL."""
    kinds = {"company_id": "long", "month_end": "date"} | {
        name: "string" if name in fund.TEXT_COLUMNS else "long" for _, name in fund.IDENTIFIERS
    } | {name: "double" for _, name in fund.MEASURES}
    cells = [[company, end, *[given.get(c) for c in fund.NON_KEY_COLUMNS]] for company, end, given in rows]
    return spark.createDataFrame(cells, ", ".join(f"{c} {kinds[c]}" for c in fund.TYPED_COLUMNS))


def test_accounts_count_from_their_report_until_replaced(spark):
    equity = {"shareholder_equity": 500.0, "deferred_tax": 0.0, "preferred_equity": 0.0}
    typed = account_rows(spark, [
        (1, dt.date(1999, 9, 30), {"report_date": "1999/11/15", "sales": 7.0}),
        (1, DEC, {"report_date": "2000/02/10", "assets": 1.0, "sales": 2.0}),
        # More complete, but without sales: replaces the record above in April, so that sales fall back to September's.
        (1, DEC, {"report_date": "2000/04/30", "assets": 3.0, **equity}),
        # Less complete than what is known: never counts.
        (1, DEC, {"report_date": "2000/05/02", "assets": 99.0}),
        (1, MAR, {"report_date": None, "assets": 50.0}),
        (1, MAR, {"report_date": "soon", "assets": 51.0}),
        (3, DEC, {"report_date": "2000/01/10", "assets": 4.0}),
    ])
    panel = spark.createDataFrame(
        [(1, m, 2.0) for m in MONTHS] + [(2, MONTHS[0], 1.0)], "company_id long, month_end date, market_cap double"
    )
    found = {(r.company_id, r.month_end): tuple(r)[3:] for r in value.attach_known_accounts(panel, typed).collect()}
    assert len(found) == 6
    assert found[1, MONTHS[0]] == (dt.date(1999, 9, 30), None, 7.0, None, None, None)
    assert found[1, MONTHS[1]] == found[1, MONTHS[2]] == (DEC, 1.0, 2.0, None, None, None)
    assert found[1, MONTHS[3]] == found[1, MONTHS[4]] == (DEC, 3.0, 7.0, None, 500.0, 0.25)
    assert found[2, MONTHS[0]] == (None,) * 6


@pytest.mark.parametrize("years", [3, 10])
def test_sliding_loadings_equal_those_of_the_expanded_windows(spark, years):
    """Both ways of the first pass, on a made-up company with 150 months and one with gaps."""
    month = F.expr("last_day(add_months(DATE '1980-01-31', CAST(id AS INT)))")
    rows = spark.range(150).select(
        F.explode(F.expr("array(1L, 2L)")).alias("company_id"), month.alias("month_end"), "id",
        F.lit("N").alias("company_name"), F.sin(F.col("id") * 1.7).alias("next_return"),
    )
    sample = rows.where("company_id = 1 OR id % 5 < 2").withColumn("ma_gap", F.cos(F.col("id") * F.col("company_id")))
    universe = sample.select(F.col("month_end").alias("target_month"), "company_id", F.lit(1.0).alias("ranking_cap"))
    expanded = forecast.company_loadings(forecast.universe_window_rows(universe, sample, years))
    slid = {(r.company_id, r.target_month): r.loading for r in forecast.trailing_loadings(sample, years).collect()}
    want = {(r.company_id, r.target_month): r.loading for r in expanded.collect()}
    assert len(want) == 210 and sum(v is not None for v in want.values()) > 200
    close = {k: v if v is None else pytest.approx(v, rel=1e-9, abs=1e-12) for k, v in want.items()}
    assert slid == close
    found = forecast.universe_loadings(sample, universe, years).collect()
    assert {(r.company_id, r.target_month): r.loading for r in found} == close
    assert {tuple(r)[:2]: r.training_rows for r in found} == {tuple(r)[:2]: r.training_rows for r in expanded.collect()}
