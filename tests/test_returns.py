"""Hand-computed cases for delisting returns, the index check, ticker reuse and split company-months."""

from __future__ import annotations

import datetime as dt

import pytest

from equilens.plans import explore, returns
from equilens.plans import securities as sec

RAW = (
    "permno long, permco long, datadate string, shrcd long, exchcd long, comnam string, ticker string, shrcls string, "
    "prc double, bid double, ask double, ret string, dlret string, shrout long, vol long, cfacpr double, cfacshr double"
)
JAN, FEB, APR = dt.date(2000, 1, 31), dt.date(2000, 2, 29), dt.date(2000, 4, 30)


def raw_row(security, company, ret, last, price=10.0):
    return (security, company, "2000/01/31", 10, 1, "N", "T", None, price, None, None, ret, last, 1000, 5, 1.0, 1.0)


def test_delisting_returns_compound_and_stand_alone(spark):
    rows = [
        raw_row(1, 1, "0.10", "-0.50"), raw_row(1, 1, "0.10", "-0.50"),
        raw_row(2, 2, "C", "-1.0"), raw_row(3, 3, "0.2", "A"), raw_row(4, 4, "0.2", ""), raw_row(5, 5, None, None),
        raw_row(6, 6, "0.1", None, 30.0), raw_row(7, 6, "0.0", "-0.4", 10.0),
    ]
    raw = spark.createDataFrame(rows, RAW)
    panel = sec.consolidate_share_classes(sec.panel_input_rows(sec.type_security_months(raw)))
    found = {r.company_id: (r.ret, r.adjusted_ret, r.delisted) for r in returns.with_delisting_returns(raw, panel).collect()}
    assert set(found) == {1, 2, 3, 4, 6}
    assert found[1] == (0.1, pytest.approx(-0.45), True)
    assert found[2] == (None, -1.0, True)
    assert found[3] == (0.2, 0.2, True) and found[4] == (0.2, 0.2, False)
    assert found[6] == (pytest.approx(0.075), pytest.approx(-0.025), True)


def test_panel_return_uses_caps_of_the_month_before(spark):
    rows = [(1, JAN, 3.0, 0.0), (1, FEB, 9.0, 0.10), (2, JAN, 1.0, 0.0), (2, FEB, 9.0, -0.02), (2, APR, 1.0, 0.5), (3, FEB, 5.0, 1.0)]
    panel = spark.createDataFrame(rows, "company_id long, month_end date, market_cap double, ret double")
    series = spark.createDataFrame([(FEB, 0.05), (dt.date(2000, 3, 31), 2.0)], "month_end date, market_return double")
    found = {r.month_end: tuple(r)[1:] for r in returns.compare_with_market(panel, series).collect()}
    assert found[FEB] == (2, pytest.approx(0.07), 0.05, pytest.approx(0.02))
    assert found[JAN] == found[APR] == (0, None, None, None)
    assert found[dt.date(2000, 3, 31)] == (0, None, 2.0, None)


def test_reused_ticker_gives_each_company_its_first_known_values(spark):
    rows = [
        (1, JAN, "AB", None, 1, 5.0, None), (1, FEB, "AB", "One", 2, 6.0, 7.0), (1, APR, "CD", "Later", 3, 1.0, 1.0),
        (2, APR, "AB", "Two", 1, None, 2.0), (3, APR, "ab", "Three", 1, 1.0, 2.0), (4, APR, None, "Four", 1, 1.0, 2.0),
    ]
    panel = spark.createDataFrame(
        rows, "company_id long, month_end date, ticker string, company_name string, exchange_code long, price double, market_cap double"
    )
    requests = spark.createDataFrame([(1, "AB"), (2, "ZZ")], "request_id long, ticker string")
    found = {tuple(r) for r in explore.first_values_by_ticker(requests, panel).collect()}
    assert found == {(1, "AB", 1, JAN, "One", 1, 5.0, 7.0), (1, "AB", 2, APR, "Two", 1, None, 2.0)}


def test_every_row_is_in_one_part(spark):
    rows = spark.createDataFrame([(1, JAN), (1, JAN), (1, FEB), (2, None), (2, None)], "company_id long, month_end date")
    single, several = sec.split_by_row_count(rows)
    assert {(r.company_id, r.row_count, r.part) for r in single.collect()} == {(1, 1, "single"), (2, None, "single")}
    assert single.count() == 3
    assert [tuple(r) for r in several.collect()] == [(1, JAN, 2, "several")] * 2
