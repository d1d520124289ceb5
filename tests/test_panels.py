"""Hand-computed cases for the panel steps: share classes, accounts, merge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equilens.plans import explore
from equilens.plans import fundamentals as fund
from equilens.plans import merged
from equilens.plans import securities as sec
from tests.frames import assert_same_rows

TYPED_SCHEMA = (
    "security_id long, company_id long, month_end date, share_code long, exchange_code long, company_name string, "
    "ticker string, share_class string, imputed_price boolean, price double, bid double, ask double, ret double, "
    "shares double, volume double, market_cap double"
)
JAN = dt.date(2000, 1, 31)


def typed_rows(spark, rows):
    full = []
    for r in rows:
        d = {"security_id": 1, "company_id": 7, "month_end": JAN, "share_code": 10, "exchange_code": 1,
             "company_name": "N", "ticker": "T", "share_class": None, "imputed_price": False, "price": None,
             "bid": None, "ask": None, "ret": None, "shares": None, "volume": None, "market_cap": None}
        d.update(r)
        full.append(tuple(d[f.split()[0]] for f in TYPED_SCHEMA.split(", ")))
    return spark.createDataFrame(full, TYPED_SCHEMA)


def test_signed_price_and_split_factors(spark):
    raw = spark.createDataFrame(
        [(1, 7, "2000/01/28", 10, 1, "N", "T", None, -20.0, None, None, "0.01", 50000, 300, 2.0, 2.0)],
        "permno long, permco long, datadate string, shrcd long, exchcd long, comnam string, ticker string, "
        "shrcls string, prc double, bid double, ask double, ret string, shrout long, vol long, cfacpr double, cfacshr double",
    )
    r = sec.type_security_months(raw).collect()[0]
    assert r.imputed_price and r.price == 10.0 and r.shares == 100000.0 and r.volume == 600.0 and r.market_cap == 1.0
    assert r.month_end == JAN


def test_share_classes_combine(spark):
    rows = [
        {"security_id": 1, "price": 50.0, "market_cap": 3.0, "ret": 0.10, "volume": 100.0},
        {"security_id": 2, "price": 25.0, "market_cap": 1.0, "ret": -0.02, "volume": 40.0},
    ]
    r = sec.consolidate_share_classes(typed_rows(spark, rows)).collect()[0]
    assert (r.price, r.market_cap, r.security_id) == (50.0, 4.0, 1)
    assert r.ret == pytest.approx(0.07) and r.volume == pytest.approx(120.0)
    rows[1]["ret"] = None
    r = sec.consolidate_share_classes(typed_rows(spark, rows)).collect()[0]
    assert r.market_cap == 4.0 and r.ret == pytest.approx(0.10) and r.volume == pytest.approx(120.0)


def test_repeated_rows_count_once_and_single_rows_pass_through(spark):
    rows = [
        {"security_id": 1, "price": 50.0, "market_cap": 3.0, "ret": 0.10, "volume": 100.0},
        {"security_id": 1, "price": 50.0, "market_cap": 3.0, "ret": 0.10, "volume": 100.0},
        {"security_id": 5, "company_id": 8, "price": 5.0, "market_cap": None, "ret": 0.2, "volume": None},
        {"security_id": 6, "company_id": 9, "ret": None, "market_cap": 1.0},
    ]
    got = {r.company_id: r for r in sec.consolidate_share_classes(typed_rows(spark, rows)).collect()}
    assert set(got) == {7, 8}
    assert got[7].market_cap == 3.0 and got[7].volume == 100.0
    assert got[8].market_cap is None and got[8].volume is None


def test_cap_weighted_exploratory_combination(spark):
    rows = [
        {"security_id": 1, "price": 50.0, "market_cap": 3.0, "ret": 0.10, "volume": 100.0},
        {"security_id": 2, "price": 25.0, "market_cap": 1.0, "ret": -0.02, "volume": 40.0},
    ]
    r = sec.consolidate_cap_weighted(typed_rows(spark, rows)).collect()[0]
    assert r.volume == pytest.approx(85.0) and r.ret == pytest.approx(0.07) and r.price == 50.0


def _accounts(spark, rows):
    cols = fund.TYPED_COLUMNS
    types = {c: "double" for c in cols}
    types.update({c: "long" for c in ["company_id", "filer_id", "security_id", "fiscal_year", "fiscal_quarter",
                                      "sector_code", "exchange_code"]})
    types.update({c: "string" for c in ["company_name", "currency", "report_date"]})
    types["month_end"] = "date"
    schema = ", ".join(f"{c} {types[c]}" for c in cols)
    data = []
    for r in rows:
        d = {c: None for c in cols}
        d.update({"company_id": 7, "filer_id": 70, "security_id": 1})
        d.update(r)
        data.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(data, schema)


def test_most_complete_record_wins(spark):
    full = {c: 1.0 for _, c in fund.MEASURES}
    a = dict(full, month_end=JAN, assets=None, cash=None, sales=None)
    b = dict(full, month_end=JAN, assets=None, security_id=2)
    got = fund.most_complete_records(_accounts(spark, [a, b])).collect()
    assert len(got) == 1 and got[0].security_id == 2


def test_ytd_flows_become_quarterly(spark):
    months = [dt.date(2000, 3, 31), dt.date(2000, 6, 30), dt.date(2000, 9, 30), dt.date(2000, 12, 31)]
    rows = [dict(month_end=m, fiscal_year=2000, operating_cash_flow=v, capex=w)
            for m, v, w in zip(months, [10.0, 25.0, None, 60.0], [10.0, 25.0, 45.0, 60.0])]
    rows.append(dict(month_end=dt.date(2001, 3, 31), fiscal_year=None, operating_cash_flow=5.0))
    out = fund.panel_from_kept(fund.most_complete_records(_accounts(spark, rows))).orderBy("month_end").collect()
    assert [r.operating_cash_flow for r in out[:4]] == [10.0, 15.0, -25.0, 60.0]
    assert [r.capex for r in out[:4]] == [10.0, 15.0, 20.0, 15.0]
    assert [r.dividends for r in out[:4]] == [None] * 4
    assert out[4].operating_cash_flow is None


def test_equity_fallback_and_book_equity(spark):
    rows = [dict(month_end=JAN, common_equity=80.0, preferred_equity=5.0, deferred_tax=3.0,
                 reported_price=10.0, reported_shares=2.0)]
    panel = fund.panel_from_kept(fund.most_complete_records(_accounts(spark, rows)))
    r = fund.add_fundamentals_features(panel).collect()[0]
    assert r.shareholder_equity == 85.0 and r.book_equity == 83.0 and r.market_cap_accounts == pytest.approx(0.02)


def _month(m):
    return (dt.date(2000, m + 1, 1) - dt.timedelta(days=1)) if m < 12 else dt.date(2000, 12, 31)


def _merge_inputs(spark, security_months, accounts):
    sec_cols = merged.KEY + merged.SECURITY_SIDE
    types = {c: "double" for c in sec_cols}
    types.update({"company_id": "long", "month_end": "date", "company_name": "string", "security_id": "long",
                  "ticker": "string", "exchange_code": "long"})
    schema = ", ".join(f"{c} {types[c]}" for c in sec_cols)
    srows = []
    for m in security_months:
        d = {c: None for c in sec_cols}
        d.update({"company_id": 7, "month_end": _month(m), "ret": 0.01, "price": float(m)})
        srows.append(tuple(d[c] for c in sec_cols))
    securities = spark.createDataFrame(srows, schema)
    acc = fund.add_fundamentals_features(
        fund.panel_from_kept(fund.most_complete_records(_accounts(spark, [
            dict(month_end=_month(m), sales=s, cash=c) for m, s, c in accounts
        ])))
    )
    return securities, acc


def test_as_of_merge_fills_forward_per_column(spark):
    securities, acc = _merge_inputs(spark, [2, 3, 4, 5, 6, 7], [(3, 10.0, 5.0), (6, 12.0, None)])
    out = merged.merge_panels(securities, acc).orderBy("month_end").collect()
    assert len(out) == 6
    assert [(r.sales, r.cash) for r in out] == [(None, None), (10.0, 5.0), (10.0, 5.0), (10.0, 5.0), (12.0, 5.0), (12.0, 5.0)]


def test_as_of_merge_drops_quarters_without_a_market_month(spark):
    securities, acc = _merge_inputs(spark, [2, 4, 5, 6, 7], [(3, 10.0, 5.0), (6, 12.0, None)])
    out = merged.merge_panels(securities, acc).orderBy("month_end").collect()
    assert [(r.sales, r.cash) for r in out] == [(None, None), (None, None), (None, None), (12.0, None), (12.0, None)]


def test_merge_never_fills_across_companies(spark):
    securities, acc = _merge_inputs(spark, [2, 3], [(2, 10.0, 5.0)])
    other = securities.withColumn("company_id", F.lit(8).cast("long"))
    out = merged.merge_panels(securities.unionByName(other), acc)
    assert out.count() == 4
    assert {r.sales for r in out.where("company_id = 8").collect()} == {None}


def test_largest_on_date_from_one_month_equals_the_whole_panel(spark, odd_dir):
    date = explore.LARGEST_DATE
    rows = sec.panel_input_rows(sec.typed_security_months(spark, odd_dir))
    one_month = explore.largest_on_date(sec.consolidate_share_classes(rows.where(F.col("month_end") == F.lit(date))), date)
    whole = explore.largest_on_date(sec.security_panel(spark, odd_dir), date).toPandas()
    assert len(whole) > 0
    assert_same_rows(one_month.toPandas(), whole, ["company_id"])
    # After the panel stage is built, the job reads it back instead.
    assert_same_rows(explore.largest_companies_on_date(spark, odd_dir).toPandas(), whole, ["company_id"])
