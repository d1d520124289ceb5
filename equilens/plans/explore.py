"""Exploration: largest companies, ticker lookup, company histories and cap reconciliation.

Ticker requests are a short list from analysts. They are broadcast when the
list is below ``BROADCAST_ROWS`` rows (counted first); a longer list is
joined with an ordinary shuffle join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.functions.columns import safe_divide
from equilens.operators.topk import first_known, largest, last_known
from equilens.plans import merged, securities, stagecache
from equilens.sources.tables import read_table

LARGEST_DATE = dt.date(2018, 1, 31)
LARGEST_K = 5
REQUESTS_TABLE = "ticker_requests"
BROADCAST_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def largest_on_date(panel: DataFrame, date: dt.date = LARGEST_DATE, k: int = LARGEST_K) -> DataFrame:
    """The k largest companies by combined cap on one month end; ties to the smaller company id."""
    rows = panel.where(F.col("month_end") == F.lit(date)).select("company_id", "company_name", "market_cap")
    return largest(rows, "market_cap", k, "company_id")


def ticker_candidate_table(requests: DataFrame, panel: DataFrame, small: bool | None = None) -> DataFrame:
    """Per request and company that ever used the ticker: last month and last known name and cap under it.

    A ticker matches only its exact text (case and blanks matter).
    """
    rows = panel.select("company_id", "month_end", "ticker", "company_name", "market_cap")
    req = requests.select("request_id", "ticker")
    if small is None:
        small = is_small(req)
    matched = rows.join(F.broadcast(req) if small else req, "ticker")
    return matched.groupBy("request_id", "ticker", "company_id").agg(
        F.max("month_end").alias("last_month"),
        last_known("company_name", "month_end").alias("company_name"),
        last_known("market_cap", "month_end").alias("market_cap"),
    ).select("request_id", "ticker", "company_id", "last_month", "company_name", "market_cap")


def first_values_by_ticker(requests: DataFrame, panel: DataFrame, small: bool | None = None) -> DataFrame:
    """Per request and company that ever used the ticker: first month and first known values under it."""
    values = ["company_name", "exchange_code", "price", "market_cap"]
    requests = requests.select("request_id", "ticker")
    small = is_small(requests) if small is None else small
    matched = panel.select("company_id", "month_end", "ticker", *values).join(_maybe_broadcast(requests, small), "ticker")
    return matched.groupBy("request_id", "ticker", "company_id").agg(
        F.min("month_end").alias("first_month"), *[first_known(c, "month_end").alias(c) for c in values]
    )


def resolve_tickers(candidates: DataFrame) -> DataFrame:
    """Per request, the candidate that held the ticker most recently; ties to the smaller company id."""
    order = F.struct(F.col("last_month"), -F.col("company_id"))
    picked = candidates.groupBy("request_id").agg(
        F.max_by(F.struct("ticker", "company_id", "company_name"), order).alias("_r")
    )
    return picked.select("request_id", "_r.ticker", "_r.company_id", "_r.company_name")


def first_last_values(panel: DataFrame) -> DataFrame:
    """Per company: first and last month, and first and last known name, ticker, exchange and cap."""
    aggs = [F.min("month_end").alias("first_month"), F.max("month_end").alias("last_month")]
    for c in ("company_name", "ticker", "exchange_code", "market_cap"):
        aggs += [first_known(c, "month_end").alias(f"first_{c}"), last_known(c, "month_end").alias(f"last_{c}")]
    return panel.groupBy("company_id").agg(*aggs)


def _resolved(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, bool]:
    panel = merged.merged_panel_stage(spark, data_dir)
    requests = read_table(spark, data_dir, REQUESTS_TABLE)
    small = is_small(requests)
    # One resolved row per request at most, so the request count bounds it.
    return panel, resolve_tickers(ticker_candidate_table(requests, panel, small)), small


# ---------------------------------------------------------------- jobs

def panel_on_date(spark: SparkSession, data_dir: str, date: dt.date) -> DataFrame:
    """The security panel rows of one month end.

    Reads the panel stage when this application already built it.
    Otherwise only that month's raw rows are consolidated: share classes are
    combined within a company-month, so this equals slicing the whole panel
    while shuffling one month instead of the full history.
    """
    stage = stagecache.built_stage(spark, data_dir, "security_panel", (securities.RAW_TABLE,))
    if stage is not None:
        return stage.where(F.col("month_end") == F.lit(date))
    rows = securities.panel_input_rows(securities.typed_security_months(spark, data_dir))
    return securities.consolidate_share_classes(rows.where(F.col("month_end") == F.lit(date)))


def largest_companies_on_date(spark: SparkSession, data_dir: str, date: dt.date = LARGEST_DATE) -> DataFrame:
    """The five largest companies on one month end (default 2018-01-31) by combined market cap."""
    return largest_on_date(panel_on_date(spark, data_dir, date), date)


def ticker_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company that ever used each requested ticker, with its last values under it."""
    panel = merged.merged_panel_stage(spark, data_dir)
    return ticker_candidate_table(read_table(spark, data_dir, REQUESTS_TABLE), panel)


def ticker_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company that ever used each requested ticker, with its first values under it."""
    panel = securities.security_panel_stage(spark, data_dir)
    return first_values_by_ticker(read_table(spark, data_dir, REQUESTS_TABLE), panel)


def ticker_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested ticker's most recent holder."""
    return _resolved(spark, data_dir)[1]


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly chart data of each requested ticker's company: all its months."""
    panel, resolved, small = _resolved(spark, data_dir)
    rows = panel.select("company_id", "month_end", "cumulative_return", "market_cap", "turnover", "price", "volume")
    return rows.join(_maybe_broadcast(resolved.select("request_id", "company_id"), small), "company_id").select(
        "request_id", "month_end", "company_id", "cumulative_return", "market_cap", "turnover", "price", "volume"
    )


def cap_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security-side and accounts-side caps of each requested ticker's company, with their ratio."""
    panel, resolved, small = _resolved(spark, data_dir)
    rows = panel.select("company_id", "month_end", "market_cap", "market_cap_accounts")
    joined = rows.join(_maybe_broadcast(resolved.select("request_id", "company_id"), small), "company_id")
    return joined.select(
        "request_id", "month_end", "company_id", "market_cap", "market_cap_accounts",
        safe_divide(F.col("market_cap_accounts"), F.col("market_cap")).alias("cap_ratio"),
    )


def company_first_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, its first and last month and first and last known descriptors."""
    return first_last_values(securities.security_panel_stage(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _explore_sql() -> dict[str, str]:
    from equilens.plans.merged import MERGED_PANEL_SQL

    candidates = (
        f"WITH m AS ({MERGED_PANEL_SQL}), "
        "cand AS (SELECT r.request_id, r.ticker, m.company_id, max(m.month_end) AS last_month, "
        "arg_max(m.company_name, m.month_end) FILTER (WHERE m.company_name IS NOT NULL) AS company_name, "
        "arg_max(m.market_cap, m.month_end) FILTER (WHERE m.market_cap IS NOT NULL) AS market_cap "
        "FROM ticker_requests r JOIN m ON m.ticker = r.ticker GROUP BY r.request_id, r.ticker, m.company_id), "
        "res AS (SELECT request_id, ticker, company_id, company_name FROM (SELECT *, row_number() OVER "
        "(PARTITION BY request_id ORDER BY last_month DESC, company_id) AS rk FROM cand) WHERE rk = 1) "
    )
    return {
        "ticker_candidates": candidates + "SELECT * FROM cand",
        "ticker_resolution": candidates + "SELECT * FROM res",
        "company_history": candidates + "SELECT res.request_id, m.month_end, m.company_id, m.cumulative_return, "
        "m.market_cap, m.turnover, m.price, m.volume FROM res JOIN m ON m.company_id = res.company_id",
        "cap_reconciliation": candidates + "SELECT res.request_id, m.month_end, m.company_id, m.market_cap, "
        "m.market_cap_accounts, CASE WHEN m.market_cap <> 0 THEN m.market_cap_accounts / m.market_cap END AS cap_ratio "
        "FROM res JOIN m ON m.company_id = res.company_id",
    }


def _first_values_sql() -> str:
    first = ", ".join(
        f"arg_min({c}, month_end) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in ("company_name", "exchange_code", "price", "market_cap")
    )
    return (
        f"SELECT request_id, ticker, company_id, min(month_end) AS first_month, {first} "
        f"FROM ticker_requests JOIN ({securities.SECURITY_PANEL_SQL}) USING (ticker) GROUP BY ALL"
    )


TICKER_FIRST_VALUES_SQL = _first_values_sql()
EXPLORE_SQL = _explore_sql()
TICKER_CANDIDATES_SQL = EXPLORE_SQL["ticker_candidates"]
TICKER_RESOLUTION_SQL = EXPLORE_SQL["ticker_resolution"]
COMPANY_HISTORY_SQL = EXPLORE_SQL["company_history"]
CAP_RECONCILIATION_SQL = EXPLORE_SQL["cap_reconciliation"]
