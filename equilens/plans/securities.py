"""Monthly security file: typing, share-class consolidation, features and checks.

The raw file has one row per share class (security) and month. The panel
has one row per company and month: share classes are combined, with
descriptors taken from the largest class, caps summed and returns
cap-weighted.

Partitioning: repeated copies of a row are collapsed by the partial
aggregate of the de-duplication before anything is shuffled, and share
classes are combined by one aggregation whose partial aggregates (counts,
sums, max_by) also run map-side before the exchange on (company_id,
month_end). A company-month with a great many copies or classes therefore
never reaches one task as raw rows. Per-company windows run only on the
consolidated panel, which has at most one row per company and month.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.functions.columns import (
    decimal_from_text,
    finite,
    log_return,
    month_end_from_text,
    safe_divide,
)
from equilens.operators.quality import checked_continuity, continuity_report, duplicate_keys, raise_if_repeated
from equilens.operators.windows import entity_window, rolling_mean_complete, running_sum_resuming
from equilens.plans import stagecache
from equilens.sources.stages import write_stage
from equilens.sources.tables import read_table

log = logging.getLogger(__name__)

RAW_TABLE = "security_months"
COMMON_SHARE_CODES = (10, 11)
KEY = ["company_id", "month_end"]

TYPED_COLUMNS = [
    "security_id", "company_id", "month_end", "share_code", "exchange_code", "company_name",
    "ticker", "share_class", "imputed_price", "price", "bid", "ask", "ret", "shares", "volume",
    "market_cap",
]

PANEL_COLUMNS = [
    "company_id", "month_end", "company_name", "security_id", "ticker", "price", "bid", "ask",
    "exchange_code", "market_cap", "ret", "volume",
]

FEATURE_COLUMNS = [
    "dollar_volume", "log_return", "cumulative_return", "dollar_volume_3m", "market_cap_3m", "turnover",
]


# ---------------------------------------------------------------- typing

def type_security_months(raw: DataFrame, more: Mapping[str, Column] | None = None) -> DataFrame:
    """Rename and type raw security rows; decode signed prices and apply split factors.

    One output row per input row. Bad dates and return codes become NULL and
    the row stays. price = |prc| / cfacpr, shares and volume are multiplied
    by cfacshr, and market_cap = shares x price / 1e6 is in billions (shares
    are in thousands). ``more`` adds columns by name, computed from the raw row.
    """
    prc = finite(F.col("prc"))
    price = safe_divide(F.abs(prc), finite(F.col("cfacpr")))
    share_factor = finite(F.col("cfacshr"))
    shares = finite(F.col("shrout").cast("double") * share_factor)
    volume = finite(F.col("vol").cast("double") * share_factor)
    typed = raw.select(
        F.col("permno").cast("long").alias("security_id"),
        F.col("permco").cast("long").alias("company_id"),
        month_end_from_text("datadate").alias("month_end"),
        F.col("shrcd").cast("long").alias("share_code"),
        F.col("exchcd").cast("long").alias("exchange_code"),
        F.col("comnam").alias("company_name"),
        F.col("ticker"),
        F.col("shrcls").alias("share_class"),
        F.coalesce(prc < 0, F.lit(False)).alias("imputed_price"),
        price.alias("price"),
        finite(F.col("bid")).alias("bid"),
        finite(F.col("ask")).alias("ask"),
        decimal_from_text("ret").alias("ret"),
        shares.alias("shares"),
        volume.alias("volume"),
        *[column.alias(name) for name, column in (more or {}).items()],
    )
    return typed.withColumn("market_cap", finite(F.col("shares") * F.col("price") / F.lit(1e6)))


def coercion_failures(raw: DataFrame) -> DataFrame:
    """Quarantine report: one row per raw row and cell that cannot be typed.

    Failing cells are a datadate that is no valid date, a return text that is
    not a decimal number (NULL and empty text are not failures) and a split
    factor equal to 0. One scan, no shuffle.
    """
    def text_failure(name: str) -> Column:
        c = F.col(name)
        bad = c.isNotNull() & (c != "") & decimal_from_text(c).isNull()
        return F.when(bad, F.struct(F.lit(name).alias("source_column"), c.alias("bad_value")))

    def zero_failure(name: str) -> Column:
        return F.when(
            F.col(name) == 0,
            F.struct(F.lit(name).alias("source_column"), F.lit("0").alias("bad_value")),
        )

    date_bad = F.when(
        month_end_from_text("datadate").isNull(),
        F.struct(F.lit("datadate").alias("source_column"), F.col("datadate").alias("bad_value")),
    )
    checks = F.array(date_bad, text_failure("ret"), text_failure("retx"), zero_failure("cfacpr"), zero_failure("cfacshr"))
    return (
        raw.select(
            F.col("permno").cast("long").alias("permno"),
            "datadate",
            F.explode(F.filter(checks, lambda e: e.isNotNull())).alias("_f"),
        )
        .select("permno", "datadate", "_f.source_column", "_f.bad_value")
    )


def common_shares(typed: DataFrame) -> DataFrame:
    """Rows of common shares (share codes 10 and 11)."""
    return typed.where(F.col("share_code").isin(*COMMON_SHARE_CODES))


# ---------------------------------------------------------------- consolidation

def _primary_order() -> Column:
    # Largest cap first, NULL caps last, then the smallest security id.
    cap = F.col("market_cap")
    return F.struct(cap.isNotNull(), F.coalesce(cap, F.lit(0.0)), -F.col("security_id"))


def combine_classes(distinct_rows: DataFrame) -> DataFrame:
    """Share-class combination of already de-duplicated rows, one row per company-month.

    Keeps months whose combined ret is NULL (the batch panel drops them; a
    stream needs them to remove a company-month). Uses only aggregates that
    also run as a streaming aggregation.
    """
    has_ret_cap = F.col("ret").isNotNull() & F.col("market_cap").isNotNull()
    has_vol_price = F.col("volume").isNotNull() & F.col("price").isNotNull()
    primary = F.max_by(
        F.struct(*[F.col(c) for c in ("company_name", "security_id", "ticker", "price", "bid", "ask",
                                         "exchange_code", "market_cap", "ret", "volume")]),
        _primary_order(),
    )
    agg = distinct_rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        primary.alias("_p"),
        F.sum(F.coalesce(F.col("market_cap"), F.lit(0.0))).alias("_cap_sum"),
        F.sum(F.when(has_ret_cap, F.col("ret") * F.col("market_cap"))).alias("_ret_num"),
        F.sum(F.when(has_ret_cap, F.col("market_cap"))).alias("_ret_den"),
        F.sum(F.when(has_vol_price, F.col("volume") * F.col("price"))).alias("_vol_num"),
    )
    single = F.col("_n") == 1

    def p(c: str) -> Column:
        return F.col(f"_p.{c}")

    ret = F.when(single, p("ret")).when(F.col("_ret_den") > 0, F.col("_ret_num") / F.col("_ret_den")).otherwise(p("ret"))
    volume = (
        F.when(single, p("volume"))
        .when(p("price") > 0, F.coalesce(F.col("_vol_num"), F.lit(0.0)) / p("price"))
        .otherwise(p("volume"))
    )
    return agg.select(
        "company_id",
        "month_end",
        p("company_name").alias("company_name"),
        p("security_id").alias("security_id"),
        p("ticker").alias("ticker"),
        p("price").alias("price"),
        p("bid").alias("bid"),
        p("ask").alias("ask"),
        p("exchange_code").alias("exchange_code"),
        F.when(single, p("market_cap")).otherwise(F.col("_cap_sum")).alias("market_cap"),
        finite(ret).alias("ret"),
        finite(volume).alias("volume"),
    )


def panel_input_rows(typed: DataFrame) -> DataFrame:
    """Typed rows that enter the panel: common shares with a month end."""
    return common_shares(typed).where(F.col("month_end").isNotNull())


def consolidate_share_classes(rows: DataFrame) -> DataFrame:
    """Combine the share classes of each company and month into one row.

    ``rows`` are typed common-share rows with a month_end. Identical repeated
    rows count once. A company-month with one row passes through unchanged.
    Otherwise the primary class (largest cap) gives the descriptors, caps are
    summed with NULL as 0, ret is the cap-weighted mean over classes with a
    return and a cap (the primary's ret if that cap sum is not positive), and
    volume is the price-weighted volume expressed in primary-class shares.
    Months whose combined ret is NULL are dropped.
    """
    distinct_rows = rows.dropDuplicates()
    return combine_classes(distinct_rows).where(F.col("ret").isNotNull())


def consolidate_cap_weighted(rows: DataFrame) -> DataFrame:
    """Exploratory consolidation: ret and volume are both cap-weighted means.

    The primary is the class with the largest cap when that cap is positive
    (ties to the smallest security id), else the smallest security id. No
    company-month is dropped.
    """
    distinct_rows = rows.dropDuplicates()
    cap = F.col("market_cap")
    positive = F.coalesce(cap > 0, F.lit(False))
    order = F.struct(positive, F.when(positive, cap).otherwise(F.lit(0.0)), -F.col("security_id"))
    primary = F.max_by(
        F.struct(*[F.col(c) for c in ("company_name", "ticker", "price", "bid", "ask", "market_cap", "volume", "ret")]),
        order,
    )

    def weighted(c: str):
        ok = F.col(c).isNotNull() & cap.isNotNull()
        return (
            F.sum(F.when(ok, F.col(c) * cap)).alias(f"_{c}_num"),
            F.sum(F.when(ok, cap)).alias(f"_{c}_den"),
        )

    agg = distinct_rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        primary.alias("_p"),
        F.sum(F.coalesce(cap, F.lit(0.0))).alias("_cap_sum"),
        *weighted("ret"),
        *weighted("volume"),
    )
    single = F.col("_n") == 1

    def combined(c: str) -> Column:
        return finite(
            F.when(single, F.col(f"_p.{c}"))
            .when(F.col(f"_{c}_den") > 0, F.col(f"_{c}_num") / F.col(f"_{c}_den"))
            .otherwise(F.col(f"_p.{c}"))
        )

    return agg.select(
        "company_id",
        "month_end",
        F.col("_p.company_name").alias("company_name"),
        F.col("_p.ticker").alias("ticker"),
        F.col("_p.price").alias("price"),
        F.col("_p.bid").alias("bid"),
        F.col("_p.ask").alias("ask"),
        F.when(single, F.col("_p.market_cap")).otherwise(F.col("_cap_sum")).alias("market_cap"),
        combined("volume").alias("volume"),
        combined("ret").alias("ret"),
    )


# ---------------------------------------------------------------- features

def add_security_features(panel: DataFrame) -> DataFrame:
    """Dollar volume, log and cumulative returns and three-month turnover, per company in month order.

    All window columns share one partitioning and sort, so Spark evaluates
    them in one pass over each company's months.
    """
    w = entity_window("company_id", "month_end")
    with_basic = panel.withColumns(
        {
            "dollar_volume": finite(F.col("price") * F.col("volume") / F.lit(1e9)),
            "log_return": log_return(F.col("ret")),
        }
    )
    feats = with_basic.withColumns(
        {
            "cumulative_return": running_sum_resuming("log_return", w),
            "dollar_volume_3m": rolling_mean_complete("dollar_volume", w, 3),
            "market_cap_3m": rolling_mean_complete("market_cap", w, 3),
        }
    )
    return feats.withColumn("turnover", safe_divide(F.col("dollar_volume_3m"), F.col("market_cap_3m")))


# ---------------------------------------------------------------- jobs

def raw_security_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def typed_security_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw security row, typed and renamed."""
    return type_security_months(raw_security_months(spark, data_dir))


def security_coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed rows and, next to them, the report of cells that could not be typed."""
    raw = raw_security_months(spark, data_dir)
    write_stage(type_security_months(raw), "typed_security_months", data_dir)
    return write_stage(coercion_failures(raw), "security_coercion_failures", data_dir)


def duplicate_security_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-months with more than one common-share row, with their row counts."""
    return duplicate_keys(common_shares(typed_security_months(spark, data_dir)), KEY)


def split_by_row_count(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of company-months with one row, and of those with several, which need combining.

    Rows without a month end are single. ``row_count`` and ``part`` are added.
    Only the repeated keys are joined back, so most rows meet a small table.
    """
    repeated = duplicate_keys(rows, KEY)
    alone = F.when(F.col("month_end").isNotNull(), F.lit(1)).cast("long")
    single = rows.join(repeated, KEY, "left_anti").withColumns({"row_count": alone, "part": F.lit("single")})
    several = rows.join(repeated, KEY).withColumn("part", F.lit("several"))
    return single, several


def share_class_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common-share rows, each marked as its company-month's only row or one of several.

    Both parts are written as tables of their own.
    """
    rows = common_shares(typed_security_months(spark, data_dir)).select(*KEY, "security_id", "share_class", "market_cap", "ret")
    single, several = split_by_row_count(rows)
    single = write_stage(single, "single_class_months", data_dir)
    return single.unionByName(write_stage(several, "several_class_months", data_dir))


def checked_security_panel(typed: DataFrame, data_dir: str) -> DataFrame:
    """Build, write and check the security panel of typed rows; return it read back.

    Fails when company and month are not unique; writes the companies with
    gaps between months as a report and logs their number without failing.
    Both checks ride on the one job that writes the report.
    """
    panel = write_stage(consolidate_share_classes(panel_input_rows(typed)), "security_panel", data_dir, cluster_by=KEY)
    report, checks = checked_continuity(panel, "company_id", "month_end", 1, "security_panel_checks")
    write_stage(report, "security_panel_gaps", data_dir)
    gapped = raise_if_repeated(checks, KEY, "security panel")
    log.info("security panel: %d companies with gaps between months", gapped)
    return panel


def build_security_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked panel of the raw table, published to later jobs."""
    panel = checked_security_panel(typed_security_months(spark, data_dir), data_dir)
    stagecache.remember(spark, data_dir, "security_panel", (RAW_TABLE,), panel)
    return panel


def security_panel_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stagecache.stage_or_build(spark, data_dir, "security_panel", (RAW_TABLE,), build_security_panel)


def security_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company-month security panel (rebuilt and written as a stage)."""
    return build_security_panel(spark, data_dir).select(*PANEL_COLUMNS)


def build_security_features(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = security_panel_stage(spark, data_dir)
    out = write_stage(add_security_features(panel), "security_features", data_dir, cluster_by=KEY)
    stagecache.remember(spark, data_dir, "security_features", (RAW_TABLE,), out)
    return out


def security_features_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stagecache.stage_or_build(spark, data_dir, "security_features", (RAW_TABLE,), build_security_features)


def security_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security panel features, written with the panel as a stage."""
    return build_security_features(spark, data_dir).select("company_id", "month_end", *FEATURE_COLUMNS)


def security_continuity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies of the security panel with a gap of more than one month."""
    return continuity_report(security_panel_stage(spark, data_dir), "company_id", "month_end", 1)


def share_class_consolidation_capweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory cap-weighted share-class combination."""
    return consolidate_cap_weighted(panel_input_rows(typed_security_months(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the security jobs over the raw table, used by the
# tests to check the Spark plans.

TYPED_SECURITY_MONTHS_SQL = """
SELECT
  permno AS security_id,
  permco AS company_id,
  last_day(CAST(coalesce(try_strptime(datadate, '%Y/%m/%d'), try_strptime(datadate, '%Y-%m-%d')) AS DATE)) AS month_end,
  shrcd AS share_code,
  exchcd AS exchange_code,
  comnam AS company_name,
  ticker,
  shrcls AS share_class,
  coalesce(prc < 0, false) AS imputed_price,
  CASE WHEN cfacpr <> 0 THEN abs(prc) / cfacpr END AS price,
  bid,
  ask,
  CASE WHEN isfinite(try_cast(ret AS DOUBLE)) THEN try_cast(ret AS DOUBLE) END AS ret,
  shrout * cfacshr AS shares,
  vol * cfacshr AS volume,
  shrout * cfacshr * (CASE WHEN cfacpr <> 0 THEN abs(prc) / cfacpr END) / 1e6 AS market_cap
FROM security_months
"""

SECURITY_PANEL_SQL = f"""
WITH typed AS ({TYPED_SECURITY_MONTHS_SQL}),
rows AS (SELECT DISTINCT * FROM typed WHERE share_code IN (10, 11) AND month_end IS NOT NULL),
ranked AS (
  SELECT *,
    count(*) OVER k AS n_rows,
    row_number() OVER (PARTITION BY company_id, month_end ORDER BY market_cap DESC NULLS LAST, security_id) AS rk,
    sum(coalesce(market_cap, 0)) OVER k AS cap_sum,
    sum(CASE WHEN ret IS NOT NULL AND market_cap IS NOT NULL THEN ret * market_cap END) OVER k AS ret_num,
    sum(CASE WHEN ret IS NOT NULL AND market_cap IS NOT NULL THEN market_cap END) OVER k AS ret_den,
    sum(CASE WHEN volume IS NOT NULL AND price IS NOT NULL THEN volume * price END) OVER k AS vol_num
  FROM rows
  WINDOW k AS (PARTITION BY company_id, month_end)
),
combined AS (
  SELECT company_id, month_end, company_name, security_id, ticker, price, bid, ask, exchange_code,
    CASE WHEN n_rows = 1 THEN market_cap ELSE cap_sum END AS market_cap,
    CASE WHEN n_rows = 1 THEN ret WHEN ret_den > 0 THEN ret_num / ret_den ELSE ret END AS ret,
    CASE WHEN n_rows = 1 THEN volume WHEN price > 0 THEN coalesce(vol_num, 0) / price ELSE volume END AS volume
  FROM ranked WHERE rk = 1
)
SELECT * FROM combined WHERE ret IS NOT NULL
"""

SHARE_CLASS_SPLIT_SQL = f"""
WITH rows AS (SELECT * FROM ({TYPED_SECURITY_MONTHS_SQL}) WHERE share_code IN (10, 11)),
counted AS (SELECT *, CASE WHEN month_end IS NOT NULL THEN count(*) OVER (PARTITION BY company_id, month_end) END AS row_count FROM rows)
SELECT company_id, month_end, security_id, share_class, market_cap, ret, row_count,
  CASE WHEN row_count > 1 THEN 'several' ELSE 'single' END AS part
FROM counted
"""

SECURITY_FEATURES_PANEL_SQL = f"""
WITH panel AS ({SECURITY_PANEL_SQL}),
base AS (
  SELECT *, price * volume / 1e9 AS dollar_volume, CASE WHEN ret > -1 THEN ln(1 + ret) END AS log_return
  FROM panel
),
feats AS (
  SELECT *,
    CASE WHEN log_return IS NOT NULL THEN sum(log_return) OVER run END AS cumulative_return,
    CASE WHEN count(dollar_volume) OVER last3 = 3 THEN avg(dollar_volume) OVER last3 END AS dollar_volume_3m,
    CASE WHEN count(market_cap) OVER last3 = 3 THEN avg(market_cap) OVER last3 END AS market_cap_3m
  FROM base
  WINDOW run AS (PARTITION BY company_id ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         last3 AS (PARTITION BY company_id ORDER BY month_end ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT *, CASE WHEN market_cap_3m <> 0 THEN dollar_volume_3m / market_cap_3m END AS turnover
FROM feats
"""

SECURITY_FEATURES_SQL = f"""
SELECT company_id, month_end, dollar_volume, log_return, cumulative_return, dollar_volume_3m, market_cap_3m, turnover
FROM ({SECURITY_FEATURES_PANEL_SQL})
"""

SHARE_CLASS_CONSOLIDATION_CAPWEIGHTED_SQL = f"""
WITH typed AS ({TYPED_SECURITY_MONTHS_SQL}),
rows AS (SELECT DISTINCT * FROM typed WHERE share_code IN (10, 11) AND month_end IS NOT NULL),
ranked AS (
  SELECT *,
    count(*) OVER k AS n_rows,
    row_number() OVER (PARTITION BY company_id, month_end
      ORDER BY CASE WHEN market_cap > 0 THEN market_cap ELSE 0 END DESC, security_id) AS rk,
    sum(coalesce(market_cap, 0)) OVER k AS cap_sum,
    sum(CASE WHEN ret IS NOT NULL AND market_cap IS NOT NULL THEN ret * market_cap END) OVER k AS ret_num,
    sum(CASE WHEN ret IS NOT NULL AND market_cap IS NOT NULL THEN market_cap END) OVER k AS ret_den,
    sum(CASE WHEN volume IS NOT NULL AND market_cap IS NOT NULL THEN volume * market_cap END) OVER k AS vol_num,
    sum(CASE WHEN volume IS NOT NULL AND market_cap IS NOT NULL THEN market_cap END) OVER k AS vol_den
  FROM rows
  WINDOW k AS (PARTITION BY company_id, month_end)
)
SELECT company_id, month_end, company_name, ticker, price, bid, ask,
  CASE WHEN n_rows = 1 THEN market_cap ELSE cap_sum END AS market_cap,
  CASE WHEN n_rows = 1 THEN volume WHEN vol_den > 0 THEN vol_num / vol_den ELSE volume END AS volume,
  CASE WHEN n_rows = 1 THEN ret WHEN ret_den > 0 THEN ret_num / ret_den ELSE ret END AS ret
FROM ranked WHERE rk = 1
"""

SECURITY_COERCION_FAILURES_SQL = """
SELECT permno, datadate, 'datadate' AS source_column, datadate AS bad_value FROM security_months
WHERE coalesce(try_strptime(datadate, '%Y/%m/%d'), try_strptime(datadate, '%Y-%m-%d')) IS NULL
UNION ALL
SELECT permno, datadate, 'ret', ret FROM security_months
WHERE ret IS NOT NULL AND ret <> '' AND NOT coalesce(isfinite(try_cast(ret AS DOUBLE)), false)
UNION ALL
SELECT permno, datadate, 'retx', retx FROM security_months
WHERE retx IS NOT NULL AND retx <> '' AND NOT coalesce(isfinite(try_cast(retx AS DOUBLE)), false)
UNION ALL
SELECT permno, datadate, 'cfacpr', '0' FROM security_months WHERE cfacpr = 0
UNION ALL
SELECT permno, datadate, 'cfacshr', '0' FROM security_months WHERE cfacshr = 0
"""

LARGEST_COMPANIES_ON_DATE_SQL = f"""
SELECT company_id, company_name, market_cap FROM ({SECURITY_PANEL_SQL})
WHERE month_end = DATE '2018-01-31' AND market_cap IS NOT NULL
ORDER BY market_cap DESC, company_id LIMIT 5
"""

COMPANY_FIRST_LAST_VALUES_SQL = f"""
SELECT company_id, min(month_end) AS first_month, max(month_end) AS last_month,
  arg_min(company_name, month_end) FILTER (WHERE company_name IS NOT NULL) AS first_company_name,
  arg_max(company_name, month_end) FILTER (WHERE company_name IS NOT NULL) AS last_company_name,
  arg_min(ticker, month_end) FILTER (WHERE ticker IS NOT NULL) AS first_ticker,
  arg_max(ticker, month_end) FILTER (WHERE ticker IS NOT NULL) AS last_ticker,
  arg_min(exchange_code, month_end) FILTER (WHERE exchange_code IS NOT NULL) AS first_exchange_code,
  arg_max(exchange_code, month_end) FILTER (WHERE exchange_code IS NOT NULL) AS last_exchange_code,
  arg_min(market_cap, month_end) FILTER (WHERE market_cap IS NOT NULL) AS first_market_cap,
  arg_max(market_cap, month_end) FILTER (WHERE market_cap IS NOT NULL) AS last_market_cap
FROM ({SECURITY_PANEL_SQL}) GROUP BY company_id
"""

DUPLICATE_SECURITY_KEYS_SQL = f"""
WITH typed AS ({TYPED_SECURITY_MONTHS_SQL})
SELECT company_id, month_end, count(*) AS row_count
FROM typed
WHERE share_code IN (10, 11) AND company_id IS NOT NULL AND month_end IS NOT NULL
GROUP BY company_id, month_end
HAVING count(*) > 1
"""

SECURITY_CONTINUITY_REPORT_SQL = f"""
WITH panel AS ({SECURITY_PANEL_SQL}),
gaps AS (
  SELECT company_id, month_end,
    (year(month_end) * 12 + month(month_end))
      - lag(year(month_end) * 12 + month(month_end)) OVER (PARTITION BY company_id ORDER BY month_end) AS gap
  FROM panel
)
SELECT company_id, max(gap) AS largest_gap, count(*) FILTER (WHERE gap > 1) AS gap_count,
  min(month_end) AS first_month, max(month_end) AS last_month
FROM gaps GROUP BY company_id HAVING count(*) FILTER (WHERE gap > 1) > 0
"""
