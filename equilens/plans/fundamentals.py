"""Quarterly company accounts: typing, record selection, quarterly flows and features.

A company and period end can carry several competing records. The panel
keeps the most complete one, then turns the year-to-date cash-flow items
into quarterly amounts within each company and fiscal year.

Partitioning: record selection is one aggregation keyed by (company_id,
month_end) with partial aggregation; the flow step is a window over
(company_id, fiscal_year), at most four rows per partition key.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.functions.columns import finite, month_end_from_text, nulls_in_row
from equilens.operators.quality import (
    checked_continuity,
    column_differences,
    continuity_report,
    duplicate_keys,
    raise_if_repeated,
)
from equilens.plans import stagecache
from equilens.sources.stages import write_stage
from equilens.sources.tables import read_table

log = logging.getLogger(__name__)

RAW_TABLE = "account_quarters"
KEY = ["company_id", "month_end"]

# Identifier and text columns: source name -> panel name, in panel order.
IDENTIFIERS = [
    ("gvkey", "filer_id"),
    ("lpermno", "security_id"),
    ("fyearq", "fiscal_year"),
    ("fqtr", "fiscal_quarter"),
    ("conm", "company_name"),
    ("curcdq", "currency"),
    ("rdq", "report_date"),
    ("naics", "sector_code"),
    ("exchg", "exchange_code"),
]
TEXT_COLUMNS = {"company_name", "currency", "report_date"}

# The 32 account measures: source name -> panel name, in source column order.
MEASURES = [
    ("atq", "assets"),
    ("ceqq", "common_equity"),
    ("seqq", "shareholder_equity"),
    ("pstkrq", "preferred_equity"),
    ("ltq", "liabilities"),
    ("txditcq", "deferred_tax"),
    ("dlttq", "long_debt"),
    ("dlcq", "short_debt"),
    ("cheq", "cash"),
    ("saleq", "sales"),
    ("cogsq", "cogs"),
    ("xsgaq", "sga"),
    ("dpq", "depreciation"),
    ("oibdpq", "ebitda"),
    ("oiadpq", "ebit"),
    ("xintq", "interest"),
    ("txpq", "taxes_payable"),
    ("niq", "net_income"),
    ("epsfiq", "eps_raw"),
    ("epsfxq", "eps_adjusted"),
    ("oancfy", "operating_cash_flow"),
    ("fincfy", "financing_cash_flow"),
    ("dltisy", "debt_issued"),
    ("dltry", "debt_retired"),
    ("dvy", "dividends"),
    ("capxy", "capex"),
    ("aqcy", "acquisitions"),
    ("cshopq", "shares_repurchased"),
    ("prcraq", "repurchase_price"),
    ("cshoq", "reported_shares"),
    ("prccq", "reported_price"),
    ("cshfdq", "diluted_shares"),
]

# Year-to-date flows: the measures whose source names end in "y".
FLOWS = [name for src, name in MEASURES if src.endswith("y")]

NON_KEY_COLUMNS = [name for _, name in IDENTIFIERS] + [name for _, name in MEASURES]
TYPED_COLUMNS = KEY + NON_KEY_COLUMNS
PANEL_COLUMNS = TYPED_COLUMNS + ["missing_count"]
FEATURE_COLUMNS = ["shareholder_equity", "market_cap_accounts", "book_equity"]


# ---------------------------------------------------------------- typing

def type_account_quarters(raw: DataFrame) -> DataFrame:
    """Rename and type raw account rows; one output row per input row.

    The period end is read as yyyy/MM/dd and rolled to its month end (other
    text gives NULL, the row stays). Measures are doubles with non-finite
    values as NULL; text is kept exactly.
    """
    cols = [
        F.col("lpermco").cast("long").alias("company_id"),
        F.last_day(F.try_to_date(F.col("datadate"), "yyyy/MM/dd")).alias("month_end"),
    ]
    for src, name in IDENTIFIERS:
        c = F.col(src)
        cols.append((c.cast("string") if name in TEXT_COLUMNS else c.cast("long")).alias(name))
    for src, name in MEASURES:
        cols.append(finite(F.col(src).cast("double")).alias(name))
    return raw.select(*cols)


# ---------------------------------------------------------------- record selection

def ranked_records(typed: DataFrame) -> DataFrame:
    """Rows with a company and period end; of those with equal ones, the least ``record_order`` is kept.

    ``record_order`` holds every value of its record once, so the least one is also the kept record.
    """
    rows = typed.where(F.col("company_id").isNotNull() & F.col("month_end").isNotNull()).withColumn(
        "missing_count", nulls_in_row(NON_KEY_COLUMNS)
    )
    order_parts: list[Column] = [F.col("missing_count"), F.col("security_id"), F.col("filer_id")]
    for _, c in IDENTIFIERS:
        if c not in ("security_id", "filer_id"):
            order_parts.extend([F.col(c).isNull().alias(f"no_{c}"), F.col(c)])
    # NaN sorts after all numbers, and typed measures are never NaN, so it stands for NULL.
    order_parts.extend(F.coalesce(c, F.lit(float("nan"))).alias(c) for _, c in MEASURES)
    return rows.withColumn("record_order", F.struct(*order_parts))


def kept_record_aggregate(typed: DataFrame) -> DataFrame:
    """(company_id, month_end, _r) where _r is the kept record as a struct; also runs as a streaming aggregation."""
    least = ranked_records(typed).groupBy(*KEY).agg(F.min("record_order").alias("_o"))
    measures = {name for _, name in MEASURES}
    values = {c: F.col(f"_o.{c}") for c in NON_KEY_COLUMNS + ["missing_count"]}
    value = F.struct(*[(F.when(~F.isnan(v), v) if c in measures else v).alias(c) for c, v in values.items()])
    return least.select(*KEY, value.alias("_r"))


def unpack_kept(kept: DataFrame) -> DataFrame:
    return kept.select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in NON_KEY_COLUMNS + ["missing_count"]])


def most_complete_records(typed: DataFrame) -> DataFrame:
    """Keep, per company and period end, the record with the fewest NULLs.

    ``missing_count`` counts NULLs among the 41 non-key columns. Ties go to
    the smallest security id, then the smallest filer id, then the smaller
    value in the first differing column (NULLs last), so the choice never
    depends on input order. Identical repeats cannot change the choice.
    One aggregation with partial aggregation; no window.
    """
    return unpack_kept(kept_record_aggregate(typed))


def quarterly_flows(df: DataFrame, group: list[str], order: list[str], flows: list[str] = FLOWS) -> DataFrame:
    """Turn year-to-date flows into quarterly amounts within ``group`` in ``order``.

    A flow that is NULL throughout its group stays NULL. Otherwise NULLs
    count as 0, the first row keeps its value and later rows are differences
    (10, 25, NULL, 60 give 10, 15, -25, 60). Rows with a NULL in a group
    column get NULL flows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grouped = F.lit(True)
    for g in group:
        grouped = grouped & F.col(g).isNotNull()
    out = {}
    for c in flows:
        z = F.coalesce(F.col(c), F.lit(0.0))
        diff = z - F.lag(z, 1, 0.0).over(w)
        out[c] = F.when(grouped & (F.count(F.col(c)).over(whole) > 0), diff)
    return df.withColumns(out)


def panel_from_kept(kept: DataFrame) -> DataFrame:
    """Quarterly flows within company and fiscal year, in period-end order."""
    return quarterly_flows(kept, ["company_id", "fiscal_year"], ["month_end"]).select(*PANEL_COLUMNS)


def add_fundamentals_features(panel: DataFrame) -> DataFrame:
    """Accounts market cap (billions), filled shareholder equity and book equity."""
    se = F.coalesce(
        F.col("shareholder_equity"),
        F.col("common_equity") + F.col("preferred_equity"),
        F.col("assets") - F.col("liabilities"),
    )
    with_se = panel.withColumn("shareholder_equity", se)
    return with_se.withColumns(
        {
            "market_cap_accounts": finite(F.col("reported_price") * F.col("reported_shares") / F.lit(1e3)),
            "book_equity": F.col("shareholder_equity") + F.col("deferred_tax") - F.col("preferred_equity"),
        }
    )


# ---------------------------------------------------------------- jobs

def raw_account_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def typed_account_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw account row, typed and renamed."""
    return type_account_quarters(raw_account_quarters(spark, data_dir))


def fundamentals_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-quarters with more than one account record, with their record counts."""
    return duplicate_keys(typed_account_quarters(spark, data_dir), KEY)


def fundamentals_column_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For company-quarters with competing records: the columns that differ and their distinct counts."""
    typed = typed_account_quarters(spark, data_dir).where(
        F.col("company_id").isNotNull() & F.col("month_end").isNotNull()
    )
    return column_differences(typed, KEY, NON_KEY_COLUMNS)


def checked_fundamentals_panel(typed: DataFrame, data_dir: str) -> DataFrame:
    """Build, write and check the fundamentals panel of typed records; return it read back."""
    # Laid out by company as the stage will be, the records are shuffled once for the flows and the stage.
    kept = most_complete_records(typed)
    kept = kept.repartition(int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions")), "company_id")
    panel = write_stage(panel_from_kept(kept), "fundamentals_panel", data_dir, cluster_by=KEY)
    report, checks = checked_continuity(panel, "company_id", "month_end", 3, "fundamentals_panel_checks")
    write_stage(report, "fundamentals_panel_gaps", data_dir)
    gapped = raise_if_repeated(checks, KEY, "fundamentals panel")
    log.info("fundamentals panel: %d companies with gaps over three months", gapped)
    return panel


def build_fundamentals_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked panel of the raw table, published to later jobs."""
    panel = checked_fundamentals_panel(typed_account_quarters(spark, data_dir), data_dir)
    stagecache.remember(spark, data_dir, "fundamentals_panel", (RAW_TABLE,), panel)
    return panel


def fundamentals_panel_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stagecache.stage_or_build(spark, data_dir, "fundamentals_panel", (RAW_TABLE,), build_fundamentals_panel)


def fundamentals_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company-quarter accounts panel (rebuilt and written as a stage)."""
    return build_fundamentals_panel(spark, data_dir).select(*PANEL_COLUMNS)


def build_fundamentals_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = add_fundamentals_features(fundamentals_panel_stage(spark, data_dir))
    out = write_stage(features, "fundamentals_features", data_dir, cluster_by=KEY)
    stagecache.remember(spark, data_dir, "fundamentals_features", (RAW_TABLE,), out)
    return out


def fundamentals_features_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stagecache.stage_or_build(spark, data_dir, "fundamentals_features", (RAW_TABLE,), build_fundamentals_features)


def fundamentals_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts features, written with the panel as a stage."""
    return build_fundamentals_features(spark, data_dir).select(*KEY, *FEATURE_COLUMNS)


def fundamentals_continuity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies of the fundamentals panel whose period ends are more than three months apart."""
    return continuity_report(fundamentals_panel_stage(spark, data_dir), "company_id", "month_end", 3)


def ytd_to_quarterly_by_filer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly flows sequenced by accounts filer and fiscal year instead of by company."""
    kept = most_complete_records(typed_account_quarters(spark, data_dir))
    out = quarterly_flows(kept, ["filer_id", "fiscal_year"], ["month_end", "company_id"])
    return out.select(*KEY, "filer_id", "fiscal_year", *FLOWS)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the accounts jobs over the raw table, used by the
# tests to check the Spark plans.

_TEXT_SOURCES = {src for src, name in IDENTIFIERS if name in TEXT_COLUMNS}

TYPED_ACCOUNT_QUARTERS_SQL = (
    "SELECT lpermco AS company_id, last_day(CAST(try_strptime(datadate, '%Y/%m/%d') AS DATE)) AS month_end, "
    + ", ".join(f"{src} AS {name}" for src, name in IDENTIFIERS)
    + ", "
    + ", ".join(f"CASE WHEN isfinite({src}) THEN {src} END AS {name}" for src, name in MEASURES)
    + " FROM account_quarters"
)

FUNDAMENTALS_DUPLICATE_KEYS_SQL = f"""
WITH typed AS ({TYPED_ACCOUNT_QUARTERS_SQL})
SELECT company_id, month_end, count(*) AS row_count
FROM typed WHERE company_id IS NOT NULL AND month_end IS NOT NULL
GROUP BY company_id, month_end HAVING count(*) > 1
"""

_KEPT_SQL = (
    f"WITH typed AS ({TYPED_ACCOUNT_QUARTERS_SQL}), "
    "counted AS (SELECT *, "
    + " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in NON_KEY_COLUMNS)
    + " AS missing_count FROM typed WHERE company_id IS NOT NULL AND month_end IS NOT NULL), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY company_id, month_end ORDER BY missing_count, security_id, filer_id, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in NON_KEY_COLUMNS)
    + ") AS rk FROM counted), "
    "kept AS (SELECT * EXCLUDE (rk) FROM ranked WHERE rk = 1)"
)


def _flows_sql(group: str, order: str) -> str:
    parts = []
    for c in FLOWS:
        parts.append(
            f"CASE WHEN {' AND '.join(g + ' IS NOT NULL' for g in group.split(', '))} "
            f"AND count({c}) OVER (PARTITION BY {group}) > 0 "
            f"THEN coalesce({c}, 0) - coalesce(lag(coalesce({c}, 0)) OVER (PARTITION BY {group} ORDER BY {order}), 0) END AS {c}"
        )
    return ", ".join(parts)


FUNDAMENTALS_PANEL_SQL = (
    _KEPT_SQL
    + " SELECT "
    + ", ".join(
        (c if c not in FLOWS else f"flows.{c}") for c in PANEL_COLUMNS
    ).replace("flows.", "")
    + " FROM (SELECT * EXCLUDE ("
    + ", ".join(FLOWS)
    + "), "
    + _flows_sql("company_id, fiscal_year", "month_end")
    + " FROM kept) AS flows"
)

FUNDAMENTALS_FEATURES_PANEL_SQL = f"""
WITH panel AS ({FUNDAMENTALS_PANEL_SQL}),
filled AS (
  SELECT * REPLACE (coalesce(shareholder_equity, common_equity + preferred_equity, assets - liabilities) AS shareholder_equity)
  FROM panel
)
SELECT *, reported_price * reported_shares / 1e3 AS market_cap_accounts,
  shareholder_equity + deferred_tax - preferred_equity AS book_equity
FROM filled
"""

FUNDAMENTALS_FEATURES_SQL = f"""
SELECT company_id, month_end, shareholder_equity, market_cap_accounts, book_equity
FROM ({FUNDAMENTALS_FEATURES_PANEL_SQL})
"""

FUNDAMENTALS_CONTINUITY_REPORT_SQL = f"""
WITH gaps AS (
  SELECT company_id, month_end,
    (year(month_end) * 12 + month(month_end))
      - lag(year(month_end) * 12 + month(month_end)) OVER (PARTITION BY company_id ORDER BY month_end) AS gap
  FROM ({FUNDAMENTALS_PANEL_SQL})
)
SELECT company_id, max(gap) AS largest_gap, count(*) FILTER (WHERE gap > 3) AS gap_count,
  min(month_end) AS first_month, max(month_end) AS last_month
FROM gaps GROUP BY company_id HAVING count(*) FILTER (WHERE gap > 3) > 0
"""

YTD_TO_QUARTERLY_BY_FILER_SQL = (
    _KEPT_SQL
    + " SELECT company_id, month_end, filer_id, fiscal_year, "
    + ", ".join(
        f"CASE WHEN filer_id IS NOT NULL AND fiscal_year IS NOT NULL AND count({c}) OVER (PARTITION BY filer_id, fiscal_year) > 0 "
        f"THEN coalesce({c}, 0) - coalesce(lag(coalesce({c}, 0)) OVER (PARTITION BY filer_id, fiscal_year ORDER BY month_end, company_id), 0) END AS {c}"
        for c in FLOWS
    )
    + " FROM kept"
)

FUNDAMENTALS_COLUMN_DIFFERENCES_SQL = (
    f"WITH typed AS ({TYPED_ACCOUNT_QUARTERS_SQL}), "
    "k AS (SELECT *, count(*) OVER (PARTITION BY company_id, month_end) AS n_rows FROM typed "
    "WHERE company_id IS NOT NULL AND month_end IS NOT NULL), m AS (SELECT * FROM k WHERE n_rows > 1) "
    + " UNION ALL ".join(
        f"SELECT company_id, month_end, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, "
        f"count(*) > count({c}) AS has_null FROM m GROUP BY company_id, month_end HAVING count(DISTINCT {c}) >= 2"
        for c in NON_KEY_COLUMNS
    )
)
