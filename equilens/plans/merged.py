"""The merged company-month panel: security months carrying the latest known accounts.

Accounts attach to the security month with the same period end; every
column (accounts and market alike) then holds its company's latest non-null
value, however old. An accounts quarter without a security row in the same
month never attaches.

Plan shape: instead of a join followed by a window (two shuffles, one on
(company_id, month_end) and one on company_id), both sides are unioned and
one window partitioned by company_id, ordered by (month_end, side), marks
the accounts rows that have a security row in their month and fills every
column forward. Both stages are clustered by company, so nothing is shuffled;
a company holds at most one security row per month plus one accounts row per
quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.operators.quality import size_summary
from equilens.plans import fundamentals as fund
from equilens.plans import securities as sec
from equilens.plans import stagecache
from equilens.sources.stages import write_stage

KEY = ["company_id", "month_end"]
# Accounts columns whose names clash with security columns get this suffix.
CLASHES = ("company_name", "security_id", "exchange_code")
SUFFIX = "_accounts"

SECURITY_SIDE = sec.PANEL_COLUMNS[2:] + sec.FEATURE_COLUMNS
ACCOUNTS_SOURCE = fund.NON_KEY_COLUMNS + ["missing_count", "market_cap_accounts", "book_equity"]
ACCOUNTS_SIDE = [c + SUFFIX if c in CLASHES else c for c in ACCOUNTS_SOURCE]
MERGED_COLUMNS = KEY + SECURITY_SIDE + ACCOUNTS_SIDE
RAW_TABLES = (sec.RAW_TABLE, fund.RAW_TABLE)


def merge_panels(securities: DataFrame, accounts: DataFrame) -> DataFrame:
    """As-of merge of the security panel (with features) and the accounts panel (with features).

    One output row per security row; the row count never changes and no
    value crosses companies.
    """
    # Spark keeps the stages' partitioning through the union only if the key is a column made here on both sides.
    key = [F.col(c).alias(c) for c in KEY]
    # A struct that is NULL takes no room, so the sort holds each row with the columns of its own side only.
    left = securities.select(*key, F.lit(1).alias("_side"), F.struct(*SECURITY_SIDE).alias("_security"))
    renamed = [F.col(src).alias(dst) for src, dst in zip(ACCOUNTS_SOURCE, ACCOUNTS_SIDE)]
    right = accounts.select(*key, F.lit(0).alias("_side"), F.struct(*renamed).alias("_accounts"))
    both = left.unionByName(right, allowMissingColumns=True)
    w = Window.partitionBy("company_id").orderBy("month_end", "_side")
    matched = (F.lead("month_end").over(w) == F.col("month_end")) & (F.lead("_side").over(w) == 1)
    masked = both.withColumn("_keep", (F.col("_side") == 1) | F.coalesce(matched, F.lit(False)))
    grow = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = {c: F.col(f"_security.{c}") for c in SECURITY_SIDE}
    values |= {c: F.when(F.col("_keep"), F.col(f"_accounts.{c}")) for c in ACCOUNTS_SIDE}
    filled = masked.select(*KEY, "_side", *[F.last(v, ignorenulls=True).over(grow).alias(c) for c, v in values.items()])
    return filled.where(F.col("_side") == 1).select(*MERGED_COLUMNS)


def build_merged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the merged panel stage from both raw tables; return it read back."""
    merged = merge_panels(
        sec.security_features_stage(spark, data_dir), fund.fundamentals_features_stage(spark, data_dir)
    )
    out = write_stage(merged, "merged_panel", data_dir, cluster_by=KEY)
    stagecache.remember(spark, data_dir, "merged_panel", RAW_TABLES, out)
    return out


def merged_panel_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged panel stage, built once per application and input."""
    return stagecache.stage_or_build(spark, data_dir, "merged_panel", RAW_TABLES, build_merged_panel)


def merged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged company-month panel (rebuilt and written as a stage)."""
    return build_merged_panel(spark, data_dir)


def stage_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, column, cell and NULL counts of the raw tables and the three stages, with key checks."""
    parts = [
        size_summary(sec.raw_security_months(spark, data_dir), "security_months"),
        size_summary(fund.raw_account_quarters(spark, data_dir), "account_quarters"),
        size_summary(sec.security_panel_stage(spark, data_dir).select(*sec.PANEL_COLUMNS), "security_panel", KEY),
        size_summary(fund.fundamentals_panel_stage(spark, data_dir).select(*fund.PANEL_COLUMNS), "fundamentals_panel", KEY),
        size_summary(merged_panel_stage(spark, data_dir), "merged_panel", KEY),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The merge stated literally: a left join on company and month, then every
# column filled forward within the company.

def _merged_sql() -> str:
    from equilens.plans.fundamentals import FUNDAMENTALS_FEATURES_PANEL_SQL
    from equilens.plans.securities import SECURITY_FEATURES_PANEL_SQL

    accounts = ", ".join(f"a.{src} AS {dst}" for src, dst in zip(ACCOUNTS_SOURCE, ACCOUNTS_SIDE))
    security = ", ".join(f"s.{c}" for c in SECURITY_SIDE)
    filled = ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in SECURITY_SIDE + ACCOUNTS_SIDE)
    return (
        f"WITH s AS ({SECURITY_FEATURES_PANEL_SQL}), a AS ({FUNDAMENTALS_FEATURES_PANEL_SQL}), "
        f"j AS (SELECT s.company_id, s.month_end, {security}, {accounts} "
        f"FROM s LEFT JOIN a ON s.company_id = a.company_id AND s.month_end = a.month_end) "
        f"SELECT company_id, month_end, {filled} FROM j "
        f"WINDOW w AS (PARTITION BY company_id ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )


MERGED_PANEL_SQL = _merged_sql()


def _size_report_sql() -> str:
    from equilens.plans.fundamentals import FUNDAMENTALS_PANEL_SQL
    from equilens.plans.securities import SECURITY_PANEL_SQL

    def part(name: str, source: str, ncols: str, keyed: bool) -> str:
        nulls = (
            f"(SELECT CAST(coalesce(sum(v), 0) AS BIGINT) FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {source}) "
            "ON COLUMNS(*) INTO NAME k VALUE v))"
        )
        unique = (
            f"(SELECT count(*) = count(DISTINCT (company_id, month_end)) FROM {source})" if keyed else "CAST(NULL AS BOOLEAN)"
        )
        return (
            f"SELECT '{name}' AS dataset, (SELECT count(*) FROM {source}) AS row_count, {ncols} AS column_count, "
            f"(SELECT count(*) FROM {source}) * {ncols} AS cell_count, {nulls} AS null_cells, {unique} AS key_unique"
        )

    def raw_columns(table: str) -> str:
        return f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{table}')"

    return (
        f"WITH sp AS ({SECURITY_PANEL_SQL}), fp AS ({FUNDAMENTALS_PANEL_SQL}), mp AS ({MERGED_PANEL_SQL}) "
        + " UNION ALL ".join(
            [
                part("security_months", "security_months", raw_columns("security_months"), False),
                part("account_quarters", "account_quarters", raw_columns("account_quarters"), False),
                part("security_panel", "sp", str(12), True),
                part("fundamentals_panel", "fp", str(44), True),
                part("merged_panel", "mp", str(len(MERGED_COLUMNS)), True),
            ]
        )
    )


STAGE_SIZE_REPORT_SQL = _size_report_sql()
