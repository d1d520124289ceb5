"""Grouped top-1 and grouped user-function jobs.

``group_top_row`` is the native plan for the grouped top-1 workload;
``grouped_user_function`` runs the same selection as a user function per
group, so both paths can be timed and compared. ``grouped_series_transform``
runs the year-to-date differencing of the accounts as a user series
function per company and fiscal year.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.operators.grouped import apply_per_group, transform_per_group
from equilens.operators.topk import top_row_per_group
from equilens.plans import fundamentals as fund
from equilens.sources.tables import read_table

SAMPLES_TABLE = "group_samples"
SAMPLE_SCHEMA = "sample_id long, g1 long, data double"


def group_top_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole row holding each group's largest value; ties to the smaller sample id."""
    samples = read_table(spark, data_dir, SAMPLES_TABLE)
    return top_row_per_group(samples, ["g1"], "data", "sample_id", ["sample_id", "g1", "data"])


def top_row_of_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """User function: the row with the largest non-null data (ties to the smaller sample id)."""
    data = pdf["data"].to_numpy(dtype=np.float64)
    valid = ~np.isnan(data)
    if not valid.any():
        return pdf.iloc[0:0]
    best = data[valid].max()
    ids = pdf["sample_id"].to_numpy()
    ties = np.flatnonzero(valid & (data == best))
    pick = ties[np.argmin(ids[ties])]
    return pdf.iloc[pick : pick + 1]


def grouped_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a user function on each group of samples: here, the group's top row as a table.

    The top row of a group is the top row of the top rows of its parts, so
    the function is declared combinable and first runs on each task's part
    of a group; only those partial winners are shuffled.
    """
    samples = read_table(spark, data_dir, SAMPLES_TABLE).select("sample_id", "g1", "data")
    return apply_per_group(samples, ["g1"], top_row_of_group, SAMPLE_SCHEMA, returns="table", combinable=True)


def ytd_differences(values: pd.Series) -> pd.Series:
    """User series function: year-to-date amounts to quarterly ones (all-NULL stays NULL)."""
    z = values.to_numpy(dtype=np.float64)
    missing = np.isnan(z)
    if missing.all():
        return pd.Series(z)
    return pd.Series(np.diff(np.where(missing, 0.0, z), prepend=0.0))


def grouped_series_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly flows from a user series function per company and fiscal year, in month order."""
    kept = fund.most_complete_records(fund.typed_account_quarters(spark, data_dir))
    rows = kept.where(F.col("fiscal_year").isNotNull()).select(
        "company_id", "month_end", "fiscal_year", *fund.FLOWS
    )
    return transform_per_group(rows, ["company_id", "fiscal_year"], ["month_end"], fund.FLOWS, ytd_differences)


# ---------------------------------------------------------------- reference SQL (DuckDB)

GROUP_TOP_ROW_SQL = """
SELECT sample_id, g1, data FROM (
  SELECT *, row_number() OVER (PARTITION BY g1 ORDER BY data DESC, sample_id) AS rk
  FROM group_samples WHERE data IS NOT NULL
) WHERE rk = 1
"""
