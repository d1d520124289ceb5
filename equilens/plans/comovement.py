"""How much of all companies' return variation is common: the leading statistical factors, year by year.

Companies are reduced to one small matrix of months by months a year. Each task
adds up the products of its own companies' returns, and only these sums are
shuffled, so the work after the first pass does not grow with the companies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.functions.columns import month_index
from equilens.plans import securities
from equilens.sources.stages import write_stage

MONTHS = 60
LEAST_ROWS = 48
COMPONENTS = 5
#: Smaller shares are rounding errors of the eigenvalues.
LEAST_SHARE = 1e-9


def windowed_returns(panel: DataFrame, months: int = MONTHS, least: int = LEAST_ROWS) -> DataFrame:
    """Per company and year: its returns in the ``months`` up to December, if it has at least ``least`` rows there.

    ``places`` are the months' positions in the window. Only years with a December row count.
    """
    decembers = panel.where(F.month("month_end") == 12).select(F.year("month_end").alias("year")).distinct()
    month = month_index("month_end")
    last_year = F.floor((month + months - 12) / 12)
    rows = panel.select("company_id", "ret", month.alias("month"), F.explode(F.sequence(F.year("month_end").cast("long"), last_year)).alias("year"))
    place = (F.col("month") - (F.col("year") * 12 + 12 - months)).cast("int")
    entry = F.struct(place.alias("place"), F.coalesce("ret", F.lit(0.0)).alias("ret"))
    windows = rows.groupBy("company_id", "year").agg(F.collect_list(entry).alias("returns")).where(F.size("returns") >= least)
    # One row per year: broadcast.
    return windows.join(F.broadcast(decembers), "year").select("year", F.col("returns.place").alias("places"), F.col("returns.ret").alias("rets"))


def month_products(windows: DataFrame, months: int = MONTHS) -> DataFrame:
    """Per year: the number of companies, and the sums of products of their centred returns for each pair of months."""
    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        companies: dict[int, int] = {}
        for batch in batches:
            for year, rows in batch.groupby("year"):
                table = np.zeros((len(rows), months))
                for line, places, rets in zip(table, rows["places"], rows["rets"]):
                    line[places] = rets - rets.mean() if np.ptp(rets) else 0.0
                sums[year] = sums.get(year, 0.0) + table.T @ table
                companies[year] = companies.get(year, 0) + len(rows)
        for year, products in sums.items():
            yield pd.DataFrame({"year": year, "place": range(months), "companies": companies[year], "products": list(products)})

    parts = windows.mapInPandas(of_task, "year long, place int, companies long, products array<double>")
    cells = parts.select("year", "place", "companies", F.posexplode("products").alias("other", "product"))
    return cells.groupBy("year", "place", "other").agg(F.sum("companies").alias("companies"), F.sum("product").alias("product"))


def explained_shares(products: DataFrame, months: int = MONTHS, components: int = COMPONENTS) -> DataFrame:
    """Shares of the largest eigenvalues of each year's matrix in the sum of all, NULL if nothing varies."""
    def of_year(cells: pd.DataFrame) -> pd.DataFrame:
        matrix = np.zeros((months, months))
        matrix[cells["place"], cells["other"]] = cells["product"]
        total = np.trace(matrix)
        # Scaled first, so that very small or large returns give the same shares.
        shares = np.linalg.eigvalsh(matrix / total)[::-1][:components] if total > 0 else np.full(components, np.nan)
        shares = np.where(shares < LEAST_SHARE, 0.0, shares)
        return pd.DataFrame({
            "year": cells["year"].iloc[0], "component": range(1, components + 1), "companies": cells["companies"].iloc[0],
            "explained_share": shares,
        })

    found = products.groupBy("year").applyInPandas(of_year, "year long, component long, companies long, explained_share double")
    return found.withColumn("explained_share", F.nanvl("explained_share", F.lit(None).cast("double")))


def return_comovement_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of return variation that the five leading factors explain, for every year's last 60 months."""
    products = month_products(windowed_returns(securities.security_panel_stage(spark, data_dir)))
    return explained_shares(write_stage(products, "return_products", data_dir))
