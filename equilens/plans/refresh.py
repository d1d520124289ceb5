"""Upkeep of the stored panels after new deliveries of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equilens.plans import fundamentals, merged, securities, stagecache

#: Each panel with the raw tables that it is made from and its builder, in the order of their dependence.
PANELS = {
    "security_features": ((securities.RAW_TABLE,), securities.build_security_features),
    "fundamentals_features": ((fundamentals.RAW_TABLE,), fundamentals.build_fundamentals_features),
    "merged_panel": (merged.RAW_TABLES, merged.build_merged_panel),
}


def refresh_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the panels whose raw tables changed since their last build: ``stage, rebuilt, row_count``.

    Other panels are left alone, whichever application built them. A build
    whose company-months are not unique fails here and leaves the last good
    panel in place; the panels refreshed before it stay refreshed.
    """
    rows = []
    for name, (tables, build) in PANELS.items():
        stage = stagecache.built_stage(spark, data_dir, name, tables)
        rebuilt = stage is None
        rows.append((name, rebuilt, (build(spark, data_dir) if rebuilt else stage).count()))
    return spark.createDataFrame(rows, "stage string, rebuilt boolean, row_count long")
