"""Only panels whose raw tables changed are rebuilt, and a bad delivery leaves the last good panel."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from equilens.operators.quality import DuplicateKeyError
from equilens.plans import merged, refresh, securities, stagecache
from equilens.sources.tables import read_table


def test_panels_follow_their_tables(spark, small_dir, tmp_path, monkeypatch):
    folder = str(tmp_path)

    def deliver(table, condition):
        read_table(spark, small_dir, table).where(condition).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")

    def rebuilt():
        rows = refresh.refresh_panels(spark, folder).collect()
        return {r.stage for r in rows if r.rebuilt}, {r.stage: r.row_count for r in rows}

    deliver("security_months", "permco % 2 = 0")
    deliver("account_quarters", "lpermco % 2 = 0")
    names, first = rebuilt()
    assert names == set(refresh.PANELS) and first["merged_panel"] == first["security_features"] > 0
    assert rebuilt() == (set(), first)
    deliver("account_quarters", "true")
    names, second = rebuilt()
    assert names == {"fundamentals_features", "merged_panel"} and second["security_features"] == first["security_features"]
    kept = merged.merged_panel_stage(spark, folder)
    whole = merged.merge_panels(securities.security_features_stage(spark, folder), refresh.fundamentals.fundamentals_features_stage(spark, folder))
    assert kept.exceptAll(whole).isEmpty() and whole.exceptAll(kept).isEmpty()

    deliver("security_months", "true")
    consolidate = securities.consolidate_share_classes
    monkeypatch.setattr(securities, "consolidate_share_classes", lambda rows: consolidate(rows).withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2)))).drop("copy"))
    with pytest.raises(DuplicateKeyError):
        refresh.refresh_panels(spark, folder)
    # The panels of the new delivery are missing, but the last good ones are still published.
    assert stagecache.built_stage(spark, folder, "security_panel", (securities.RAW_TABLE,)) is None
    deliver_again = securities.security_panel_stage
    monkeypatch.undo()
    assert deliver_again(spark, folder).count() > first["security_features"]
    names, last = rebuilt()
    assert names == {"security_features", "merged_panel"} and last["merged_panel"] == last["security_features"]
