"""Stage tables outlive rebuilds, failed checks publish nothing, and changed input is noticed."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from equilens.functions.columns import decimal_from_text, whole_from_text
from equilens.plans import stagecache
from equilens.plans.forecast import lookback_months
from equilens.plans.market import missing_months
from equilens.sources.stages import publish_stage, published_stage, stage_path, write_stage


def builds(spark, name, scope):
    return {p for p in os.listdir(stage_path(spark, name, scope)) if p != "published"}


@pytest.mark.parametrize("cluster_by", [(), ("id", "month")])
def test_repeated_builds_keep_disk_use_constant_and_held_frames_readable(spark, cluster_by):
    scope = f"held{len(cluster_by)}"

    def build(rows):
        frame = spark.range(rows).withColumn("month", F.col("id") % 3)
        stage = write_stage(frame, "held", scope, cluster_by=cluster_by)
        publish_stage(stage, f"inputs{rows}")
        return stage

    held = build(3).where("id > 0")
    first = builds(spark, "held", scope)
    for rows in range(5, 15):
        assert build(rows).count() == rows
    assert held.count() == 2
    # Spark itself may keep the last few queries for a while.
    assert first < builds(spark, "held", scope) and len(builds(spark, "held", scope)) <= 6
    del held
    for rows in range(15, 19):
        build(rows)
    assert not first & builds(spark, "held", scope)
    assert published_stage(spark, "held", scope, "inputs18").count() == 18
    assert published_stage(spark, "held", scope, "inputs17") is None


def test_another_application_finds_the_last_published_build(spark, tmp_path):
    frame = spark.range(40).select((F.col("id") % 7).alias("company"), F.col("id").alias("month"))
    publish_stage(write_stage(frame, "shared", str(tmp_path), cluster_by=("company", "month")), "good")
    # A build whose checks failed is written but not published.
    write_stage(spark.range(1), "shared", str(tmp_path))
    code = f"""
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F
from equilens.sources.stages import published_stage
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
    .config("spark.checkpoint.dir", {spark.conf.get("spark.checkpoint.dir")!r}).getOrCreate())
stage = published_stage(spark, "shared", {str(tmp_path)!r}, "good")
ranked = stage.withColumn("rank", F.row_number().over(Window.partitionBy("company").orderBy("month")))
print("found", ranked.count(), "Exchange" in ranked._jdf.queryExecution().executedPlan().toString())
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=tmp_path, timeout=300)
    assert "found 40 False" in done.stdout, done.stderr[-2000:]


def test_changed_input_and_failed_builds(spark, tmp_path):
    folder = f"file://{tmp_path}"

    def build(spark, data_dir):
        stage = write_stage(spark.read.parquet(f"{data_dir}/t.parquet"), "copy", data_dir)
        if stage.count() > 5:
            raise ValueError("too many rows")
        stagecache.remember(spark, data_dir, "copy", ("t",), stage)
        return stage

    for rows in (2, 4):
        spark.range(rows).write.mode("overwrite").parquet(f"{folder}/t.parquet")
        for _ in range(2):
            assert stagecache.stage_or_build(spark, folder, "copy", ("t",), build).count() == rows
    spark.range(9).write.mode("overwrite").parquet(f"{folder}/t.parquet")
    with pytest.raises(ValueError, match="too many"):
        stagecache.stage_or_build(spark, folder, "copy", ("t",), build)
    assert stagecache.built_stage(spark, folder, "copy", ("t",)) is None


def test_only_decimal_text_is_a_number(spark):
    texts = ["1.5", "-.5", " 2 ", "1e-3", "1d", "0.5F", "0x1p3", "C", "", "NaN", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(decimal_from_text("t")).collect()] == [1.5, -0.5, 2.0, 0.001] + [None] * 7


def test_one_month_has_no_gaps_and_windows_follow_their_years(spark):
    month = spark.sql("SELECT DATE '2001-03-31' AS month_end")
    assert missing_months(month).count() == 0
    assert (lookback_months(5), lookback_months(10)) == (60, 120)


def test_fractions_are_no_whole_numbers(spark):
    texts = ["5", "5.0", " -7.000 ", "1e3", "1.5e1", "5.0000001", "1.5", "1e-3", ".5", "x", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(whole_from_text("t")).collect()] == [5, 5, -7, 1000, 15] + [None] * 6


@pytest.mark.parametrize("cluster_by", [[], ["k"]])
def test_stages_are_packed_with_zstandard(spark, cluster_by):
    stage = write_stage(spark.range(10).withColumnRenamed("id", "k"), "packed", cluster_by=cluster_by)
    assert stage.inputFiles() and all(f.endswith(".zstd.parquet") for f in stage.inputFiles())
