"""Streams end equal to the batch panels; user-function paths agree with the native plans."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equilens.operators.grouped import apply_per_group, transform_per_group
from equilens.plans import fundamentals as fund
from equilens.plans import samples
from equilens.plans import securities as sec
from equilens.streaming import panels
from tests.frames import assert_same_rows


def _write_parts(df, folder, parts, which):
    """Write the chosen parts of ``df`` (rows dealt at random into ``parts``) as separate folders."""
    dealt = df.withColumn("_part", (F.rand(13) * parts).cast("int"))
    for p in which:
        dealt.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part-{p:03d}"))


@pytest.mark.parametrize("compact_every", [None, 1])
@pytest.mark.parametrize("kind", ["security", "fundamentals"])
def test_stream_with_restart_equals_batch(spark, odd_dir, kind, compact_every):
    table = sec.RAW_TABLE if kind == "security" else fund.RAW_TABLE
    raw = spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet"))
    scratch = tempfile.mkdtemp(prefix="equilens-stream-")
    incoming = os.path.join(scratch, "incoming")
    run = panels.run_security_panel_stream if kind == "security" else panels.run_fundamentals_panel_stream
    root = os.path.join(scratch, "out")
    # First run sees two files and stops; the restart resumes from saved progress.
    _write_parts(raw, incoming, 4, (0, 1))
    run(spark, os.path.join(incoming, "*"), root, raw.schema, max_files_per_trigger=1, compact_every=compact_every)
    _write_parts(raw, incoming, 4, (2, 3))
    streamed = run(spark, os.path.join(incoming, "*"), root, raw.schema, max_files_per_trigger=1, compact_every=compact_every)
    if compact_every:
        assert panels.committed_snapshots(spark, os.path.join(root, panels.CHANGES)) == [1, 2, 3]
    if kind == "security":
        batch = sec.consolidate_share_classes(sec.panel_input_rows(sec.type_security_months(raw)))
    else:
        batch = fund.panel_from_kept(fund.most_complete_records(fund.type_account_quarters(raw)))
    assert_same_rows(streamed.toPandas(), batch.toPandas(), ["company_id", "month_end"])


def test_user_function_agrees_with_native_top_row(spark, odd_dir):
    native = samples.group_top_row(spark, odd_dir).toPandas()
    user = samples.grouped_user_function(spark, odd_dir).toPandas()
    assert_same_rows(user, native, ["g1"])


def test_small_groups_share_batches_in_series_transforms(spark):
    # A pandas frame for each group would cost more than the function itself.
    rows = [(g, None if t == 3 else t, float(10 * (g or 0) + t)) for g in (None, 1, 2, 3) for t in range(g or 5, -1, -1)]
    frame = spark.createDataFrame(rows, "g long, t long, v double")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "2")
    try:
        sums = transform_per_group(frame, ["g"], ["t"], ["v"], lambda v: v.cumsum().where(v != 11))
        found = sums.collect()
    finally:
        spark.conf.set(size, before)
    expected = []
    for g in (None, 1, 2, 3):
        total = 0.0
        for _, t, v in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is None, r[1] or 0)):
            total += v
            expected.append((g, t, None if v == 11 else total))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert "FlatMapGroupsInPandas" not in sums._jdf.queryExecution().executedPlan().toString()


def test_series_transform_agrees_with_native_flows(spark, small_dir):
    user = samples.grouped_series_transform(spark, small_dir)
    kept = fund.most_complete_records(fund.typed_account_quarters(spark, small_dir)).where(F.col("fiscal_year").isNotNull())
    native = fund.quarterly_flows(kept, ["company_id", "fiscal_year"], ["month_end"]).select(
        "company_id", "month_end", "fiscal_year", *fund.FLOWS
    )
    assert_same_rows(user.toPandas(), native.toPandas(), ["company_id", "month_end"])


def test_combinable_user_function_on_a_hot_group(spark):
    # Made-up samples: group 0 holds most rows and spans many small Arrow batches.
    rows = [(i, 0, float((i * 37) % 101) / 100) for i in range(2000)]
    rows += [(2000 + i, 1 + i % 5, None if i % 7 == 0 else float(i % 3)) for i in range(60)]
    df = spark.createDataFrame(rows, samples.SAMPLE_SCHEMA).repartition(3)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        combined = apply_per_group(df, ["g1"], samples.top_row_of_group, samples.SAMPLE_SCHEMA, combinable=True).toPandas()
        whole = apply_per_group(df, ["g1"], samples.top_row_of_group, samples.SAMPLE_SCHEMA).toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    want = {}
    for sid, g, v in rows:
        if v is not None and (g not in want or (-v, sid) < (-want[g][1], want[g][0])):
            want[g] = (sid, v)
    assert {r.g1: (r.sample_id, r.data) for r in combined.itertuples()} == want
    assert_same_rows(combined, whole, ["g1"])


def test_user_function_returning_rows_and_scalars(spark):
    df = spark.createDataFrame([(1, 1, 0.5), (2, 1, 1.5), (3, 2, None), (4, 2, 2.0)], samples.SAMPLE_SCHEMA)
    scalars = apply_per_group(df, ["g1"], lambda pdf: float(pdf["data"].sum()), "g1 long, total double", returns="scalar")
    assert sorted(map(tuple, scalars.collect())) == [(1, 2.0), (2, 2.0)]
    rows = apply_per_group(
        df, ["g1"], lambda pdf: {"g1": int(pdf["g1"].iloc[0]), "n": len(pdf)}, "g1 long, n long", returns="row"
    )
    assert sorted(map(tuple, rows.collect())) == [(1, 2), (2, 2)]


def test_snapshots_give_the_same_current_table(spark):
    # Made-up upserts: key 1 is updated, key 2 deleted after the snapshot, key 3 deleted before it.
    root = tempfile.mkdtemp(prefix="equilens-changes-")
    changes = os.path.join(root, "changes")
    batches = {
        0: [(1, "a", False), (2, "b", False), (3, "c", False)],
        1: [(1, "a2", False), (3, None, True)],
        2: [(2, None, True), (4, "d", False)],
    }
    for batch_id, rows in batches.items():
        df = spark.createDataFrame(rows, "k long, v string, _deleted boolean")
        df.write.mode("overwrite").parquet(os.path.join(changes, f"batch_id={batch_id}"))
    want = [(1, "a2"), (4, "d")]

    def current():
        return sorted(map(tuple, panels.current_table(spark, changes, ["k"], StructType.fromDDL("k long, v long")).collect()))

    assert current() == want
    panels.compact(spark, changes, ["k"], ["k", "v"], 1)
    assert panels.committed_snapshots(spark, changes) == [1]
    assert current() == want
    # A snapshot folder without its commit marker is ignored.
    bogus = spark.createDataFrame([(9, "zz")], "k long, v string")
    bogus.write.parquet(os.path.join(changes + "-" + panels.SNAPSHOTS, "through=2"))
    assert current() == want
    # Compacting a committed batch again changes nothing.
    panels.compact(spark, changes, ["k"], ["k", "v"], 1)
    assert panels.committed_snapshots(spark, changes) == [1] and current() == want


def test_streams_without_files_give_typed_empty_panels(spark, small_dir, tmp_path):
    for run, batch, table in (
        (panels.run_security_panel_stream, sec.security_panel, "security_months"),
        (panels.run_fundamentals_panel_stream, fund.fundamentals_panel, "account_quarters"),
    ):
        source = tmp_path / table / "source"
        source.mkdir(parents=True)
        schema = spark.read.parquet(f"{small_dir}/{table}.parquet").schema
        found = run(spark, str(source), str(tmp_path / table / "out"), schema)
        assert found.isEmpty() and found.dtypes == batch(spark, small_dir).dtypes
