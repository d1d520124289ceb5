"""Hand-computed cases for the scalar functions and the generic operators."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from equilens.functions.columns import (
    bucket_between_edges,
    clip_between,
    decimal_from_text,
    log_return,
    month_end_from_text,
)
from equilens.operators.quality import (
    column_differences,
    continuity_report,
    duplicate_keys,
    size_summary,
    split_duplicates,
)
from equilens.operators.quantiles import histogram_quantiles_by_group, quantiles_by_group
from equilens.operators.topk import first_known, last_known, top_row_per_group, top_rows_per_group
from equilens.operators.windows import entity_window, forward_fill, rolling_mean_complete, running_sum_resuming


def test_month_end_and_decimal_parsing(spark):
    df = spark.createDataFrame(
        [("2000/02/03", "C"), ("2000/02/29", "0.125000"), ("junk", ""), ("2001-07-04", None), ("0000/00/00", "NaN")],
        "d string, r string",
    )
    got = df.select(month_end_from_text("d").alias("m"), decimal_from_text("r").alias("r")).collect()
    assert [g.m for g in got] == [dt.date(2000, 2, 29), dt.date(2000, 2, 29), None, dt.date(2001, 7, 31), None]
    assert [g.r for g in got] == [None, 0.125, None, None, None]


def test_log_return_clip_and_buckets(spark):
    df = spark.createDataFrame([(0.1,), (-1.0,), (None,), (-1.5,)], "r double")
    got = [r[0] for r in df.select(log_return(F.col("r"))).collect()]
    assert got[0] == pytest.approx(np.log1p(0.1)) and got[1:] == [None, None, None]
    df = spark.createDataFrame([(0.03,), (-0.01,), (0.005,), (None,)], "f double")
    ratio = F.col("f") / F.lit(0.01)
    got = [r[0] for r in df.select(clip_between(ratio, F.lit(0.0), F.lit(2.0))).collect()]
    assert got[0] == 2.0 and got[1] == 0.0 and got[2] == pytest.approx(0.5) and got[3] is None
    edges = [F.lit(-4.0), F.lit(-3.0), F.lit(1.0), F.lit(3.0)]
    df = spark.createDataFrame([(-4.0,), (-3.0,), (-2.0,), (0.0,), (1.0,), (3.0,), (5.0,)], "x double")
    got = [r[0] for r in df.select(bucket_between_edges(F.col("x"), edges, [-1.0, 0.0, 1.0])).collect()]
    assert got == [None, -1.0, 0.0, 0.0, 0.0, 1.0, None]


def test_tied_edges_give_an_empty_bin(spark):
    edges = [F.lit(0.0), F.lit(1.0), F.lit(1.0), F.lit(2.0)]
    df = spark.createDataFrame([(1.0,), (1.5,)], "x double")
    got = [r[0] for r in df.select(bucket_between_edges(F.col("x"), edges, [-1.0, 0.0, 1.0])).collect()]
    assert got == [-1.0, 1.0]


def _series(spark, values):
    rows = [(1, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "e long, t long, v double")


def test_running_sum_resumes_after_null(spark):
    w = entity_window("e", "t")
    df = _series(spark, [0.1, None, 0.2]).withColumn("c", running_sum_resuming("v", w)).orderBy("t")
    got = [r.c for r in df.collect()]
    assert got[0] == pytest.approx(0.1) and got[1] is None and got[2] == pytest.approx(0.3)


def test_rolling_mean_needs_every_row(spark):
    w = entity_window("e", "t")
    df = _series(spark, [1, 2, 3, None, 5, 6, 7]).withColumn("m", rolling_mean_complete("v", w, 3)).orderBy("t")
    assert [r.m for r in df.collect()] == [None, None, 2.0, None, None, None, 6.0]


def test_forward_fill_stays_inside_entity(spark):
    rows = [(1, 1, 10.0), (1, 2, None), (2, 1, None), (2, 2, 5.0), (2, 3, None)]
    df = spark.createDataFrame(rows, "e long, t long, v double")
    got = {(r.e, r.t): r.v for r in forward_fill(df, "e", "t", ["v"]).collect()}
    assert got == {(1, 1): 10.0, (1, 2): 10.0, (2, 1): None, (2, 2): 5.0, (2, 3): 5.0}


def test_quality_reports(spark):
    rows = [(1, dt.date(2000, 1, 31)), (1, dt.date(2000, 2, 29)), (1, dt.date(2000, 4, 30)), (2, dt.date(2000, 1, 31))]
    df = spark.createDataFrame(rows, "c long, m date")
    rep = continuity_report(df, "c", "m", 1).collect()
    assert len(rep) == 1 and rep[0].c == 1 and rep[0].largest_gap == 2 and rep[0].gap_count == 1
    dups = spark.createDataFrame([(1, 1), (1, 1), (1, None), (None, 2), (None, 2), (3, 4)], "a long, b long")
    assert [tuple(r) for r in duplicate_keys(dups, ["a", "b"]).collect()] == [(1, 1, 2)]
    size = size_summary(dups, "d", ["a", "b"]).collect()[0]
    assert (size.row_count, size.column_count, size.cell_count, size.null_cells, size.key_unique) == (6, 2, 12, 3, False)


def test_column_differences(spark):
    rows = [(1, "x", 1.0, None), (1, "x", 2.0, "a"), (1, "y", 3.0, "a"), (2, "z", 1.0, "b")]
    df = spark.createDataFrame(rows, "k long, s string, v double, t string")
    got = {(r.k, r.column_name): (r.distinct_values, r.has_null) for r in column_differences(df, ["k"], ["s", "v", "t"]).collect()}
    assert got == {(1, "s"): (2, False), (1, "v"): (3, False)}


def test_column_differences_against_brute_force(spark):
    # One hot key holds most rows, mostly as copies; copies alone never make a column differ.
    rnd = random.Random(7)
    rows = [(0, "same", 1.0)] * 300 + [(0, "other", None), (1, "a", 2.0), (1, "a", 2.0), (2, None, 3.0), (2, "b", 3.0)]
    rows += [(rnd.randrange(3, 8), rnd.choice(["p", "q", None]), rnd.choice([1.0, 2.0, None])) for _ in range(60)]
    df = spark.createDataFrame(rows, "k long, s string, v double")
    got = {(r.k, r.column_name): (r.distinct_values, r.has_null) for r in column_differences(df, ["k"], ["s", "v"]).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == k]
        if len(group) < 2:
            continue
        for i, name in ((1, "s"), (2, "v")):
            values = {r[i] for r in group if r[i] is not None}
            if len(values) >= 2:
                want[(k, name)] = (len(values), any(r[i] is None for r in group))
    assert got == want
    assert got[(0, "s")] == (2, False) and (0, "v") not in got


def test_split_duplicates(spark):
    rows = [(1, 1)] * 50 + [(1, 2), (2, 2), (None, 3), (None, 3), (3, None)]
    df = spark.createDataFrame(rows, "a long, b long")
    once, many = split_duplicates(df, ["a", "b"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted([(1, 2), (2, 2), (None, 3), (None, 3), (3, None)], key=str)
    assert [tuple(r) for r in many.collect()] == [(1, 1)] * 50


def test_top_row_and_first_last(spark):
    rows = [(1, 1, 0.5), (2, 1, 0.5), (3, 1, None), (4, 2, None), (5, 3, -0.1)]
    df = spark.createDataFrame(rows, "sample_id long, g1 long, data double")
    got = sorted(tuple(r) for r in top_row_per_group(df, ["g1"], "data", "sample_id", ["sample_id", "g1", "data"]).collect())
    assert got == [(1, 1, 0.5), (5, 3, -0.1)]
    hist = spark.createDataFrame([(1, 1, None), (1, 2, "A"), (1, 3, "B"), (1, 4, None)], "c long, t long, n string")
    r = hist.groupBy("c").agg(first_known("n", "t").alias("f"), last_known("n", "t").alias("l")).collect()[0]
    assert (r.f, r.l) == ("A", "B")


# ---------------------------------------------------------------- quantiles

def _weighted_cut(values, weights, q):
    order = np.argsort(values, kind="mergesort")
    v = np.asarray(values, float)[order]
    w = np.asarray(weights, float)[order]
    cum = np.cumsum(w)
    share = cum / cum[-1]
    return float(v[np.argmax(share >= q)])


@pytest.mark.parametrize("buckets", [1, 4, 32])
def test_weighted_cut_small_cases(spark, buckets):
    qs = [0.0, 0.25, 0.5, 0.75, 1.0]
    df = spark.createDataFrame([(1, v, 1.0) for v in [-5.0, 1.0, 2.0, 2.0, 10.0]], "g long, v double, w double")
    out = quantiles_by_group(df, ["g"], "v", {"w": F.col("w")}, [(f"c{i}", "w", q) for i, q in enumerate(qs)], buckets=buckets).collect()[0]
    assert [out[f"c{i}"] for i in range(5)] == [-5.0, 1.0, 2.0, 2.0, 10.0]
    df = spark.createDataFrame([(1, -5.0, 1.0), (1, 1.0, 1.0), (1, 2.0, 2.0), (1, 10.0, 1.0)], "g long, v double, w double")
    out = quantiles_by_group(df, ["g"], "v", {"w": F.col("w")}, [(f"c{i}", "w", q) for i, q in enumerate(qs)], buckets=buckets).collect()[0]
    assert [out[f"c{i}"] for i in range(5)] == [-5.0, 1.0, 2.0, 2.0, 10.0]


@pytest.mark.parametrize("buckets", [1, 4])
def test_weighted_cut_of_a_zero_weight_group_is_null(spark, buckets):
    rows = [(1, 3.0, 0.0), (1, 5.0, 0.0), (2, 1.0, 1.0), (2, 4.0, 3.0)]
    df = spark.createDataFrame(rows, "g long, v double, w double")
    got = quantiles_by_group(df, ["g"], "v", {"w": F.col("w")}, [("c", "w", 0.5)], buckets=buckets).collect()
    assert sorted((r.g, r.c) for r in got) == [(1, None), (2, 4.0)]


def test_interpolated_against_weighted_rule(spark):
    df = spark.createDataFrame([(1, v) for v in [-5.0, 1.0, 2.0, 2.0, 10.0]], "g long, v double")
    out = quantiles_by_group(
        df, ["g"], "v", {"one": F.lit(1.0)}, [("w", "one", 0.1)], interpolated=[("e", 0.1)]
    ).collect()[0]
    assert out.e == pytest.approx(-2.6) and out.w == -5.0


def test_probability_outside_unit_interval_is_an_error(spark):
    df = spark.createDataFrame([(1, 1.0)], "g long, v double")
    with pytest.raises(ValueError):
        quantiles_by_group(df, ["g"], "v", {"one": F.lit(1.0)}, [("w", "one", 1.5)])


def test_quantiles_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    # Group 0 holds most rows; values repeat so ties cross bucket borders.
    for g, n in [(0, 3000), (1, 40), (2, 1), (3, 7)]:
        for _ in range(n):
            rows.append((g, float(rng.randint(-200, 200)) / 8, float(rng.randint(0, 9)), rng.random() < 0.3))
    rows.append((1, None, 1.0, True))
    df = spark.createDataFrame(rows, "g long, v double, w double, member boolean")
    qs = [0.0, 0.05, 0.33, 0.5, 0.67, 0.95, 1.0]
    cuts = [(f"c{i}", "w", q) for i, q in enumerate(qs)] + [(f"m{i}", "m", q) for i, q in enumerate(qs)]
    interp = [(f"e{i}", q) for i, q in enumerate(qs)]
    weights = {"w": F.col("w"), "m": F.when(F.col("member"), F.lit(1.0))}
    out = {r.g: r for r in quantiles_by_group(df, ["g"], "v", weights, cuts, interp, buckets=16).collect()}
    same = {r.g: r for r in quantiles_by_group(df, ["g"], "v", weights, cuts, interp, buckets=1).collect()}
    for g in out:
        vals = [r[1] for r in rows if r[0] == g and r[1] is not None]
        ws = [r[2] for r in rows if r[0] == g and r[1] is not None]
        members = [r[1] for r in rows if r[0] == g and r[1] is not None and r[3]]
        for i, q in enumerate(qs):
            want = _weighted_cut(vals, ws, q) if sum(ws) > 0 else None
            assert out[g][f"c{i}"] == want
            want_m = _weighted_cut(members, [1.0] * len(members), q) if members else None
            assert out[g][f"m{i}"] == want_m
            assert out[g][f"e{i}"] == pytest.approx(float(np.quantile(vals, q)))
            assert same[g][f"c{i}"] == out[g][f"c{i}"] and same[g][f"e{i}"] == pytest.approx(out[g][f"e{i}"])


@pytest.mark.parametrize("size", [1, 2, 3, 40, 5000])
def test_histogram_quantiles_stay_within_one_percent_of_rank(spark, size):
    rng = random.Random(size)
    vals = sorted(round(rng.lognormvariate(0, 2), 3) for _ in range(size))
    qs = [0.05, 0.1, 0.5, 0.9, 0.99, 1.0]
    df = spark.createDataFrame([(1, v) for v in vals] + [(1, None), (2, 0.0)], "g long, v double")
    # Few steps put many values in one bin.
    for steps in (1, 1000):
        rows = histogram_quantiles_by_group(df, ["g"], "v", qs, steps).collect()
        found = {r.probability: r for r in rows if r.g == 1}
        assert set(found) == set(qs)
        for q in qs:
            lo, hi = max(0.0, q - 0.01), min(1.0, q + 0.01)
            assert np.quantile(vals, lo) - 1e-12 <= found[q].equal_weighted <= np.quantile(vals, hi) + 1e-12
            assert _weighted_cut(vals, vals, lo) <= found[q].cap_weighted <= _weighted_cut(vals, vals, hi)
        assert {(r.equal_weighted, r.cap_weighted) for r in rows if r.g == 2} == {(0.0, None)}


def test_checked_continuity_fails_on_a_repeated_key(spark):
    from equilens.operators.quality import DuplicateKeyError, checked_continuity, raise_if_repeated

    rows = [(1, dt.date(2000, 1, 31)), (1, dt.date(2000, 1, 31)), (1, dt.date(2000, 3, 31))]
    report, checks = checked_continuity(spark.createDataFrame(rows, "c long, m date"), "c", "m", 1, "dup_check")
    assert report.count() == 1
    with pytest.raises(DuplicateKeyError):
        raise_if_repeated(checks, ["c", "m"], "table")


def test_top_rows_beyond_the_group_limit_equal_a_full_sort(spark):
    """A made-up group of 5,000 rows with many equal values, cut at more rows than Spark limits by itself."""
    rows = spark.range(5000).select(F.expr("id % 7 = 0").alias("g"), "id", F.expr("id * 37 % 101").alias("v"))
    got = top_rows_per_group(rows, ["g"], [F.col("v").desc(), F.col("id")], 1200, "id").collect()
    for g in (True, False):
        want = sorted((-(i * 37 % 101), i) for i in range(5000) if (i % 7 == 0) == g)[:1200]
        assert sorted((-r.v, r.id) for r in got if r.g == g) == want


def test_quantiles_of_mostly_equal_values(spark):
    df = spark.range(3000).select(F.lit(1).alias("g"), F.expr("IF(id < 2900, 5.0, id)").alias("v"), F.lit(2.0).alias("w"))
    out = quantiles_by_group(df, ["g"], "v", {"w": F.col("w")}, [("c", "w", 0.5), ("top", "w", 1.0)], [("i", 0.98)])
    row = out.collect()[0]
    assert (row.value_count, row.c, row.top) == (3000, 5.0, 2999.0)
    assert row.i == pytest.approx(2999 * 0.98)
