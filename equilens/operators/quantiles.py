"""Exact grouped quantiles that scale past one task per group.

Two rules are supported over the rows of each group:

* weighted cut W(v, w, q): the smallest value v whose rows with value <= v
  hold at least the share q of the group's total weight (no interpolation;
  q = 0 gives the minimum);
* interpolated percentile: with the group's n values sorted, h = (n - 1) q,
  x[floor h] + (h - floor h) (x[floor h + 1] - x[floor h]).

Both need each row's position in value order. A plain window partitioned by
group would sort a whole group in one task, and a cross-section can hold a
large share of all rows. Instead, rows with equal values are first added up
into one (partially before the shuffle, so that a value repeated in most rows
is one row afterwards), and each group's distinct values are split into
``buckets`` value ranges from an approximate percentile sketch (one partial
aggregation). Per-bucket counts and weight sums give every bucket its offset
within the group, and the running sums are then computed inside each
(group, bucket), so a hot group is sorted by many tasks. The result is exact:
the sketch only decides where the bucket borders fall.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 32
SKETCH_ACCURACY = 10000
#: Share of a group's sum by which two orders of adding it up may differ.
_ROUNDING = 1e-9


def _check_prob(q: float) -> None:
    if not 0.0 <= q <= 1.0:
        raise ValueError(f"probability {q} is outside [0, 1]")


def quantiles_by_group(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    weights: Mapping[str, Column] | None = None,
    cuts: Sequence[tuple[str, str, float]] = (),
    interpolated: Sequence[tuple[str, float]] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """One row per group with the requested weighted cuts and interpolated percentiles.

    ``weights`` maps a weight name to a column; a row belongs to that
    weight's set when the weight is non-null. ``cuts`` are (output, weight
    name, q) for W(value, weight, q), NULL when the set is empty or its total
    weight is not positive. ``interpolated`` are (output, q) over all rows
    with a non-null value. Rows with a NULL value are ignored.
    """
    weights = dict(weights or {})
    for _, _, q in cuts:
        _check_prob(q)
    for _, q in interpolated:
        _check_prob(q)
    names = list(weights)
    wcol = {n: f"_w{i}" for i, n in enumerate(names)}
    rows = df.where(F.col(value).isNotNull()).select(
        *groups, F.col(value).alias("_v"), *[weights[n].cast("double").alias(wcol[n]) for n in names]
    )
    base = rows.groupBy(*groups, "_v").agg(F.count("*").alias("_c"), *[F.sum(wcol[n]).alias(wcol[n]) for n in names])

    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        edges = base.groupBy(*groups).agg(F.percentile_approx("_v", probs, SKETCH_ACCURACY).alias("_edges"))
        base = base.join(edges, list(groups)).withColumn(
            "_b", F.size(F.filter(F.col("_edges"), lambda e: e < F.col("_v")))
        ).drop("_edges")
    else:
        base = base.withColumn("_b", F.lit(0))

    # Running sums inside each (group, bucket): the only sort.
    inner = Window.partitionBy(*groups, "_b").orderBy("_v")
    run = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.select(
        *groups,
        "_b",
        "_v",
        "_c",
        F.sum("_c").over(run).alias("_r"),
        *[F.col(wcol[n]) for n in names],
        *[F.coalesce(F.sum(wcol[n]).over(run), F.lit(0.0)).alias("_l" + wcol[n]) for n in names],
    )

    # Bucket totals are the last running sums, so offsets and group totals
    # repeat exactly the additions of the rows and the last share is exactly 1.
    stats = local.groupBy(*groups, "_b").agg(
        F.max("_r").alias("_bn"), *[F.max("_l" + wcol[n]).alias("_s" + wcol[n]) for n in names]
    )
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    offsets = stats.select(
        *groups,
        "_b",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        F.sum("_bn").over(whole).alias("_n"),
        *[F.coalesce(F.sum("_s" + wcol[n]).over(before), F.lit(0.0)).alias("_o" + wcol[n]) for n in names],
        *[F.sum("_s" + wcol[n]).over(upto).alias("_u" + wcol[n]) for n in names],
    )
    totals = offsets.groupBy(*groups).agg(*[F.max("_u" + wcol[n]).alias("_t" + wcol[n]) for n in names]) if names else None
    offsets = offsets.drop(*["_u" + wcol[n] for n in names])
    if totals is not None:
        offsets = offsets.join(totals, list(groups))

    # One row per (group, bucket) on the small side; Spark broadcasts it only if its measured size allows.
    ranked = local.join(offsets, [*groups, "_b"]).select(
        *groups,
        "_v",
        "_n",
        (F.col("_on") + F.col("_r")).alias("_upto"),
        (F.col("_on") + F.col("_r") - F.col("_c")).alias("_below"),
        *[F.col(wcol[n]) for n in names],
        *[(F.col("_o" + wcol[n]) + F.col("_l" + wcol[n])).alias("_c" + wcol[n]) for n in names],
        *[F.col("_t" + wcol[n]) for n in names],
    )

    aggs: list[Column] = [F.max("_n").alias("_n")]
    for out, wname, q in cuts:
        w = wcol[wname]
        # A set whose total weight is 0 has no cut (masked below); try_divide keeps it NULL.
        share = F.try_divide(F.col("_c" + w), F.col("_t" + w))
        member = F.col(w).isNotNull()
        # A retried task may add up equal values in another order, which can leave the last share just under 1.
        cut = F.min(F.when(member & (share >= q), F.col("_v")))
        aggs.append(F.coalesce(cut, F.max(F.when(member, F.col("_v")))).alias(out))
        aggs.append(F.max("_t" + w).alias("_tot_" + out))
    for out, q in interpolated:
        h = (F.col("_n") - 1) * F.lit(q)
        lo = F.floor(h)
        for side, place in (("_lo_", lo), ("_hi_", lo + 1)):
            here = (F.col("_below") <= place) & (place < F.col("_upto"))
            aggs.append(F.max(F.when(here, F.col("_v"))).alias(side + out))
    result = ranked.groupBy(*groups).agg(*aggs)

    outs: list[Column] = []
    for out, _, _ in cuts:
        outs.append(F.when(F.col("_tot_" + out) > 0, F.col(out)).alias(out))
    for out, q in interpolated:
        h = (F.col("_n") - 1) * F.lit(q)
        frac = h - F.floor(h)
        x_lo = F.col("_lo_" + out)
        x_hi = F.coalesce(F.col("_hi_" + out), x_lo)
        outs.append(F.when(frac == 0, x_lo).otherwise(x_lo + frac * (x_hi - x_lo)).alias(out))
    return result.select(*groups, F.col("_n").cast("long").alias("value_count"), *outs)


def histogram_quantiles_by_group(
    df: DataFrame, groups: Sequence[str], value: str, probabilities: Sequence[float], steps: int = 1000
) -> DataFrame:
    """Percentiles of a value, by rows and weighted by the value itself, without sorting all rows.

    A histogram with ``steps`` bins per factor e tells which few bins hold the
    wanted places; only their rows are read again and ranked. Returns the
    groups with ``probability``, ``equal_weighted`` (interpolated) and
    ``cap_weighted`` (the smallest value up to which the values add up to the
    wanted share, NULL unless their sum is positive). Places are right up to
    the rounding of sums. NULL values are ignored; values should not be negative.
    """
    for q in probabilities:
        _check_prob(q)
    groups = list(groups)
    v = F.col(value).cast("double")
    rows = df.where(v.isNotNull()).select(
        *groups, v.alias("_v"), (F.signum(v) * F.floor(F.log1p(F.abs(v) * 1e6) * steps)).cast("long").alias("_bin")
    )
    bins = rows.groupBy(*groups, "_bin").agg(F.count("*").alias("_n"), F.sum("_v").alias("_s"))
    whole, upto = Window.partitionBy(*groups), Window.partitionBy(*groups).orderBy("_bin")
    bins = bins.select(
        *groups,
        "_bin",
        (F.sum("_n").over(upto) - F.col("_n")).alias("_n0"),
        F.sum("_n").over(upto).alias("_n1"),
        F.sum("_n").over(whole).alias("_rows"),
        (F.sum("_s").over(upto) - F.col("_s")).alias("_s0"),
        F.sum("_s").over(upto).alias("_s1"),
        F.sum("_s").over(whole).alias("_sum"),
    )

    def place(q: float) -> Column:
        return (F.col("_rows") - 1) * F.lit(float(q))

    def wanted(q: float) -> Column:
        by_rows = (F.col("_n0") <= F.floor(place(q)) + 1) & (F.col("_n1") > F.floor(place(q)))
        slack = F.abs("_sum") * _ROUNDING
        by_sum = (F.col("_s0") <= F.col("_sum") * q + slack) & (F.col("_s1") >= F.col("_sum") * q - slack)
        return by_rows | by_sum

    kept = bins.where(reduce(or_, map(wanted, probabilities))).drop("_n1", "_s1")
    near = rows.groupBy(*groups, "_bin", "_v").agg(F.count("*").alias("_n")).join(kept, [*groups, "_bin"])
    run = Window.partitionBy(*groups, "_bin").orderBy("_v")
    ranked = near.withColumns(
        {"_n1": F.col("_n0") + F.sum("_n").over(run), "_s1": F.col("_s0") + F.sum(F.col("_n") * F.col("_v")).over(run)}
    )
    aggs = [F.max("_rows").alias("_rows"), F.max("_sum").alias("_sum")]
    for i, q in enumerate(probabilities):
        aggs += [
            F.min(F.when(F.col("_n1") > F.floor(place(q)), F.col("_v"))).alias(f"_lo{i}"),
            F.min(F.when(F.col("_n1") > F.floor(place(q)) + 1, F.col("_v"))).alias(f"_hi{i}"),
            F.min(F.when(F.col("_s1") >= F.col("_sum") * (q - _ROUNDING), F.col("_v"))).alias(f"_cut{i}"),
        ]
    results = []
    for i, q in enumerate(probabilities):
        low, part = F.col(f"_lo{i}"), place(q) - F.floor(place(q))
        results.append(
            F.struct(
                F.lit(float(q)).alias("probability"),
                (low + part * (F.coalesce(f"_hi{i}", low) - low)).alias("equal_weighted"),
                F.when(F.col("_sum") > 0, F.col(f"_cut{i}")).alias("cap_weighted"),
            )
        )
    return ranked.groupBy(*groups).agg(*aggs).select(*groups, F.inline(F.array(*results)))
