"""Chat logs: only the longest snapshot of each conversation is kept and rendered.

Chat services often log a conversation anew after every turn, so earlier
snapshots are prefixes of later ones. A rolling hash of each prefix of turns
identifies them: a conversation whose whole hash is a proper prefix of another
is dropped by an anti-join. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilens.sources.tables import read_table


def snapshot_turns(turns: DataFrame) -> DataFrame:
    """Turns numbered in order, with the hash of the conversation up to each one: ``conv_id, place, role, text, prefix``.

    The hash is a running sum of hashes of a turn's place, role and text, kept
    in 38 digits, so that it needs no earlier row but the sum. Exact copies of a turn count
    once. Turns without a number come first.
    """
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first())
    placed = rows.withColumn("place", F.row_number().over(order))
    parts = [
        F.sum(F.xxhash64(F.lit(seed), "place", F.coalesce("role", F.lit("\x00")), F.coalesce("text", F.lit("\x00"))).cast("decimal(20,0)")).over(
            order.rowsBetween(Window.unboundedPreceding, 0)
        )
        for seed in (1, 2)
    ]
    return placed.withColumn("prefix", F.struct(parts[0].alias("a"), parts[1].alias("b")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no other one continues: ``conv_id, n_turns, n_snapshots, conversation``.

    ``turns`` has columns ``conv_id, turn, role, text``. Of equal
    conversations the one with the smallest id stays; ``n_snapshots`` counts
    them. A missing role is rendered as ``unknown``, a missing text as empty.
    Turns with a null id form one conversation. Other columns are not read.
    """
    placed = snapshot_turns(turns)
    wholes = placed.groupBy("conv_id").agg(F.max("place").alias("n_turns"), F.max_by("prefix", "place").alias("prefix"))
    inner = placed.join(wholes.select(F.col("conv_id").alias("whole_id"), "n_turns"), F.col("conv_id").eqNullSafe(F.col("whole_id")))
    continued = inner.where(F.col("place") < F.col("n_turns")).select("prefix").distinct()
    kept = (
        wholes.groupBy("prefix", "n_turns")
        .agg(F.min("conv_id").alias("kept_id"), F.count("*").alias("n_snapshots"))
        .join(continued, "prefix", "left_anti")
    )
    line = F.concat(
        F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("<|end|>\n")
    )
    return (
        placed.join(kept.select("kept_id", "n_snapshots"), F.col("conv_id").eqNullSafe(F.col("kept_id")))
        .groupBy("conv_id")
        .agg(
            F.count("*").alias("n_turns"),
            F.first("n_snapshots").alias("n_snapshots"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", line.alias("line")))), lambda t: t["line"]), "").alias("conversation"),
        )
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation of the logs, rendered as one chat text."""
    return maximal_conversations(read_table(spark, data_dir, "conversations"))
