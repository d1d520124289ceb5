"""Helpers shared by the text operators: lineage cuts, graph components, training folds."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spark's setting that deletes shuffle files when the query that made them ends.
_DELETE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folder of each table that ``written`` made in this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The session's own folder below the one that ``spark.checkpoint.dir`` names.

    Only a local session without that setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not sc.master.startswith("local["):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            folder = tempfile.mkdtemp(prefix="equilens-llm-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor costs no rerun."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new Parquet table in the shared folder and read again.

    Nothing reads the job's shuffle files after that, so Spark deletes them at
    its end; long chains of tables would else fill the executors' disks.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_DELETE_SHUFFLE_FILES)
    spark.conf.set(_DELETE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DELETE_SHUFFLE_FILES, before)
    table = spark.read.parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` returned and that nothing will read again."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def fold(key: Column, folds: int) -> Column:
    """A stable fold number from 0 to ``folds`` - 1: the CRC-32 of the key written as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it inside array functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sums_before(numbers: Column, block: int = 512) -> Column:
    """For each element of an integer array, the sum of those before it.

    Appending to an array copies it, so sums are appended within short blocks
    only, after the sums of the blocks before.
    """
    def append(acc: Column, n: Column) -> Column:
        return F.struct((acc["sum"] + n).alias("sum"), F.concat(acc["all"], F.array(acc["sum"])).alias("all"))

    def within(values: Column, start: Column) -> Column:
        empty = F.struct(start.alias("sum"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(values, empty, append, lambda acc: acc["all"])

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, n: total + n))
        return F.flatten(F.zip_with(blocks, within(totals, F.lit(0)), within))

    def by_block(values: Column) -> Column:
        count = F.ceil(F.size(values) / block).cast("int")
        places = F.filter(F.sequence(F.lit(0), count), lambda i: i < count)
        return named(F.transform(places, lambda i: F.slice(values, i * block + 1, F.lit(block))), joined)

    return named(numbers, by_block)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach: ``node, root``.

    Alternates the large-star and small-star steps (Kiveris et al., 2014),
    which shorten every path to one step in few rounds. The links of a node are
    never held at once: each step is a partial minimum and a merge join. A
    broadcast would keep the table of minima in the memory of Spark's driver,
    two of them for every round.
    Links with a null end and links from a node to itself are ignored; nodes
    without other links are not returned.
    """
    a, b = F.col(left), F.col(right)
    stars = settled(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    )
    while True:
        both = stars.union(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        lows = both.groupBy("node").agg(F.min("near").alias("low"))
        large = (
            both.join(lows.hint("merge"), "node")
            .where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("node"), F.least("node", "low").alias("near"))
            .distinct()
        )
        lows = large.groupBy("node").agg(F.min("near").alias("low"))
        moved = large.join(lows.hint("merge"), "node").where(F.col("near") != F.col("low")).select(
            F.col("near").alias("node"), F.col("low").alias("near")
        )
        stars = settled(moved.union(lows.select("node", F.col("low").alias("near"))).distinct())
        # Done when each node has one link and no node is both a member and a root.
        roles = stars.select(F.col("node").alias("n"), F.lit(1).alias("member"), F.lit(0).alias("root")).union(
            stars.select("near", F.lit(0), F.lit(1))
        )
        roles = roles.groupBy("n").agg((F.sum("member") + F.max("root")).alias("roles"))
        if roles.where("roles > 1").isEmpty():
            return stars.select("node", F.col("near").alias("root")).union(
                stars.select(F.col("near"), F.col("near")).distinct()
            )
