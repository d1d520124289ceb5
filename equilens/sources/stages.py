"""Stage tables: the persisted output of each panel stage, found by name.

Stages live under the shared folder that the cluster names in
``spark.checkpoint.dir``. Writing a stage and reading it back cuts the lineage
of long plans, so a lost executor only recomputes from the last stage. When the
setting is missing on a local session, a fresh folder is made and registered as
the checkpoint folder; on a cluster the setting is required.

Every build has a folder of its own. A build is published by an empty marker
file, made after its checks, whose name says which build it is and from what
input; any application finds the newest marker. A failed build gets none, so the
last good one stays. Builds that this process made and that neither a marker nor
an open frame needs are deleted.

A stage may be clustered: rows of one key lie in one bucket, so windows,
aggregations and unions by that key read it without a shuffle.
"""

from __future__ import annotations

import gc
import hashlib
import os
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_PUBLISHED = "published"

#: Panels repeat each quarter's accounts over months, which Zstandard packs a fifth smaller than Spark's default.
_COMPRESSION = "zstd"

#: Spark's setting for the number of files that a task may write at once, instead of one after another in sorted order.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for stage tables on a cluster"
        )
    local_root = tempfile.mkdtemp(prefix="equilens-")
    sc.setCheckpointDir(local_root)
    return sc.getCheckpointDir() or local_root


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The Hadoop file system of ``path``, and the path as it takes it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system, system.makeQualified(hadoop_path)


def stage_path(spark: SparkSession, name: str, scope: str | None = None) -> str:
    """Location of stage ``name`` under the session's checkpoint folder.

    ``scope`` (usually the raw data folder) keeps stages built from
    different inputs apart.
    """
    base = os.path.join(_checkpoint_root(spark), "stages", name)
    if scope is None:
        return base
    return os.path.join(base, hashlib.sha1(file_system(spark, scope)[1].toString().encode()).hexdigest()[:16])


@dataclass(frozen=True)
class Build:
    """One build of a stage: its folder, and the buckets and columns it is clustered by, if any."""

    folder: str
    buckets: int = 0
    cluster_by: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """The catalog name of a clustered build; Spark knows buckets only from its catalog."""
        return f"equilens_{os.path.basename(self.folder)}"

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.buckets:
            return spark.read.parquet(self.folder)
        if not spark.catalog.tableExists(self.table):
            spark.sql(
                f"CREATE TABLE {self.table} ({spark.read.parquet(self.folder).schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.cluster_by[0]}) SORTED BY ({', '.join(self.cluster_by)}) "
                f"INTO {self.buckets} BUCKETS LOCATION '{self.folder}'"
            )
        return spark.table(self.table)

    def marker(self, version: int, inputs: str) -> str:
        return "~".join([f"{version:08d}", inputs, os.path.basename(self.folder), str(self.buckets), *self.cluster_by])


@dataclass
class _Made:
    """Builds of one stage that this process wrote, each with a weak reference to the file list of its frames."""

    builds: dict[str, tuple[Build, JavaObject]] = field(default_factory=dict)


_made: defaultdict[str, _Made] = defaultdict(_Made)
_build_of: WeakKeyDictionary[DataFrame, Build] = WeakKeyDictionary()


def _markers(spark: SparkSession, stage: str) -> list[str]:
    system, path = file_system(spark, f"{stage}/{_PUBLISHED}")
    return sorted(s.getPath().getName() for s in system.listStatus(path)) if system.exists(path) else []


def _delete_unused(spark: SparkSession, stage: str, newest: Build) -> None:
    """Delete what this process built of a stage, but for published builds, the newest, and those that frames still read."""
    markers = _markers(spark, stage)
    needed = {newest.folder, *(f"{stage}/{m.split('~')[2]}" for m in markers[-1:])}
    old = [b for b in _made[stage].builds.values() if b[0].folder not in needed]
    if not old:
        return
    for build, _ in old:
        if build.buckets:
            # Frames stay readable without the catalog entry, which would itself keep the file list.
            spark.sql(f"DROP TABLE IF EXISTS {build.table}")
    gc.collect()
    spark._jvm.System.gc()
    for build, files in old:
        if files.get() is None:
            system, path = file_system(spark, build.folder)
            system.delete(path, True)
            del _made[stage].builds[build.folder]


def write_stage(
    df: DataFrame,
    name: str,
    scope: str | None = None,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a new build of stage ``name`` (for input ``scope``) and return it read back.

    ``cluster_by`` names the key whose rows are kept together, then the order
    within it. Other applications see the build once it is published.
    """
    spark = df.sparkSession
    stage = stage_path(spark, name, scope)
    folder = f"{stage}/{uuid.uuid4().hex}"
    if cluster_by:
        build = Build(folder, int(spark.conf.get("spark.sql.shuffle.partitions")), tuple(cluster_by))
        # One task for each bucket writes one file; rows that already lie so are neither shuffled nor sorted again.
        rows = df.repartition(build.buckets, cluster_by[0]).sortWithinPartitions(*cluster_by)
        writer = rows.write.format("parquet").options(path=folder, compression=_COMPRESSION).bucketBy(build.buckets, cluster_by[0])
        # Without an open file for its bucket, each task would first sort all rows by bucket.
        before = spark.conf.get(_OPEN_FILES)
        spark.conf.set(_OPEN_FILES, "1")
        try:
            writer.saveAsTable(build.table)
        finally:
            spark.conf.set(_OPEN_FILES, before)
    else:
        build = Build(folder)
        df.write.partitionBy(*partition_by).parquet(folder, compression=_COMPRESSION)
    table = build.read(spark)
    files = table._jdf.queryExecution().analyzed().collectLeaves().head().relation().location()
    _made[stage].builds[folder] = build, spark._jvm.java.lang.ref.WeakReference(files)
    _build_of[table] = build
    _delete_unused(spark, stage, build)
    return table


def publish_stage(table: DataFrame, inputs: str) -> None:
    """Make a checked build that ``write_stage`` returned the current one of its stage, for all applications.

    ``inputs`` identifies what it was built from.
    """
    spark, build = table.sparkSession, _build_of[table]
    stage = os.path.dirname(build.folder)
    markers = _markers(spark, stage)
    version = int(markers[-1].split("~")[0]) + 1 if markers else 1
    system, path = file_system(spark, f"{stage}/{_PUBLISHED}/{build.marker(version, inputs)}")
    system.create(path, False).close()
    _delete_unused(spark, stage, build)


def published_stage(spark: SparkSession, name: str, scope: str | None, inputs: str) -> DataFrame | None:
    """The current build of a stage, by whichever application, if it was built from ``inputs``; else None."""
    stage = stage_path(spark, name, scope)
    markers = _markers(spark, stage)
    if not markers:
        return None
    _, built_from, folder, buckets, *cluster_by = markers[-1].split("~")
    if built_from != inputs:
        return None
    return Build(f"{stage}/{folder}", int(buckets), tuple(cluster_by)).read(spark)
