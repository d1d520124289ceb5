"""Keep the security and fundamentals panels current while raw rows stream in.

Both streams read the raw table as a file stream (new files are new rows,
in any order and batch size, late and repeated rows included) and keep an
upserted output table whose final content equals the batch panel.

Security panel: typing is stateless; repeated copies of a raw row are
dropped by streaming de-duplication on the row key (security and date);
share classes are combined by the same aggregation as the batch panel, run
as a streaming aggregation in update mode, so each micro-batch emits only
the company-months it changed. A company-month whose combined return turns
NULL is emitted as a deletion.

Fundamentals panel: the most complete record per company and period end is
a streaming aggregation in update mode. Quarterly flows depend on the whole
fiscal year, so each micro-batch recomputes the panel rows of the companies
it touched from their current kept records.

Sink: every micro-batch writes its upserts to its own ``batch_id=N`` folder
with overwrite, so a batch replayed after a failure replaces its own output
and nothing is lost or doubled. The current table is the latest version of
each key. Every ``compact_every`` batches the current table is also written
as a snapshot (``through=N``) followed by a commit marker; readers take the
newest committed snapshot plus only the change folders after it, so reads
do not grow with the number of batches. Change folders are never removed,
so a snapshot that was not committed is simply skipped. The streaming
checkpoint (offsets, commits and state) lives next to the output under the
session's checkpoint folder, and a restarted job resumes from it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equilens.plans import fundamentals as fund
from equilens.plans import securities as sec
from equilens.sources.stages import stage_path

CHANGES = "changes"
KEPT = "kept"
CHECKPOINT = "checkpoint"
SNAPSHOTS = "snapshots"
COMMITTED = "committed"
COMPACT_EVERY = 20


def _root(spark: SparkSession, name: str, data_dir: str) -> str:
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return stage_path(spark, f"streams/{name}-{digest}")


def committed_snapshots(spark: SparkSession, changes_path: str) -> list[int]:
    """Batch ids of the committed snapshots of a change table, oldest first (a short list)."""
    try:
        marks = spark.read.parquet(os.path.join(changes_path + "-" + SNAPSHOTS, COMMITTED))
    except AnalysisException:
        return []
    return sorted(r.through for r in marks.select("through").distinct().collect())


def _changes_since_snapshot(
    spark: SparkSession, changes_path: str, columns: list[str], through_batch: int | None = None
) -> DataFrame | None:
    """Change rows up to ``through_batch`` (all when None): the newest usable snapshot plus later batches."""
    try:
        changes = spark.read.parquet(changes_path)
    except AnalysisException:
        return None
    if through_batch is not None:
        changes = changes.where(F.col("batch_id") <= through_batch)
    usable = [b for b in committed_snapshots(spark, changes_path) if through_batch is None or b < through_batch]
    if not usable:
        return changes
    last = usable[-1]
    snapshot = spark.read.parquet(os.path.join(changes_path + "-" + SNAPSHOTS, f"through={last}")).select(
        *columns, F.lit(last).cast(changes.schema["batch_id"].dataType).alias("batch_id"), F.lit(False).alias("_deleted")
    )
    return changes.where(F.col("batch_id") > last).unionByName(snapshot, allowMissingColumns=True)


def current_table(spark: SparkSession, changes_path: str, key: list[str], schema: StructType) -> DataFrame:
    """The upserted table: per key, the row of the latest batch, unless that row is a deletion.

    Before the first batch it is an empty table of the same ``schema``.
    """
    changes = _changes_since_snapshot(spark, changes_path, schema.names)
    return spark.createDataFrame([], schema) if changes is None else current_table_from(changes, key, schema.names)


def compact(spark: SparkSession, changes_path: str, key: list[str], columns: list[str], through_batch: int) -> None:
    """Write the current table as of ``through_batch`` as a snapshot, then mark it committed.

    A snapshot already committed (a replayed batch) is left as it is: its
    rows would be the same, and rewriting it would expose a half-written
    folder behind a commit marker.
    """
    if through_batch in committed_snapshots(spark, changes_path):
        return
    changes = _changes_since_snapshot(spark, changes_path, columns, through_batch)
    if changes is None:
        return
    root = changes_path + "-" + SNAPSHOTS
    current_table_from(changes, key, columns).write.mode("overwrite").parquet(os.path.join(root, f"through={through_batch}"))
    spark.range(1).select(F.lit(through_batch).alias("through")).write.mode("overwrite").parquet(
        os.path.join(root, COMMITTED, f"batch={through_batch}")
    )


def _due(batch_id: int, compact_every: int | None) -> bool:
    return bool(compact_every) and batch_id > 0 and batch_id % compact_every == 0


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def _only(path: str) -> str:
    """A pattern that matches just ``path``: a file stream reads a single file only by a pattern."""
    return f"{path[:-1]}[{path[-1]}]"


def _source(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


# ---------------------------------------------------------------- security panel

# Raw security rows that agree on these columns are copies of one row.
SECURITY_ROW_KEY = ["permno", "datadate"]


def security_panel_updates(raw_stream: DataFrame) -> DataFrame:
    """Streaming company-month rows of the security panel, including NULL-return rows to delete.

    Copies are dropped on the raw row key before typing, so the
    de-duplication state holds two columns per row seen rather than the
    whole row.
    """
    rows = sec.panel_input_rows(sec.type_security_months(raw_stream.dropDuplicates(SECURITY_ROW_KEY)))
    return sec.combine_classes(rows)


def run_security_panel_stream(
    spark: SparkSession,
    source: str,
    root: str,
    schema,
    max_files_per_trigger: int | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    """Consume every file available under ``source`` (a path or glob), then return the current panel."""
    changes = os.path.join(root, CHANGES)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.withColumn("_deleted", F.col("ret").isNull()), changes, batch_id)
        if _due(batch_id, compact_every):
            compact(spark, changes, sec.KEY, sec.PANEL_COLUMNS, batch_id)

    updates = security_panel_updates(_source(spark, source, schema, max_files_per_trigger))
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(root, CHECKPOINT))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(spark, changes, sec.KEY, updates.select(*sec.PANEL_COLUMNS).schema)


def security_panel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The security panel kept current by a stream over the raw security table."""
    raw = sec.raw_security_months(spark, data_dir)
    source = _only(os.path.join(data_dir, f"{sec.RAW_TABLE}.parquet"))
    return run_security_panel_stream(spark, source, _root(spark, "security_panel_stream", data_dir), raw.schema)


# ---------------------------------------------------------------- fundamentals panel

def run_fundamentals_panel_stream(
    spark: SparkSession,
    source: str,
    root: str,
    schema,
    max_files_per_trigger: int | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    """Consume every file available under ``source``, then return the current fundamentals panel."""
    changes = os.path.join(root, CHANGES)
    kept_path = os.path.join(root, KEPT)
    kept_columns = fund.KEY + fund.NON_KEY_COLUMNS + ["missing_count"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        kept_now = fund.unpack_kept(batch).withColumn("_deleted", F.lit(False))
        _write_batch(kept_now, kept_path, batch_id)
        touched = kept_now.select("company_id").distinct()
        history = _changes_since_snapshot(spark, kept_path, kept_columns, batch_id)
        history = history.join(touched, "company_id", "left_semi")
        kept = current_table_from(history, fund.KEY, kept_columns)
        rows = fund.panel_from_kept(kept).withColumn("_deleted", F.lit(False))
        _write_batch(rows, changes, batch_id)
        if _due(batch_id, compact_every):
            compact(spark, kept_path, fund.KEY, kept_columns, batch_id)
            compact(spark, changes, fund.KEY, fund.PANEL_COLUMNS, batch_id)

    raw = _source(spark, source, schema, max_files_per_trigger)
    updates = fund.kept_record_aggregate(fund.type_account_quarters(raw))
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(root, CHECKPOINT))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(spark, changes, fund.KEY, fund.panel_from_kept(fund.unpack_kept(updates)).schema)


def current_table_from(changes: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    latest = changes.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns if c not in key], F.col("_deleted")), F.col("batch_id")).alias("_r")
    )
    return latest.where(~F.col("_r._deleted")).select(
        *[F.col(c) if c in key else F.col(f"_r.{c}").alias(c) for c in columns]
    )


def fundamentals_panel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fundamentals panel kept current by a stream over the raw accounts table."""
    raw = fund.raw_account_quarters(spark, data_dir)
    source = _only(os.path.join(data_dir, f"{fund.RAW_TABLE}.parquet"))
    return run_fundamentals_panel_stream(spark, source, _root(spark, "fundamentals_panel_stream", data_dir), raw.schema)
