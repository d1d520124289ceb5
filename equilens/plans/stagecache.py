"""Reuse of published stage tables.

A derived job (features, merge, studies) needs the panel stages. A stage that
was built from the same, unchanged raw files is read back, also if an earlier
application built it; otherwise it is rebuilt. Jobs that exist to rebuild a
stage call its builder directly.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from equilens.sources.stages import file_system, publish_stage, published_stage

#: Raised when a stage's rows change for the same input, so that builds of older code are not reused.
STAGES_VERSION = 1


def _fingerprint(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> str:
    """A digest of path, size and time of every file of the tables, asked of the file system that Spark reads them from."""
    marks = []
    for table in tables:
        system, path = file_system(spark, os.path.join(data_dir, f"{table}.parquet"))
        files = system.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            marks.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr((STAGES_VERSION, sorted(marks))).encode()).hexdigest()


def remember(spark: SparkSession, data_dir: str, name: str, tables: tuple[str, ...], stage: DataFrame) -> None:
    """Publish a checked build of stage ``name``, made from the given raw tables, to later jobs and applications."""
    publish_stage(stage, _fingerprint(spark, data_dir, tables))


def built_stage(spark: SparkSession, data_dir: str, name: str, tables: tuple[str, ...]) -> DataFrame | None:
    """The current build of stage ``name`` if the raw tables have not changed since, else None."""
    return published_stage(spark, name, data_dir, _fingerprint(spark, data_dir, tables))


def stage_or_build(
    spark: SparkSession,
    data_dir: str,
    name: str,
    tables: tuple[str, ...],
    build: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    """Read stage ``name`` if it was built from the same raw files, else build it."""
    stage = built_stage(spark, data_dir, name, tables)
    return stage if stage is not None else build(spark, data_dir)
