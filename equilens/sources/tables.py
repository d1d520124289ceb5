"""Scans of the raw inputs.

Raw tables arrive either as Parquet (one file or folder per table) or as
headed, tab-delimited text extracts. Text extracts are read as strings so
that typing happens in one place (the ``typed_*`` plans), where bad cells
become NULL instead of failing the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.sources.delimited import text_rows


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_delimited(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read a headed delimited text extract with every column as a string; empty cells are NULL.

    Quoted cells may hold separators, line breaks and doubled quotes. Large
    files are read by many tasks, also those with line breaks in cells. Lines
    end with a line feed, or a carriage return and a line feed.
    """
    options = {
        "sep": sep, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }
    reader = spark.read.options(header=True, inferSchema=False, **options)
    # Only the header is read here.
    schema = reader.csv(path, multiLine=True).schema
    rows = text_rows(spark, path, sep)
    if rows is None:
        text = reader.schema(schema).csv(path, multiLine=False)
    else:
        text = rows.select(F.from_csv("row", F.lit(schema.toDDL()), options).alias("cells")).select("cells.*")
    return text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in text.columns])


def split_on_blanks(line_col: str = "line"):
    """Fields of a whitespace-delimited line: trimmed, split on runs of blanks or tabs."""
    trimmed = F.regexp_replace(F.col(line_col), r"^[\s]+|[\s]+$", "")
    return F.when(trimmed == "", F.array()).otherwise(F.split(trimmed, r"[\s]+"))
