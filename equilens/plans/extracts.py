"""Panels built from tab-delimited text extracts instead of typed tables.

Every cell arrives as text. Number cells that are no decimal number become
NULL and the row stays; each of them is written to a report with its column
and text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.functions.columns import decimal_from_text, month_end_from_text, whole_from_text
from equilens.plans import fundamentals, securities
from equilens.sources.stages import write_stage
from equilens.sources.tables import read_delimited

#: How to read the text of a column.
Cells = Mapping[str, Callable[[str], Column]]

SECURITY_CELLS = {
    **{c: whole_from_text for c in ("permno", "permco", "shrcd", "exchcd", "shrout", "vol", "hsiccd")},
    **{c: decimal_from_text for c in ("prc", "bid", "ask", "bidlo", "askhi", "cfacpr", "cfacshr", "ret", "retx", "dlret")},
}
ACCOUNT_CELLS = {
    "lpermco": whole_from_text,
    "cik": whole_from_text,
    **{src: whole_from_text for src, name in fundamentals.IDENTIFIERS if name not in fundamentals.TEXT_COLUMNS},
    **{src: decimal_from_text for src, _ in fundamentals.MEASURES},
}


def typed_cells(text: DataFrame, cells: Cells) -> DataFrame:
    """``text`` with the given columns typed; columns that the extract lacks are ignored."""
    return text.withColumns({c: read(c) for c, read in cells.items() if c in text.columns})


def untyped_cells(text: DataFrame, cells: Cells, keys: list[str]) -> DataFrame:
    """One row for each cell whose text cannot be typed: the row's ``keys``, ``source_column`` and ``bad_value``."""
    bad = [
        F.when(F.col(c).isNotNull() & read(c).isNull(), F.struct(F.lit(c).alias("source_column"), F.col(c).alias("bad_value")))
        for c, read in cells.items()
        if c in text.columns
    ]
    # Spark compiles this, but would interpret the checks of every cell inside an array filter.
    cells_of_row = text.select(*keys, F.explode(F.array(*bad)).alias("cell"))
    return cells_of_row.where(F.col("cell").isNotNull()).select(*keys, "cell.*")


def panels_from_extracts(spark: SparkSession, security_path: str, account_path: str) -> tuple[DataFrame, DataFrame]:
    """The security and the accounts panel of two text extracts, written as stages, with reports of bad cells.

    Fails, and returns neither, when company and date are not unique in one of them.
    """
    months, quarters = read_delimited(spark, security_path), read_delimited(spark, account_path)
    bad = untyped_cells(months, SECURITY_CELLS | {"datadate": month_end_from_text}, ["permno", "datadate"])
    write_stage(bad, "security_extract_bad_cells", security_path)
    period_end = {"datadate": lambda c: month_end_from_text(c, ["yyyy/MM/dd"])}
    write_stage(untyped_cells(quarters, ACCOUNT_CELLS | period_end, ["gvkey", "datadate"]), "account_extract_bad_cells", account_path)
    typed_months = securities.type_security_months(typed_cells(months, SECURITY_CELLS))
    typed_quarters = fundamentals.type_account_quarters(typed_cells(quarters, ACCOUNT_CELLS))
    return (
        securities.checked_security_panel(typed_months, security_path).select(*securities.PANEL_COLUMNS),
        fundamentals.checked_fundamentals_panel(typed_quarters, account_path).select(*fundamentals.PANEL_COLUMNS),
    )
