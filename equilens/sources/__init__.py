"""Readers for raw extracts and stage tables, and the stage sink."""

from equilens.sources.stages import stage_path, write_stage
from equilens.sources.tables import read_delimited, read_table, split_on_blanks

__all__ = [
    "read_delimited",
    "read_table",
    "split_on_blanks",
    "stage_path",
    "write_stage",
]
