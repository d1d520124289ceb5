"""Scalar column expressions (JVM-side, codegen friendly)."""

from equilens.functions.columns import (
    bucket_between_edges,
    clip_between,
    decimal_from_text,
    finite,
    log_return,
    month_end_from_text,
    month_index,
    nulls_in_row,
    safe_divide,
)

__all__ = [
    "bucket_between_edges",
    "clip_between",
    "decimal_from_text",
    "finite",
    "log_return",
    "month_end_from_text",
    "month_index",
    "nulls_in_row",
    "safe_divide",
]
