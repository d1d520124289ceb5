"""Per-entity time-series windows.

Every frame counts rows, not calendar months: a gap in an entity's history
stretches the frame. Sibling window expressions are put in one ``select`` so
that Spark evaluates them in a single Window node over one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def entity_window(entity: Sequence[str] | str, time: str) -> WindowSpec:
    """Window partitioned by entity and ordered by time."""
    keys = [entity] if isinstance(entity, str) else list(entity)
    return Window.partitionBy(*keys).orderBy(time)


def running_sum_resuming(c: Column | str, w: WindowSpec) -> Column:
    """Running sum of the non-null values; NULL on rows whose own value is NULL.

    0.1, NULL, 0.2 give 0.1, NULL, 0.3: the sum resumes after a gap.
    """
    c = F.col(c) if isinstance(c, str) else c
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.when(c.isNotNull(), F.sum(c).over(frame))


def rolling_mean_complete(c: Column | str, w: WindowSpec, n: int) -> Column:
    """Mean of this row and the n - 1 before it; NULL unless all n are non-null."""
    c = F.col(c) if isinstance(c, str) else c
    frame = w.rowsBetween(1 - n, Window.currentRow)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def expanding_prior_mean(c: Column | str, w: WindowSpec, minimum: int) -> Column:
    """Mean of all earlier rows' non-null values, once at least ``minimum`` of them exist."""
    c = F.col(c) if isinstance(c, str) else c
    frame = w.rowsBetween(Window.unboundedPreceding, -1)
    return F.when(F.count(c).over(frame) >= minimum, F.avg(c).over(frame))


def forward_fill(df: DataFrame, entity: Sequence[str] | str, time: str, columns: Sequence[str]) -> DataFrame:
    """Replace each NULL in ``columns`` by the entity's latest earlier non-null value.

    The fill is per column and unlimited in age, and never crosses entities.
    All columns are filled in one Window node.
    """
    w = entity_window(entity, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {c: F.last(F.col(c), ignorenulls=True).over(w) for c in columns}
    return df.withColumns(filled)
