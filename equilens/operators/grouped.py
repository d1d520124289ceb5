"""User functions per group, run by Spark over Arrow batches.

These are the escape hatches for code that built-in expressions cannot
state. Each group is handed to the function as one pandas DataFrame, so a
group must fit in one task's memory; built-in operators never rely on them.
A function that can be combined (applying it to part of a group first
never changes its result on the whole group: f(A + B) == f(f(A) + B), as
for a top-k, a minimum or a filter) runs in two passes instead. Each task
first sorts its rows by group and calls the function once for each group's
rows, before any shuffle; then the results of different tasks are combined
in the same way. However large a group is, its last task gets one result
from each other task, much like Spark's own partial aggregation, and groups
that lie in one task need no second call.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition on the group keys into one partition per core.

    Python work per group is costly, so the groups must be spread over every
    core: a repartition with an explicit count is not merged away by adaptive
    execution, and it already satisfies the grouping, so no second exchange
    is added.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)


def _ship_by_value(func: Callable) -> None:
    """Pickle the wrapper and the user function by value, so workers need not import their modules."""
    for name in {__name__, getattr(func, "__module__", None)}:
        module = sys.modules.get(name) if name else None
        if module is not None and name not in ("__main__", "builtins"):
            try:
                cloudpickle.register_pickle_by_value(module)
            except ValueError:
                pass


#: Says which task has reduced a row; raw rows have -1.
_REDUCED_BY = "_reduced_by"


def _reduce_runs(run: Callable[[pd.DataFrame], pd.DataFrame], keys: list[str], fields: list[str], first_task: int):
    """mapInPandas body for rows sorted by ``keys``: ``run`` once per group, unless one task has reduced all its rows.

    The last group of a batch is reduced and continued in the next, so memory holds one batch.
    """

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = first_task + TaskContext.get().partitionId()
        rest = None

        def reduced(pdf: pd.DataFrame) -> pd.DataFrame:
            group = pdf.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            ends = np.append(starts[1:], len(pdf))
            by = pdf[_REDUCED_BY].to_numpy()
            done = (np.minimum.reduceat(by, starts) == np.maximum.reduceat(by, starts)) & (by[starts] >= 0)
            rows = pdf[fields]
            calls = [run(rows.iloc[a:b]) for a, b in zip(starts[~done], ends[~done], strict=True)]
            calls = [out for out in calls if not out.empty]
            fresh = [pd.concat(calls, ignore_index=True).assign(**{_REDUCED_BY: task})] if calls else []
            return pd.concat([pdf[np.repeat(done, ends - starts)], *fresh], ignore_index=True)

        for batch in batches:
            pdf = batch if rest is None or rest.empty else pd.concat([rest, batch], ignore_index=True)
            if pdf.empty:
                continue
            group = pdf.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
            last = int(np.argmax(group == group[-1]))
            if last:
                yield reduced(pdf.iloc[:last])
            rest = reduced(pdf.iloc[last:])
        if rest is not None:
            yield rest

    return reduce


def apply_per_group(
    df: DataFrame,
    groups: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame | pd.Series | object],
    schema: T.StructType | str,
    returns: str = "table",
    combinable: bool = False,
) -> DataFrame:
    """Run ``func`` on each group and collect what it returns.

    ``returns`` says what ``func`` gives back: ``"table"`` (a DataFrame with
    the columns of ``schema``), ``"row"`` (a Series or dict, one row) or
    ``"scalar"`` (one value, stored in the last field of ``schema`` next to
    the group keys).

    ``combinable=True`` declares that ``func`` returns a table of the same
    columns as its input and that ``func(A + B) == func(func(A) + B)`` for
    any split of a group; it is then run on each task's part of a group
    first, and once more after the shuffle on groups of several tasks.
    """
    keys = list(groups)
    if combinable and returns != "table":
        raise ValueError("only a function returning a table can be combined")
    _ship_by_value(func)
    schema_t = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    fields = [f.name for f in schema_t.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = func(pdf)
        if returns == "table":
            frame = out
        elif returns == "row":
            frame = pd.DataFrame([dict(out)])
        elif returns == "scalar":
            row = {k: pdf[k].iloc[0] for k in keys}
            row[fields[-1]] = out
            frame = pd.DataFrame([row])
        else:
            raise ValueError(f"unknown return kind {returns!r}")
        if list(frame.columns) == fields:
            return frame
        return frame.reindex(columns=fields)

    if combinable:
        if [f.name for f in df.schema.fields] != fields:
            raise ValueError("a combinable function must return the columns of its input")
        marked = T.StructType([*schema_t.fields, T.StructField(_REDUCED_BY, T.LongType())])
        parts = df.withColumn(_REDUCED_BY, F.lit(-1).cast("long")).sortWithinPartitions(*keys)
        parts = parts.mapInPandas(_reduce_runs(run, keys, fields, 0), schema=marked)
        parts = _spread(parts, keys).sortWithinPartitions(*keys)
        return parts.mapInPandas(_reduce_runs(run, keys, fields, 1 << 32), schema=marked).select(*fields)
    return _spread(df, keys).groupBy(*keys).applyInPandas(run, schema=schema_t)


#: Place of a row in its group, from 1.
_PLACE = "_place_in_group"


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that lie group by group, cut anew so that no group is divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch.column(_PLACE).to_numpy() == 1)
        if len(starts):
            last = int(starts[-1])
            if held or last:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, batch = [], batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _same_length(result: pd.Series, rows: int, column: str) -> pd.Series:
    if len(result) != rows:
        raise ValueError(f"function changed the length of column {column}")
    return result


def _transform_numbers(columns: Sequence[str], func: Callable[[pd.Series], pd.Series]):
    """mapInArrow body for rows sorted by group: ``func`` once per group and column, without a frame for each group."""

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            starts = np.flatnonzero(table.column(_PLACE).to_numpy() == 1)
            spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(table)], strict=True))
            for c in columns:
                at = table.schema.get_field_index(c)
                values = table.column(at).to_numpy()
                results = [_same_length(func(pd.Series(values[a:b], name=c)), b - a, c) for a, b in spans]
                joined = np.concatenate([np.asarray(r, dtype=np.float64) for r in results])
                field = table.schema.field(at)
                table = table.set_column(at, field, pa.array(joined, field.type, from_pandas=True))
            yield from table.drop_columns([_PLACE]).to_batches()

    return transform


def transform_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    func: Callable[[pd.Series], pd.Series],
) -> DataFrame:
    """Replace each of ``columns`` by ``func`` applied per group, rows in the declared ``order``.

    ``func`` must return a series of the same length. The rows are sorted
    inside the group before the call, whatever order Spark delivers them in.
    If all ``columns`` are doubles, many small groups share one Arrow batch.
    """
    keys = list(groups)
    _ship_by_value(func)
    schema = df.schema
    if all(schema[c].dataType == T.DoubleType() for c in columns):
        by_order = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
        placed = _spread(df, keys).withColumn(_PLACE, F.row_number().over(by_order))
        return placed.mapInArrow(_transform_numbers(columns, func), schema=schema)
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(order), kind="mergesort").reset_index(drop=True)
        for c in columns:
            result = _same_length(func(pdf[c]), len(pdf), c)
            pdf[c] = pd.Series(result).reset_index(drop=True)
        return pdf[names]

    return _spread(df, keys).groupBy(*keys).applyInPandas(run, schema=schema)
