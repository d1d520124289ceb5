"""Comparison of query results: same rows, same columns, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    records = pdf[columns].astype(object).itertuples(index=False, name=None)
    return [tuple(_norm(v) for v in r) for r in records]


def _sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_tol: float = 1e-12):
    """Assert two frames hold the same rows (matched by sorting on ``keys``), floats approximately."""
    columns = list(left.columns)
    assert set(columns) == set(right.columns), (columns, list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    order = keys + [c for c in columns if c not in keys]
    a = sorted(rows_of(left, order), key=_sort_key)
    b = sorted(rows_of(right, order), key=_sort_key)
    for ra, rb in zip(a, b):
        for name, x, y in zip(order, ra, rb):
            if x is None or y is None:
                assert x is None and y is None, (name, ra, rb)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (name, ra, rb)
            else:
                assert x == y, (name, ra, rb)
