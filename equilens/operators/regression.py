"""Grouped least squares and correlation from aggregate moments.

Spark's ``regr_*`` aggregates skip pairs with a NULL and combine partial
results, so a regression per group is an ordinary aggregation. Results are
guarded: fewer than two pairs or a regressor that does not vary give NULL
instead of an error or a degenerate fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ols_aggregates(y: Column, x: Column, prefix: str) -> list[Column]:
    """Aggregate columns ``{prefix}_n``, ``_slope``, ``_intercept``, ``_sxx``, ``_syy``, ``_sxy`` of y on x."""
    return [
        F.regr_count(y, x).alias(f"{prefix}_n"),
        F.regr_slope(y, x).alias(f"{prefix}_slope"),
        F.regr_intercept(y, x).alias(f"{prefix}_intercept"),
        F.regr_sxx(y, x).alias(f"{prefix}_sxx"),
        F.regr_syy(y, x).alias(f"{prefix}_syy"),
        F.regr_sxy(y, x).alias(f"{prefix}_sxy"),
    ]


def _fit_ok(prefix: str) -> Column:
    return (F.col(f"{prefix}_n") >= 2) & (F.col(f"{prefix}_sxx") > 0)


def guarded_slope(prefix: str) -> Column:
    return F.when(_fit_ok(prefix), F.col(f"{prefix}_slope"))


def guarded_intercept(prefix: str) -> Column:
    return F.when(_fit_ok(prefix), F.col(f"{prefix}_intercept"))


def guarded_correlation(prefix: str) -> Column:
    """Pearson correlation from the moments; NULL when either side does not vary."""
    ok = _fit_ok(prefix) & (F.col(f"{prefix}_syy") > 0)
    return F.when(ok, F.col(f"{prefix}_sxy") / F.sqrt(F.col(f"{prefix}_sxx") * F.col(f"{prefix}_syy")))


def three_regressor_fit(
    df: DataFrame, groups: Sequence[str], y: str, regressors: Sequence[str], constant: str
) -> DataFrame:
    """Per group: ``row_count`` and the least-squares coefficients of y on a constant and three regressors.

    The rows must have no NULL among these columns. Each group is reduced to its
    centred moments by one partial aggregation; Cramer's rule on the correlations
    gives the coefficients. Groups without a unique solution are left out: those
    with fewer than four rows, a regressor that does not vary, or correlations
    whose determinant is below 1e-12.
    """
    a, b, c = regressors
    pairs = [(a, a), (b, b), (c, c), (a, b), (a, c), (b, c), (y, a), (y, b), (y, c)]
    moments = df.groupBy(*groups).agg(
        F.count("*").alias("row_count"),
        *[F.avg(x).alias(f"_mean_{x}") for x in (y, *regressors)],
        *[F.regr_sxy(F.col(p), F.col(q)).alias(f"_{p}_{q}") for p, q in pairs],
    ).where((F.col("row_count") > 3) & (F.col(f"_{a}_{a}") > 0) & (F.col(f"_{b}_{b}") > 0) & (F.col(f"_{c}_{c}") > 0))

    def scale(x: str) -> Column:
        return F.sqrt(F.col(f"_{x}_{x}"))

    ab, ac, bc = (F.col(f"_{p}_{q}") / (scale(p) * scale(q)) for p, q in [(a, b), (a, c), (b, c)])
    # y is only centred, so the solution needs no spread of y.
    ya, yb, yc = (F.col(f"_{y}_{x}") / scale(x) for x in regressors)
    scaled = moments.select("*", *[v.alias(n) for n, v in dict(_ab=ab, _ac=ac, _bc=bc, _ya=ya, _yb=yb, _yc=yc).items()])
    ab, ac, bc, ya, yb, yc = map(F.col, ["_ab", "_ac", "_bc", "_ya", "_yb", "_yc"])
    determinant = 1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc
    solved = scaled.withColumn("_det", determinant).where(F.col("_det") > 1e-12).select(
        *groups, "row_count", *[f"_mean_{x}" for x in (y, *regressors)],
        ((ya * (1 - bc * bc) + yb * (ac * bc - ab) + yc * (ab * bc - ac)) / F.col("_det") / scale(a)).alias(a),
        ((ya * (ac * bc - ab) + yb * (1 - ac * ac) + yc * (ab * ac - bc)) / F.col("_det") / scale(b)).alias(b),
        ((ya * (ab * bc - ac) + yb * (ab * ac - bc) + yc * (1 - ab * ab)) / F.col("_det") / scale(c)).alias(c),
    )
    intercept = F.col(f"_mean_{y}") - sum(F.col(x) * F.col(f"_mean_{x}") for x in regressors)
    return solved.select(*groups, "row_count", intercept.alias(constant), *regressors)
