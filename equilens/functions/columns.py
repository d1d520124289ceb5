"""Column expressions shared by the panel jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage codegen, and all of them are safe under ANSI mode: bad text,
zero divisors and non-finite values give NULL instead of raising.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted in raw extracts: slashes, and dashes as a fallback.
DEFAULT_DATE_FORMATS = ("yyyy/MM/dd", "yyyy-MM-dd")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """The value when it is a finite number, else NULL (NaN and +-inf become NULL)."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def month_end_from_text(c: Column | str, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Parse text with the first matching layout and roll it to its month end.

    Text that matches no layout, or is not a real calendar date, gives NULL.
    """
    c = _col(c)
    parsed = F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])
    return F.last_day(parsed)


def decimal_from_text(c: Column | str) -> Column:
    """Read text as a decimal number; letter codes, type suffixes, hexadecimal, empty text and non-finite values give NULL."""
    text = _col(c).cast("string")
    decimal = text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    # Most cells are short numbers, which cannot overflow and are read at once.
    short = text.rlike(r"^-?\d{1,15}(\.\d{1,15})?$")
    return F.when(short, text.try_cast("double")).otherwise(finite(F.when(decimal, text).try_cast("double")))


def whole_from_text(c: Column | str) -> Column:
    """Read text as a whole number, also when written like 1.0; fractions and other text give NULL."""
    given = _col(c).cast("string")
    text = F.when(decimal_from_text(c).isNotNull(), F.trim(given))
    number = text.try_cast("decimal(38,6)")
    # The cast rounds, so a written-out fraction is judged by its digits.
    whole = F.when(text.rlike("[eE]"), number == F.floor(number)).otherwise(text.rlike(r"^[+-]?\d*\.?0*$"))
    # Most cells are plain digits and need none of this.
    digits = given.rlike(r"^[+-]?\d{1,18}$")
    return F.when(digits, given.try_cast("long")).otherwise(F.when(whole, number).try_cast("long"))


def safe_divide(num: Column, den: Column) -> Column:
    """num / den, NULL when either is NULL, the divisor is 0 or the result is not finite."""
    return finite(F.try_divide(num, den))


def log_return(ret: Column | str) -> Column:
    """ln(1 + r); NULL when r is NULL or r <= -1."""
    ret = _col(ret)
    return F.when(ret > -1, F.log1p(ret))


def month_index(d: Column | str) -> Column:
    """Months since year 0: a gap-aware integer clock for month-end dates."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def clip_between(x: Column, lo: Column, hi: Column) -> Column:
    """Winsorize x to [lo, hi]; a NULL x stays NULL (least/greatest would skip it)."""
    return F.when(x.isNull(), None).when(x < lo, lo).when(x > hi, hi).otherwise(x)


def bucket_between_edges(x: Column, edges: Sequence[Column], labels: Sequence[float]) -> Column:
    """Bin x into half-open (e[i], e[i+1]] bins labelled by ``labels``; outside gives NULL.

    Bins are tested from the lowest up, so tied edges give an empty bin.
    """
    expr = None
    for i, label in enumerate(labels):
        cond = (x > edges[i]) & (x <= edges[i + 1])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def nulls_in_row(columns: Sequence[str]) -> Column:
    """Number of NULL cells among ``columns`` of a row."""
    return sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0).cast("long"))
