"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove all Unicode white space at both ends (``trim`` removes only spaces)."""
    return F.regexp_replace(col_or(c), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def is_blank(c: str | Column) -> Column:
    return col_or(c).isNull() | (F.length(strip_ws(c)) == 0)


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equal-length float arrays."""
    return F.aggregate(F.zip_with(col_or(a), col_or(b), lambda x, y: x * y), F.lit(0.0),
                       lambda acc, v: acc + v)


def norm(a: str | Column) -> Column:
    return F.sqrt(dot(a, a))


def unit(a: str | Column) -> Column:
    """Scale a vector to length 1."""
    n = norm(a)
    return F.transform(col_or(a), lambda x: x.cast("double") / n)


def valid_vector(a: str | Column) -> Column:
    """Not NULL, no NULL or NaN element, non-zero norm."""
    c = col_or(a)
    return (c.isNotNull()
            & ~F.exists(c, lambda x: x.isNull() | F.isnan(x))
            & (F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x * x) > 0))


def mean_tenths_half_up(total: str | Column, count: str | Column) -> Column:
    """``round(total / count, 1)`` half up, exactly, for a non-negative integer total.

    Rounding the floating-point mean can go the wrong way at a half (10.35 is
    stored just below it); in integers the rounded tenths are
    ``floor((20 * total + count) / (2 * count))``.
    """
    t = col_or(total).cast("bigint")
    n = col_or(count).cast("bigint")
    return F.when(n > 0, F.floor((t * 20 + n) / (n * 2)) / 10.0)
