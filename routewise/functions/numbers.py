"""Numeric helpers with the null and zero rules the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio_or_zero(num, den) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(_c(num).cast("double"), _c(den).cast("double")), F.lit(0.0))


def ratio_or_null(num, den) -> Column:
    """num / den as a double, null when the denominator is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def percent(p, digits: int = 2) -> Column:
    """A probability as a percentage, rounded half-even for reports."""
    return F.bround(_c(p) * F.lit(100.0), digits)


def count_where(cond) -> Column:
    """Number of rows where the condition holds (nulls count as false)."""
    return F.count_if(F.coalesce(_c(cond), F.lit(False)))


def flag(cond) -> Column:
    """A condition as 0/1 integer, null-safe (null gives 0)."""
    return F.coalesce(_c(cond), F.lit(False)).cast("int")
