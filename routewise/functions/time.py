"""Time keys of an attempt, computed on wall-clock time.

Attempt timestamps are TIMESTAMP_NTZ: no zone is ever applied.  Spark's
``date_trunc`` and ``date_format`` convert through the session time zone,
which moves or skips wall-clock minutes on daylight-saving days, so the
keys below are built from the timestamp's own fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_DAY = "2025-01-01"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def minute_floor(ts) -> Column:
    """The timestamp rounded down to its minute (TIMESTAMP_NTZ)."""
    ts = _c(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.minute(ts), F.lit(0))


def minute_text(minute) -> Column:
    """A whole-minute NTZ timestamp as 'yyyy-MM-dd HH:mm:ss'."""
    return _c(minute).cast("string")


def amount_text(amount) -> Column:
    """A DECIMAL(18,2) amount as text with exactly two decimals."""
    return _c(amount).cast("decimal(18,2)").cast("string")


def group_key(minute, country, amount) -> Column:
    """Purchase key as text: minute, country and amount joined by '_'.

    ``concat`` (not ``concat_ws``) so that a null part gives a null key.
    """
    return F.concat(minute_text(minute), F.lit("_"), _c(country), F.lit("_"), amount_text(amount))


def hour_of(ts) -> Column:
    return F.hour(_c(ts))


def weekday_of(ts) -> Column:
    """Monday = 0 to Sunday = 6."""
    return F.weekday(_c(ts))


def is_weekend(ts) -> Column:
    """1 on Saturday and Sunday, else 0 (null stays null)."""
    return (F.weekday(_c(ts)) >= 5).cast("int")


def day_of(ts) -> Column:
    return F.to_date(_c(ts))


def month_of(ts) -> Column:
    """First day of the timestamp's month (DATE)."""
    return F.trunc(F.to_date(_c(ts)), "month")


def month_label(month) -> Column:
    """'Mar 2025'-style label of a DATE (dates carry no zone)."""
    return F.date_format(_c(month), "MMM yyyy")


def days_since(day, origin: str = EPOCH_DAY) -> Column:
    """Whole days from ``origin`` to a DATE."""
    return F.date_diff(_c(day), F.lit(origin).cast("date"))
