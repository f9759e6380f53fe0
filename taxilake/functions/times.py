"""Time conversions that keep the wall clock and ignore the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """The epoch as a wall-clock timestamp literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock(value: dt.datetime) -> Column:
    """A wall-clock literal. It is built from text, as a literal of the value itself would move with the session zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nanos_to_timestamp(col: Column | str) -> Column:
    """Epoch nanoseconds of the wall clock to a microsecond ``timestamp_ntz``.

    The nanoseconds are integer-divided by 1,000, so sub-microsecond digits are
    cut, never rounded.
    """
    return F.timestamp_add("MICROSECOND", int_divide(col, 1000), epoch())


def int_divide(col: Column | str, divisor: int) -> Column:
    """Exact integer division of a 64-bit integer, truncating toward zero."""
    return (_c(col).cast("decimal(38,0)") / F.lit(divisor)).cast("bigint")


def to_naive_timestamp(col: Column | str) -> Column:
    """Parses ``yyyy-MM-dd HH:mm:ss`` or ISO text with an offset to ``timestamp_ntz``.

    The written wall clock is kept and any offset is dropped. Text that is no
    timestamp fails the query, as a bad value should, in ANSI mode or not.
    """
    c = _c(col)
    bad = c.isNotNull() & c.try_cast("timestamp_ntz").isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("not a timestamp: "), c.cast("string")))).otherwise(c.try_cast("timestamp_ntz"))


def epoch_seconds(col: Column | str) -> Column:
    """Whole epoch seconds of a wall-clock timestamp (the fraction is cut)."""
    return F.timestamp_diff("SECOND", epoch(), _c(col).cast("timestamp_ntz"))


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Difference of whole epoch seconds over 3,600, as a double; may be negative."""
    return ((epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)).cast("double")


def date_parts(col: Column | str) -> dict[str, Column]:
    """Date, year, month and ``yyyy-MM`` label of a wall-clock timestamp."""
    c = _c(col)
    return {
        "date": F.to_date(c),
        "year": F.year(c).cast("int"),
        "month": F.month(c).cast("int"),
        "label": F.substring(c.cast("string"), 1, 7),
    }
