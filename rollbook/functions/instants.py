"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the precision of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def gap_exceeds(earlier: Column, later: Column, duration: timedelta) -> Column:
    """Return whether ``later`` is strictly more than ``duration`` after ``earlier``."""
    return F.unix_micros(later) - F.unix_micros(earlier) > to_microseconds(duration)


def period_number(instant: Column, length: timedelta) -> Column:
    """Return the index of the fixed-length time bucket that contains ``instant``, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(instant)
    period_micros = F.lit(to_microseconds(length))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, timedelta(days=1)).cast("int"))
