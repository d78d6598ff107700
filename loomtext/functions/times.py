"""Time arithmetic that does not depend on the session time zone.

Input tables store timestamps without a zone (``TIMESTAMP_NTZ``) holding
UTC wall-clock values; differences and calendar fields are taken on those
values directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a UTC wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts.cast("timestamp_ntz"))


def seconds_between(later: Column, earlier: Column) -> Column:
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(1_000_000.0)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts.cast("timestamp_ntz"))


def date_of_epoch_seconds(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")
