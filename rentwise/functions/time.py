"""Durations and clock values of timestamps.

All values are computed from epoch microseconds or seconds, so they do not
depend on the session time zone or on daylight-saving changes: an elapsed
time is the exact difference of two instants, and a clock hour is the UTC hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600


def _col(c: str | Column) -> Column:
    """The column as an instant; a zone-less TIMESTAMP_NTZ is read in the session zone."""
    return (F.col(c) if isinstance(c, str) else c).cast("timestamp")


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds from start to end as a double, microsecond fractions kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """Elapsed hours rounded toward minus infinity (-30 minutes gives -1).

    Floor division on the exact microsecond difference, so 3,599.2 seconds
    is 0 hours rather than rounding up.
    """
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    per_hour = F.lit(SECONDS_PER_HOUR * MICROS_PER_SECOND)
    return ((micros - F.pmod(micros, per_hour)) / per_hour).cast("bigint")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, fractions dropped."""
    return F.unix_seconds(_col(ts))


def fractional_hours(start: str | Column, end: str | Column) -> Column:
    """Hours between two timestamps truncated to whole seconds, as a double."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("double") / F.lit(float(SECONDS_PER_HOUR))


def hour_of_day(ts: str | Column) -> Column:
    """UTC clock hour 0-23 of a timestamp."""
    return F.pmod(F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_HOUR)), F.lit(24)).cast("int")


def hour_delta(start: str | Column, end: str | Column) -> Column:
    """Clock hour of end minus clock hour of start, -23..23; ignores the date."""
    return hour_of_day(end) - hour_of_day(start)
