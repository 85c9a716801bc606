"""UTC calendar helpers that do not depend on the session time zone.

All of them work on microseconds since the epoch, so a day, an hour or the
06:00 run time is the same whatever `spark.sql.session.timeZone` says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_literal(value: _dt.datetime) -> Column:
    """A timestamp literal for a wall-clock time in UTC (naive values are UTC)."""
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month holding a timestamp."""
    return F.trunc(utc_date(ts), "month")


def next_daily_run(ts: Column | str, hour: int = 6) -> Column:
    """The first daily run time (hour:00 UTC) at or after a timestamp."""
    offset = hour * MICROS_PER_HOUR
    shifted = F.unix_micros(_col(ts)) - F.lit(offset)
    days = F.ceil(shifted / F.lit(MICROS_PER_DAY))
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY) + F.lit(offset))


def floor_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from `earlier` to `later`, rounded down."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(MICROS_PER_SECOND)).cast("long")


def trunc_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from `earlier` to `later`, truncated toward zero."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (micros / F.lit(MICROS_PER_SECOND)).cast("long")
