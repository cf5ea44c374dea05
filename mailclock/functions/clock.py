"""Time arithmetic on ``timestamp_ntz`` values interpreted as UTC.

``date_trunc`` and ``timestamp_diff`` convert these values through the session time zone, giving wrong
results around DST transitions. These functions use intervals instead and ignore the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailclock.functions.numbers import integer_divide

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000


def to_naive_utc(time: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def instant(time: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return F.lit(to_naive_utc(time).isoformat(sep=" ")).cast("timestamp_ntz")


def weekday_and_hour(
    time: Column | str, weekday_alias: str = "weekday", hour_alias: str = "hour"
) -> list[Column]:
    """Extract the weekday (Sunday is 1) and hour from a timestamp, using the given aliases."""
    return [F.dayofweek(time).alias(weekday_alias), F.hour(time).alias(hour_alias)]


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` on the calendar date of ``day``."""
    return day.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour)


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(time, F.hour(time))


def to_local_time(time: Column, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), time)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def periods_between(start: Column, end: Column, period: timedelta) -> Column:
    """Return the number of complete periods between two timestamps."""
    return integer_divide(end - start, F.lit(period))


def circular_hour_distance(hour: Column, other_hour: Column) -> Column:
    """Return the shortest distance between two hours, wrapping at midnight: 23 and 1 are 2 apart."""
    abs_diff = F.abs(hour - other_hour)
    return F.least(abs_diff, 24 - abs_diff)


def epoch_micros_decimal(time: Column) -> Column:
    """Return epoch microseconds as a decimal, since a ``bigint`` sum overflows after a few thousand rows."""
    return (seconds_between(instant(EPOCH), time) * MICROS_PER_SECOND).cast(
        "decimal(28,0)"
    )


def mean_time(total_micros: Column, count: Column) -> Column:
    """Return the mean of ``count`` timestamps from their :func:`epoch_micros_decimal` sum, floored to the microsecond."""
    mean_micros = integer_divide(total_micros - F.pmod(total_micros, count), count)
    return instant(EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * mean_micros
