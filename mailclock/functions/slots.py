"""Encode a weekday and hour as an hour-of-week slot from 0 to 167, ordered by weekday and then hour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailclock.functions.numbers import integer_divide
from mailclock.settings import HOURS, WEEKDAYS

SLOTS_IN_WEEK = len(WEEKDAYS) * len(HOURS)


def slot_number(weekday: Column, hour: Column) -> Column:
    """Return the number of hours since Sunday 00:00."""
    return (weekday - 1) * len(HOURS) + hour


def slot_parts(slot: Column) -> list[Column]:
    """Decode a :func:`slot_number` into ``weekday`` and ``hour`` columns."""
    return [
        (integer_divide(slot, len(HOURS)) + 1).cast("int").alias("weekday"),
        F.pmod(slot, F.lit(len(HOURS))).cast("int").alias("hour"),
    ]
