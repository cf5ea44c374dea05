"""Aggregates with fixed-size results, so Spark can apply partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailclock.functions.numbers import integer_divide
from mailclock.settings import HOURS


def descending(score: Column) -> Column:
    """Return a descending sort key for an integer score. Unlike negation, bitwise NOT cannot overflow."""
    return F.bitwise_not(score)


def lowest(score: Column, *cols: Column | str) -> Column:
    """Return a struct of ``cols`` from the lowest-scoring row, breaking ties by ``cols`` in ascending order."""
    return F.min(F.struct(score.alias("rank"), *cols))


def highest(score: Column, *cols: Column | str) -> Column:
    """Like :func:`lowest`, but for the highest integer score. Ties still resolve to the smallest ``cols``."""
    return lowest(descending(score), *cols)


def truncated_mean(column: str) -> Column:
    """Return the mean of an integer column, truncated toward zero, or null if it has no non-null values."""
    return integer_divide(F.sum(column), F.nullifzero(F.count(column))).cast("int")


def hour_histogram(hour: Column) -> Column:
    """Return an array of 24 row counts, one per hour of the day."""
    return F.array(*[F.count_if(hour == value) for value in HOURS])
