"""Column expressions for interpreting coded values in the campaign tables."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailclock.functions.clock import instant

# Sentinel value that the campaign database uses for a missing date.
BLANK_DATE = datetime(1900, 1, 1)


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def is_send() -> Column:
    """Return whether the event is an email send."""
    return F.col("probeid") == 0


def is_open() -> Column:
    """Return whether the event is an email open."""
    return F.col("probeid") < 0


def is_click() -> Column:
    """Return whether the event is a link click."""
    return F.col("probeid") > 0


def is_reaction() -> Column:
    """Return whether the event is an open or a click."""
    return F.col("probeid") != 0


def is_launched() -> Column:
    """Return whether the campaign has a launch time other than the :data:`BLANK_DATE` sentinel."""
    return F.col("run_dt") != instant(BLANK_DATE)


def normalized_campaign_kind() -> Column:
    """Trim and lowercase the manually entered campaign kind."""
    return F.lower(F.trim("kind"))
