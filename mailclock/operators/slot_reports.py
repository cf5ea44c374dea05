"""Reports on the stored counts table. Data is reported as is, with null treated as a separate slot value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.functions.aggregates import truncated_mean
from mailclock.operators.counts import SLOT_KEY

_SLOT_LABELS = {"for_weekday": "avg_weekday", "for_hourofday": "avg_hour"}


def user_profile(counts: DataFrame, userid: int) -> DataFrame:
    """Return a user's maximum open count per slot across all lists."""
    slots = counts.filter(F.col("userid") == userid).groupBy(*SLOT_KEY)
    return slots.agg(F.max("count_opens").alias("opens")).select("opens", *SLOT_KEY)


def repeat_slots(counts: DataFrame, min_opens: int = 2) -> DataFrame:
    """Return the distinct slots in which any single row has at least ``min_opens`` opens."""
    return (
        counts.filter(F.col("count_opens") >= min_opens)
        .select(*SLOT_KEY)
        .distinct()
        .withColumnsRenamed(_SLOT_LABELS)
    )


def slot_popularity(counts: DataFrame) -> DataFrame:
    """Rank slots by number of ``cells``, descending, breaking ties by lowest weekday, then hour."""
    return (
        counts.groupBy(*SLOT_KEY)
        .agg(F.count("count_opens").alias("cells"))
        .orderBy(F.desc("cells"), *map(F.asc_nulls_last, SLOT_KEY))
        .select("cells", *SLOT_KEY)
        .withColumnsRenamed(_SLOT_LABELS)
    )


def top_slot(counts: DataFrame) -> DataFrame:
    """Return the first row of :func:`slot_popularity`."""
    return slot_popularity(counts).limit(1)


def weekday_popularity(counts: DataFrame) -> DataFrame:
    """Rank weekdays by number of ``cells``, descending, with the truncated mean hour of their rows."""
    return (
        counts.groupBy(F.col("for_weekday").alias("avg_weekday"))
        .agg(
            F.count("count_opens").alias("cells"),
            truncated_mean("for_hourofday").alias("avg_hour"),
        )
        .orderBy(F.desc("cells"), F.asc_nulls_last("avg_weekday"))
        .select("cells", "avg_weekday", "avg_hour")
    )
