"""Ingest a raw event log export into a table partitioned by event date."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mailclock.functions.clock import instant
from mailclock.functions.codes import all_not_null
from mailclock.sources.event_store import (
    EventStore,
    collect_partition_stats,
    event_date,
)
from mailclock.sources.schemas import SCHEMAS, Source

QUARANTINE_SCHEMA = StructType(
    [*SCHEMAS["activity"].fields, StructField("reason", StringType())]
)


def rejection_reason(as_of: datetime) -> Column:
    """Return an event's rejection reason, or null if valid. Unknown users, lists and campaigns are allowed."""
    return (
        F.when(~all_not_null("userid"), "missing userid")
        .when(~all_not_null("probeid"), "missing probeid")
        .when(~all_not_null("dt"), "missing dt")
        .when(F.col("dt") > instant(as_of), "dated in the future")
    )


def _append_and_count(
    store: EventStore, events: DataFrame, partitions: Collection[str], count_col: str
) -> DataFrame:
    """Append the events and return the number of rows added per date, using only file row counts."""
    before = store.read(partitions).select("event_date", F.lit(-1).alias(count_col))
    store.add(events)
    after = store.read(partitions).select("event_date", F.lit(1).alias(count_col))
    return (
        before.unionByName(after)
        .groupBy("event_date")
        .agg(F.sum(count_col).alias(count_col))
    )


def load_activity(source: Source, output: str, as_of: datetime) -> DataFrame:
    """Append valid source events to ``<output>/activity`` and invalid ones to ``<output>/quarantine``.

    Events are deduplicated, so reloading the same export is idempotent.

    Returns:
        The export's ``raw_rows`` per ``event_date``, split into the ``loaded_rows`` and ``rejected_rows``
        added by this run and the ``repeated_rows`` that were duplicated in the export or already stored.
    """
    raw = source.read("activity").withColumn("reason", rejection_reason(as_of))
    partitions = collect_partition_stats(raw)
    event_log = EventStore(source.spark, f"{output}/activity")
    quarantine = EventStore(source.spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
    loaded_counts = _append_and_count(
        event_log, raw.filter(~all_not_null("reason")), partitions, "loaded_rows"
    )
    rejected_counts = _append_and_count(
        quarantine, raw.filter(all_not_null("reason")), partitions, "rejected_rows"
    )

    row_counts = raw.groupBy(event_date()).agg(F.count("*").alias("raw_rows"))
    for added_counts in (loaded_counts, rejected_counts):
        row_counts = row_counts.unionByName(added_counts, allowMissingColumns=True)
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("raw_rows", "rejected_rows", "loaded_rows")
    ]
    return (
        row_counts.groupBy("event_date")
        .agg(*totals)
        .withColumn(
            "repeated_rows",
            F.col("raw_rows") - F.col("rejected_rows") - F.col("loaded_rows"),
        )
        .select(
            "event_date", "raw_rows", "repeated_rows", "rejected_rows", "loaded_rows"
        )
    )
