"""Streaming ingestion of events into a table partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mailclock.sources.event_store import EventStore
from mailclock.streaming.feed import start_job


def start_activity_ingest(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Ingest events into ``<output>/activity``, deduplicating them no matter how late they arrive.

    Event IDs are deduplicated against the target table, which avoids unbounded streaming state.
    """
    return start_job(
        events,
        EventStore(events.sparkSession, f"{output}/activity").add,
        output,
        "activity",
        every,
    )
