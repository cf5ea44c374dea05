"""Streaming slot counts over a sliding lookback window.

A watermark cannot drive expiry, because events with bad timestamps would advance it. The job instead
stores unexpired events in a table alongside the counts, both partitioned by hour of the week.
Each update rewrites only the partitions that received events or that the window start moved through.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailclock.functions.clock import to_naive_utc, instant
from mailclock.functions.codes import all_not_null
from mailclock.functions.numbers import integer_divide
from mailclock.functions.slots import SLOTS_IN_WEEK, slot_number
from mailclock.operators.activity import filter_lookback
from mailclock.operators.counts import (
    MEMBER_KEY,
    group_by_cell,
    get_eligible_users,
    filter_recent_reactions,
)
from mailclock.plans.tenants import list_id_of
from mailclock.settings import STANDARD_RULES, Rules
from mailclock.sources.published import PART, TableSet, collect_partition_names
from mailclock.sources.schemas import CLASSIFICATION, SCHEMAS, Source
from mailclock.sources.scratch import materialize
from mailclock.streaming.feed import digest, pin_settings, start_job_with_batch_id

EXPIRING_COUNTS = "expiring_counts"
UNEXPIRED_EVENTS = "unexpired_events"
EXPIRING_POSITION = "expiring_position"

_REFERENCE_SUNDAY = datetime(2023, 1, 1)


def real_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(timezone.utc)


def _slots_between(start: datetime, end: datetime) -> set[int]:
    first_hour, last_hour = (
        (ts - _REFERENCE_SUNDAY) // timedelta(hours=1) for ts in (start, end)
    )
    return {
        hour % SLOTS_IN_WEEK
        for hour in range(first_hour, last_hour + 1)[:SLOTS_IN_WEEK]
        if start < end
    }


class ExpiringCounts:
    """Maintains :data:`EXPIRING_COUNTS`: per-cell counts, ``oldest_dt`` and ``last_dt`` for enrolled, engaged users.

    After each update the table is correct as of ``clock``, which is clamped so it never moves backwards.
    Late events are counted unless they have expired. Each published version records its batch ID, so no
    batch is counted twice. A smaller ``hours_per_part`` rewrites less data per update but creates more files.
    """

    def __init__(
        self,
        source: Source,
        output: str,
        mail_list: int | str,
        rules: Rules = STANDARD_RULES,
        clock: Callable[[], datetime] = real_clock,
        hours_per_part: int = 6,
    ):
        self._listid = list_id_of(source, mail_list)
        self._rules = rules
        self._clock = clock
        self._hours_per_part = hours_per_part
        pinned = {
            "lookback_days": rules.lookback_days,
            "opens_only": rules.opens_only,
            "hours_per_part": hours_per_part,
        }
        pin_settings(
            source.spark, output, EXPIRING_COUNTS, listid=self._listid, **pinned
        )
        self._users = materialize(
            get_eligible_users(
                source.read(CLASSIFICATION), source.read("taxonomy"), rules
            )
        )
        self._users_digest = digest(self._users)
        self._stepping = Lock()
        self.tables = TableSet(source.spark, output)

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that updates the counts for each micro-batch."""
        return start_job_with_batch_id(
            events, self._step, self.tables.root, EXPIRING_COUNTS, every
        )

    def expire(self) -> None:
        """Expire old events by processing an empty batch."""
        self._step(self.tables.spark.read.schema(SCHEMAS["activity"]).parquet(), -1)

    def run(
        self, events: DataFrame, every: str | None = None, idle_seconds: float = 300
    ) -> None:
        """Run until the query terminates, expiring events every ``idle_seconds`` and at the end, even with no input."""
        query = self.start(events, every)
        try:
            while not query.awaitTermination(idle_seconds):
                self.expire()
        finally:
            query.stop()
        self.expire()

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._stepping:
            now, lookback = to_naive_utc(self._clock()), timedelta(
                days=self._rules.lookback_days
            )
            last_position = (
                self.tables.read(EXPIRING_POSITION).first()
                if self.tables.has(EXPIRING_POSITION)
                else None
            )
            stale_slots = set()
            if last_position:
                now = max(now, last_position.clock)
                # A change in eligible users invalidates every slot, so treat it as a full week of expiry.
                since = (
                    last_position.clock
                    if last_position.users == self._users_digest
                    else now - timedelta(weeks=1)
                )
                stale_slots = _slots_between(since - lookback, now - lookback)
                batch_df, batch_id = batch_df.filter(
                    F.lit(batch_id > last_position.batch)
                ), max(batch_id, last_position.batch)

            partition_col = integer_divide(
                slot_number(F.dayofweek("dt"), F.hour("dt")), self._hours_per_part
            ).cast("string")
            new_events = filter_recent_reactions(
                batch_df, self._listid, now, self._rules
            ).filter(all_not_null("userid"))
            events = new_events.select(
                partition_col.alias(PART),
                *MEMBER_KEY,
                "dt",
                F.lit(1).cast("bigint").alias("events"),
            )
            partitions = collect_partition_names(events) | {
                str(slot // self._hours_per_part) for slot in stale_slots
            }
            if last_position:
                events = events.unionByName(
                    self.tables.read_parts(UNEXPIRED_EVENTS, partitions)
                )
            if partitions or not last_position:
                self._rewrite(events, partitions, now, batch_id)

    def _rewrite(
        self, events: DataFrame, partitions: set[str], now: datetime, batch_id: int
    ) -> None:
        unexpired = filter_lookback(events, now, self._rules.lookback_days)
        event_counts = unexpired.groupBy(PART, *MEMBER_KEY, "dt").agg(
            F.sum("events").alias("events")
        )
        position_cols = (
            instant(now).alias("clock"),
            F.lit(batch_id).alias("batch"),
            F.lit(self._users_digest).alias("users"),
        )
        with self.tables.publishing() as draft:
            cell_counts = group_by_cell(
                draft.replace_parts(UNEXPIRED_EVENTS, event_counts, partitions),
                [*MEMBER_KEY, PART],
            ).agg(
                F.sum("events").alias("count_opens"),
                F.min("dt").alias("oldest_dt"),
                F.max("dt").alias("last_dt"),
            )
            draft.replace_parts(
                EXPIRING_COUNTS,
                cell_counts.join(self._users, "userid", "left_semi"),
                partitions,
            )
            draft.replace(
                EXPIRING_POSITION,
                self.tables.spark.range(1, numPartitions=1).select(*position_cols),
            )
