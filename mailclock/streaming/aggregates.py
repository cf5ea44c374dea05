"""Running aggregates over the event stream.

Each job is a streaming aggregation with bounded state per key. Events are partially aggregated before
the shuffle, so a very active user or campaign does not cause skew, and each micro-batch writes only the
rows that changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailclock.functions.codes import is_open, all_not_null
from mailclock.functions.numbers import integer_divide
from mailclock.functions.slots import slot_number, slot_parts
from mailclock.operators.activity import get_launched_campaigns
from mailclock.operators.counts import (
    CELL_KEY,
    MEMBER_KEY,
    group_by_cell,
    get_eligible_users,
    filter_recent_reactions,
)
from mailclock.operators.open_reports import opens_per_campaign_hour
from mailclock.settings import STANDARD_RULES, WEEKDAYS, Rules
from mailclock.sources.published import TableSet
from mailclock.sources.scratch import materialize
from mailclock.streaming.feed import digest, pin_initial_as_of, pin_settings, start_job

LIVE_COUNTS = "live_counts"
LIVE_PREFERENCES = "live_preferences"
LIVE_CAMPAIGN_HOURS = "live_campaign_hours"


def _start_filtered_totals(
    totals: DataFrame,
    keys: Sequence[str],
    known: DataFrame,
    output: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that maintains running totals joined to the lookup table ``known`` on the first key.

    The unfiltered totals are stored as well. If ``known`` has changed since the last start, the table
    is rebuilt from them, which backfills the totals of newly added keys.
    """
    spark, join_key = totals.sparkSession, keys[0]
    tables = TableSet(spark, output)
    unfiltered_table = f"{name}_of_all"
    digest_table = f"{name}_joined_with"
    known = materialize(known)
    current_digest = digest(known)
    if (
        not tables.has(digest_table)
        or tables.read(digest_table).first().digest != current_digest
    ):
        with tables.publishing() as draft:
            draft.replace(
                digest_table,
                spark.range(1, numPartitions=1).select(
                    F.lit(current_digest).alias("digest")
                ),
            )
            if tables.has(unfiltered_table):
                draft.replace(name, tables.read(unfiltered_table).join(known, join_key))

    def upsert_batch(batch_df: DataFrame) -> None:
        with tables.publishing() as draft:
            # Both sides have size statistics, so Spark broadcasts a small batch and only scans the lookup table.
            draft.upsert(
                name,
                draft.upsert(unfiltered_table, batch_df, keys).join(known, join_key),
                keys,
            )

    return start_job(totals, upsert_batch, output, name, every)


def start_slot_counts(
    events: DataFrame,
    taxonomy: DataFrame,
    enrolled: DataFrame,
    output: str,
    listid: int,
    as_of: datetime,
    rules: Rules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains :data:`LIVE_COUNTS`: count and ``last_dt`` per cell for enrolled, engaged users.

    Counting starts one lookback window before the first run's ``as_of``, and counts never expire.
    Restarting with a different list or different rules raises an error.
    """
    pin_settings(
        events.sparkSession, output, LIVE_COUNTS, listid=listid, **asdict(rules)
    )
    as_of = pin_initial_as_of(events.sparkSession, output, LIVE_COUNTS, as_of)
    cells = group_by_cell(filter_recent_reactions(events, listid, as_of, rules)).agg(
        F.count("*").alias("count_opens"), F.max("dt").alias("last_dt")
    )
    return _start_filtered_totals(
        cells,
        CELL_KEY,
        get_eligible_users(enrolled, taxonomy, rules),
        output,
        LIVE_COUNTS,
        every,
    )


def start_campaign_hours(
    events: DataFrame, campaigns: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains :data:`LIVE_CAMPAIGN_HOURS`: hourly open counts per launched campaign.

    A late-arriving open updates the count for its event-time hour.
    """
    hourly_opens = opens_per_campaign_hour(events)
    launched = get_launched_campaigns(campaigns)
    return _start_filtered_totals(
        hourly_opens,
        ["campaignid", "hour_start"],
        launched,
        output,
        LIVE_CAMPAIGN_HOURS,
        every,
    )


def _count_distinct_campaigns(exact_up_to: int) -> Column:
    """Count distinct opened campaigns with a theta sketch, which is exact until it reaches capacity."""
    log_size = max(4, exact_up_to.bit_length() + 1)
    return F.theta_sketch_estimate(
        F.theta_sketch_agg(F.when(is_open(), F.col("campaignid")), log_size)
    )


def start_preferences(
    events: DataFrame,
    output: str,
    as_of: datetime,
    rules: Rules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains :data:`LIVE_PREFERENCES`: the peak weekday and hour per user and list.

    A user appears once they have opened more than ``rules.viewed_over`` campaigns, and their earlier
    activity is included. Counting starts one lookback window before the first run's ``as_of``.
    Restarting with different rules raises an error.
    """
    rules.require_largest_cell()
    pin_settings(events.sparkSession, output, LIVE_PREFERENCES, **asdict(rules))
    as_of = pin_initial_as_of(events.sparkSession, output, LIVE_PREFERENCES, as_of)
    tables = TableSet(events.sparkSession, output)
    weekday, hour = F.dayofweek("dt"), F.hour("dt")
    # The largest cell is the mode of the slots, so state is bounded to 168 counts. Ties resolve to the
    # lowest slot number, so numbering the slots by hour first gives the any-day hour.
    best_by_day = F.mode(slot_number(weekday, hour), deterministic=True)
    best_by_hour = F.mode(hour * len(WEEKDAYS) + weekday - 1, deterministic=True)
    preferences = (
        filter_recent_reactions(events, None, as_of, rules)
        .filter(all_not_null(*MEMBER_KEY))
        .groupBy(*MEMBER_KEY)
        .agg(
            *slot_parts(best_by_day),
            integer_divide(best_by_hour, len(WEEKDAYS))
            .cast("int")
            .alias("any_day_hour"),
            F.count("*").alias("opens"),
            _count_distinct_campaigns(rules.viewed_over).alias("viewed"),
        )
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        with tables.publishing() as draft:
            draft.upsert(
                LIVE_PREFERENCES,
                batch_df.filter(F.col("viewed") > rules.viewed_over).drop("viewed"),
                MEMBER_KEY,
            )

    return start_job(preferences, upsert_batch, output, LIVE_PREFERENCES, every)
