"""Jobs that maintain historical counts and preferences for all users and lists."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.functions.clock import to_naive_utc, instant
from mailclock.operators import counts
from mailclock.operators.activity import filter_time_range, filter_lookback_as_of
from mailclock.operators.evaluation import flag_slot_changes, build_preference_snapshots
from mailclock.operators.numbering import last_id
from mailclock.operators.reach import daily_reach_summaries
from mailclock.settings import STANDARD_RULES, Rules
from mailclock.sources import files
from mailclock.sources.event_store import event_date
from mailclock.sources.published import (
    PART,
    DraftRelease,
    TableSet,
    publish_by_label,
    read_across_table_sets,
)
from mailclock.sources.schemas import COUNTS, Source

ROLLING_COUNTS = "rolling_counts"
ROLLING_DAYS = "rolling_days"
ROLLING_CHANGES = "rolling_changes"
ROLLING_POSITION = "rolling_position"
PREFERENCES = "preferences"
DAILY_REACH = "daily_reach"

_SNAPSHOT_PREFIX = "as_of_"


def append_unseen_cells(
    source: Source, output: str, as_of: datetime, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Aggregate the full event log, append cells missing from the counts table, and return the new rows.

    New IDs continue the table's sequence without gaps and are assigned in key order, so a rerun from
    the same table produces the same IDs. The table is initialized from the source if it does not exist.
    """
    tables = TableSet(source.spark, output)
    cells = counts.count_cells(counts.filter_reactions(source.read("activity"), rules))
    tables.create_if_absent(COUNTS, source.read(COUNTS))
    with tables.publishing() as draft:
        stored = tables.read(COUNTS)
        new_rows = counts.to_count_rows(
            counts.get_new_cells(cells, stored),
            as_of,
            last_id(stored),
            in_key_order=True,
        )
        return draft.append(COUNTS, new_rows)


def _lookback_date_range(as_of: datetime, rules: Rules) -> tuple[date, date]:
    """Return the first and last dates of the lookback window, inclusive."""
    return (
        to_naive_utc(as_of) - timedelta(days=rules.lookback_days)
    ).date(), to_naive_utc(as_of).date()


def _filter_lookback_dates(
    activity: DataFrame, as_of: datetime, rules: Rules
) -> DataFrame:
    """Filter to dates that overlap the lookback window and add the date as the partition column."""
    start_date, end_date = _lookback_date_range(as_of, rules)
    if "event_date" not in activity.columns:
        start = datetime.combine(start_date, time.min)
        end = datetime.combine(end_date, time.max)
        activity = activity.filter(
            F.col("dt").between(instant(start), instant(end))
        ).select("*", event_date())
    return activity.filter(
        F.col("event_date").between(start_date, end_date)
    ).withColumn(PART, F.col("event_date").cast("string"))


def _count_rows_by_date(activity: DataFrame) -> dict[str, int]:
    """Count rows per date. Only file footers are read if the log is partitioned by date."""
    return dict(activity.groupBy(PART).count().collect())


def _recount_dates(
    draft: DraftRelease,
    activity: DataFrame,
    dates: set[str],
    as_of: datetime,
    rules: Rules,
) -> DataFrame:
    events = filter_lookback_as_of(
        counts.filter_reactions(activity, rules), as_of, rules.lookback_days
    )
    daily_counts = counts.count_cells(
        events.filter(F.col(PART).isin(sorted(dates))), [PART, *counts.MEMBER_KEY]
    )
    return draft.replace_parts(ROLLING_DAYS, daily_counts, dates)


def _write_rolling_counts(
    draft: DraftRelease,
    cells: DataFrame,
    rows_by_date: dict[str, int],
    as_of: datetime,
    rules: Rules,
) -> None:
    state = draft.replace(ROLLING_COUNTS, cells).agg(
        instant(as_of).alias("as_of"),
        F.lit(rules.lookback_days).alias("lookback_days"),
        F.lit(rules.opens_only).alias("opens_only"),
        F.count("*").alias("cells"),
        F.from_json(F.lit(json.dumps(rows_by_date)), "map<string, bigint>").alias(
            "rows_by_date"
        ),
    )
    draft.replace(ROLLING_POSITION, state)


def start_rolling_counts(
    source: Source, output: str, as_of: datetime, rules: Rules = STANDARD_RULES
) -> TableSet:
    """Compute full counts for the lookback window ending at ``as_of`` and store each date's contribution."""
    tables = TableSet(source.spark, output)
    activity = _filter_lookback_dates(source.read("activity"), as_of, rules)
    rows_by_date = _count_rows_by_date(activity)
    with tables.publishing() as draft:
        previous_rows_by_date = (
            tables.read(ROLLING_POSITION).first().rows_by_date
            if tables.has(ROLLING_DAYS)
            else {}
        )
        daily_counts = _recount_dates(
            draft, activity, {*previous_rows_by_date, *rows_by_date}, as_of, rules
        )
        cells = daily_counts.groupBy(*counts.CELL_KEY).agg(
            F.sum("count_opens").alias("count_opens")
        )
        _write_rolling_counts(draft, cells, rows_by_date, as_of, rules)
    return tables


def roll_counts_forward(source: Source, output: str, as_of: datetime) -> DataFrame:
    """Incrementally update the rolling counts to match a full recomputation at ``as_of``.

    Only the window's boundary dates and dates whose row count changed (new dates or late-arriving
    events) are recounted. Previous contributions from these and from expired dates are read from
    the stored daily counts, so only values that were previously added are subtracted.

    Returns:
        The changed cells, with their old and new counts.
    """
    tables = TableSet(source.spark, output)
    with tables.publishing() as draft:
        cells = tables.read(ROLLING_COUNTS)
        state = tables.read(ROLLING_POSITION).first()
        if to_naive_utc(as_of) < state.as_of:
            raise ValueError(
                f"counts only roll forward, but {as_of} is before {state.as_of}"
            )
        rules = Rules(lookback_days=state.lookback_days, opens_only=state.opens_only)
        activity = _filter_lookback_dates(source.read("activity"), as_of, rules)
        rows_by_date = _count_rows_by_date(activity)
        stale_dates = {
            day for day, _ in rows_by_date.items() ^ state.rows_by_date.items()
        }
        stale_dates |= {
            day.isoformat()
            for run_time in (state.as_of, as_of)
            for day in _lookback_date_range(run_time, rules)
        }

        recounted = _recount_dates(draft, activity, stale_dates, as_of, rules)
        pending_changes = counts.compute_count_changes(
            cells, recounted, tables.read_parts(ROLLING_DAYS, stale_dates)
        )
        changes = draft.replace(ROLLING_CHANGES, pending_changes)
        _write_rolling_counts(
            draft,
            counts.apply_count_changes(cells, changes),
            rows_by_date,
            as_of,
            rules,
        )
    return changes


def backfill_preferences(
    source: Source,
    output: str,
    run_times: Sequence[datetime],
    rules: Rules = STANDARD_RULES,
) -> None:
    """Write a snapshot of each user's top slot for each past run time, scanning the event log once.

    Each snapshot has its own directory, so backfilling one run time does not overwrite the others.
    """
    run_times = sorted({to_naive_utc(as_of) for as_of in run_times})
    labels = [
        f"{_SNAPSHOT_PREFIX}{as_of.isoformat().replace(':', '')}" for as_of in run_times
    ]
    label_col = F.map_from_arrays(F.array(*map(instant, run_times)), F.lit(labels))[
        F.col("as_of")
    ]
    targets = {name: TableSet(source.spark, f"{output}/{name}") for name in labels}
    snapshots = build_preference_snapshots(source.read("activity"), run_times, rules)
    publish_by_label(
        {PREFERENCES: snapshots}, label_col, targets, staging=f"{output}/_staging"
    )


def preference_history(spark: SparkSession, output: str) -> DataFrame:
    """Read all backfilled snapshots and flag whether each slot ``changed`` since the previous week."""
    names = [
        name
        for name in files.list_names(spark, output)
        if name.startswith(_SNAPSHOT_PREFIX)
    ]
    snapshots = [
        tables
        for name in names
        if (tables := TableSet(spark, f"{output}/{name}")).has(PREFERENCES)
    ]
    if not snapshots:
        raise LookupError(f"no preferences have been backfilled under {output}")
    return flag_slot_changes(read_across_table_sets(snapshots, PREFERENCES))


def summarize_reach(
    source: Source, output: str, since: date | None = None
) -> DataFrame:
    """Publish and return a compact summary of openers per list and date.

    Args:
        since: recompute summaries from this date onward and keep the stored ones for earlier dates.
    """
    tables = TableSet(source.spark, output)
    activity = source.read("activity")
    if since is None or not tables.has(DAILY_REACH):
        return tables.replace(DAILY_REACH, daily_reach_summaries(activity))
    recent_activity = filter_time_range(
        activity, after=datetime.combine(since, time.min) - timedelta.resolution
    )
    retained_summaries = tables.read(DAILY_REACH).filter(F.col("event_date") < since)
    return tables.replace(
        DAILY_REACH,
        retained_summaries.unionByName(daily_reach_summaries(recent_activity)),
    )
