"""Tests for the streaming jobs, with input delivered manually to control ordering, late data and restarts."""

import os
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mailclock.operators.skew import BROADCAST_SETTING
from mailclock.session import LARGE_STATE_SETTINGS
from mailclock.settings import Rules
from mailclock.sources import published
from mailclock.sources.event_store import EventStore
from mailclock.sources.published import PART, DraftRelease, TableSet
from mailclock.sources.scratch import shared_folder
from mailclock.streaming import aggregates, ingest, outcomes
from mailclock.streaming.feed import read_feed
from tests.support import (
    CLICK,
    NOW,
    OPEN,
    SEND,
    make_arrow_table,
    parse_datetime,
    track_computed_rows,
    make_event,
    rows,
    settings,
    table,
    trigger,
)

PUBLISH_METHOD = (DraftRelease, "publish")
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_SETTING: "-1",
}


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that writes an input file and restarts the streaming query.

    Each file's modification time is 30 days earlier than the previous file's. If ``crash_after`` is
    set to a ``(class, method name)`` pair, the first attempt fails right after that method writes to
    the output, so the micro-batch is replayed.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(start_query, table_name, records, crash_after=None):
        file_index = len(list(input_dir.iterdir()))
        pq.write_table(
            make_arrow_table(table_name, records), input_dir / f"{file_index}.parquet"
        )
        mtime = (NOW - timedelta(days=30 * file_index)).timestamp()
        os.utime(input_dir / f"{file_index}.parquet", (mtime, mtime))
        if crash_after:
            original_write = getattr(*crash_after)

            def write_then_fail(writer, *args):
                original_write(writer, *args)
                if not getattr(writer, "_root", "").startswith(shared_folder(spark)):
                    raise InterruptedError

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(*crash_after, write_then_fail)
                start_query(
                    read_feed(spark, str(input_dir), table_name)
                ).awaitTermination()
        start_query(read_feed(spark, str(input_dir), table_name)).awaitTermination()

    return write_and_process


@pytest.fixture
def eager_compaction(monkeypatch):
    """Compact after every second batch to simulate the periodic compaction of a long-running job."""
    monkeypatch.setattr(published, "FOLDERS_PER_MERGE", 2)


def test_ingest_stores_each_event_exactly_once(spark, deliver, output):
    def start_query(events_df):
        return ingest.start_activity_ingest(events_df, output)

    on_time_event = make_event(1, OPEN, "2024-01-30")
    late_event = make_event(2, OPEN, "2019-05-05")
    deliver(start_query, "activity", [on_time_event, on_time_event])
    deliver(
        start_query,
        "activity",
        [late_event, on_time_event],
        crash_after=(EventStore, "add"),
    )
    assert rows(EventStore(spark, f"{output}/activity").read(), "id") == [
        (on_time_event["id"],),
        (late_event["id"],),
    ]
    assert Path(output, "activity", "event_date=2019-05-05").is_dir()


def test_query_with_trigger_interval_stays_active_between_batches(
    spark, tmp_path, output
):
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    query = ingest.start_activity_ingest(
        read_feed(spark, str(input_dir), "activity"), output, every="100 milliseconds"
    )
    try:
        for user in (1, 2):
            pq.write_table(
                make_arrow_table("activity", [make_event(user, OPEN, NOW)]),
                tmp_path / "next.parquet",
            )
            (tmp_path / "next.parquet").rename(input_dir / f"{user}.parquet")
            # The first call can return on a poll that began before the file landed.
            query.processAllAvailable()
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert rows(EventStore(spark, f"{output}/activity").read(), "userid") == [
        (1,),
        (2,),
    ]


def test_preferences_restart_keeps_original_as_of_and_rejects_changed_rules(
    spark, deliver, output
):
    def make_query_starter(as_of, viewed_over=0):
        return lambda events_df: aggregates.start_preferences(
            events_df, output, as_of, Rules(viewed_over=viewed_over)
        )

    for as_of in (NOW, NOW + timedelta(days=7)):
        deliver(
            make_query_starter(as_of),
            "activity",
            [make_event(1, OPEN, "2023-11-03 09:00")],
        )
    assert rows(TableSet(spark, output).read(aggregates.LIVE_PREFERENCES), "opens") == [
        (2,)
    ]
    with pytest.raises(ValueError, match="cannot continue"):
        deliver(make_query_starter(NOW, viewed_over=50), "activity", [])


def test_preferences_are_emitted_at_third_opened_campaign_then_updated_incrementally(
    spark, deliver, output
):
    def start_query(events_df):
        return aggregates.start_preferences(events_df, output, NOW)

    def read_preferences():
        return rows(TableSet(spark, output).read(aggregates.LIVE_PREFERENCES))

    monday = "2024-01-29 20:00"
    friday = "2024-01-26 08:00"
    with settings(spark, LARGE_STATE_SETTINGS):
        first_batch = [
            make_event(1, OPEN, monday),
            make_event(1, OPEN, monday, campaignid=2),
            make_event(1, CLICK, friday, campaignid=3),
        ]
        deliver(start_query, "activity", first_batch)
        assert read_preferences() == []
        deliver(
            start_query,
            "activity",
            [make_event(1, OPEN, friday, campaignid=3)],
            crash_after=PUBLISH_METHOD,
        )
        assert read_preferences() == [(1, 1, 2, 20, 8, 4)]
        deliver(start_query, "activity", [make_event(1, OPEN, friday, campaignid=None)])
        assert read_preferences() == [(1, 1, 6, 8, 8, 5)]


def test_late_open_updates_its_event_time_hour(spark, deliver, output):
    launch_time = parse_datetime("2020-01-01")

    def start_query(events_df):
        return aggregates.start_campaign_hours(
            events_df, table(spark, "campaigns", [(1, launch_time), (2, None)]), output
        )

    first_batch = [
        make_event(1, OPEN, "2020-01-02 03:59"),
        make_event(1, OPEN, NOW),
        make_event(1, OPEN, NOW, campaignid=2),
    ]
    deliver(start_query, "activity", first_batch)
    deliver(
        start_query,
        "activity",
        [make_event(None, OPEN, "2020-01-02 03:00")],
        crash_after=PUBLISH_METHOD,
    )
    report_df = TableSet(spark, output).read(aggregates.LIVE_CAMPAIGN_HOURS)
    assert rows(report_df) == [
        (1, parse_datetime("2020-01-02 03:00"), 2, launch_time),
        (1, NOW, 1, launch_time),
    ]


@pytest.mark.usefixtures("eager_compaction")
def test_pending_opens_are_matched_when_earlier_send_arrives_late(
    spark, deliver, output
):
    def start_query(events_df):
        return outcomes.start_mail_outcomes(events_df, output)

    def read_outcome_hours():
        outcome_rows = rows(
            TableSet(spark, output).read(outcomes.MAIL_OUTCOMES).drop(PART)
        )
        return [
            (user, sent_at.hour, opened_at and opened_at.hour)
            for user, _, sent_at, opened_at in outcome_rows
        ]

    def make_events(*event_specs):
        return [
            make_event(user, event_type, NOW.replace(hour=hour))
            for user, event_type, hour in event_specs
        ]

    deliver(
        start_query,
        "activity",
        make_events((1, OPEN, 3), (1, OPEN, 8), (1, OPEN, 15), (2, SEND, 9)),
    )
    assert read_outcome_hours() == [(2, 9, None)]
    deliver(
        start_query,
        "activity",
        make_events((1, SEND, 12), (2, OPEN, 11)),
        crash_after=PUBLISH_METHOD,
    )
    assert read_outcome_hours() == [(1, 12, 15), (2, 9, 11)]
    deliver(start_query, "activity", make_events((1, SEND, 5), (2, OPEN, 10)))
    assert read_outcome_hours() == [(1, 5, 8), (2, 9, 10)]
    assert rows(
        TableSet(spark, output).read(outcomes.WAITING_OPENS), "userid", "dt"
    ) == [(1, NOW.replace(hour=3))]


@contextmanager
def unreadable(files):
    """Temporarily corrupt files so that any job reading them inside the block fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(bytes(len(original_contents[file])))
    yield
    for file, data in original_contents.items():
        file.write_bytes(data)


def test_merge_outcomes_reads_only_affected_partitions(spark, output):
    tables = TableSet(spark, output)
    partition_keys = outcomes.mail_partition_keys(campaigns_per_part=10, user_buckets=1)
    initial_events = [
        make_event(1, SEND, NOW, campaignid=5),
        make_event(2, OPEN, NOW, campaignid=5),
        make_event(1, OPEN, NOW, campaignid=15),
    ]
    outcomes.merge_outcomes(
        tables, table(spark, "activity", initial_events), partition_keys
    )
    with settings(spark, NO_BROADCAST_CONF), unreadable(
        Path(output).glob("*/*/part=0_0/*.parquet")
    ):
        outcomes.merge_outcomes(
            tables,
            table(spark, "activity", [make_event(1, SEND, NOW, campaignid=15)]),
            partition_keys,
        )
    assert rows(tables.read(outcomes.MAIL_OUTCOMES).drop(PART)) == [
        (1, 5, NOW, None),
        (1, 15, NOW, NOW),
    ]
    assert rows(tables.read(outcomes.WAITING_OPENS), "userid", "campaignid") == [(2, 5)]


def test_merge_outcomes_shuffles_large_batch_once_and_writes_only_affected_mails(
    spark, output, monkeypatch, shuffles
):
    monkeypatch.setattr(outcomes, "SMALL_BATCH_ROWS", 0, raising=False)
    tables = TableSet(spark, output)
    users = range(2000)

    def merge_batch(users, *event_specs):
        batch = [
            make_event(user, event_type, NOW.replace(hour=hour))
            for user in users
            for event_type, hour in event_specs
        ]
        outcomes.merge_outcomes(
            tables, table(spark, "activity", batch), outcomes.mail_partition_keys(10, 2)
        )

    with settings(spark, NO_BROADCAST_CONF):
        merge_batch(users, (OPEN, 3), (OPEN, 8), (SEND, 12))
        merge_batch(users, (OPEN, 3), (OPEN, 15))
        merge_batch(users[:500], (SEND, 5))
    assert len(shuffles) == 3
    expected_hours = [(5, 8)] * 500 + [(12, 15)] * 1500
    assert rows(tables.read(outcomes.MAIL_OUTCOMES).drop(PART)) == [
        (user, 1, NOW.replace(hour=send_hour), NOW.replace(hour=open_hour))
        for user, (send_hour, open_hour) in zip(users, expected_hours)
    ]
    pending_opens = [
        (user, NOW.replace(hour=hour))
        for user, (send_hour, _) in zip(users, expected_hours)
        for hour in (3, 8)
        if hour < send_hour
    ]
    assert rows(tables.read(outcomes.WAITING_OPENS), "userid", "dt") == pending_opens
    assert (
        spark.read.parquet(tables.locations(outcomes.MAIL_OUTCOMES)[-1]).count() == 500
    )


def test_merge_outcomes_scans_large_batch_once_to_count_and_once_to_merge(
    spark, output, monkeypatch
):
    monkeypatch.setattr(outcomes, "SMALL_BATCH_ROWS", 0)
    tables, users = TableSet(spark, output), range(50)
    for event_type in (OPEN, SEND):
        batch_df, rows_read = track_computed_rows(
            table(
                spark, "activity", [make_event(user, event_type, NOW) for user in users]
            )
        )
        outcomes.merge_outcomes(tables, batch_df, outcomes.mail_partition_keys(10, 2))
        assert rows_read.value == 2 * len(users)
    assert rows(tables.read(outcomes.MAIL_OUTCOMES).drop(PART)) == [
        (user, 1, NOW, NOW) for user in users
    ]


@pytest.mark.parametrize("small_batch_rows", [0, outcomes.SMALL_BATCH_ROWS])
def test_merge_outcomes_handles_nulls_duplicates_empty_batches_and_skew(
    spark, output, monkeypatch, small_batch_rows
):
    monkeypatch.setattr(outcomes, "SMALL_BATCH_ROWS", small_batch_rows)
    monkeypatch.setattr("mailclock.operators.mails.EVENTS_PER_TASK", 10)
    tables = TableSet(spark, output)
    event_times = [NOW + timedelta(minutes=minute) for minute in range(60)]
    skewed_opens = [make_event(1, OPEN, event_time) for event_time in event_times]
    events_with_nulls = [
        make_event(None, SEND, NOW),
        make_event(2, None, NOW),
        make_event(2, SEND, None),
        make_event(2, SEND, NOW, campaignid=None),
    ]
    send_event = make_event(-3, SEND, NOW, campaignid=-15)
    open_event = make_event(-3, OPEN, event_times[1], campaignid=-15)
    for batch in (
        [],
        [*skewed_opens, *events_with_nulls, open_event, open_event],
        events_with_nulls,
        [make_event(1, SEND, event_times[2]), send_event, send_event],
    ):
        outcomes.merge_outcomes(
            tables, table(spark, "activity", batch), outcomes.mail_partition_keys(10, 2)
        )
    assert rows(tables.read(outcomes.MAIL_OUTCOMES).drop(PART)) == [
        (-3, -15, NOW, event_times[1]),
        (1, 1, *[event_times[2]] * 2),
    ]
    assert rows(tables.read(outcomes.WAITING_OPENS), "userid", "dt") == [
        (1, event_times[0]),
        (1, event_times[1]),
    ]
