"""Tests for schema validation, published tables, the event store and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mailclock.operators.activity import filter_lookback
from mailclock.sources import published, scratch
from mailclock.sources.catalog import Catalog
from mailclock.sources.event_store import EventStore
from mailclock.sources.export import Export
from mailclock.sources.published import TableSet
from mailclock.sources.schemas import SchemaError
from tests.support import (
    NOW,
    OPEN,
    to_row_multiset,
    track_computed_rows,
    make_event,
    rows,
    table,
)


def viewed(spark, *records):
    return table(spark, "taxonomy", records)


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    invalid_df = (
        table(spark, "activity").drop("listid").withColumn("dt", F.lit("today"))
    )
    invalid_df.write.parquet(f"{tmp_path}/activity.parquet")
    with pytest.raises(
        SchemaError, match="listid is missing; dt is string instead of timestamp_ntz"
    ):
        Export(spark, str(tmp_path)).read("activity")


def test_table_supports_create_if_absent_append_replace_and_truncate(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    with pytest.raises(LookupError):
        tables.read("views")
    tables.create_if_absent("views", viewed(spark, (1, 1)))
    tables.create_if_absent("views", viewed(spark, (9, 9)))
    with tables.publishing() as draft:
        assert rows(draft.append("views", viewed(spark, (2, 2)))) == [(2, 2)]

    snapshot_df = tables.read("views")
    tables.replace(
        "views", snapshot_df.withColumn("mails_viewed", F.col("mails_viewed") * 10)
    )
    assert rows(snapshot_df) == [(1, 1), (2, 2)]
    assert rows(TableSet(spark, str(tmp_path)).read("views")) == [(1, 10), (2, 20)]

    tables.truncate("views")
    assert (
        tables.read("views").isEmpty()
        and tables.read("views").dtypes == snapshot_df.dtypes
    )


def test_failed_write_publishes_no_tables(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.replace("views", viewed(spark, (1, 1)))
    with pytest.raises(PySparkException), tables.publishing() as draft:
        draft.replace("views", viewed(spark, (2, 2)))
        draft.replace("broken", spark.range(3).select((1 / F.col("id")).alias("ratio")))
    assert rows(tables.read("views")) == [(1, 1)] and not tables.has("broken")
    assert rows(tables.replace("views", viewed(spark, (3, 3)))) == [(3, 3)]


def test_superseded_folders_exclude_current_and_uncommitted_folders(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.replace("views", viewed(spark, (1, 1)))
    initial_locations = tables.locations("views")
    tables.replace("views", viewed(spark, (2, 2)))
    with tables.publishing() as draft:
        draft.append("views", viewed(spark, (3, 3)))
        assert tables.superseded() == initial_locations
    assert tables.superseded() == initial_locations


def test_catalog_resolves_tables_per_tenant(spark):
    viewed(spark, (1, 1)).createOrReplaceTempView("north_taxonomy")
    viewed(spark, (2, 2)).createOrReplaceTempView("engagement")
    assert rows(Catalog(spark, prefix="north_").read("taxonomy")) == [(1, 1)]
    assert rows(
        Catalog(spark, prefix="south_", tables={"taxonomy": "engagement"}).read(
            "taxonomy"
        )
    ) == [(2, 2)]
    with pytest.raises(SchemaError):
        Catalog(spark, tables={"optins": "engagement"}).read("optins")


def test_stale_writer_fails_without_overwriting_concurrent_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), TableSet(
        spark, str(tmp_path)
    ).publishing() as stale_draft:
        stale_draft.replace("views", viewed(spark, (1, 1)))
        TableSet(spark, str(tmp_path)).replace("views", viewed(spark, (2, 2)))
    assert rows(TableSet(spark, str(tmp_path)).read("views")) == [(2, 2)]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.replace("views", viewed(spark))
    with pytest.raises(SchemaError), tables.publishing() as draft:
        draft.append("views", table(spark, "optins"))


def test_upsert_keeps_latest_row_per_key_across_size_tiered_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "FOLDERS_PER_MERGE", 2)
    tables = TableSet(spark, str(tmp_path))
    expected = {}
    location_history = []
    for changes in (
        {1: 1, 2: 1},
        {2: None, 3: 2},
        {1: 3},
        {3: 4, 1: 4},
        {1: 5},
        {},
        {1: 7, 2: 7},
    ):
        with tables.publishing() as draft:
            draft.upsert("views", viewed(spark, *changes.items()), ["userid"])
        expected |= changes
        assert rows(tables.read("views")) == sorted(expected.items())
        location_history.append(tables.locations("views"))
    assert list(map(len, location_history)) == [1, 1, 2, 1, 2, 2, 3]
    assert location_history[-1][0] == location_history[3][0]


def test_event_store_deduplicates_within_and_across_batches(spark, tmp_path):
    old_event = make_event(1, OPEN, "2023-10-01")
    undated_event = make_event(1, OPEN, None)
    new_event = make_event(1, OPEN, "2024-01-30")
    store = EventStore(spark, f"{tmp_path}/log")
    for batch in (
        [],
        [old_event, old_event, undated_event],
        [],
        [new_event, old_event, undated_event],
    ):
        store.add(table(spark, "activity", batch))
    assert rows(store.read().drop("event_date")) == rows(
        table(spark, "activity", [old_event, undated_event, new_event])
    )


@pytest.mark.parametrize("limits", [{}, {"SMALL_BATCH_ROWS": 0, "ROWS_PER_TASK": 4}])
def test_event_store_shuffles_once_per_batch(
    spark, tmp_path, monkeypatch, shuffles, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(f"mailclock.sources.event_store.{name}", limit)
    events = [
        make_event(user, OPEN, day)
        for user in range(6)
        for day in ("2024-01-29", "2024-01-30", None)
    ]
    store = EventStore(spark, f"{tmp_path}/log")
    for batch in (events[:9] * 2, events[5:] * 2):
        store.add(table(spark, "activity", batch))
    assert len(shuffles) == 2
    assert rows(store.read().drop("event_date")) == rows(
        table(spark, "activity", events)
    )


def test_event_store_scans_large_batch_once_to_count_and_once_to_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("mailclock.sources.event_store.SMALL_BATCH_ROWS", 0)
    events = [
        make_event(user, OPEN, day)
        for user in range(20)
        for day in ("2024-01-29", "2024-01-30")
    ]
    store = EventStore(spark, f"{tmp_path}/log")
    for records in (events[:30], events[10:]):
        batch_df, rows_read = track_computed_rows(table(spark, "activity", records))
        store.add(batch_df)
        assert rows_read.value == 2 * len(records)
    assert rows(store.read().drop("event_date")) == rows(
        table(spark, "activity", events)
    )


def test_event_store_splits_skewed_partition_and_deduplicates_edge_cases(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("mailclock.sources.event_store.SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr("mailclock.sources.event_store.ROWS_PER_TASK", 50)
    skewed_events = [make_event(user, OPEN, NOW) for user in range(200)]
    edge_cases = [
        make_event(None, None, day)
        for day in (None, "0001-01-01", "1970-01-01", "9999-12-31")
    ]
    edge_cases += [
        make_event(1, OPEN, NOW, id=-(2**63)),
        make_event(1, OPEN, NOW, id=2**63 - 1),
    ]
    store = EventStore(spark, f"{tmp_path}/log")
    for batch in (
        [],
        skewed_events + edge_cases * 2,
        [],
        edge_cases + skewed_events[:20],
    ):
        store.add(table(spark, "activity", batch))
    expected_df = table(spark, "activity", skewed_events + edge_cases)
    assert to_row_multiset(
        store.read().drop("event_date").toArrow()
    ) == to_row_multiset(expected_df.toArrow())
    partition_df = spark.read.parquet(f"{store.path}/event_date={NOW.date()}")
    assert (
        partition_df.columns == expected_df.columns
        and len(partition_df.inputFiles()) >= 4
    )


def test_lookback_filter_prunes_older_partitions(spark, tmp_path):
    events = [
        make_event(1, OPEN, "2023-10-01"),
        make_event(2, OPEN, "2024-01-26 00:00:01"),
        make_event(3, OPEN, "2024-01-26"),
    ]
    EventStore(spark, f"{tmp_path}/log").add(table(spark, "activity", events))
    activity_df = Export(spark, "unused", {"activity": f"{tmp_path}/log"}).read(
        "activity"
    )
    # Deliberately corrupt the old partition so the query fails unless it is pruned.
    for file in Path(tmp_path, "log", "event_date=2023-10-01").glob("*.parquet"):
        file.write_bytes(b"not Parquet")
    assert rows(filter_lookback(activity_df, NOW, 5), "userid") == [(2,)]


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(5))
    assert all(
        scratch.shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 5


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)
