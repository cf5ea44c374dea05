"""Tests for batch job outputs after an initial run, a rerun and a failure."""

from datetime import date, timedelta

import pytest

from mailclock.operators.counts import count_cells_as_of
from mailclock.plans.ingest import QUARANTINE_SCHEMA, load_activity
from mailclock.plans.reports import publish_reports
from mailclock.queries.catalog import discover_queries
from mailclock.settings import Tenant
from mailclock.sources.event_store import EventStore
from mailclock.sources.export import Export
from mailclock.sources.schemas import CLASSIFICATION, COUNTS
from tests.support import NOW, OPEN, make_event, rows, table, write_export

TENANT = Tenant("demo_users", (22,))
WEEK = timedelta(days=7)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_output_tables(tables):
    return {
        name: rows(tables.read(name).drop("id")) for name in (COUNTS, CLASSIFICATION)
    }


def test_export_without_tenants_produces_empty_result(spark, tmp_path):
    assert (
        discover_queries()["classify_all_tenants"]
        .run(spark, write_export(tmp_path))
        .isEmpty()
    )


def test_load_quarantines_invalid_events_with_reason_and_is_idempotent(
    spark, tmp_path, output
):
    valid_event = make_event(1, OPEN, NOW)
    late_event = make_event(2, OPEN, "2023-10-01 23:59", campaignid=None)
    invalid_events = [
        make_event(None, OPEN, NOW),
        make_event(1, None, NOW),
        make_event(1, OPEN, None),
        make_event(1, OPEN, "2024-01-31 00:00:01"),
    ]
    export = Export(
        spark,
        write_export(
            tmp_path / "export",
            activity=[
                valid_event,
                valid_event,
                late_event,
                *invalid_events,
                invalid_events[0],
            ],
        ),
    )
    first_date = date(2023, 10, 1)
    last_date = NOW.date()

    assert rows(load_activity(export, output, NOW)) == [
        (None, 1, 0, 1, 0),
        (first_date, 1, 0, 0, 1),
        (last_date, 6, 2, 3, 1),
    ]
    assert rows(load_activity(export, output, NOW)) == [
        (None, 1, 1, 0, 0),
        (first_date, 1, 1, 0, 0),
        (last_date, 6, 6, 0, 0),
    ]
    assert rows(spark.read.parquet(f"{output}/activity/event_date={first_date}")) == [
        tuple(late_event.values())
    ]
    reasons = rows(
        EventStore(spark, f"{output}/quarantine", QUARANTINE_SCHEMA).read(),
        "id",
        "reason",
    )
    assert list(dict(reasons).values()) == [
        "missing userid",
        "missing probeid",
        "missing dt",
        "dated in the future",
    ]
