"""Tests for report values and row ordering."""

from mailclock.operators import slot_reports
from tests.support import parse_datetime, cell, rows, table


def test_weekday_popularity_truncates_mean_hour(spark):
    counts_df = table(
        spark,
        "stored_counts",
        [cell(1, 3, 11, 1), cell(2, 3, 12, None), cell(3, 4, None, 1)],
    )
    assert rows(slot_reports.weekday_popularity(counts_df)) == [
        (1, 3, 11),
        (1, 4, None),
    ]


def test_top_slot_breaks_ties_by_time_with_nulls_last(spark):
    counts_df = table(
        spark,
        "stored_counts",
        [cell(1, *slot, 1) for slot in ((None, 1), (2, None), (2, 7), (3, 0))],
    )
    assert rows(slot_reports.top_slot(counts_df)) == [(1, 2, 7)]
