"""Example-based tests for backfills, backtests and send-time lift."""

from datetime import timedelta

import pytest

from mailclock.operators import evaluation
from mailclock.settings import Rules
from tests.support import NOW, OPEN, SEND, parse_datetime, make_event, rows, table

SELECTION_TIME = parse_datetime("2024-01-03")


def opens(user, *timestamps):
    return [make_event(user, OPEN, timestamp) for timestamp in timestamps]


def test_snapshot_excludes_future_events_and_is_compared_with_previous_week(spark):
    activity = table(
        spark,
        "activity",
        opens(1, "2024-01-01 09:00", "2024-01-04 20:00", "2024-01-04 20:30"),
    )
    run_times = [SELECTION_TIME + timedelta(days=days) for days in (-7, 0, 3, 7, 10)]
    snapshots = evaluation.flag_slot_changes(
        evaluation.build_preference_snapshots(activity, run_times)
    )
    assert [
        (as_of.day, *rest)
        for as_of, *rest in rows(
            snapshots, "as_of", "weekday", "hour", "opens", "changed"
        )
    ] == [
        (3, 2, 9, 1, None),
        (6, 5, 20, 3, None),
        (10, 5, 20, 3, True),
        (13, 5, 20, 3, False),
    ]


def test_snapshots_reject_unsupported_scoring_rule(spark):
    with pytest.raises(ValueError, match="strongest peak"):
        evaluation.build_preference_snapshots(
            table(spark, "activity"), [NOW], Rules(score="total")
        )


def test_backtest_weights_users_equally(spark):
    training_events = opens(
        1, "2023-12-04 09:00", "2023-12-11 09:00", "2023-12-05 20:00"
    ) + opens(2, "2023-12-05 20:00")
    holdout_events = opens(1, *["2024-01-08 09:00"] * 3, "2024-01-08 20:00") + opens(
        2, "2024-01-09 20:00"
    )
    activity = table(
        spark,
        "activity",
        training_events + holdout_events + opens(3, "2024-01-09 20:00"),
    )
    assert rows(evaluation.backtest_preferences(activity, SELECTION_TIME)) == [
        ("default", 2, 0.5, 0.625, 0.5),
        ("strongest", 2, 1.0, 0.875, 0.875),
        ("weakest", 2, 0.5, 0.625, 0.5),
    ]


def test_lift_wraps_hours_at_midnight_and_uses_only_later_randomized_sends(spark):
    sends = {
        2: "2024-01-10 01:00",
        3: "2024-01-11 21:00",
        4: "2024-01-02 23:00",
        5: "2024-01-12 23:00",
    }
    events = [
        make_event(1, SEND, send_time, campaignid=campaign)
        for campaign, send_time in sends.items()
    ]
    events += [
        make_event(1, OPEN, "2023-12-01 23:00"),
        make_event(1, OPEN, "2024-01-10 08:00", campaignid=2),
    ]
    randomized_campaigns = table(spark, "campaign_starts", [(2,), (2,), (3,), (4,)])
    lift = evaluation.compute_send_time_lift(
        table(spark, "activity", events), randomized_campaigns, SELECTION_TIME
    )
    assert rows(lift) == [(2, 2, 1, 0.5)]
