"""Tests for mail outcomes and the attribution of opens to sends."""

import random
from collections import Counter
from datetime import timedelta

from mailclock.operators import mails
from mailclock.operators.attribution import (
    attribute_opens,
    count_human_opens,
    open_delay_by_send_hour,
)
from tests.support import (
    CLICK,
    NOW,
    OPEN,
    SEND,
    parse_datetime,
    make_event,
    get_executed_plan,
    rows,
    table,
)


def test_outcomes_ignore_opens_and_clicks_before_first_send(spark):
    timelines = {
        1: [(OPEN, 8), (SEND, 9), (OPEN, 11), (OPEN, 10), (SEND, 12)],
        2: [(OPEN, 8), (SEND, 9), (CLICK, 10)],
        3: [(SEND, 9), (OPEN, 9), (CLICK, 8)],
        4: [(OPEN, 9)],
    }
    events = [
        make_event(user, event_type, NOW.replace(hour=hour))
        for user, timeline in timelines.items()
        for event_type, hour in timeline
    ]
    activity_df = table(spark, "activity", events)
    nine_am = NOW.replace(hour=9)
    ten_am = NOW.replace(hour=10)
    assert rows(mails.get_first_opens(activity_df)) == [
        (1, 1, nine_am, ten_am),
        (2, 1, nine_am, None),
        (3, 1, nine_am, nine_am),
    ]
    outcomes = rows(mails.mail_outcomes(activity_df), "userid", "opened", "clicked")
    assert outcomes == [(1, True, False), (2, False, True), (3, True, False)]


def test_machine_opener_requires_three_opens_with_majority_within_ten_seconds(spark):
    delays_by_user = {
        1: [0, 10, 600],
        2: [0, 10.003, 600],
        3: [1, 2],
        4: [1, 2, 600, 600],
    }
    events = [
        make_event(user, event_type, event_time, campaignid=campaign)
        for user, delays in delays_by_user.items()
        for campaign, delay in enumerate(delays)
        for event_type, event_time in (
            (SEND, NOW),
            (OPEN, NOW + timedelta(seconds=delay)),
        )
    ]
    assert rows(mails.detect_machine_openers(table(spark, "activity", events))) == [
        (1, 3, 3, 2)
    ]


def test_open_delay_is_measured_from_latest_send_and_capped_at_one_week(spark):
    duplicate_open = make_event(1, OPEN, "2024-01-01 10:59:59")
    sends = [
        make_event(1, SEND, dt)
        for dt in ("2024-01-01 09:00", "2024-01-01 09:00", "2024-01-02 15:00")
    ]
    opens = [
        make_event(1, OPEN, dt)
        for dt in ("2024-01-01 08:00", "2024-01-02 15:00", "2024-01-20 00:00")
    ]
    delays_df = open_delay_by_send_hour(
        table(spark, "activity", [*sends, *opens, duplicate_open, duplicate_open])
    )
    assert rows(delays_df) == [(None, None, 1), (9, 1, 1), (15, 0, 1), (15, 168, 1)]


def test_scanner_opens_are_dropped_even_when_send_precedes_lookback_window(spark):
    sends = [
        make_event(1, SEND, dt) for dt in ("2023-11-01 23:59:55", "2024-01-08 09:00")
    ]
    opens = [
        make_event(1, OPEN, dt)
        for dt in ("2023-11-02 00:00:05", "2024-01-08 09:00:10", "2024-01-08 20:00")
    ]
    assert rows(count_human_opens(table(spark, "activity", sends + opens), NOW)) == [
        (1, 2, 20, 1)
    ]


def test_attribution_matches_brute_force_on_skewed_data(spark):
    rng = random.Random(5)
    start = parse_datetime("1969-12-31 20:00")
    events = [
        make_event(
            0 if rng.random() < 1 / 3 else rng.randrange(1, 900),
            rng.choice([SEND, OPEN, OPEN, OPEN, OPEN, OPEN, OPEN]),
            start + timedelta(seconds=30 * rng.randrange(2000)),
        )
        for _ in range(3000)
    ]
    sends = [row for row in events if row["probeid"] == SEND]
    expected = Counter(
        (row["userid"], row["dt"], max(prior_send_times, default=None))
        for row in events
        if row["probeid"] == OPEN
        for prior_send_times in [
            [
                send["dt"]
                for send in sends
                if send["userid"] == row["userid"] and send["dt"] <= row["dt"]
            ]
        ]
    )

    attributed_df = attribute_opens(table(spark, "activity", events + events[::9]))
    actual = Counter()
    for row in attributed_df.collect():
        actual[row.userid, row.dt, row.sent_dt] += row.opens
    assert actual == expected
    assert "carried" in get_executed_plan(attributed_df)
