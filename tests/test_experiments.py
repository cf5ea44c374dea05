"""Tests for random and exploration-based newsletter slot assignment."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, product
from math import sqrt

import pytest

from mailclock.operators.experiments import (
    select_exploration_slots,
    assign_random_slots,
)
from tests.support import OPEN, SEND, parse_datetime, make_event, rows, table

SEND_SLOTS = list(product(range(1, 8), range(9, 22)))
SUNDAY = parse_datetime("2024-01-07")


def users(spark, num_users):
    return spark.range(num_users).toDF("userid")


def assert_groups_are_balanced(sizes, num_users):
    expected_size = num_users / len(SEND_SLOTS)
    assert all(abs(size - expected_size) <= 5 * sqrt(expected_size) for size in sizes)


def test_random_slots_are_uniform_and_independent_across_issues(spark):
    assignments = {
        row[:2]: row[2:]
        for row in rows(assign_random_slots(users(spark, 20_000), [1, 2, 3]))
    }
    assert set(assignments.values()) == set(SEND_SLOTS)
    assert_groups_are_balanced(
        Counter((issue, slot) for (_, issue), slot in assignments.items()).values(),
        20_000,
    )
    issue_pairs = combinations((1, 2, 3), 2)
    collision_counts = [
        sum(
            assignments[user, issue_a] == assignments[user, issue_b]
            for user in range(20_000)
        )
        for issue_a, issue_b in issue_pairs
    ]
    assert_groups_are_balanced(collision_counts, 20_000)


def test_random_slots_depend_on_seed_but_not_on_other_users(spark):
    subset_df = users(spark, 20).union(users(spark, 20)).repartition(3)
    assert rows(assign_random_slots(subset_df, [1, 2])) == rows(
        assign_random_slots(users(spark, 500), [1, 2]).filter("userid < 20")
    )
    assert rows(assign_random_slots(subset_df, [1, 2])) != rows(
        assign_random_slots(subset_df, [1, 2], seed=1)
    )


def newsletters(user, slots, open_hours=()):
    for campaign, (weekday, hour) in enumerate(slots):
        send_time = SUNDAY + timedelta(days=weekday - 1, hours=hour)
        yield make_event(user, SEND, send_time, campaignid=campaign)
        if hour in open_hours:
            yield make_event(user, OPEN, send_time, campaignid=campaign)


def test_exploration_matches_brute_force_posteriors(spark):
    sent_slots = [*SEND_SLOTS[::2], *SEND_SLOTS[::5]]
    open_hours = (9, 10, 18)
    prior_mean = (sum(hour in open_hours for _, hour in sent_slots) + 1) / (
        len(sent_slots) + 2
    )

    def compute_posterior_stddev(weekday, hour):
        weighted_sends = sum(
            1 if sent_day == weekday else 0.3
            for sent_day, sent_hour in sent_slots
            if sent_hour == hour
        )
        posterior_mean = (weighted_sends * (hour in open_hours) + 2 * prior_mean) / (
            weighted_sends + 2
        )
        return sqrt(posterior_mean * (1 - posterior_mean) / (weighted_sends + 3))

    activity = table(spark, "activity", newsletters(0, sent_slots, open_hours))
    selected_slots = (
        select_exploration_slots(users(spark, 1), activity, issues=13)
        .orderBy("issue")
        .collect()
    )
    max_stddevs = sorted(
        (
            max(compute_posterior_stddev(weekday, hour) for weekday in range(1, 8))
            for hour in range(9, 22)
        ),
        reverse=True,
    )
    assert [row.uncertainty for row in selected_slots] == pytest.approx(max_stddevs)
    assert [
        compute_posterior_stddev(row.weekday, row.hour) for row in selected_slots
    ] == pytest.approx(max_stddevs)


def test_cold_start_users_get_uniform_slots_with_distinct_hours(spark):
    selected_slots = rows(
        select_exploration_slots(users(spark, 3000), table(spark, "activity")),
        "userid",
        "issue",
        "weekday",
        "hour",
    )
    assert len({(user, hour) for user, _, _, hour in selected_slots}) == 3 * 3000
    sizes = Counter(row[1:] for row in selected_slots)
    assert len(sizes) == 3 * len(SEND_SLOTS)
    assert_groups_are_balanced(sizes.values(), 3000)
