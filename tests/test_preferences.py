"""Tests for per-user preferred times, fallback times and settings validation."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from mailclock.operators.preferences import (
    TIME_COLUMNS,
    default_times,
    preference_margins,
    preferred_times,
)
from mailclock.settings import Rules, Schedule, Tenant
from tests.support import cell, rows, table

CELLS = [(1, 2, 9, 5), (1, 3, 10, 3), (1, 3, 16, 4), (1, 5, 10, 3), (1, 6, 20, 1)]
CELLS += [
    (2, 3, 10, 2),
    (2, 4, 8, 2),
    (3, 3, 10, 1),
    (3, 7, 23, 12),
    (4, None, 9, 50),
    (None, 1, 1, 50),
]


@pytest.fixture
def counts(spark):
    return table(spark, "stored_counts", [cell(*values) for values in CELLS])


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (Rules(), [(1, 2, 9, 9), (2, 3, 10, 8), (3, 7, 23, 23)]),
        (Rules(pick="weakest"), [(1, 6, 20, 20), (2, 3, 10, 8), (3, 3, 10, 10)]),
        (Rules(score="total"), [(1, 3, 16, 10), (2, 3, 10, 8), (3, 7, 23, 23)]),
    ],
)
def test_preferred_times_for_each_ranking_rule(counts, rules, expected):
    assert rows(preferred_times(counts, rules), "userid", *TIME_COLUMNS) == expected


def get_top_candidate(pairs, rules):
    """Return the top-ranked candidate from ``(candidate, count)`` pairs by brute force."""
    counts_by_candidate = defaultdict(list)
    for candidate, count in pairs:
        counts_by_candidate[candidate].append(count)
    agg_func = max if rules.score == "peak" else sum
    sign = -1 if rules.pick == "strongest" else 1
    return min(
        counts_by_candidate,
        key=lambda candidate: (
            sign * agg_func(counts_by_candidate[candidate]),
            candidate,
        ),
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    cells=st.lists(
        st.tuples(
            st.integers(1, 6), st.integers(1, 3), st.integers(8, 11), st.integers(0, 3)
        ),
        min_size=25,
    ),
    rules=st.builds(
        Rules,
        pick=st.sampled_from(["strongest", "weakest"]),
        score=st.sampled_from(["peak", "total"]),
    ),
)
def test_preferred_times_match_brute_force(spark, cells, rules):
    expected = []
    for user in sorted({values[0] for values in cells}):
        user_cells = [values[1:] for values in cells if values[0] == user]
        weekday = get_top_candidate(
            [(day, count) for day, _, count in user_cells], rules
        )
        preferred_hour = get_top_candidate(
            [(hour, count) for day, hour, count in user_cells if day == weekday], rules
        )
        expected.append(
            (
                user,
                weekday,
                preferred_hour,
                get_top_candidate(
                    [(hour, count) for _, hour, count in user_cells], rules
                ),
            )
        )
    counts_df = table(
        spark, "stored_counts", [cell(*values) for values in cells]
    ).repartition(3)
    assert rows(preferred_times(counts_df, rules), "userid", *TIME_COLUMNS) == expected


def test_preference_margins_identify_ties(counts):
    assert rows(preference_margins(counts)) == [
        (1, 5, 5, 1, 1),
        (2, 2, 2, 2, 0),
        (3, 2, 12, 1, 11),
    ]


@pytest.mark.parametrize(
    ("weight", "expected"), [("cells", (3, 10, 10)), ("opens", (7, 23, 23))]
)
def test_default_times_are_weighted_by_cells_or_opens(counts, weight, expected):
    assert rows(default_times(counts, Rules(weight=weight))) == [expected]


def test_default_hour_can_differ_from_top_slot_hour(spark):
    cells = [
        cell(1, 1, 9, 1),
        cell(2, 1, 9, 1),
        *[cell(3, weekday, 20, 1) for weekday in (2, 3, 4)],
    ]
    assert rows(default_times(table(spark, "stored_counts", cells))) == [(1, 9, 20)]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Rules(pick="best"),
        lambda: Rules(lookback_days=0),
        lambda: Schedule("monthly"),
        lambda: Schedule(hours=(9, 24)),
        lambda: Tenant(1, ()),
    ],
)
def test_invalid_settings_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
