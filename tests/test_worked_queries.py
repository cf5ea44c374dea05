"""Tests for built-in queries against hand-computed results, covering nulls, duplicates and boundary timestamps."""

import pytest

from mailclock.queries.catalog import discover_queries
from tests.support import (
    CLICK,
    OPEN,
    SEND,
    parse_datetime,
    cell,
    make_event,
    rows,
    write_export,
)

RUN = parse_datetime("2024-01-01 08:00")
OTHER_RUN = parse_datetime("2024-01-04 08:00")
CAMPAIGNS = [
    (1, RUN, 1, " Promo "),
    (2, OTHER_RUN, 1, None),
    (3, parse_datetime("1900-01-01")),
    (4, None),
]
FRIDAY = "2024-01-26 15:30"

# ON_LIMIT (a Thursday) is the lower bound of the heatmap lookback window.
ON_LIMIT = "2024-01-11 00:00:00"
INSIDE = "2024-01-11 00:00:00.000001"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: rows(
        discover_queries()[query_name].run(spark, write_export(tmp_path, **tables))
    )


def test_audience_funnel(run):
    assert run(
        "audience_funnel",
        mail_lists=[(1, "a", 22), (2, "b", None), (3, "c", 22)],
        mail_users=[*[(user, 1) for user in range(1, 6)], (6, 2), (7, None)],
        locales=[(1, 22), (1, 22), (2, 22), (3, 22), (4, 22), (5, 61), (6, None)],
        optins=[(1, 3), (1, 1), (2, 2), (3, 1), (4, 3), (4, None), (5, 1)],
        taxonomy=[(1, 3), (1, 3), (2, 3), (3, 2), (4, 9), (5, 9)],
        activity=[
            make_event(1, CLICK, FRIDAY),
            make_event(2, OPEN, "2023-11-02"),
            make_event(2, OPEN, FRIDAY, listid=2),
        ],
    ) == [(1, 5, 4, 3, 2, 1), (2, 1, 0, 0, 0, 0), (3, 0, 0, 0, 0, 0)]


def test_country_source_agreement(run):
    assert run(
        "country_source_agreement",
        mail_users=[(1,), (2,), (3,), (4,)],
        locales=[(1, 22), (1, 22), (1, 61), (2, 22), (3, None), (9, 22), (None, 22)],
        crm_customers=[(1, 22), (2, 22), (3, 61), (4, None), (9, 22)],
    ) == [(None, None, 1), (None, 61, 1), (22, 22, 2), (61, 22, 1)]


def test_input_integrity_audit(run):
    optins = [(1, 1), (1, 1), (1, None), (9, 1), *[(None, 2)] * 4]
    metrics_by_table = {
        table_name: metrics
        for table_name, *metrics in run(
            "input_integrity_audit", mail_users=[(1,)], optins=optins
        )
    }
    assert (metrics_by_table["optins"], metrics_by_table["locales"]) == (
        [8, 4, 4, 1, 2, 3],
        [0] * 6,
    )


def test_refresh_taxonomy(run):
    activity = [
        make_event(1, OPEN, FRIDAY, campaignid=campaign)
        for campaign in (1, 1, 2, 3, None)
    ]
    activity += [
        make_event(2, OPEN, "2023-11-02"),
        make_event(2, CLICK, FRIDAY),
        make_event(2, OPEN, FRIDAY, campaignid=2),
    ]
    taxonomy = [(1, 2), (2, 1), (2, 3), (3, None), (9, 9)]
    actual = run(
        "refresh_taxonomy",
        mail_users=[(1,), (2,), (3,)],
        activity=activity,
        taxonomy=taxonomy,
    )
    assert actual == [(1, 3, 2, True), (2, 1, 3, True), (3, 0, None, False)]


def test_send_slot_open_rate(run):
    activity = [
        *[make_event(user, SEND, FRIDAY) for user in (1, 1, 2, None)],
        make_event(1, SEND, "2024-01-27 09:00"),
    ]
    activity += [
        make_event(1, OPEN, FRIDAY),
        make_event(2, OPEN, "2024-01-26 15:29"),
        make_event(1, SEND, FRIDAY, campaignid=9),
    ]
    actual = run("send_slot_open_rate", activity=activity, campaigns=CAMPAIGNS)
    assert actual == [(None, 6, 15, 1, 0, 0.0), ("promo", 6, 15, 2, 1, 0.5)]


def test_user_profile(run):
    cells = [
        cell(1560, 3, 9, 2),
        cell(1560, 3, 9, 5, listid=10),
        cell(1560, None, 9, None),
        cell(1, 3, 9, 8),
    ]
    assert run("user_profile", stored_counts=cells) == [(None, None, 9), (5, 3, 9)]


def test_repeat_slots(run):
    cells = [
        cell(1, 3, 9, 2),
        cell(2, 3, 9, 7),
        *[cell(1, 4, 9, 1)] * 2,
        cell(1, 5, 9, None),
        cell(None, None, 8, 2),
    ]
    assert run("repeat_slots", stored_counts=cells) == [(None, 8), (3, 9)]


def test_run_report_requests(run):
    tuesday = "2024-01-09 07:00"
    activity = [
        make_event(1, OPEN, FRIDAY),
        make_event(1, OPEN, "2023-12-02"),
        *[make_event(None, SEND, None)] * 2,
    ]
    activity += [
        *[make_event(2, OPEN, tuesday)] * 2,
        make_event(2, OPEN, tuesday, campaignid=2),
        make_event(2, OPEN, FRIDAY),
    ]
    activity += [
        make_event(3, OPEN, "2024-02-02 19:59", campaignid=campaign)
        for campaign in (2, 3, None)
    ]
    customers = [(1, 22), (2, 61), (3, 156)]
    assert run(
        "run_report_requests",
        activity=activity,
        campaigns=CAMPAIGNS,
        crm_customers=customers,
    ) == [
        (1, 1, 6, 15, 1, RUN, 2, 2),
        (2, None, None, 7, 3, parse_datetime("2024-01-02 08:00"), 3, None),
        (3, 2, None, None, 1, OTHER_RUN, 5, 0),
    ]
