"""Tests for campaign lists, send lists across reruns, randomized newsletters and the final send plan."""

from collections import Counter

import pytest

from mailclock.operators.experiments import assign_random_triggers
from mailclock.settings import WEEKLY, Tenant
from mailclock.sources.export import Export
from tests.support import (
    NOW,
    parse_datetime,
    rows,
    settings,
    table,
    trigger,
    write_export,
)

MEMBERS = {
    "mail_users": [(1, 1), (2, 1), (3, 1)],
    "locales": [(1, 22, 10), (2, 22, 10), (2, 22, 11), (3, 156, 12)],
    "optins": [(1, 1), (2, 1), (3, 1)],
    "taxonomy": [(1, 9), (3, 9)],
    "campaigns": [{"id": 1, "kind": " Promo"}, {"id": 2, "kind": "welcome"}],
}
HOME, ABROAD = Tenant(1, (22,)), Tenant(1, (156,))
MONDAY = "2024-01-29 10:00"
TUESDAY = "2024-01-30 15:00"


@pytest.fixture
def export(spark, tmp_path_factory):
    return lambda **tables: Export(
        spark, write_export(tmp_path_factory.mktemp("export"), **{**MEMBERS, **tables})
    )


def test_newsletter_send_times_are_uniform_and_independent(spark):
    members = spark.range(18_200).selectExpr("id AS userid", "id DIV 99999 AS listid")
    issues = table(spark, "campaign_starts", [(1, NOW), (2, NOW)]).selectExpr(
        "*", "0L AS listid"
    )
    assignments = rows(assign_random_triggers(members, issues, WEEKLY))
    counts_by_trigger = Counter(
        (campaign, send_time) for campaign, send_time, _ in assignments
    )
    collision_count = len(assignments) - len(
        {(send_time, user) for _, send_time, user in assignments}
    )
    assert (len(assignments), len(counts_by_trigger)) == (2 * 18_200, 2 * 91)
    assert all(
        abs(count - 200) < 60
        for count in (*counts_by_trigger.values(), collision_count)
    )
