"""Tests for audience selection and enrolment."""

import pytest

from mailclock.operators.audience import (
    resolve_list_id,
    select_all_audiences,
    select_audience,
)
from mailclock.operators.classification import enroll_audience
from mailclock.operators.legacy import compare_legacy_two_country_enrolment
from mailclock.settings import Rules
from tests.support import rows, table


@pytest.fixture
def people(spark):
    users = table(
        spark, "mail_users", [*[(userid, 1, 30) for userid in range(1, 9)], (9, 2)]
    )
    locales = [
        (1, 22, 10),
        (2, 22, 10),
        (3, 22, 10),
        (4, 22, 10),
        (5, 22, 10),
        (6, 22, 10),
        (6, 22, 11),
        (7, 156, 12),
    ]
    optins = [
        (1, 1),
        (1, 2),
        (2, 3),
        (3, 3),
        (3, 1),
        (5, None),
        (6, 1),
        (7, 1),
        (8, 1),
        (9, 1),
        (None, 1),
    ]
    locales += [(9, 22, 10), (9, 61, 14), (None, 22, 10)]
    return users, table(spark, "locales", locales), table(spark, "optins", optins)


def test_audience_requires_locale_and_qualifying_preference(people):
    assert rows(select_audience(*people, 1, [22])) == [
        (1, 10, 1),
        (3, 10, 1),
        (6, 10, 1),
        (6, 11, 1),
    ]


def test_second_country_adds_only_its_own_users(people):
    audience = select_audience(*people, 1, [22, 156])
    assert rows(audience, "userid", "myslocaleid") == [
        (1, 10),
        (3, 10),
        (6, 10),
        (6, 11),
        (7, 12),
    ]


def test_excluded_preference_is_configurable(people):
    assert rows(
        select_audience(*people, 1, [22], Rules(excluded_preference=1)), "userid"
    ) == [(1,), (2,), (3,)]


def test_each_audience_is_filtered_by_list_country(spark, people):
    lists = table(spark, "mail_lists", [(1, "a", 156), (2, "b", 61), (3, "c", None)])
    assert rows(select_all_audiences(lists, *people)) == [(7, 12, 1), (9, 14, 2)]


def test_legacy_enrolment_assigns_second_country_locales_to_all_users(people):
    assert rows(compare_legacy_two_country_enrolment(*people, 1, (22, 156))) == [
        (1, 1, 2),
        (3, 1, 2),
        (6, 2, 3),
        (7, 1, 1),
        (8, 0, 1),
    ]


@pytest.fixture
def lists(spark):
    return table(
        spark,
        "mail_lists",
        [(1, "Élan_Users "), (2, "twin"), (3, "TWIN"), (4, None), (5, " élan_users")],
    )


def test_list_lookup_ignores_case_and_trailing_spaces(lists):
    assert resolve_list_id(lists, "élan_users") == 1


@pytest.mark.parametrize(("name", "found"), [("twin", 2), ("absent", 0)])
def test_list_lookup_requires_exactly_one_match(lists, name, found):
    with pytest.raises(LookupError, match=f"found {found}"):
        resolve_list_id(lists, name)
