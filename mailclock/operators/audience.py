"""Select users who are eligible for email and users engaged enough for a personalized send time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.functions.codes import all_not_null
from mailclock.operators.skew import join_dimension, join_salted
from mailclock.settings import STANDARD_RULES, Rules


def resolve_list_id(lists: DataFrame, user_table: str) -> int:
    """Return the id of the list backed by ``user_table``, ignoring case and trailing spaces.

    Raises:
        LookupError: if no list or more than one list has that name.
    """
    matches = lists.filter(
        F.lower(F.rtrim("tablename")) == F.lower(F.rtrim(F.lit(user_table)))
    )
    match_count, listid = matches.agg(F.count("*"), F.min("id")).first()
    if match_count != 1:
        raise LookupError(
            f"expected one list named {user_table!r}, found {match_count}"
        )
    return listid


def get_opted_in_users(optins: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return each distinct ``userid`` with a qualifying opt-in preference.

    One is enough, even if the user also has the excluded preference. Users with none are omitted.
    """
    qualifies = F.col("mysoptinprefid") != rules.excluded_preference
    return optins.filter(qualifies & all_not_null("userid")).select("userid").distinct()


def get_engaged_users(taxonomy: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return each distinct ``userid`` with at least one engagement rollup row above the view threshold."""
    is_engaged = F.col("mails_viewed") > rules.viewed_over
    return (
        taxonomy.filter(is_engaged & all_not_null("userid")).select("userid").distinct()
    )


def get_users_by_locale_country(
    locales: DataFrame, countries: Sequence[int]
) -> DataFrame:
    """Return each distinct ``userid`` with a locale in one of the given countries."""
    return (
        locales.filter(F.col("myscountryid").isin(*countries) & all_not_null("userid"))
        .select("userid")
        .distinct()
    )


def get_customers_by_country(
    customers: DataFrame, countries: Sequence[int]
) -> DataFrame:
    """Return the ``userid`` of each customer in one of the given countries."""
    return customers.filter(F.col("country_id").isin(*countries)).select(
        F.col("id").alias("userid")
    )


def exclude_users(users: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``users`` whose ``id`` does not match any ``userid`` in ``excluded``."""
    return users.join(
        excluded.select(F.col("userid").alias("id")).distinct(), "id", "left_anti"
    )


def join_locales(
    members: DataFrame, locales: DataFrame, countries: Sequence[int]
) -> DataFrame:
    """Add ``myslocaleid`` to members, returning one row per matching locale row in the given countries."""
    country_locales = locales.filter(F.col("myscountryid").isin(*countries)).select(
        "userid", "myslocaleid"
    )
    return join_salted(country_locales, members, ["userid"], "inner")


def _get_subscribers(users: DataFrame, optins: DataFrame, rules: Rules) -> DataFrame:
    members = users.select(F.col("id").alias("userid"), "listid")
    return members.join(get_opted_in_users(optins, rules), "userid", "left_semi")


def select_audience(
    users: DataFrame,
    locales: DataFrame,
    optins: DataFrame,
    listid: int,
    countries: Sequence[int],
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return ``userid, myslocaleid, listid`` for a list's opted-in users with a locale in the given countries.

    Users appear once per matching locale row. Workflow state is intentionally ignored so that
    opens of welcome emails are counted.
    """
    return join_locales(
        _get_subscribers(users.filter(F.col("listid") == listid), optins, rules),
        locales,
        countries,
    )


def select_all_audiences(
    lists: DataFrame,
    users: DataFrame,
    locales: DataFrame,
    optins: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the :func:`select_audience` rows for all lists at once, using each list's own country."""
    countries = lists.select(
        F.col("id").alias("listid"), F.col("country_id").alias("myscountryid")
    )
    subscribers = join_dimension(
        _get_subscribers(users, optins, rules), countries, ["listid"]
    )
    join_keys = ["userid", "myscountryid"]
    return join_salted(
        locales.select(*join_keys, "myslocaleid"), subscribers, join_keys, "inner"
    ).drop("myscountryid")
