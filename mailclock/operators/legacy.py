"""Reproduce the legacy scheduling rules, including their known bugs, to show what a migration changes.

The legacy ascending ranking of send times is available as ``Rules(pick="weakest")``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.clock import at_hour, weekday_and_hour
from mailclock.functions.codes import is_open, all_not_null
from mailclock.operators.activity import get_launched_campaigns
from mailclock.operators.audience import get_opted_in_users
from mailclock.operators.skew import join_dimension, join_facts
from mailclock.operators.triggers import firing_times
from mailclock.settings import DAILY, STANDARD_RULES, WEEKLY, Rules, Schedule

# Legacy trigger dates were rebuilt in this base year from the day of the year minus an offset in days.
BASE_YEAR = 1900
WEEKLY_OFFSET = 3
DAILY_OFFSET = 2


def _legacy_date(date: Column, offset_days: int) -> Column:
    """Compute the legacy date. The base year has no 29 February, so it is only correct from March onward in leap years."""
    base_year_date = F.date_add(
        F.make_date(F.lit(BASE_YEAR), F.lit(1), F.lit(1)),
        F.dayofyear(date) - offset_days,
    )
    return F.add_months(base_year_date, 12 * (F.year(date) - BASE_YEAR))


def _build_legacy_triggers(requests: DataFrame, schedule: Schedule) -> DataFrame:
    intended_date = F.col("start_dt").cast("date")
    if schedule.kind == "weekly":
        legacy_date = _legacy_date(F.date_add(intended_date, 1), WEEKLY_OFFSET)
        weekday_label = F.col("day")
    else:
        legacy_date = _legacy_date(intended_date, DAILY_OFFSET)
        weekday_label = F.lit(None).cast("int")
    return firing_times(requests, schedule).select(
        "campaignid",
        F.lit(schedule.kind).alias("schedule"),
        weekday_label.alias("weekday_label"),
        at_hour(legacy_date, F.col("hour")).alias("start_dt"),
        F.col("start_dt").alias("intended_dt"),
    )


def compare_legacy_trigger_times(requests: DataFrame) -> DataFrame:
    """Compare the legacy ``start_dt`` with the ``intended_dt`` for each request's weekly and daily triggers.

    Legacy triggers usually fired a day early. Their ``weekday_label`` numbered the campaign's days
    from 1, regardless of the weekday it started on.
    """
    return reduce(
        DataFrame.unionByName,
        (_build_legacy_triggers(requests, schedule) for schedule in (WEEKLY, DAILY)),
    )


def compare_legacy_locale_heatmap(
    activity: DataFrame, campaigns: DataFrame, users: DataFrame
) -> DataFrame:
    """Compare ``legacy_opens`` with ``intended_opens`` per slot for the given users.

    The legacy heatmap joined on the event id instead of the user id. Slots where both counts are 0 are omitted.
    """
    launched = get_launched_campaigns(campaigns).select("campaignid")
    opens = join_dimension(
        activity.filter(is_open() & all_not_null("dt")),
        launched,
        ["campaignid"],
        "left_semi",
    )
    legacy_opens = join_facts(
        opens, users.select(F.col("userid").alias("id")), ["id"], "left_semi"
    )
    user_counts = opens.groupBy("userid", *weekday_and_hour("dt")).agg(
        F.count("*").alias("intended_opens")
    )
    combined = legacy_opens.select(
        *weekday_and_hour("dt"), F.lit(1).alias("legacy_opens")
    ).unionByName(
        user_counts.join(users, "userid", "left_semi"), allowMissingColumns=True
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("legacy_opens", "intended_opens")
    ]
    return combined.groupBy("weekday", "hour").agg(*totals)


def compare_legacy_two_country_enrolment(
    users: DataFrame,
    locales: DataFrame,
    optins: DataFrame,
    listid: int,
    countries: tuple[int, int],
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compare ``intended_rows`` with ``legacy_rows`` per user for a two-country enrolment.

    The legacy rule cross joined every opted-in user with all locale rows of the second country.
    That result grows quadratically with the list size, so the rows are counted without being generated.
    """
    is_first_country, is_second_country = (
        F.col("myscountryid") == country for country in countries
    )
    user_counts = (
        locales.filter(is_first_country | is_second_country)
        .groupBy("userid")
        .agg(
            F.count("*").alias("intended_rows"),
            F.count_if(~is_second_country).alias("first_country_rows"),
        )
    )
    second_country_total = locales.filter(is_second_country).agg(F.count("*")).scalar()
    return (
        users.filter(F.col("listid") == listid)
        .select(F.col("id").alias("userid"))
        .join(get_opted_in_users(optins, rules), "userid", "left_semi")
        .join(user_counts, "userid", "left")
        .select(
            "userid",
            F.zeroifnull("intended_rows").alias("intended_rows"),
            (F.zeroifnull("first_country_rows") + second_country_total).alias(
                "legacy_rows"
            ),
        )
        .filter("legacy_rows > 0")
    )
