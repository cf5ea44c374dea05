"""Resolve the recipients of each trigger.

Triggers and users are joined on *send keys*: weekday and hour for weekly campaigns, hour only for
daily ones. Keys are compared as exact strings, as in the mailer, so ``09`` does not match ``9``.
The keys are low-cardinality and skewed, since all users with the default send time share one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.codes import null_as_false, all_not_null
from mailclock.operators.skew import join_dimension, join_low_cardinality
from mailclock.operators.triggers import (
    FIRING_KEY,
    firing_times,
    is_live,
    payload_parameters,
    with_parameters,
)
from mailclock.settings import HOURS, SENDING_HOURS, WEEKDAYS, Schedule
from mailclock.sources.scratch import checkpoint

SEND_KEY = ("schedule", "weekday", "hour")
ALL_SCHEDULES = ("weekly", "daily")


def _send_keys(
    df: DataFrame, id_cols: Sequence[str], schedules: Sequence[str]
) -> DataFrame:
    """Return the distinct send keys per ``id_cols``. Keys with a null field are kept but never match."""
    key_fields = {
        "weekly": (
            F.lit("weekly"),
            F.col("preferred_weekday"),
            F.col("preferred_hour"),
        ),
        "daily": (F.lit("daily"), F.lit("any"), F.col("perfect_hour")),
    }
    keys = [
        F.struct(
            *[field.alias(name) for field, name in zip(key_fields[kind], SEND_KEY)]
        )
        for kind in schedules
    ]
    return df.select(*id_cols, F.inline(F.array(*keys))).distinct()


def trigger_keys(
    triggers: DataFrame, schedules: Sequence[str] = ALL_SCHEDULES
) -> DataFrame:
    """Return the distinct send keys of each live firing with a parseable payload."""
    return _send_keys(
        with_parameters(triggers.filter(is_live())).filter("readable"),
        FIRING_KEY,
        schedules,
    )


def user_keys(
    classification: DataFrame, schedules: Sequence[str] = ALL_SCHEDULES
) -> DataFrame:
    """Return the distinct send keys of each user."""
    return _send_keys(
        classification.filter(all_not_null("userid")), ["userid"], schedules
    )


def join_on_send_keys(firings: DataFrame, users: DataFrame) -> DataFrame:
    """Join :func:`trigger_keys` to :func:`user_keys`, returning distinct ``campaignid, start_dt, userid``.

    A user can match a firing twice only if it was queued with multiple keys. Only those rare firings
    are deduplicated, which avoids shuffling most of the result.
    """
    key_count = F.count("*").over(Window.partitionBy(*FIRING_KEY))
    firings = checkpoint(
        firings.filter(all_not_null(*SEND_KEY)).withColumn("_keys", key_count)
    )
    matches = join_low_cardinality(users, firings, SEND_KEY, spread_by="userid")
    single_key_matches = matches.filter("_keys = 1").select(*FIRING_KEY, "userid")
    if firings.filter("_keys > 1").isEmpty():
        return single_key_matches
    return single_key_matches.unionByName(
        matches.filter("_keys > 1").select(*FIRING_KEY, "userid").distinct()
    )


def _isin_as_strings(column: str, values: Iterable[int]) -> Column:
    return F.col(column).isin([str(value) for value in values])


def clamp_hours(classification: DataFrame, window: range = SENDING_HOURS) -> DataFrame:
    """Clamp hours to the sending window. Strings that are not valid hours become null."""

    def clamp(column: str) -> Column:
        nearest = F.least(
            F.greatest(F.col(column).try_cast("int"), F.lit(window[0])),
            F.lit(window[-1]),
        )
        return F.when(_isin_as_strings(column, HOURS), nearest.cast("string"))

    return classification.withColumns(
        {name: clamp(name) for name in ("preferred_hour", "perfect_hour")}
    )


def resolve_recipients(
    triggers: DataFrame,
    classification: DataFrame,
    schedules: Sequence[str] = ALL_SCHEDULES,
    further_filter: Column | str | None = None,
    clamp_to: range | None = None,
) -> DataFrame:
    """Return the recipients of each live trigger as distinct ``campaignid, start_dt, userid`` rows.

    Matching uses the payload, even if it contradicts the firing time.

    Args:
        schedules: match on the ``"weekly"`` key, the ``"daily"`` key, or either.
        further_filter: a predicate on classification rows. It is applied before the send key join, so
            an ``OR`` in it cannot add recipients.
        clamp_to: sending window to clamp users' hours to before matching; see :func:`clamp_hours`.
    """
    users = user_keys(
        _filter_and_clamp(classification, further_filter, clamp_to), schedules
    )
    return join_on_send_keys(trigger_keys(triggers, schedules), users)


def resolve_scheduled_recipients(
    requests: DataFrame,
    classification: DataFrame,
    schedule: Schedule,
    further_filter: Column | str | None = None,
    clamp_to: range | None = None,
) -> DataFrame:
    """Like :func:`resolve_recipients`, but from scheduling requests, without rendering or parsing payloads."""
    parameters = {
        name: value.cast("string")
        for name, value in payload_parameters(schedule).items()
    }
    firings = _send_keys(
        firing_times(requests, schedule).withColumns(parameters),
        FIRING_KEY,
        [schedule.kind],
    )
    users = user_keys(
        _filter_and_clamp(classification, further_filter, clamp_to), [schedule.kind]
    )
    return join_low_cardinality(users, firings, SEND_KEY, spread_by="userid").select(
        *FIRING_KEY, "userid"
    )


def _filter_and_clamp(
    classification: DataFrame,
    further_filter: Column | str | None,
    clamp_to: range | None,
) -> DataFrame:
    if further_filter is not None:
        classification = classification.filter(further_filter)
    return clamp_hours(classification, clamp_to) if clamp_to else classification


def _cohort_matches(firings: DataFrame, classification: DataFrame) -> DataFrame:
    """Return the distinct firings matching each cohort, the ``members`` who share a set of send ``keys``.

    All members of a cohort receive the same emails, so they can be counted without a row per recipient.
    """
    queued_keys = firings.select(*SEND_KEY).distinct()
    cohorts = (
        # Filtering to queued keys bounds the size of each user's array, however many rows the user has.
        join_dimension(user_keys(classification), queued_keys, SEND_KEY, "left_semi")
        .groupBy("userid")
        .agg(F.sort_array(F.collect_list(F.struct(*SEND_KEY))).alias("keys"))
        .groupBy("keys")
        .agg(F.count("*").alias("members"))
    )
    matches = cohorts.select("keys", "members", F.inline("keys")).join(
        firings, list(SEND_KEY)
    )
    return matches.select(*FIRING_KEY, "keys", "members").distinct()


def _aggregate_send_load(
    firings: DataFrame, classification: DataFrame, group_col: str
) -> DataFrame:
    """Count ``mails``, ``users`` and ``repeat_users`` (those with multiple emails) per ``group_col``."""
    members = F.col("members")
    mails_per_user = F.col("count")
    return (
        _cohort_matches(firings, classification)
        .groupBy(group_col, "keys", "members")
        .count()
        .groupBy(group_col)
        .agg(
            F.sum(members * mails_per_user).alias("mails"),
            F.sum(members).alias("users"),
            F.sum(F.when(mails_per_user > 1, members)).alias("repeat_users"),
        )
    )


def hourly_send_load(triggers: DataFrame, classification: DataFrame) -> DataFrame:
    """Count ``campaigns``, ``mails``, ``users`` and ``colliding_users`` (in multiple campaigns) per firing time."""
    firings = checkpoint(trigger_keys(triggers))
    campaign_counts = firings.groupBy("start_dt").agg(
        F.count_distinct("campaignid").alias("campaigns")
    )
    load = _aggregate_send_load(firings, classification, "start_dt").withColumnRenamed(
        "repeat_users", "colliding_users"
    )
    return campaign_counts.join(load, "start_dt", "left").fillna(0)


def campaign_coverage(triggers: DataFrame, classification: DataFrame) -> DataFrame:
    """Measure how well each campaign's live triggers cover the enrolled users, who should each get one email.

    Returns:
        One row per campaign with counts of ``firings``, ``mails``, ``users`` reached, ``repeat_users``
        who would receive it more than once, and ``missed_users`` who would not receive it at all.
    """
    firings = checkpoint(trigger_keys(triggers))
    firing_counts = firings.groupBy("campaignid").agg(
        F.count_distinct("start_dt").alias("firings")
    )
    coverage = firing_counts.join(
        _aggregate_send_load(firings, classification, "campaignid"),
        "campaignid",
        "left",
    ).fillna(0)
    return coverage.withColumn(
        "missed_users",
        classification.agg(F.count_distinct("userid")).scalar() - F.col("users"),
    )


def unreachable_users(
    classification: DataFrame, window: range = SENDING_HOURS
) -> DataFrame:
    """Return users that a weekly or a daily schedule over the sending window would never reach."""
    weekly = _isin_as_strings("preferred_weekday", WEEKDAYS) & _isin_as_strings(
        "preferred_hour", window
    )
    daily = _isin_as_strings("perfect_hour", window)
    return (
        classification.filter(all_not_null("userid"))
        .groupBy("userid")
        .agg(
            F.bool_or(null_as_false(weekly)).alias("weekly_reachable"),
            F.bool_or(null_as_false(daily)).alias("daily_reachable"),
        )
        .filter(~(F.col("weekly_reachable") & F.col("daily_reachable")))
    )
