"""Maintenance of the per-user tables: segment counters, the engagement rollup and inactive user removal."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.functions.codes import null_as_false, is_open, all_not_null
from mailclock.operators.activity import filter_lookback
from mailclock.operators.audience import get_customers_by_country
from mailclock.operators.skew import join_salted
from mailclock.settings import STANDARD_RULES, Rules

SEGMENT_DAYS = 20

# Members whose workflow state exceeds this value are inactive and due for removal.
LAST_ACTIVE_STATE = 18


def update_segment_counts(
    users: DataFrame,
    activity: DataFrame,
    customers: DataFrame,
    as_of: datetime,
    weekday: int,
    hour: int,
    country: int,
    lookback_days: int = SEGMENT_DAYS,
) -> DataFrame:
    """Return the user table with ``segment1_count`` overwritten by each user's recent open count in one slot.

    Users who are not customers in the country get 0. Opens are counted across all lists and campaigns.
    """
    in_slot = (F.dayofweek("dt") == weekday) & (F.hour("dt") == hour)
    open_counts = (
        filter_lookback(activity, as_of, lookback_days)
        .filter(is_open() & in_slot)
        .groupBy("userid")
        .agg(F.count("*").alias("_opens"))
        .join(get_customers_by_country(customers, [country]), "userid", "left_semi")
    )
    users_with_counts = users.join(
        open_counts.withColumnRenamed("userid", "id"), "id", "left"
    )
    return users_with_counts.withColumn("segment1_count", F.zeroifnull("_opens")).drop(
        "_opens"
    )


def aggregate_engagement(
    users: DataFrame,
    activity: DataFrame,
    as_of: datetime,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Count the distinct campaigns each user opened in the lookback window as ``mails_viewed``."""
    opens = filter_lookback(activity, as_of, rules.lookback_days).filter(
        is_open() & all_not_null("userid", "campaignid")
    )
    view_counts = opens.groupBy("userid").agg(
        F.count_distinct("campaignid").alias("mails_viewed")
    )
    return (
        users.select(F.col("id").alias("userid"))
        .join(view_counts, "userid", "left")
        .fillna(0, ["mails_viewed"])
    )


def compare_engagement(
    rollup: DataFrame, taxonomy: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Add ``old_mails_viewed`` to a new rollup and flag users who ``crossed`` the threshold in either direction."""
    previous = taxonomy.groupBy("userid").agg(
        F.max("mails_viewed").alias("old_mails_viewed")
    )
    is_engaged, was_engaged = (
        null_as_false(F.col(name) > rules.viewed_over)
        for name in ("mails_viewed", "old_mails_viewed")
    )
    return rollup.join(previous, "userid", "left").withColumn(
        "crossed", is_engaged != was_engaged
    )


def get_inactive_users(
    users: DataFrame, last_active_state: int = LAST_ACTIVE_STATE
) -> DataFrame:
    """Return each ``userid`` whose workflow state exceeds ``last_active_state``."""
    return users.filter(F.col("flow_state") > last_active_state).select(
        F.col("id").alias("userid")
    )


def get_active_users(
    users: DataFrame, last_active_state: int = LAST_ACTIVE_STATE
) -> DataFrame:
    """Return the user table excluding :func:`get_inactive_users`. Users with a null state are kept."""
    return users.filter(~null_as_false(F.col("flow_state") > last_active_state))


def exclude_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Remove the rows that belong to the given users. Rows with a null ``userid`` are kept."""
    return join_salted(df, users, ["userid"], "left_anti")


def deletion_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the deleted and kept rows per ``listid``, given a table before and after a deletion."""
    combined = before.select("listid", F.lit(False).alias("kept")).union(
        after.select("listid", F.lit(True))
    )
    kept_count = F.count_if("kept")
    deleted_count = F.count_if(~F.col("kept")) - kept_count
    return combined.groupBy("listid").agg(
        deleted_count.alias("deleted_rows"), kept_count.alias("kept_rows")
    )
