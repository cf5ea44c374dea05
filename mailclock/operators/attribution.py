"""Attribute each open to the latest preceding send, using an as-of join by user and campaign."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.clock import EPOCH, instant, periods_between
from mailclock.functions.codes import null_as_false, is_open, is_send
from mailclock.operators.activity import filter_lookback
from mailclock.operators.counts import group_by_cell
from mailclock.operators.mails import MAIL_KEY, SCANNER_DELAY, filter_mail_events
from mailclock.operators.skew import split_skewed_keys
from mailclock.settings import STANDARD_RULES, Rules

MAX_DELAY_HOURS = 168


def _latest_send(partition_by: Sequence[str], *order_by: Column | str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.max("send").over(window)


def _attribute_by_mail(events: DataFrame) -> DataFrame:
    """Attribute and deduplicate opens with one shuffle and one sort, which makes duplicates adjacent."""
    order_by = ("dt", F.desc_nulls_last("send"), "id")
    is_duplicate = F.col("id").eqNullSafe(
        F.lag("id").over(Window.partitionBy(*MAIL_KEY).orderBy(*order_by))
    )
    return (
        events.withColumns(
            {"sent_dt": _latest_send(MAIL_KEY, *order_by), "is_copy": is_duplicate}
        )
        .filter(F.col("send").isNull() & ~F.col("is_copy"))
        .select(*MAIL_KEY, "dt", "sent_dt", F.lit(1).cast("bigint").alias("opens"))
    )


def _attribute_by_time_bucket(events: DataFrame) -> DataFrame:
    """Attribute opens for skewed keys by bucketing by day and second and forward-filling the latest send.

    Regardless of skew, these window partitions hold at most one row per second of a day or microsecond of a second.
    """
    intervals = {"day": timedelta(days=1), "second": timedelta(seconds=1)}
    bucketed = events.withColumns(
        {
            name: periods_between(instant(EPOCH), F.col("dt"), intervals[name])
            for name in intervals
        }
    )
    day_key = [*MAIL_KEY, "day"]
    second_key = [*MAIL_KEY, "day", "second"]

    def previous_send(partition_by: Sequence[str], order_by: str) -> Column:
        return F.max("send").over(
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    by_second = bucketed.groupBy(*second_key).agg(F.max("send").alias("send"))
    by_day = (
        by_second.groupBy(*day_key)
        .agg(F.max("send").alias("send"))
        .select(*day_key, previous_send(MAIL_KEY, "day").alias("old"))
    )
    prior_sends = by_second.join(by_day, day_key).select(
        *second_key,
        F.coalesce(previous_send(day_key, "second"), "old").alias("carried"),
    )
    by_timestamp = bucketed.groupBy(*second_key, "dt").agg(
        F.max("send").alias("send"), F.count_distinct("id").alias("opens")
    )
    return (
        by_timestamp.join(prior_sends, second_key)
        .withColumn("sent_dt", F.coalesce(_latest_send(second_key, "dt"), "carried"))
        .filter("opens > 0")
        .select(*MAIL_KEY, "dt", "sent_dt", "opens")
    )


def attribute_opens(activity: DataFrame) -> DataFrame:
    """Match each open to the latest send at or before it for the same user and campaign.

    Opens are deduplicated by id. Keys with too many events for one task are split into time buckets.

    Returns:
        ``userid, campaignid``, the timestamp ``dt``, the number of ``opens`` the row represents, and
        ``sent_dt``, which is null if there is no matching send.
    """
    events = filter_mail_events(activity).select(
        *MAIL_KEY,
        "dt",
        F.when(is_send(), F.col("dt")).alias("send"),
        F.when(is_open(), F.col("id")).alias("id"),
    )
    non_skewed, skewed = split_skewed_keys(events, MAIL_KEY)
    attributed = _attribute_by_mail(non_skewed)
    return (
        attributed
        if skewed is None
        else attributed.unionByName(_attribute_by_time_bucket(skewed))
    )


def open_delay_by_send_hour(activity: DataFrame) -> DataFrame:
    """Count ``opens`` by ``send_hour`` and ``delay_hours``, the whole hours elapsed since the send.

    Delays are capped at :data:`MAX_DELAY_HOURS` (one week). Both grouping columns are null for opens
    without a preceding send.
    """
    elapsed_hours = periods_between(F.col("sent_dt"), F.col("dt"), timedelta(hours=1))
    delay = (
        F.when(elapsed_hours > MAX_DELAY_HOURS, MAX_DELAY_HOURS)
        .otherwise(elapsed_hours)
        .cast("int")
    )
    grouped = attribute_opens(activity).groupBy(
        F.hour("sent_dt").alias("send_hour"), delay.alias("delay_hours")
    )
    return grouped.agg(F.sum("opens").alias("opens"))


def count_human_opens(
    activity: DataFrame,
    as_of: datetime,
    rules: Rules = STANDARD_RULES,
    scanner_delay: timedelta = SCANNER_DELAY,
) -> DataFrame:
    """Count opens per user and cell across all lists, excluding opens within ``scanner_delay`` of a send.

    Email scanners open every message on delivery, which biases a user's preferred time toward past
    send times. Dropping only those opens preserves the user's real activity. Opens with a null
    campaign cannot be attributed to a send and are still counted.
    """
    # Extend the lookback window, since its earliest opens may match sends just before it.
    attributed = attribute_opens(
        filter_lookback(activity, as_of - scanner_delay, rules.lookback_days)
    )
    is_scanner_open = null_as_false(
        F.col("dt") - F.col("sent_dt") <= F.lit(scanner_delay)
    )
    unattributed = activity.filter(is_open() & F.col("campaignid").isNull())
    recent_unattributed = (
        filter_lookback(unattributed, as_of, rules.lookback_days)
        .select("id", "userid", "dt")
        .distinct()
    )
    human_opens = filter_lookback(attributed, as_of, rules.lookback_days).filter(
        ~is_scanner_open
    )
    human_opens = human_opens.unionByName(
        recent_unattributed.withColumn("opens", F.lit(1)), allowMissingColumns=True
    )
    return group_by_cell(human_opens, ["userid"]).agg(
        F.sum("opens").alias("count_opens")
    )
