"""Per-mail outcomes and engagement metrics.

A *mail* is a (user, campaign) pair with a timestamped send event. Its send time is the earliest such event,
and only reactions from then on are attributed to it. Lists, resends and duplicate rows do not affect results.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.clock import weekday_and_hour, periods_between
from mailclock.functions.codes import (
    null_as_false,
    is_click,
    is_open,
    is_send,
    all_not_null,
)
from mailclock.operators.activity import get_campaign_kinds
from mailclock.operators.skew import (
    TASK_COLUMN,
    RowCounts,
    repartition_by_group,
    join_dimension,
    split_skewed_keys,
)
from mailclock.sources.scratch import checkpoint

MAIL_KEY = ("userid", "campaignid")

# Approximate maximum number of events a task sorts and groups when row counts are precomputed.
EVENTS_PER_TASK = 500_000

# Opens this soon after the send are assumed to be automated.
SCANNER_DELAY = timedelta(seconds=10)

# Approximate quantiles have a relative rank error of at most 1 / accuracy within each campaign.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def filter_mail_events(activity: DataFrame) -> DataFrame:
    """Filter to sends and opens with a non-null user, campaign and timestamp."""
    return activity.filter((is_send() | is_open()) & all_not_null(*MAIL_KEY, "dt"))


def _event_time_if(condition: Column) -> Column:
    return F.when(condition, F.col("dt"))


def mail_outcomes(activity: DataFrame) -> DataFrame:
    """Compute each mail's ``sent_dt`` and its ``opened`` and ``clicked`` flags in a single aggregation."""
    sent_dt = F.min(_event_time_if(is_send()))
    return (
        activity.filter(all_not_null(*MAIL_KEY, "probeid", "dt"))
        .groupBy(*MAIL_KEY)
        .agg(
            sent_dt.alias("sent_dt"),
            null_as_false(F.max(_event_time_if(is_open())) >= sent_dt).alias("opened"),
            null_as_false(F.max(_event_time_if(is_click())) >= sent_dt).alias(
                "clicked"
            ),
        )
        .filter(all_not_null("sent_dt"))
    )


def _aggregate_first_opens(
    events: DataFrame, keys: Sequence[str], keep_early: bool, marks: Sequence[str]
) -> DataFrame:
    at_or_after_send = null_as_false(F.col("dt") >= F.col("sent_dt"))
    if keep_early:
        grouped = events.groupBy(
            *keys, "sent_dt", _event_time_if(~at_or_after_send).alias("early_dt")
        )
    else:
        grouped = events.filter(all_not_null("sent_dt")).groupBy(*keys, "sent_dt")
    first_open_dt = F.min(_event_time_if(is_open() & at_or_after_send))
    return grouped.agg(
        first_open_dt.alias("first_open_dt"),
        *[F.bool_or(flag).alias(flag) for flag in marks],
    )


def get_first_opens(
    activity: DataFrame,
    keep_early: bool = False,
    marks: Sequence[str] = (),
    counts: RowCounts | None = None,
) -> DataFrame:
    """Return each mail's ``sent_dt`` and ``first_open_dt``, which is null if it was never opened.

    Clock skew puts some opens before their send, so each open must be compared with its mail's send time.
    Unskewed keys do this with a window in a single shuffle. For skewed keys with too many events for one
    task, the send time is aggregated first and joined back without co-locating the events.

    Args:
        keep_early: add a row for each distinct open with no preceding send, with its timestamp in
            ``early_dt``. That column is null in the regular per-mail rows.
        marks: boolean flag columns to propagate. A row's flag is true if it is true for any of its events.
        counts: row counts of :func:`filter_mail_events`, per mail and per group, where the mail determines
            the group. They avoid the scan for skewed keys, and each task's output then spans only a few groups.
    """
    unskewed, skewed = split_skewed_keys(
        filter_mail_events(activity).select(*MAIL_KEY, "probeid", "dt", *marks),
        MAIL_KEY,
        counts,
    )
    partition_keys = list(MAIL_KEY)
    if counts:
        unskewed = repartition_by_group(
            unskewed, counts.group, counts.per_group, MAIL_KEY, EVENTS_PER_TASK
        )
        partition_keys.append(TASK_COLUMN)
    sent_dt = F.min(_event_time_if(is_send()))
    with_send_time = unskewed.withColumn(
        "sent_dt", sent_dt.over(Window.partitionBy(*partition_keys))
    )
    first_opens = _aggregate_first_opens(
        with_send_time, partition_keys, keep_early, marks
    ).drop(TASK_COLUMN)
    if skewed is None:
        return first_opens
    send_times = checkpoint(skewed.groupBy(*MAIL_KEY).agg(sent_dt.alias("sent_dt")))
    with_send_time = join_dimension(skewed.distinct(), send_times, MAIL_KEY)
    return first_opens.unionByName(
        _aggregate_first_opens(with_send_time, MAIL_KEY, keep_early, marks)
    )


def open_rate_columns() -> list[Column]:
    """Return the ``mails``, ``opened`` and ``open_rate`` aggregate expressions for :func:`mail_outcomes` rows."""
    mail_count = F.count("*")
    opened_count = F.count_if("opened")
    return [
        mail_count.alias("mails"),
        opened_count.alias("opened"),
        (opened_count / mail_count).alias("open_rate"),
    ]


def campaign_open_rates(activity: DataFrame) -> DataFrame:
    """Compute the counts and rates of opened and clicked mails per campaign."""
    return (
        mail_outcomes(activity)
        .groupBy("campaignid")
        .agg(*open_rate_columns(), F.count_if("clicked").alias("clicked"))
        .withColumn("click_rate", F.col("clicked") / F.col("mails"))
        .select("campaignid", "mails", "opened", "clicked", "open_rate", "click_rate")
    )


def send_slot_open_rate(activity: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute the open rate by campaign ``kind``, send weekday and send hour."""
    mails = join_dimension(
        mail_outcomes(activity), get_campaign_kinds(campaigns), ["campaignid"], "left"
    )
    return mails.groupBy("kind", *weekday_and_hour("sent_dt")).agg(*open_rate_columns())


def open_delay_quantiles(activity: DataFrame) -> DataFrame:
    """Compute each campaign's ``opened`` count and approximate quantiles of the seconds from send to first open."""
    delay = periods_between(
        F.col("sent_dt"), F.col("first_open_dt"), timedelta(seconds=1)
    )
    quantiles = F.percentile_approx(
        delay, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_first_opens(activity)
        .filter(all_not_null("first_open_dt"))
        .groupBy("campaignid")
        .agg(
            F.count("*").alias("opened"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def detect_machine_openers(
    activity: DataFrame, max_delay: timedelta = SCANNER_DELAY, min_opened: int = 3
) -> DataFrame:
    """Find likely mail scanners: users with more than half of their first opens within ``max_delay`` of the send.

    Returns:
        Per user, the number of ``mails``, how many were ``opened``, and how many of those were ``instant``.
    """
    return (
        get_first_opens(activity)
        .groupBy("userid")
        .agg(
            F.count("*").alias("mails"),
            F.count("first_open_dt").alias("opened"),
            F.count_if(
                F.col("first_open_dt") - F.col("sent_dt") <= F.lit(max_delay)
            ).alias("instant"),
        )
        .filter(
            (F.col("opened") >= min_opened) & (2 * F.col("instant") > F.col("opened"))
        )
    )
