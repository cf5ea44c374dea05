"""Filter the event log by time range and campaign."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.functions.clock import to_naive_utc, instant
from mailclock.functions.codes import normalized_campaign_kind, is_launched
from mailclock.operators.skew import join_dimension


def filter_time_range(
    activity: DataFrame, after: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Return events with a non-null timestamp in ``(after, until]``. Both bounds are optional.

    Enables partition pruning when the log is partitioned by ``event_date``.
    """
    time_filter = F.col("dt").isNotNull()
    partition_filter = F.lit(True)
    if after is not None:
        time_filter &= F.col("dt") > instant(after)
        partition_filter &= F.col("event_date") >= to_naive_utc(after).date()
    if until is not None:
        time_filter &= F.col("dt") <= instant(until)
        partition_filter &= F.col("event_date") <= to_naive_utc(until).date()
    return activity.filter(
        time_filter & partition_filter
        if "event_date" in activity.columns
        else time_filter
    )


def filter_lookback(activity: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return events from the last ``days`` days, including any dated after ``as_of`` due to clock skew."""
    return filter_time_range(activity, after=as_of - timedelta(days=days))


def filter_lookback_as_of(activity: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return events from the ``days`` days up to and including ``as_of``, for a point-in-time view."""
    return filter_time_range(activity, after=as_of - timedelta(days=days), until=as_of)


def get_launched_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return ``campaignid`` and ``run_dt`` for campaigns that have a launch time."""
    return campaigns.filter(is_launched()).select(
        F.col("id").alias("campaignid"), "run_dt"
    )


def get_campaign_kinds(campaigns: DataFrame) -> DataFrame:
    """Return ``campaignid`` and the normalized ``kind`` for every campaign."""
    return campaigns.select(
        F.col("id").alias("campaignid"), normalized_campaign_kind().alias("kind")
    )


def filter_campaigns_by_kind(campaigns: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return ``campaignid`` for campaigns of the given kinds, ignoring case and surrounding spaces."""
    normalized_kinds = [kind.strip().lower() for kind in kinds]
    return (
        get_campaign_kinds(campaigns)
        .filter(F.col("kind").isin(normalized_kinds))
        .select("campaignid")
    )


def restrict_campaigns(
    events: DataFrame,
    allowed: DataFrame | None = None,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Keep the events whose ``campaignid`` is in ``allowed`` and not in ``excluded``.

    A null ``campaignid`` matches neither list.
    """
    for campaigns, how in ((allowed, "left_semi"), (excluded, "left_anti")):
        if campaigns is not None:
            events = join_dimension(
                events, campaigns.select("campaignid"), ["campaignid"], how
            )
    return events
