"""Run a batch of ad hoc reports on opens with a single scan of recent activity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.clock import to_naive_utc, instant, mean_time, weekday_and_hour
from mailclock.operators.activity import filter_time_range
from mailclock.operators.open_reports import (
    in_slice,
    launched_opens,
    sends_per_campaign,
)
from mailclock.settings import HOURS, WEEKDAYS, require_one_of

GROUPINGS = ("campaignid", "weekday", "hour")


@dataclass(frozen=True)
class ReportRequest:
    """Filters and grouping for a report on opens by one country's customers.

    Attributes:
        days: lookback in days. Only opens strictly after ``now - days`` count, with no upper bound.
        weekday: optional filter on the weekday of the open. ``hour`` works the same way.
        group_by: any subset of :data:`GROUPINGS`. If empty, the report is a single total.
    """

    request_id: int
    now: datetime
    days: int
    country: int
    weekday: int | None = None
    hour: int | None = None
    group_by: Sequence[str] = ("weekday", "hour")

    def __post_init__(self) -> None:
        if self.days <= 0:
            raise ValueError(f"days must be positive, not {self.days}")
        require_one_of("weekday", self.weekday, None, *WEEKDAYS)
        require_one_of("hour", self.hour, None, *HOURS)
        for name in self.group_by:
            require_one_of("group_by", name, *GROUPINGS)

    @property
    def after(self) -> datetime:
        """The exclusive lower bound of the lookback window."""
        return to_naive_utc(self.now) - timedelta(days=self.days)


def _request_group_key(request: ReportRequest) -> Column:
    """Return an open's grouping key for the request, or null if the request's time filters exclude it."""
    keys = [
        F.when(F.lit(name in request.group_by), F.col(name)).alias(name)
        for name in GROUPINGS
    ]
    group_key = F.struct(
        F.lit(request.request_id).alias("request_id"),
        F.lit(request.country).alias("country_id"),
        *keys,
    )
    return F.when(
        (F.col("dt") > instant(request.after))
        & in_slice(request.weekday, request.hour),
        group_key,
    )


def run_report_requests(
    requests: Sequence[ReportRequest],
    activity: DataFrame,
    campaigns: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Return one row per ``request_id`` and group with opens. Unused grouping columns are null.

    Returns:
        The grouping columns, ``opens``, the mean campaign launch time ``avgrundate`` of those opens,
        its ``run_weekday`` and, when grouping by campaign, the campaign's all-time ``numbersent``.
    """
    if not requests or len({request.request_id for request in requests}) < len(
        requests
    ):
        raise ValueError(
            "there must be at least one request, and each needs an id of its own"
        )
    recent_activity = filter_time_range(
        activity, after=min(request.after for request in requests)
    )
    opens = launched_opens(recent_activity, campaigns).select(
        "*", *weekday_and_hour("dt")
    )
    request_opens = opens.select(
        "userid",
        "run_micros",
        F.inline(F.array_compact(F.array(*map(_request_group_key, requests)))),
    )

    # Pre-aggregate so that very active users do not skew the join with customers.
    per_user = request_opens.groupBy(
        "request_id", *GROUPINGS, "userid", "country_id"
    ).agg(F.count("*").alias("opens"), F.sum("run_micros").alias("run_micros"))
    country_opens = per_user.join(
        customers.withColumnRenamed("id", "userid"),
        ["userid", "country_id"],
        "left_semi",
    )
    mean_launch = mean_time(F.sum("run_micros"), F.sum("opens"))
    results = country_opens.groupBy("request_id", *GROUPINGS).agg(
        F.sum("opens").alias("opens"),
        mean_launch.alias("avgrundate"),
        F.dayofweek(mean_launch).alias("run_weekday"),
    )
    if not any("campaignid" in request.group_by for request in requests):
        return results.withColumn("numbersent", F.lit(None).cast("bigint"))
    sent_count = F.when(
        F.col("campaignid").isNotNull(), F.zeroifnull("numbersent")
    ).alias("numbersent")
    return results.join(sends_per_campaign(activity), "campaignid", "left").select(
        *results.columns, sent_count
    )
