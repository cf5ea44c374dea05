"""Build the mailer's queue from scheduling requests, with one trigger per campaign and firing hour."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.clock import at_hour, instant
from mailclock.functions.codes import null_as_false, all_not_null
from mailclock.functions.payloads import PARAMETERS, parse_payload, render_payload
from mailclock.operators.skew import join_facts
from mailclock.settings import Schedule
from mailclock.sources.schemas import SCHEMAS, TRIGGERS

FIRING_KEY = ("campaignid", "start_dt")
REQUEST_CHECKS = ("id_positive", "campaign_exists", "in_future")

# The mailer's state code for a trigger that has not fired yet.
STATE_WAITING = 0


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.lit(list(range(first, last + 1))).cast("array<int>"))


def firing_times(requests: DataFrame, schedule: Schedule) -> DataFrame:
    """Explode each complete request into one row per firing, with campaign ``day``, ``hour`` and ``start_dt``.

    Days are counted from the calendar date of ``start_date``; its time of day is ignored.
    """
    days = schedule.days if schedule.kind == "weekly" else (1, 1)
    firing_date = F.date_add(F.col("start_date").cast("date"), F.col("day") - 1)
    return (
        requests.filter(all_not_null("campaignid", "start_date"))
        .withColumn("day", _explode_range(*days))
        .withColumn("hour", _explode_range(*schedule.hours))
        .withColumn("start_dt", at_hour(firing_date, F.col("hour")))
    )


def payload_parameters(schedule: Schedule) -> dict[str, Column]:
    """Return the targeting parameters for a :func:`firing_times` row, keyed by classification column."""
    if schedule.kind == "weekly":
        return {
            "preferred_weekday": F.dayofweek("start_dt"),
            "preferred_hour": F.col("hour"),
        }
    return {"perfect_hour": F.col("hour")}


def make_triggers(requests: DataFrame, schedule: Schedule) -> DataFrame:
    """Build queue rows for every request, without validation or deduplication.

    A weekly trigger's payload contains its firing weekday and hour; a daily one's only the hour.
    """
    return firing_times(requests, schedule).select(
        *FIRING_KEY,
        F.lit(1).alias("enabled"),
        F.lit(0).alias("reqconfirm"),
        F.lit(STATE_WAITING).alias("state"),
        render_payload(**payload_parameters(schedule)).alias("xml"),
    )


def missing_triggers(triggers: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the distinct triggers whose campaign and firing time are not already in the queue."""
    return triggers.distinct().join(
        queue.select(*FIRING_KEY).distinct(), list(FIRING_KEY), "left_anti"
    )


def validate_requests(
    requests: DataFrame, campaigns: DataFrame, as_of: datetime
) -> DataFrame:
    """Return every request with a flag for each of :data:`REQUEST_CHECKS`, and ``accepted`` if all pass."""
    known_campaigns = campaigns.select(
        F.col("id").alias("campaignid"), F.lit(True).alias("known")
    )
    checked = join_facts(requests, known_campaigns, ["campaignid"]).select(
        "campaignid",
        "start_date",
        null_as_false(F.col("campaignid") > 0).alias("id_positive"),
        null_as_false(F.col("known")).alias("campaign_exists"),
        null_as_false(F.col("start_date") > instant(as_of)).alias("in_future"),
    )
    return checked.withColumn("accepted", reduce(and_, map(F.col, REQUEST_CHECKS)))


def accepted_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that passed :func:`validate_requests`."""
    return validated.filter("accepted").select("campaignid", "start_date")


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed :func:`validate_requests`, with the names of their ``failed_checks``."""
    failed_checks = F.array_compact(
        F.array(*[F.when(~F.col(check), check) for check in REQUEST_CHECKS])
    )
    return validated.filter(~F.col("accepted")).select(
        "campaignid", "start_date", failed_checks.alias("failed_checks")
    )


def with_parameters(triggers: DataFrame) -> DataFrame:
    """Parse each trigger's payload, adding a ``readable`` flag and one column per parameter."""
    return triggers.withColumn("_parsed", parse_payload(F.col("xml"))).select(
        *triggers.columns, "_parsed.*"
    )


def is_live() -> Column:
    """Return a predicate for enabled, pending triggers with a non-null campaign and firing time."""
    return (
        (F.col("enabled") == 1)
        & (F.col("state") == STATE_WAITING)
        & all_not_null(*FIRING_KEY)
    )


def audit_triggers(queue: DataFrame) -> DataFrame:
    """Return each distinct queued trigger with its parameters, number of ``copies`` and a ``verdict``.

    The verdict is the first match among ``unreadable``, ``incomplete``, ``wrong_hour`` and
    ``wrong_weekday``, otherwise ``ok``. Parameters are compared as strings, as in the mailer.
    """
    hour = F.hour("start_dt").cast("string")
    weekday = F.dayofweek("start_dt").cast("string")
    has_send_key = all_not_null("perfect_hour") | all_not_null(
        "preferred_weekday", "preferred_hour"
    )
    verdict = (
        F.when(~F.col("readable"), "unreadable")
        .when(~(all_not_null(*FIRING_KEY) & has_send_key), "incomplete")
        .when(
            (F.col("preferred_hour") != hour) | (F.col("perfect_hour") != hour),
            "wrong_hour",
        )
        .when(F.col("preferred_weekday") != weekday, "wrong_weekday")
        .otherwise("ok")
    )
    distinct_triggers = queue.groupBy(*SCHEMAS[TRIGGERS].names).agg(
        F.count("*").alias("copies")
    )
    return with_parameters(distinct_triggers).select(
        *FIRING_KEY, *PARAMETERS, verdict.alias("verdict"), "copies"
    )
