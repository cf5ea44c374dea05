"""Final pre-send checks: membership, consent, one email per campaign and a minimum send interval."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.codes import is_send
from mailclock.operators.activity import filter_time_range
from mailclock.operators.audience import get_opted_in_users
from mailclock.settings import STANDARD_RULES, Rules

SEND = "send"
MIN_SEND_INTERVAL = timedelta(hours=24)


def build_send_plan(
    candidates: DataFrame,
    users: DataFrame,
    optins: DataFrame,
    activity: DataFrame,
    as_of: datetime,
    min_interval: timedelta = MIN_SEND_INTERVAL,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Approve or suppress each distinct ``campaignid, start_dt, userid``, per user in time and campaign order.

    A suppressed email is not rescheduled and does not block others, so each decision depends on the
    emails approved before it. A user has at most one candidate per queued firing, and all of a user's
    candidates are evaluated in a single row.

    Returns:
        The candidates with ``previous_dt``, the time of the user's latest email sent by ``as_of`` or
        approved before this one, and a ``decision``: the first match among ``not_member``,
        ``no_optin``, ``repeat`` (campaign already approved), ``too_soon`` and ``send``.
    """

    def get_previous_send_time(approved: Column) -> Column:
        return F.greatest("last_sent", F.array_max(approved["start_dt"]))

    def get_decision(mail: Column, approved: Column) -> Column:
        return (
            F.when(F.col("is_member").isNull(), "not_member")
            .when(F.col("has_opted_in").isNull(), "no_optin")
            .when(
                F.array_contains(approved["campaignid"], mail["campaignid"]), "repeat"
            )
            .when(
                mail["start_dt"] - get_previous_send_time(approved)
                < F.lit(min_interval),
                "too_soon",
            )
            .otherwise(SEND)
        )

    def append_if_approved(approved: Column, mail: Column) -> Column:
        return F.when(
            get_decision(mail, approved) == SEND, F.array_append(approved, mail)
        ).otherwise(approved)

    mails = F.sort_array(F.collect_list(F.struct("start_dt", "campaignid"))).alias(
        "mails"
    )
    last_sends = (
        filter_time_range(activity, until=as_of)
        .filter(is_send())
        .groupBy("userid")
        .agg(F.max("dt").alias("last_sent"))
    )
    per_user = (
        candidates.groupBy("userid")
        .agg(mails)
        .join(
            users.select(F.col("id").alias("userid"), F.lit(True).alias("is_member")),
            "userid",
            "left",
        )
        .join(
            get_opted_in_users(optins, rules).withColumn("has_opted_in", F.lit(True)),
            "userid",
            "left",
        )
        .join(last_sends, "userid", "left")
        .withColumn(
            "approved", F.aggregate("mails", F.slice("mails", 1, 0), append_if_approved)
        )
    )
    mail = F.col("mail")
    return (
        per_user.withColumn("mail", F.explode("mails"))
        .withColumn(
            "earlier", F.filter("approved", lambda approved_mail: approved_mail < mail)
        )
        .select(
            "mail.campaignid",
            "mail.start_dt",
            "userid",
            get_previous_send_time(F.col("earlier")).alias("previous_dt"),
            get_decision(mail, F.col("earlier")).alias("decision"),
        )
    )
