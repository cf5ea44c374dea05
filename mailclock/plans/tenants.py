"""Resolve a tenant's mailing list, audience and table location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.functions.numbers import bigint_array
from mailclock.operators.activity import filter_campaigns_by_kind, restrict_campaigns
from mailclock.operators.audience import resolve_list_id, select_audience, exclude_users
from mailclock.settings import STANDARD_RULES, CampaignList, Rules
from mailclock.sources.published import TableSet
from mailclock.sources.schemas import Source


def list_id_of(source: Source, mail_list: int | str) -> int:
    """Resolve a list name or ID to its ID. Raises ``LookupError`` unless a name matches exactly one list."""
    return (
        resolve_list_id(source.read("mail_lists"), mail_list)
        if isinstance(mail_list, str)
        else mail_list
    )


def tenant_tables(spark: SparkSession, output: str, listid: int) -> TableSet:
    """Return a tenant's tables. Each tenant has its own subdirectory under the shared output directory."""
    return TableSet(spark, f"{output}/list_{listid}")


def read_audience(
    source: Source,
    listid: int,
    countries: Sequence[int],
    rules: Rules = STANDARD_RULES,
    excluded_users: DataFrame | None = None,
) -> DataFrame:
    """Read the list's opted-in users and locales in the given countries, omitting any ``userid`` in ``excluded_users``."""
    users, locales, optins = map(source.read, ("mail_users", "locales", "optins"))
    if excluded_users is not None:
        users = exclude_users(users, excluded_users)
    return select_audience(users, locales, optins, listid, countries, rules)


def read_activity(source: Source, campaigns: CampaignList | None = None) -> DataFrame:
    """Read the event log, optionally filtered by a campaign allowlist or denylist."""
    activity = source.read("activity")
    if campaigns is None:
        return activity
    explicit_ids = source.spark.range(1).select(
        F.explode(bigint_array(campaigns.ids)).alias("campaignid")
    )
    campaign_ids = (
        filter_campaigns_by_kind(source.read("campaigns"), campaigns.kinds).union(
            explicit_ids
        )
        if campaigns.kinds
        else explicit_ids
    )
    if campaigns.rule == "allow":
        return restrict_campaigns(activity, allowed=campaign_ids)
    return restrict_campaigns(activity, excluded=campaign_ids)
