"""Publish the standard reports and the results of ad hoc report requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.operators import open_reports, slot_reports
from mailclock.operators.activity import filter_lookback
from mailclock.operators.audience import (
    get_customers_by_country,
    get_users_by_locale_country,
)
from mailclock.operators.report_requests import ReportRequest, run_report_requests
from mailclock.sources.published import (
    TableSet,
    publish_by_label,
    read_across_table_sets,
)
from mailclock.sources.schemas import COUNTS, Source
from mailclock.sources.scratch import checkpoint, materialize

RESULT_TABLE = "answer"


def build_reports(
    source: Source, as_of: datetime, country: int, userid: int
) -> dict[str, DataFrame]:
    """Build the nine reports, keyed by name. Each input is opened once and intermediate results are shared."""
    table_names = ("activity", "campaigns", "locales", "crm_customers", COUNTS)
    activity, campaigns, locales, customers, counts = map(source.read, table_names)
    campaign_activity = filter_lookback(
        activity, as_of, open_reports.CAMPAIGN_REPORT_DAYS
    )
    heatmap_activity = filter_lookback(activity, as_of, open_reports.HEATMAP_DAYS)
    campaign_hours = checkpoint(
        open_reports.campaign_hours(campaign_activity, campaigns)
    )
    user_slots = materialize(
        open_reports.user_slot_opens(heatmap_activity, campaigns).drop("run_micros")
    )
    return {
        "campaign_hourly_opens": open_reports.campaign_hourly_opens(campaign_hours),
        "campaign_hourly_mean_run": open_reports.campaign_hourly_mean_run(
            campaign_hours
        ),
        "heatmap_by_locale": open_reports.heatmap(
            user_slots, get_users_by_locale_country(locales, [country])
        ),
        "heatmap_by_customer": open_reports.heatmap(
            user_slots, get_customers_by_country(customers, [country])
        ),
        "user_profile": slot_reports.user_profile(counts, userid),
        "repeat_slots": slot_reports.repeat_slots(counts),
        "top_slot": slot_reports.top_slot(counts),
        "weekday_popularity": slot_reports.weekday_popularity(counts),
        "slot_popularity": slot_reports.slot_popularity(counts),
    }


def _summarize_report(name: str, report: DataFrame) -> DataFrame:
    measures = [
        F.sum(column) for column in ("opens", "cells") if column in report.columns
    ]
    total = measures[0] if measures else F.lit(None).cast("bigint")
    return report.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        total.alias("total"),
    )


def publish_reports(
    source: Source, output: str, as_of: datetime, country: int, userid: int
) -> DataFrame:
    """Write each report to its own directory, even if empty, atomically replacing the previous set.

    Args:
        country: the country ID used to filter both heatmaps.
        userid: the user ID for the profile report.

    Returns:
        For each written ``report``, its ``row_count`` and the ``total`` of its opens or cells.
    """
    reports = build_reports(source, as_of, country, userid)
    with TableSet(source.spark, output).publishing() as draft:
        written = draft.replace_all(reports)
    return reduce(
        DataFrame.unionByName,
        (_summarize_report(name, report) for name, report in written.items()),
    )


def publish_request_results(
    source: Source, output: str, requests: Sequence[ReportRequest]
) -> DataFrame:
    """Write each request's full result, even if empty, to ``<output>/request_<id>`` and return their union.

    Rerunning a request overwrites only that request's result.
    """
    results = run_report_requests(
        requests, *map(source.read, ("activity", "campaigns", "crm_customers"))
    )
    request_ids = [str(request.request_id) for request in requests]
    targets = {
        request_id: TableSet(source.spark, f"{output}/request_{request_id}")
        for request_id in request_ids
    }
    publish_by_label(
        {RESULT_TABLE: results},
        F.col("request_id"),
        targets,
        staging=f"{output}/_staging",
    )
    return read_across_table_sets(list(targets.values()), RESULT_TABLE)
