"""Queries that publish the standard reports and load the event log partitioned by date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mailclock.operators.report_requests import ReportRequest
from mailclock.plans import reports
from mailclock.plans.ingest import load_activity
from mailclock.queries import slot_reports
from mailclock.queries.presets import NOW, PROFILE_USER, REPORT_COUNTRY, WEEK
from mailclock.queries.sql_parts import LAUNCHED_OPENS_CTE
from mailclock.sources.export import Export
from mailclock.sources.scratch import new_folder


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the nine standard reports from a single input snapshot and return a summary of the output."""
    output_dir = new_folder(spark, "reports")
    return reports.publish_reports(
        Export(spark, folder), output_dir, NOW, REPORT_COUNTRY, PROFILE_USER
    )


PUBLISH_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{report}' AS report, count(*) AS row_count, sum({measure})::BIGINT AS total FROM ({sql})"
    for report, measure, sql in (
        ("user_profile", "opens", slot_reports.USER_PROFILE_SQL),
        ("repeat_slots", "NULL", slot_reports.REPEAT_SLOTS_SQL),
        ("top_slot", "cells", slot_reports.TOP_SLOT_SQL),
        ("weekday_popularity", "cells", slot_reports.WEEKDAY_POPULARITY_SQL),
        ("slot_popularity", "cells", slot_reports.SLOT_POPULARITY_SQL),
    )
)


def run_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return three reports on opens, each with its own time window, country and grouping."""
    requests = [
        ReportRequest(
            1, NOW, days=60, country=22, group_by=("campaignid", "weekday", "hour")
        ),
        ReportRequest(
            2,
            datetime(2024, 1, 15, 12, 30),
            days=30,
            country=61,
            weekday=3,
            group_by=("hour",),
        ),
        ReportRequest(
            3, NOW - WEEK, days=10, country=156, hour=19, group_by=("campaignid",)
        ),
    ]
    return reports.publish_request_results(
        Export(spark, folder), new_folder(spark, "answers"), requests
    )


RUN_REPORT_REQUESTS_SQL = f"""
WITH {LAUNCHED_OPENS_CTE},
opens AS (SELECT o.*, country_id FROM launched o JOIN crm_customers c ON c.id = o.userid),
asked AS (
    SELECT 1 AS request_id, campaignid, weekday, hour, run_dt FROM opens
    WHERE country_id = 22 AND dt > TIMESTAMP '2023-12-02'
    UNION ALL SELECT 2, NULL, NULL, hour, run_dt FROM opens
    WHERE country_id = 61 AND dt > TIMESTAMP '2023-12-16 12:30' AND weekday = 3
    UNION ALL SELECT 3, campaignid, NULL, NULL, run_dt FROM opens
    WHERE country_id = 156 AND dt > TIMESTAMP '2024-01-14' AND hour = 19),
answers AS (
    SELECT request_id, campaignid, weekday, hour, count(*) AS opens,
           TIMESTAMP '0001-01-01'
               + to_microseconds((sum(date_diff('microsecond', TIMESTAMP '0001-01-01', run_dt)) // count(*))::BIGINT)
               AS avgrundate
    FROM asked GROUP BY ALL)
SELECT *, (dayofweek(avgrundate) + 1)::INT AS run_weekday,
       if(campaignid IS NULL, NULL, (SELECT count(*) FROM activity a WHERE a.campaignid = r.campaignid AND probeid = 0))
           AS numbersent
FROM answers r"""


def load_activity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid events partitioned by date, quarantine invalid ones, and reconcile row counts per date."""
    return load_activity(Export(spark, folder), new_folder(spark, "by-day"), NOW)


LOAD_ACTIVITY_BY_DAY_SQL = """
SELECT dt::DATE AS event_date, count(*) AS raw_rows, count(*) - count(DISTINCT id) AS repeated_rows,
       count(DISTINCT id) FILTER (NOT usable) AS rejected_rows, count(DISTINCT id) FILTER (usable) AS loaded_rows
FROM (
    SELECT *, (userid IS NOT NULL AND probeid IS NOT NULL AND dt <= TIMESTAMP '2024-01-31') IS TRUE AS usable
    FROM activity)
GROUP BY ALL"""
