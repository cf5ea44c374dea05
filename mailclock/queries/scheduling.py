"""Request validation, trigger scheduling and end-to-end campaign runs."""

from pyspark.sql import DataFrame, SparkSession

from mailclock.operators.legacy import compare_legacy_trigger_times
from mailclock.operators.triggers import audit_triggers
from mailclock.plans import campaigns
from mailclock.plans.campaigns import (
    SEND_LISTS,
    queue_triggers,
    run_campaigns,
    run_newsletters,
    screen_requests,
)
from mailclock.queries.presets import NOW, TENANT
from mailclock.queries.sql_parts import (
    MATCHED_RECIPIENTS_CTE,
    PARSED_TRIGGERS_CTE,
    REBUILD_CTE,
)
from mailclock.settings import DAILY, WEEKLY, Schedule
from mailclock.sources.export import Export
from mailclock.sources.schemas import TRIGGERS
from mailclock.sources.scratch import new_folder

_FIRINGS_CTE = """
firings AS (
    SELECT campaignid, start_date, day::INT AS day, hour,
           date_trunc('day', start_date) + to_days(day::INT - 1) + to_hours(hour) AS start_dt
    FROM campaign_starts, range(1, 8) days (day), range(9, 22) hours (hour)
    WHERE campaignid IS NOT NULL AND start_date IS NOT NULL)"""

_ACCEPTED_PREDICATE = "campaignid > 0 AND campaignid IN (SELECT id FROM campaigns) AND start_date > TIMESTAMP '2024-01-31'"


def _enqueue_triggers(
    spark: SparkSession, folder: str, schedule: Schedule, only_missing: bool = False
) -> DataFrame:
    export = Export(spark, folder)
    return queue_triggers(
        export,
        new_folder(spark, "queue"),
        export.read("campaign_starts"),
        schedule,
        only_missing,
    )


def weekly_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Enqueue one week of hourly triggers per request and return the appended rows."""
    return _enqueue_triggers(spark, folder, WEEKLY)


WEEKLY_TRIGGERS_SQL = f"""
WITH {_FIRINGS_CTE}
SELECT campaignid, start_dt, 1 AS enabled, 0 AS reqconfirm, 0 AS state,
       '<NONAME><PARAMS><PARAM NAME="PREFERRED_WEEKDAY"><![CDATA[' || (dayofweek(start_dt) + 1)
           || ']]></PARAM><PARAM NAME="PREFERRED_HOUR"><![CDATA[' || hour || ']]></PARAM></PARAMS></NONAME>' AS xml
FROM firings"""


def daily_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Enqueue one day of hourly triggers per request and return the appended rows."""
    return _enqueue_triggers(spark, folder, DAILY)


DAILY_TRIGGERS_SQL = f"""
WITH {_FIRINGS_CTE}
SELECT campaignid, start_dt, 1 AS enabled, 0 AS reqconfirm, 0 AS state,
       '<NONAME><PARAMS><PARAM NAME="PERFECT_HOUR"><![CDATA[' || hour || ']]></PARAM></PARAMS></NONAME>' AS xml
FROM firings WHERE day = 1"""


def append_missing_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Append and return only the weekly triggers missing from the queue, e.g. after an interrupted run."""
    return _enqueue_triggers(spark, folder, WEEKLY, only_missing=True)


APPEND_MISSING_TRIGGERS_SQL = f"""
SELECT DISTINCT * FROM ({WEEKLY_TRIGGERS_SQL}) ANTI JOIN stored_triggers USING (campaignid, start_dt)"""


def validate_trigger_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Publish accepted and rejected requests separately and return every request with its validation results."""
    export = Export(spark, folder)
    return screen_requests(
        export, new_folder(spark, "requests"), export.read("campaign_starts"), NOW
    )


VALIDATE_TRIGGER_REQUESTS_SQL = f"""
SELECT campaignid, start_date,
       (campaignid > 0) IS TRUE AS id_positive,
       EXISTS (SELECT 1 FROM campaigns WHERE id = campaignid) AS campaign_exists,
       (start_date > TIMESTAMP '2024-01-31') IS TRUE AS in_future,
       ({_ACCEPTED_PREDICATE}) IS TRUE AS accepted
FROM campaign_starts"""


def triggers_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the legacy trigger times and weekday labels with the intended times."""
    return compare_legacy_trigger_times(Export(spark, folder).read("campaign_starts"))


TRIGGERS_AS_WRITTEN_SQL = f"""
WITH {_FIRINGS_CTE},
both_kinds AS (
    SELECT *, 'weekly' AS schedule, day AS weekday_label, start_date::DATE + day AS counted, 3 AS shift FROM firings
    UNION ALL
    SELECT *, 'daily', NULL, start_date::DATE, 2 FROM firings WHERE day = 1),
based AS (SELECT *, DATE '1900-01-01' + (dayofyear(counted) - shift)::INT AS base FROM both_kinds)
SELECT campaignid, schedule, weekday_label,
       make_timestamp(year(base) + year(counted) - 1900, month(base), day(base), hour, 0, 0) AS start_dt,
       based.start_dt AS intended_dt
FROM based"""


def audit_stored_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the queued triggers and flag malformed parameters, duplicates and mismatches with the start time."""
    return audit_triggers(Export(spark, folder).read(TRIGGERS))


AUDIT_STORED_TRIGGERS_SQL = f"""
WITH {PARSED_TRIGGERS_CTE}
SELECT campaignid, start_dt, preferred_weekday, preferred_hour, perfect_hour,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN campaignid IS NULL OR start_dt IS NULL
                 OR coalesce(perfect_hour, preferred_weekday || preferred_hour) IS NULL THEN 'incomplete'
            WHEN hour(start_dt)::VARCHAR <> preferred_hour OR hour(start_dt)::VARCHAR <> perfect_hour THEN 'wrong_hour'
            WHEN (dayofweek(start_dt) + 1)::VARCHAR <> preferred_weekday THEN 'wrong_weekday'
            ELSE 'ok' END AS verdict,
       copies
FROM (SELECT *, count(*) AS copies FROM parsed GROUP BY ALL)"""


def _run_campaign_pipeline(
    spark: SparkSession, folder: str, schedule: Schedule
) -> DataFrame:
    export = Export(spark, folder)
    requests = export.read("campaign_starts")
    tables = run_campaigns(
        export, new_folder(spark, "campaigns"), TENANT, requests, NOW, schedule
    )
    return tables.read(SEND_LISTS).drop("send_date")


def weekly_campaign_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return one week of send lists from raw activity for the valid requests."""
    return _run_campaign_pipeline(spark, folder, WEEKLY)


WEEKLY_CAMPAIGN_RUN_SQL = f"""
WITH {REBUILD_CTE}, {_FIRINGS_CTE}
SELECT DISTINCT campaignid, start_dt, userid
FROM firings JOIN classified ON preferred_weekday::INT = dayofweek(start_dt) + 1 AND preferred_hour::INT = hour
WHERE {_ACCEPTED_PREDICATE}"""


def daily_campaign_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return one day of send lists from raw activity for the valid requests."""
    return _run_campaign_pipeline(spark, folder, DAILY)


DAILY_CAMPAIGN_RUN_SQL = f"""
WITH {REBUILD_CTE}, {_FIRINGS_CTE}
SELECT DISTINCT campaignid, start_dt, userid
FROM firings JOIN classified ON perfect_hour::INT = hour
WHERE day = 1 AND {_ACCEPTED_PREDICATE}"""


def newsletter_campaign_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return send lists for the valid requests, scheduling each member once at a random time."""
    export = Export(spark, folder)
    tables = run_newsletters(
        export,
        new_folder(spark, "newsletters"),
        TENANT,
        export.read("campaign_starts"),
        NOW,
    )
    return tables.read(SEND_LISTS).select("campaignid", "userid", "start_dt")


def release_send_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the final send plan for all queued campaigns and report why each email is sent or suppressed."""
    return campaigns.release_send_plan(
        Export(spark, folder), new_folder(spark, "send-plan"), NOW
    )


RELEASE_SEND_PLAN_SQL = f"""
WITH RECURSIVE {MATCHED_RECIPIENTS_CTE},
turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY userid ORDER BY start_dt, campaignid) AS turn,
           userid IN (SELECT id FROM mail_users) AS is_member,
           (userid IN (SELECT userid FROM optins WHERE mysoptinprefid <> 3)) IS TRUE AS has_opted_in
    FROM matched),
decided AS (
    SELECT NULL::BIGINT AS campaignid, NULL::TIMESTAMP AS start_dt, userid,
           (SELECT max(dt) FROM activity a
            WHERE a.userid = t.userid AND probeid = 0 AND dt <= TIMESTAMP '2024-01-31') AS previous_dt,
           '' AS decision, 0::BIGINT AS turn, []::BIGINT[] AS mailed
    FROM turns t WHERE turn = 1
    UNION ALL
    SELECT campaignid, start_dt, userid, previous_dt,
           CASE WHEN NOT is_member THEN 'not_member' WHEN NOT has_opted_in THEN 'no_optin'
                WHEN list_contains(mailed, campaignid) THEN 'repeat'
                WHEN start_dt < previous_dt + INTERVAL 24 HOUR THEN 'too_soon' ELSE 'send' END,
           turn, mailed
    FROM (
        SELECT t.*, if(d.decision = 'send', d.start_dt, d.previous_dt) AS previous_dt,
               if(d.decision = 'send', list_append(d.mailed, d.campaignid), d.mailed) AS mailed
        FROM decided d JOIN turns t ON t.userid = d.userid AND t.turn = d.turn + 1))
SELECT * EXCLUDE (turn, mailed) FROM decided WHERE turn > 0"""
