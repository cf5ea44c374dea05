"""Streaming jobs, each run by replaying a stored table in micro-batches and stopping after each batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailclock.functions.codes import is_open, is_send
from mailclock.operators.numbering import last_id
from mailclock.plans.tenants import tenant_tables
from mailclock.queries.presets import LIST_ID, NOW, TENANT
from mailclock.queries.sql_parts import (
    AUDIENCE_CTE,
    COUNTED_OPENS_CTE,
    EVENTS_CTE,
    FRESH_COUNTS_CTE,
    LAUNCHED_OPENS_CTE,
    MAILS_CTE,
    MATCHED_RECIPIENTS_CTE,
)
from mailclock.sources.event_store import EventStore
from mailclock.sources.export import Export
from mailclock.sources.published import PART, TableSet
from mailclock.sources.schemas import CLASSIFICATION, TRIGGERS
from mailclock.sources.scratch import new_folder
from mailclock.streaming import (
    aggregates,
    dispatch,
    enrolment,
    expiring,
    ingest,
    outcomes,
)
from mailclock.streaming.feed import replay


def stream_activity_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the deduplicated event stream into a date-partitioned table and summarize it by date and list."""
    output_dir = new_folder(spark, "ingest")
    replay(
        Export(spark, folder),
        "activity",
        lambda events: ingest.start_activity_ingest(events, output_dir),
    )
    grouped_events = (
        EventStore(spark, f"{output_dir}/activity")
        .read()
        .groupBy("event_date", "listid")
    )
    return grouped_events.agg(
        F.count("*").alias("event_count"),
        F.count_if(is_send()).alias("sends"),
        F.count_if(is_open()).alias("opens"),
        F.max("id").alias("last_id"),
    )


STREAM_ACTIVITY_INGEST_SQL = """
SELECT dt::DATE AS event_date, listid, count(DISTINCT id) AS event_count,
       count(DISTINCT id) FILTER (probeid = 0) AS sends, count(DISTINCT id) FILTER (probeid < 0) AS opens,
       max(id) AS last_id
FROM activity GROUP BY ALL"""


def stream_slot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Update per-user slot counts from the event stream and return the final table."""
    export = Export(spark, folder)
    output_dir = new_folder(spark, "live-counts")
    taxonomy = export.read("taxonomy")
    enrolled_users = export.read(CLASSIFICATION)

    def start_query(events: DataFrame) -> StreamingQuery:
        return aggregates.start_slot_counts(
            events, taxonomy, enrolled_users, output_dir, LIST_ID, NOW
        )

    replay(export, "activity", start_query)
    return TableSet(spark, output_dir).read(aggregates.LIVE_COUNTS)


STREAM_SLOT_COUNTS_SQL = f"WITH {FRESH_COUNTS_CTE} SELECT * FROM fresh"


def stream_expiring_slot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Update rolling 90-day slot counts from the event stream over six simulated weeks and return the final table."""
    export = Export(spark, folder)
    clock_times = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 16),
        NOW,
        datetime(2024, 2, 14, 12, 30),
    ]
    job = expiring.ExpiringCounts(
        export, new_folder(spark, "expiring"), LIST_ID, clock=lambda: clock_times.pop(0)
    )
    replay(export, "activity", job.start, deliveries=len(clock_times) - 1)
    job.expire()
    return job.tables.read(expiring.EXPIRING_COUNTS).drop(PART)


STREAM_EXPIRING_SLOT_COUNTS_SQL = f"""
WITH {COUNTED_OPENS_CTE}
SELECT userid, listid, weekday AS for_weekday, hour AS for_hourofday,
       count(*) AS count_opens, min(dt) AS oldest_dt, max(dt) AS last_dt
FROM counted WHERE dt > TIMESTAMP '2023-11-16 12:30' AND userid IN (SELECT userid FROM stored_classification)
GROUP BY ALL"""


def stream_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Update each user's preferred send times from the event stream and return the final table."""
    output_dir = new_folder(spark, "live-preferences")
    replay(
        Export(spark, folder),
        "activity",
        lambda events: aggregates.start_preferences(events, output_dir, NOW),
    )
    return TableSet(spark, output_dir).read(aggregates.LIVE_PREFERENCES)


STREAM_PREFERENCES_SQL = f"""
WITH {EVENTS_CTE},
used AS (SELECT * FROM slotted WHERE probeid <> 0 AND dt > TIMESTAMP '2023-11-02'),
engaged AS (SELECT userid, listid FROM used WHERE probeid < 0 GROUP BY ALL HAVING count(DISTINCT campaignid) > 2),
cells AS (
    SELECT userid, listid, weekday, hour, count(*) AS n FROM used JOIN engaged USING (userid, listid) GROUP BY ALL)
SELECT userid, listid,
       first(weekday ORDER BY n DESC, weekday, hour) AS weekday,
       first(hour ORDER BY n DESC, weekday, hour) AS hour,
       first(cells.hour ORDER BY n DESC, cells.hour) AS any_day_hour,
       sum(n)::BIGINT AS opens
FROM cells GROUP BY userid, listid"""


def stream_campaign_hourly_opens(spark: SparkSession, folder: str) -> DataFrame:
    """Update hourly open counts per campaign from the event stream and return the final table."""
    export = Export(spark, folder)
    output_dir = new_folder(spark, "live-campaigns")
    replay(
        export,
        "activity",
        lambda events: aggregates.start_campaign_hours(
            events, export.read("campaigns"), output_dir
        ),
    )
    return TableSet(spark, output_dir).read(aggregates.LIVE_CAMPAIGN_HOURS)


STREAM_CAMPAIGN_HOURLY_OPENS_SQL = f"""
WITH {LAUNCHED_OPENS_CTE}
SELECT campaignid, date_trunc('hour', dt) AS hour_start, count(*) AS opens, run_dt FROM launched GROUP BY ALL"""


def stream_mail_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Match sends to opens in the event stream, regardless of arrival order, and return each email's outcome."""
    output_dir = new_folder(spark, "outcomes")
    replay(
        Export(spark, folder),
        "activity",
        lambda events: outcomes.start_mail_outcomes(events, output_dir),
    )
    return TableSet(spark, output_dir).read(outcomes.MAIL_OUTCOMES).drop(PART)


STREAM_MAIL_OUTCOMES_SQL = (
    f"WITH {MAILS_CTE} SELECT * EXCLUDE (first_click_dt) FROM mails"
)


def stream_enroll_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Enroll users from the opt-in stream, skipping those already enrolled, and return the inserted rows."""
    export = Export(spark, folder)
    output_dir = new_folder(spark, "live-enrolment")
    replay(
        export,
        "optins",
        lambda optins: enrolment.start_enrolment(
            optins, export, output_dir, TENANT, as_of=NOW
        ),
    )
    enrolled_users = tenant_tables(spark, output_dir, LIST_ID).read(CLASSIFICATION)
    return enrolled_users.filter(
        F.col("id") > last_id(export.read(CLASSIFICATION))
    ).select("userid", "myslocaleid", "listid")


STREAM_ENROLL_AUDIENCE_SQL = f"WITH {AUDIENCE_CTE} SELECT * FROM audience ANTI JOIN stored_classification USING (userid)"


def stream_trigger_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated recipients for the trigger stream to the outbox and return the final table."""
    export = Export(spark, folder)
    output_dir = new_folder(spark, "outbox")
    replay(
        export,
        TRIGGERS,
        lambda triggers: dispatch.start_dispatch(
            triggers, export.read(CLASSIFICATION), output_dir
        ),
    )
    return TableSet(spark, output_dir).read(dispatch.OUTBOX)


STREAM_TRIGGER_DISPATCH_SQL = f"WITH {MATCHED_RECIPIENTS_CTE} SELECT * FROM matched"
