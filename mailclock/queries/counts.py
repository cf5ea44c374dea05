"""Queries that count opens and clicks per user and slot and maintain the counts table."""

from pyspark.sql import DataFrame, SparkSession

from mailclock.operators import counts
from mailclock.plans import history
from mailclock.plans.refresh import Refresh
from mailclock.queries.presets import LIST_ID, NOW, TENANT, WEEK
from mailclock.queries.sql_parts import EVENTS_CTE, FRESH_COUNTS_CTE
from mailclock.sources.export import Export
from mailclock.sources.schemas import CLASSIFICATION
from mailclock.sources.scratch import new_folder


def count_opens(spark: SparkSession, folder: str) -> DataFrame:
    """Count each enrolled, engaged user's opens and clicks by weekday and hour over the last 90 days."""
    activity, taxonomy, enrolled = map(
        Export(spark, folder).read, ("activity", "taxonomy", CLASSIFICATION)
    )
    return counts.count_opens(activity, taxonomy, enrolled, LIST_ID, NOW)


COUNT_OPENS_SQL = f"WITH {FRESH_COUNTS_CTE} SELECT * EXCLUDE (last_dt) FROM fresh"


def count_first_opens(spark: SparkSession, folder: str) -> DataFrame:
    """Return cell counts for all users over the last 90 days, counting only the first open of each email."""
    return counts.count_first_opens(Export(spark, folder).read("activity"), NOW)


COUNT_FIRST_OPENS_SQL = f"""
WITH {EVENTS_CTE},
firsts AS (
    SELECT * FROM slotted
    WHERE probeid < 0 AND userid IS NOT NULL AND listid IS NOT NULL AND campaignid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid, listid, campaignid ORDER BY dt NULLS LAST) = 1)
SELECT userid, listid, weekday AS for_weekday, hour AS for_hourofday, count(*) AS count_opens
FROM firsts WHERE dt > TIMESTAMP '2023-11-02' GROUP BY ALL"""


def upsert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest counts into the counts table, publish it, and return it without row IDs."""
    merged = Refresh(
        Export(spark, folder), new_folder(spark, "upsert"), TENANT, NOW
    ).count()
    return merged.select(*counts.CELL_KEY, "count_opens", "created_dt", "modified_dt")


UPSERT_COUNTS_SQL = f"""
WITH {FRESH_COUNTS_CTE}
SELECT userid, listid, for_weekday, for_hourofday,
       coalesce(f.count_opens, s.count_opens) AS count_opens,
       if(s.id IS NULL, TIMESTAMP '2024-01-31', s.created_dt) AS created_dt,
       if(s.id IS NOT NULL AND f.count_opens IS NOT NULL, TIMESTAMP '2024-01-31', s.modified_dt) AS modified_dt
FROM stored_counts s FULL JOIN fresh f USING (userid, listid, for_weekday, for_hourofday)"""


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Append missing cells to the counts table with consecutive IDs in key order, and return the new rows."""
    appended = history.append_unseen_cells(
        Export(spark, folder), new_folder(spark, "ids"), NOW
    )
    return appended.select("id", *counts.CELL_KEY, "count_opens")


ASSIGN_IDS_SQL = f"""
WITH {EVENTS_CTE},
cells AS (
    SELECT userid, listid, weekday AS for_weekday, hour AS for_hourofday, count(*) AS count_opens
    FROM slotted WHERE probeid <> 0 AND userid IS NOT NULL AND listid IS NOT NULL AND dt IS NOT NULL
    GROUP BY ALL)
SELECT (SELECT coalesce(max(id), 0) FROM stored_counts)
           + row_number() OVER (ORDER BY userid, listid, for_weekday, for_hourofday) AS id, *
FROM cells ANTI JOIN stored_counts USING (userid, listid, for_weekday, for_hourofday)"""


def roll_counts_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Publish last week's 90-day counts, incrementally update them to ``NOW``, and return the changed cells."""
    export = Export(spark, folder)
    output = new_folder(spark, "rolling")
    history.start_rolling_counts(export, output, NOW - WEEK)
    return history.roll_counts_forward(export, output, NOW)


ROLL_COUNTS_FORWARD_SQL = f"""
WITH {EVENTS_CTE},
both_runs AS (
    SELECT userid, listid, weekday AS for_weekday, hour AS for_hourofday,
           count(*) FILTER (dt > TIMESTAMP '2023-10-26' AND dt <= TIMESTAMP '2024-01-24') AS old_count,
           count(*) FILTER (dt > TIMESTAMP '2023-11-02' AND dt <= TIMESTAMP '2024-01-31') AS new_count
    FROM slotted WHERE probeid <> 0 AND userid IS NOT NULL AND listid IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN old_count = 0 THEN 'insert' WHEN new_count = 0 THEN 'delete' ELSE 'update' END AS action
FROM both_runs WHERE old_count <> new_count"""
