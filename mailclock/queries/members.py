"""Maintenance queries for the per-user tables."""

from pyspark.sql import DataFrame, SparkSession

from mailclock.plans import members
from mailclock.queries.presets import NOW, REPORT_COUNTRY
from mailclock.sources.export import Export
from mailclock.sources.scratch import new_folder


def segment_slot_count(spark: SparkSession, folder: str) -> DataFrame:
    """Set the segment count of each user in the report country to their number of recent Friday 15:00 opens."""
    output_dir = new_folder(spark, "segment")
    users = members.update_segment(
        Export(spark, folder),
        output_dir,
        NOW,
        weekday=6,
        hour=15,
        country=REPORT_COUNTRY,
    )
    return users.select(users["id"].alias("userid"), "segment1_count")


SEGMENT_SLOT_COUNT_SQL = """
WITH opens AS (
    SELECT a.userid FROM activity a JOIN crm_customers c ON c.id = a.userid
    WHERE c.country_id = 156 AND probeid < 0 AND dt > TIMESTAMP '2024-01-11' AND strftime(dt, '%a %H') = 'Fri 15')
SELECT u.id AS userid, count(o.userid) AS segment1_count
FROM mail_users u LEFT JOIN opens o ON o.userid = u.id GROUP BY u.id"""


def refresh_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a new 90-day engagement rollup and flag users who crossed the engagement threshold."""
    return members.refresh_taxonomy(
        Export(spark, folder), new_folder(spark, "taxonomy"), NOW
    )


REFRESH_TAXONOMY_SQL = """
SELECT *, (mails_viewed > 2) <> (coalesce(old_mails_viewed, 0) > 2) AS crossed
FROM (
    SELECT id AS userid,
           (SELECT count(DISTINCT campaignid) FROM activity a
            WHERE a.userid = u.id AND probeid < 0 AND dt > TIMESTAMP '2023-11-02') AS mails_viewed,
           (SELECT max(t.mails_viewed) FROM taxonomy t WHERE t.userid = u.id) AS old_mails_viewed
    FROM mail_users u)"""


def prune_list_members(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the user tables without former members and return deleted and retained row counts per table and list."""
    return members.prune_members(Export(spark, folder), new_folder(spark, "prune"))


PRUNE_LIST_MEMBERS_SQL = """
WITH owned AS (
    SELECT 'mail_users' AS table_name, listid, id AS userid FROM mail_users
    UNION ALL SELECT 'stored_classification', listid, userid FROM stored_classification
    UNION ALL SELECT 'stored_counts', listid, userid FROM stored_counts),
leavers AS (SELECT id FROM mail_users WHERE flow_state > 18)
SELECT table_name, listid, count(id) AS deleted_rows, count(*) - count(id) AS kept_rows
FROM owned LEFT JOIN leavers ON id = userid GROUP BY ALL"""
