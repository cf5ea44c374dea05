"""Data quality checks on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from mailclock.operators import audits
from mailclock.queries.presets import NOW
from mailclock.sources.export import Export
from mailclock.sources.schemas import CLASSIFICATION, COUNTS

_USER_KEYED_TABLES = (
    "activity",
    "locales",
    "optins",
    "taxonomy",
    COUNTS,
    CLASSIFICATION,
)


def audience_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each tenant's members at each stage of the eligibility funnel for a personalized send time."""
    tables = ("mail_lists", "mail_users", "locales", "optins", "taxonomy", "activity")
    return audits.audience_funnel(*map(Export(spark, folder).read, tables), NOW)


AUDIENCE_FUNNEL_SQL = """
WITH gates AS (
    SELECT u.listid,
           CASE WHEN NOT EXISTS (SELECT 1 FROM locales WHERE userid = u.id AND myscountryid = t.country_id) THEN 0
                WHEN NOT EXISTS (SELECT 1 FROM optins WHERE userid = u.id AND mysoptinprefid <> 3) THEN 1
                WHEN NOT EXISTS (SELECT 1 FROM taxonomy WHERE userid = u.id AND mails_viewed > 2) THEN 2
                WHEN NOT EXISTS (SELECT 1 FROM activity a WHERE a.userid = u.id AND a.listid = u.listid
                                 AND probeid <> 0 AND dt > TIMESTAMP '2023-11-02') THEN 3
                ELSE 4 END AS passed
    FROM mail_users u JOIN mail_lists t ON t.id = u.listid)
SELECT id AS listid, count(passed) AS members,
       count(*) FILTER (passed >= 1) AS in_country, count(*) FILTER (passed >= 2) AS opted_in,
       count(*) FILTER (passed >= 3) AS engaged, count(*) FILTER (passed >= 4) AS with_history
FROM mail_lists LEFT JOIN gates ON gates.listid = id GROUP BY id"""


def country_source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Count users by locale country and customer country to explain why the two heatmaps differ."""
    return audits.country_source_agreement(
        *map(Export(spark, folder).read, ("mail_users", "locales", "crm_customers"))
    )


COUNTRY_SOURCE_AGREEMENT_SQL = """
SELECT l.myscountryid AS locale_country, c.country_id AS customer_country, count(DISTINCT u.id) AS users
FROM mail_users u
LEFT JOIN (SELECT * FROM locales WHERE myscountryid IS NOT NULL) l ON l.userid = u.id
LEFT JOIN crm_customers c ON c.id = u.id
GROUP BY ALL"""


def input_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicates, null user IDs, orphan rows and skew in each user-keyed table after schema validation."""
    export = Export(spark, folder)
    return audits.audit_integrity(
        {name: export.read(name) for name in _USER_KEYED_TABLES},
        export.read("mail_users"),
    )


INPUT_INTEGRITY_AUDIT_SQL = "\nUNION ALL".join(f"""
SELECT '{table}' AS table_name, count(*) AS total_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       count(*) - count(userid) AS null_user_rows,
       count(userid) FILTER (userid NOT IN (SELECT id FROM mail_users)) AS orphan_rows,
       count(DISTINCT userid) AS users,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(userid) AS n FROM {table} GROUP BY userid)) AS largest_user_rows
FROM {table}""" for table in _USER_KEYED_TABLES)
