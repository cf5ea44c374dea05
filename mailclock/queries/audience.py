"""Queries that select and enroll a tenant's audience."""

from pyspark.sql import DataFrame, SparkSession

from mailclock.operators.legacy import compare_legacy_two_country_enrolment
from mailclock.plans.refresh import Refresh
from mailclock.plans.tenants import read_audience
from mailclock.queries.presets import (
    LIST_ID,
    MAILING_COUNTRY,
    NOW,
    REPORT_COUNTRY,
    TENANT,
)
from mailclock.queries.sql_parts import AUDIENCE_CTE
from mailclock.sources.export import Export
from mailclock.sources.scratch import new_folder


def select_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per opted-in user and locale in the tenant's country."""
    return read_audience(Export(spark, folder), LIST_ID, [MAILING_COUNTRY]).drop(
        "listid"
    )


SELECT_AUDIENCE_SQL = f"WITH {AUDIENCE_CTE} SELECT userid, myslocaleid FROM audience"


def select_audience_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audience for a tenant that sends to two countries."""
    return read_audience(
        Export(spark, folder), LIST_ID, [MAILING_COUNTRY, REPORT_COUNTRY]
    ).drop("listid")


SELECT_AUDIENCE_MULTI_SQL = """
SELECT userid, myslocaleid FROM locales
WHERE myscountryid IN (22, 156)
  AND userid IN (SELECT id FROM mail_users WHERE listid = 1)
  AND userid IN (SELECT userid FROM optins WHERE mysoptinprefid <> 3)"""


def two_country_audience_overreach(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each user's row count under the legacy two-country enrollment with the intended count."""
    users, locales, optins = map(
        Export(spark, folder).read, ("mail_users", "locales", "optins")
    )
    return compare_legacy_two_country_enrolment(
        users, locales, optins, LIST_ID, (MAILING_COUNTRY, REPORT_COUNTRY)
    )


TWO_COUNTRY_AUDIENCE_OVERREACH_SQL = """
SELECT * FROM (
    SELECT id AS userid,
           (SELECT count(*) FROM locales l WHERE l.userid = u.id AND myscountryid IN (22, 156)) AS intended_rows,
           (SELECT count(*) FROM locales l WHERE l.userid = u.id AND myscountryid = 22)
               + (SELECT count(*) FROM locales WHERE myscountryid = 156) AS legacy_rows
    FROM mail_users u
    WHERE listid = 1 AND id IN (SELECT userid FROM optins WHERE mysoptinprefid <> 3))
WHERE legacy_rows > 0"""


def enroll_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Add missing audience members to the classification table, publish it, and return it without row IDs."""
    return (
        Refresh(Export(spark, folder), new_folder(spark, "enroll"), TENANT, NOW)
        .enroll()
        .drop("id")
    )


ENROLL_AUDIENCE_SQL = f"""
WITH {AUDIENCE_CTE}
SELECT * EXCLUDE (id) FROM stored_classification
UNION ALL BY NAME
SELECT *, TIMESTAMP '2024-01-31' AS created_dt FROM audience ANTI JOIN stored_classification USING (userid)"""
