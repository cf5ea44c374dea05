"""Full rebuilds and refreshes of the send-time tables."""

from pyspark.sql import DataFrame, SparkSession

from mailclock.plans.rebuild import (
    preview_rebuild,
    rebuild_all_tenants,
    rebuild_send_times,
    rebuild_under_lists,
)
from mailclock.plans.refresh import Refresh
from mailclock.plans.resumable import resumable_rebuild
from mailclock.queries.presets import MAILING_COUNTRY, NOW, TENANT, USER_TABLE, WEEK
from mailclock.queries.sql_parts import (
    AUDIENCE_CTE,
    AUDIENCE_CELLS_CTE,
    CLASSIFIED_CTE,
    COUNTED_OPENS_CTE,
    EVENTS_CTE,
    FALLBACK_CTE,
    REBUILD_CTE,
    PREFERRED_TIMES_CTE,
    ranked_times_cte,
)
from mailclock.settings import CampaignList, Rules, Tenant
from mailclock.sources.export import Export
from mailclock.sources.published import read_across_table_sets
from mailclock.sources.schemas import CLASSIFICATION, SCHEMAS
from mailclock.sources.scratch import new_folder

_PREFERENCE_COLUMNS = (
    "preferred_weekday",
    "preferred_hour",
    "perfect_hour",
    "has_default",
)


def classify_send_times(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the tenant's counts and classification from the raw inputs and return the classification."""
    tenant = Tenant(USER_TABLE, (MAILING_COUNTRY,))
    tables = rebuild_send_times(
        Export(spark, folder), new_folder(spark, "rebuild"), tenant, NOW
    )
    return tables.read(CLASSIFICATION).select(
        "userid",
        "listid",
        "myslocaleid",
        *_PREFERENCE_COLUMNS,
        "created_dt",
        "modified_dt",
    )


CLASSIFY_SEND_TIMES_SQL = f"""
WITH {REBUILD_CTE}
SELECT userid, listid, * EXCLUDE (userid, listid),
       TIMESTAMP '2024-01-31' AS created_dt, TIMESTAMP '2024-01-31' AS modified_dt
FROM classified"""


def classify_send_times_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild with the legacy ascending ranking, which selects each user's lowest-scoring send times."""
    tables = rebuild_send_times(
        Export(spark, folder),
        new_folder(spark, "rebuild"),
        TENANT,
        NOW,
        Rules(pick="weakest"),
    )
    return tables.read(CLASSIFICATION).select(
        "userid", "myslocaleid", *_PREFERENCE_COLUMNS
    )


CLASSIFY_SEND_TIMES_AS_WRITTEN_SQL = f"""
WITH {AUDIENCE_CELLS_CTE}, {ranked_times_cte("personal", "max(n)")}, {FALLBACK_CTE}, {CLASSIFIED_CTE}
SELECT * EXCLUDE (listid) FROM classified"""


def rebuild_with_campaign_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild with a newsletter/welcome allowlist and separately with a promo denylist, flagging changed send times."""
    campaign_lists = {
        new_folder(spark, "allowed"): CampaignList(
            "allow", kinds=("newsletter", "welcome")
        ),
        new_folder(spark, "denied"): CampaignList("deny", kinds=("promo",)),
    }
    comparison = rebuild_under_lists(
        Export(spark, folder),
        campaign_lists,
        Tenant(USER_TABLE, (MAILING_COUNTRY,)),
        NOW,
    )
    return comparison.select(
        "list_rule",
        "userid",
        "myslocaleid",
        *_PREFERENCE_COLUMNS,
        "excluded_opens",
        "moved",
    )


def _rebuild_sql(campaign_predicate: str) -> str:
    return f"""
WITH {AUDIENCE_CTE}, {COUNTED_OPENS_CTE},
cells AS (
    SELECT userid, weekday, hour, count(*) AS n
    FROM counted LEFT JOIN (SELECT id AS campaignid, lower(trim(kind, ' ')) AS kind FROM campaigns) USING (campaignid)
    WHERE userid IN (SELECT userid FROM audience) AND {campaign_predicate} GROUP BY ALL),
{PREFERRED_TIMES_CTE}, {FALLBACK_CTE}, {CLASSIFIED_CTE}
SELECT c.* EXCLUDE (listid), coalesce(opens, 0) AS opens FROM classified c LEFT JOIN personal USING (userid)"""


REBUILD_WITH_CAMPAIGN_LISTS_SQL = f"""
WITH restricted AS (
    SELECT 'allow' AS list_rule, * FROM ({_rebuild_sql("kind IN ('newsletter', 'welcome')")})
    UNION ALL SELECT 'deny', * FROM ({_rebuild_sql("kind IS DISTINCT FROM 'promo'")})),
free AS (SELECT DISTINCT * EXCLUDE (myslocaleid) FROM ({_rebuild_sql("true")}))
SELECT r.* EXCLUDE (opens), f.opens - r.opens AS excluded_opens,
       r.preferred_weekday IS DISTINCT FROM f.preferred_weekday OR r.preferred_hour IS DISTINCT FROM f.preferred_hour
           OR r.perfect_hour IS DISTINCT FROM f.perfect_hour AS moved
FROM restricted r JOIN free f USING (userid)"""


def classify_all_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every tenant's tables in one run and return the combined classifications."""
    table_sets = list(
        rebuild_all_tenants(
            Export(spark, folder), new_folder(spark, "tenants"), NOW
        ).values()
    )
    df = (
        read_across_table_sets(table_sets, CLASSIFICATION)
        if table_sets
        else spark.createDataFrame([], SCHEMAS[CLASSIFICATION])
    )
    return df.select("listid", "userid", "myslocaleid", *_PREFERENCE_COLUMNS)


CLASSIFY_ALL_TENANTS_SQL = f"""
WITH {EVENTS_CTE},
audience AS (
    SELECT u.listid, l.userid, l.myslocaleid
    FROM mail_lists t
    JOIN mail_users u ON u.listid = t.id
    JOIN locales l ON l.userid = u.id AND l.myscountryid = t.country_id
    WHERE u.id IN (SELECT userid FROM optins WHERE mysoptinprefid <> 3)),
cells AS (
    SELECT listid, userid, weekday, hour, count(*) AS n
    FROM slotted SEMI JOIN audience USING (listid, userid)
    WHERE probeid <> 0 AND dt > TIMESTAMP '2023-11-02'
      AND userid IN (SELECT userid FROM taxonomy WHERE mails_viewed > 2)
    GROUP BY ALL),
{PREFERRED_TIMES_CTE},
slots AS (
    SELECT listid, weekday, hour FROM cells GROUP BY listid, weekday, hour
    QUALIFY row_number() OVER (PARTITION BY listid ORDER BY count(*) DESC, weekday, hour) = 1),
hours AS (
    SELECT listid, hour FROM cells GROUP BY listid, hour
    QUALIFY row_number() OVER (PARTITION BY listid ORDER BY count(*) DESC, hour) = 1)
SELECT a.*,
       coalesce(p.weekday, s.weekday)::VARCHAR AS preferred_weekday,
       coalesce(p.hour, s.hour)::VARCHAR AS preferred_hour,
       coalesce(p.any_day_hour, h.hour)::VARCHAR AS perfect_hour,
       (p.userid IS NULL)::INT AS has_default
FROM audience a
LEFT JOIN personal p ON p.userid = a.userid
LEFT JOIN slots s ON s.listid = a.listid
LEFT JOIN hours h ON h.listid = a.listid"""


def refresh_send_times(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert into the existing tables without truncating them and return the classification."""
    refreshed = Refresh(
        Export(spark, folder), new_folder(spark, "refresh"), TENANT, NOW
    ).run()
    return refreshed.select("userid", "myslocaleid", "created_dt", *_PREFERENCE_COLUMNS)


REFRESH_SEND_TIMES_SQL = f"""
WITH {COUNTED_OPENS_CTE},
eligible AS (WITH {AUDIENCE_CTE} SELECT * FROM audience),
audience AS (
    SELECT userid, myslocaleid, created_dt FROM stored_classification
    UNION ALL
    SELECT userid, myslocaleid, TIMESTAMP '2024-01-31' FROM eligible ANTI JOIN stored_classification USING (userid)),
fresh AS (
    SELECT userid, listid, weekday AS for_weekday, hour AS for_hourofday, count(*) AS fresh_opens
    FROM counted WHERE userid IN (SELECT userid FROM audience) GROUP BY ALL),
merged AS (
    SELECT userid, for_weekday AS weekday, for_hourofday AS hour, coalesce(fresh_opens, count_opens) AS n
    FROM stored_counts FULL JOIN fresh USING (userid, listid, for_weekday, for_hourofday)),
cells AS (SELECT * FROM merged WHERE COLUMNS(*) IS NOT NULL),
{PREFERRED_TIMES_CTE}, {FALLBACK_CTE}, {CLASSIFIED_CTE}
SELECT * FROM classified"""


def resume_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a rebuild after the count step, resume it a week later, and report which attempt completed each step."""
    output_dir = new_folder(spark, "resume")
    resumable_rebuild(
        Export(spark, folder), output_dir, TENANT, "nightly", NOW, stop_after="count"
    )
    journal = resumable_rebuild(
        Export(spark, folder), output_dir, TENANT, "nightly", NOW + WEEK
    )
    return journal.select("step", "attempt", "row_count")


RESUME_CLASSIFICATION_SQL = f"""
WITH {REBUILD_CTE}
SELECT 'enroll' AS step, 1 AS attempt, count(*) AS row_count FROM audience
UNION ALL SELECT 'count', 1, count(*) FROM cells
UNION ALL SELECT 'prefer', 2, count(*) FROM classified WHERE has_default = 0
UNION ALL SELECT 'default', 2, count(*) FROM classified WHERE has_default = 1"""


def classification_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview which users a rebuild would add, remove, reassign to another slot or leave unchanged."""
    return preview_rebuild(Export(spark, folder), TENANT, NOW)


CLASSIFICATION_CHANGES_SQL = f"""
WITH {REBUILD_CTE},
earlier AS (
    SELECT userid, preferred_weekday AS old_weekday, preferred_hour AS old_hour
    FROM stored_classification WHERE userid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY id DESC) = 1),
later AS (SELECT DISTINCT userid, preferred_weekday AS new_weekday, preferred_hour AS new_hour FROM classified)
SELECT *,
       CASE WHEN earlier.userid IS NULL THEN 'added'
            WHEN later.userid IS NULL THEN 'removed'
            WHEN old_weekday IS NOT DISTINCT FROM new_weekday AND old_hour IS NOT DISTINCT FROM new_hour THEN 'same'
            ELSE 'moved' END AS outcome
FROM earlier FULL JOIN later USING (userid)"""
