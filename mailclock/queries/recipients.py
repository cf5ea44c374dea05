"""Recipient resolution, coverage and send load balancing for queued triggers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.operators import recipients
from mailclock.operators.capacity import balance_slots
from mailclock.queries.sql_parts import MATCHED_RECIPIENTS_CTE, PARSED_TRIGGERS_CTE
from mailclock.settings import SENDING_HOURS
from mailclock.sources.export import Export
from mailclock.sources.schemas import CLASSIFICATION, COUNTS, TRIGGERS


def _read_triggers_and_classification(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    export = Export(spark, folder)
    return export.read(TRIGGERS), export.read(CLASSIFICATION)


def _recipients_sql(join_condition: str) -> str:
    return f"""
WITH {PARSED_TRIGGERS_CTE}
SELECT DISTINCT campaignid, start_dt, userid
FROM live t JOIN stored_classification u ON {join_condition}
WHERE userid IS NOT NULL"""


def _clamped_sql(hour_col: str) -> str:
    return f"""CASE WHEN regexp_full_match({hour_col}, '[0-9]') THEN '9'
                    WHEN regexp_full_match({hour_col}, '1[0-9]|20') THEN {hour_col}
                    WHEN regexp_full_match({hour_col}, '2[1-3]') THEN '21' END"""


_WEEKDAY_JOIN_CONDITION = "t.preferred_weekday = u.preferred_weekday"
_SLOT_JOIN_CONDITION = (
    f"{_WEEKDAY_JOIN_CONDITION} AND t.preferred_hour = u.preferred_hour"
)


def weekly_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Return users whose preferred weekday and hour both match an active trigger's parameters."""
    return recipients.resolve_recipients(
        *_read_triggers_and_classification(spark, folder), ["weekly"]
    )


WEEKLY_RECIPIENTS_SQL = _recipients_sql(_SLOT_JOIN_CONDITION)


def daily_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Return users whose preferred hour across all days matches an active trigger's parameter."""
    return recipients.resolve_recipients(
        *_read_triggers_and_classification(spark, folder), ["daily"]
    )


DAILY_RECIPIENTS_SQL = _recipients_sql("t.perfect_hour = u.perfect_hour")


def weekly_recipients_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly recipients with locale 11 or personalized send times."""
    predicate = (F.col("myslocaleid") == 11) | (F.col("has_default") == 0)
    return recipients.resolve_recipients(
        *_read_triggers_and_classification(spark, folder),
        ["weekly"],
        further_filter=predicate,
    )


WEEKLY_RECIPIENTS_FILTERED_SQL = _recipients_sql(
    f"{_SLOT_JOIN_CONDITION} AND (u.myslocaleid = 11 OR u.has_default = 0)"
)


def weekly_recipients_clamped(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly recipients after clamping preferred hours to the sending window."""
    return recipients.resolve_recipients(
        *_read_triggers_and_classification(spark, folder),
        ["weekly"],
        clamp_to=SENDING_HOURS,
    )


WEEKLY_RECIPIENTS_CLAMPED_SQL = _recipients_sql(
    f"{_WEEKDAY_JOIN_CONDITION} AND t.preferred_hour = {_clamped_sql('u.preferred_hour')}"
)


def daily_recipients_clamped(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily recipients after clamping preferred hours to the sending window."""
    return recipients.resolve_recipients(
        *_read_triggers_and_classification(spark, folder),
        ["daily"],
        clamp_to=SENDING_HOURS,
    )


DAILY_RECIPIENTS_CLAMPED_SQL = _recipients_sql(
    f"t.perfect_hour = {_clamped_sql('u.perfect_hour')}"
)


def hourly_send_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the send volume and the number of users targeted by multiple campaigns at each queued trigger time."""
    return recipients.hourly_send_load(
        *_read_triggers_and_classification(spark, folder)
    )


HOURLY_SEND_LOAD_SQL = f"""
WITH {MATCHED_RECIPIENTS_CTE},
times AS (SELECT start_dt, count(DISTINCT campaignid) AS campaigns FROM live GROUP BY start_dt),
hits AS (SELECT start_dt, userid, count(*) AS n FROM matched GROUP BY ALL)
SELECT start_dt, campaigns, coalesce(sum(n), 0)::BIGINT AS mails, count(userid) AS users,
       count(*) FILTER (n > 1) AS colliding_users
FROM times LEFT JOIN hits USING (start_dt) GROUP BY ALL"""


def campaign_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the enrolled users each queued campaign would email, email more than once, or miss."""
    return recipients.campaign_coverage(
        *_read_triggers_and_classification(spark, folder)
    )


CAMPAIGN_COVERAGE_SQL = f"""
WITH {MATCHED_RECIPIENTS_CTE},
queued AS (SELECT campaignid, count(DISTINCT start_dt) AS firings FROM live GROUP BY campaignid),
hits AS (SELECT campaignid, userid, count(*) AS n FROM matched GROUP BY ALL)
SELECT campaignid, firings, coalesce(sum(n), 0)::BIGINT AS mails, count(userid) AS users,
       count(*) FILTER (n > 1) AS repeat_users,
       (SELECT count(DISTINCT userid) FROM stored_classification) - count(userid) AS missed_users
FROM queued LEFT JOIN hits USING (campaignid) GROUP BY campaignid, firings"""


def unreachable_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return enrolled users that a weekly or daily schedule from 09:00 to 21:00 would never email."""
    return recipients.unreachable_users(Export(spark, folder).read(CLASSIFICATION))


UNREACHABLE_USERS_SQL = """
SELECT userid,
       count(*) FILTER (regexp_full_match(preferred_weekday, '[1-7]')
                        AND regexp_full_match(preferred_hour, '9|1[0-9]|2[01]')) > 0 AS weekly_reachable,
       count(*) FILTER (regexp_full_match(perfect_hour, '9|1[0-9]|2[01]')) > 0 AS daily_reachable
FROM stored_classification WHERE userid IS NOT NULL
GROUP BY userid HAVING NOT (weekly_reachable AND daily_reachable)"""


def balance_slot_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each user their best available send slot, capping each slot at an equal share of users."""
    return balance_slots(Export(spark, folder).read(COUNTS))
