"""Queries that evaluate the send-time rules against later activity."""

from pyspark.sql import DataFrame, SparkSession

from mailclock.operators import evaluation
from mailclock.operators.activity import filter_campaigns_by_kind
from mailclock.plans.history import backfill_preferences, preference_history
from mailclock.plans.tenants import read_audience
from mailclock.queries.presets import (
    HOLD_OUT_START,
    LIST_ID,
    MAILING_COUNTRY,
    NOW,
    WEEK,
)
from mailclock.queries.sql_parts import (
    AUDIENCE_CTE,
    EVENTS_CTE,
    FALLBACK_CTE,
    MAILS_CTE,
    PREFERRED_TIMES_CTE,
    ranked_times_cte,
)
from mailclock.sources.export import Export
from mailclock.sources.scratch import new_folder

_TRAINING_CELLS_CTE = f"""{EVENTS_CTE},
cells AS (
    SELECT userid, weekday, hour, count(*) AS n FROM slotted
    WHERE userid IS NOT NULL AND probeid <> 0 AND dt > TIMESTAMP '2023-10-05' AND dt <= TIMESTAMP '2024-01-03'
    GROUP BY ALL)"""


def backtest_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the strongest, weakest and default slot strategies on a four-week holdout period."""
    return evaluation.backtest_preferences(
        Export(spark, folder).read("activity"), HOLD_OUT_START
    )


BACKTEST_PREFERENCES_SQL = f"""
WITH {_TRAINING_CELLS_CTE}, {PREFERRED_TIMES_CTE}, {ranked_times_cte("weakest", "max(n)")}, {FALLBACK_CTE},
choices AS (
    SELECT 'strongest' AS strategy, userid, weekday, hour FROM personal
    UNION ALL SELECT 'weakest', userid, weekday, hour FROM weakest
    UNION ALL SELECT 'default', userid, (SELECT weekday FROM fallback), (SELECT hour FROM fallback) FROM personal),
shares AS (
    SELECT strategy, userid, avg((e.weekday = c.weekday)::INT) AS on_day, avg((e.hour = c.hour)::INT) AS in_hour,
           avg((e.weekday = c.weekday AND e.hour = c.hour)::INT) AS in_slot
    FROM choices c JOIN slotted e USING (userid)
    WHERE probeid < 0 AND dt > TIMESTAMP '2024-01-03' GROUP BY ALL)
SELECT strategy, count(userid) AS users, avg(on_day) AS weekday_share, avg(in_hour) AS hour_share,
       avg(in_slot) AS slot_share
FROM (VALUES ('strongest'), ('weakest'), ('default')) strategies (strategy) LEFT JOIN shares USING (strategy)
GROUP BY strategy"""


def send_time_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the open rate of randomly timed newsletters by distance from the user's preferred hour."""
    export = Export(spark, folder)
    newsletters = filter_campaigns_by_kind(export.read("campaigns"), ["newsletter"])
    return evaluation.compute_send_time_lift(
        export.read("activity"), newsletters, HOLD_OUT_START
    )


SEND_TIME_LIFT_SQL = f"""
WITH {_TRAINING_CELLS_CTE}, {PREFERRED_TIMES_CTE}, {MAILS_CTE}
SELECT (12 - abs(12 - abs(hour(sent_dt) - any_day_hour)))::INT AS hours_off,
       count(*) AS mails, count(first_open_dt) AS opened, count(first_open_dt) / count(*) AS open_rate
FROM mails JOIN personal USING (userid)
WHERE sent_dt > TIMESTAMP '2024-01-03'
  AND campaignid IN (SELECT id FROM campaigns WHERE lower(trim(kind, ' ')) = 'newsletter')
GROUP BY ALL"""


def backfill_weekly_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each user's preferred slot for the last five weekly runs and return the history with change flags."""
    output = new_folder(spark, "backfill")
    backfill_preferences(
        Export(spark, folder), output, [NOW - weeks * WEEK for weeks in range(5)]
    )
    return preference_history(spark, output)


BACKFILL_WEEKLY_PREFERENCES_SQL = f"""
WITH {EVENTS_CTE},
cells AS (
    SELECT as_of, userid, listid, weekday, hour, count(*) AS n
    FROM generate_series(TIMESTAMP '2024-01-03', TIMESTAMP '2024-01-31', INTERVAL 7 DAY) runs (as_of)
    JOIN slotted ON dt > as_of - INTERVAL 90 DAY AND dt <= as_of
    WHERE probeid <> 0 AND userid IS NOT NULL AND listid IS NOT NULL GROUP BY ALL),
chosen AS (
    SELECT as_of, userid, listid, weekday, hour, (sum(n) OVER (PARTITION BY as_of, userid, listid))::BIGINT AS opens
    FROM cells QUALIFY row_number() OVER (PARTITION BY as_of, userid, listid ORDER BY n DESC, weekday, hour) = 1)
SELECT c.*, c.weekday <> p.weekday OR c.hour <> p.hour AS changed
FROM chosen c LEFT JOIN chosen p
  ON p.userid = c.userid AND p.listid = c.listid AND p.as_of = c.as_of - INTERVAL 7 DAY"""


def lookback_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the lookback window and engagement threshold affect personalization coverage and slot selection."""
    export = Export(spark, folder)
    audience = read_audience(export, LIST_ID, [MAILING_COUNTRY])
    return evaluation.compute_lookback_sensitivity(
        audience, export.read("taxonomy"), export.read("activity"), LIST_ID, NOW
    )


LOOKBACK_SENSITIVITY_SQL = f"""
WITH {AUDIENCE_CTE}, {EVENTS_CTE},
settings AS (SELECT * FROM (VALUES (30), (60), (90)) d (days), (VALUES (1), (2), (5)) v (viewed_over)),
cells AS (
    SELECT days, viewed_over, userid, weekday, hour, count(*) AS n
    FROM settings JOIN slotted e ON dt > TIMESTAMP '2024-01-31' - to_days(days)
    WHERE listid = 1 AND probeid <> 0 AND userid IN (SELECT userid FROM audience)
      AND EXISTS (SELECT 1 FROM taxonomy t WHERE t.userid = e.userid AND mails_viewed > viewed_over)
    GROUP BY ALL),
chosen AS (
    SELECT * FROM cells
    QUALIFY row_number() OVER (PARTITION BY days, viewed_over, userid ORDER BY n DESC, weekday, hour) = 1),
standard AS (SELECT userid, weekday, hour, true AS same FROM chosen WHERE days = 90 AND viewed_over = 2)
SELECT days, viewed_over, count(userid) AS personal_users,
       (SELECT count(DISTINCT userid) FROM audience) - count(userid) AS default_users, count(same) AS same_slot_users
FROM settings LEFT JOIN chosen USING (days, viewed_over) LEFT JOIN standard USING (userid, weekday, hour)
GROUP BY days, viewed_over"""
