"""Queries for email open rates and open delays."""

from pyspark.sql import DataFrame, SparkSession

from mailclock.operators import attribution, mails
from mailclock.queries.sql_parts import MAILS_CTE
from mailclock.sources.export import Export


def campaign_open_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute open and click counts and rates for each campaign's recipients."""
    return mails.campaign_open_rates(Export(spark, folder).read("activity"))


CAMPAIGN_OPEN_RATES_SQL = f"""
WITH {MAILS_CTE}
SELECT campaignid, count(*) AS mails, count(first_open_dt) AS opened, count(first_click_dt) AS clicked,
       opened / count(*) AS open_rate, clicked / count(*) AS click_rate
FROM mails GROUP BY campaignid"""


def send_slot_open_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the open rate by campaign kind, send weekday and send hour."""
    export = Export(spark, folder)
    return mails.send_slot_open_rate(export.read("activity"), export.read("campaigns"))


SEND_SLOT_OPEN_RATE_SQL = f"""
WITH {MAILS_CTE}
SELECT lower(trim(c.kind, ' ')) AS kind, (dayofweek(sent_dt) + 1)::INT AS weekday, hour(sent_dt)::INT AS hour,
       count(*) AS mails, count(first_open_dt) AS opened, count(first_open_dt) / count(*) AS open_rate
FROM mails LEFT JOIN campaigns c ON c.id = campaignid GROUP BY ALL"""


def open_delay_by_send_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count opens by send hour and delay, attributing each open to the latest preceding send."""
    return attribution.open_delay_by_send_hour(Export(spark, folder).read("activity"))


OPEN_DELAY_BY_SEND_HOUR_SQL = """
WITH usable AS (SELECT DISTINCT * FROM activity WHERE userid IS NOT NULL AND campaignid IS NOT NULL AND dt IS NOT NULL),
opens AS (SELECT * FROM usable WHERE probeid < 0),
sends AS (SELECT * FROM usable WHERE probeid = 0)
SELECT hour(s.dt)::INT AS send_hour,
       if(s.dt IS NULL, NULL, least((epoch_us(o.dt) - epoch_us(s.dt)) // 3600000000, 168))::INT AS delay_hours,
       count(*) AS opens
FROM opens o ASOF LEFT JOIN sends s ON s.userid = o.userid AND s.campaignid = o.campaignid AND o.dt >= s.dt
GROUP BY ALL"""


def machine_open_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Return suspected machine openers: users whose opens mostly occur within ten seconds of the send."""
    return mails.detect_machine_openers(Export(spark, folder).read("activity"))


MACHINE_OPEN_SUSPECTS_SQL = f"""
WITH {MAILS_CTE}
SELECT userid, count(*) AS mails, count(first_open_dt) AS opened,
       count(*) FILTER (first_open_dt <= sent_dt + INTERVAL 10 SECOND) AS instant
FROM mails GROUP BY userid HAVING opened >= 3 AND instant > opened / 2"""


def approx_open_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of time to first open for each campaign."""
    return mails.open_delay_quantiles(Export(spark, folder).read("activity"))
