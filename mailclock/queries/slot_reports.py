"""Reports on the stored counts table."""

from pyspark.sql import DataFrame, SparkSession

from mailclock.operators import slot_reports
from mailclock.queries.presets import PROFILE_USER
from mailclock.sources.export import Export
from mailclock.sources.schemas import COUNTS


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return one user's stored open counts by weekday and hour."""
    return slot_reports.user_profile(Export(spark, folder).read(COUNTS), PROFILE_USER)


USER_PROFILE_SQL = """
SELECT DISTINCT ON (for_weekday, for_hourofday) count_opens AS opens, for_weekday, for_hourofday
FROM stored_counts WHERE userid = 1560 ORDER BY count_opens DESC NULLS LAST"""


def repeat_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the slots in which any user has at least two opens."""
    return slot_reports.repeat_slots(Export(spark, folder).read(COUNTS))


REPEAT_SLOTS_SQL = """
SELECT for_weekday AS avg_weekday, for_hourofday AS avg_hour
FROM stored_counts GROUP BY ALL HAVING max(count_opens) >= 2"""


def slot_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all slots by their number of open-count records."""
    return slot_reports.slot_popularity(Export(spark, folder).read(COUNTS))


SLOT_POPULARITY_SQL = """
SELECT count(count_opens) AS cells, for_weekday AS avg_weekday, for_hourofday AS avg_hour
FROM stored_counts GROUP BY ALL"""


def top_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the slot with the most open-count records."""
    return slot_reports.top_slot(Export(spark, folder).read(COUNTS))


TOP_SLOT_SQL = f"{SLOT_POPULARITY_SQL} ORDER BY cells DESC, avg_weekday NULLS LAST, avg_hour NULLS LAST LIMIT 1"


def weekday_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank weekdays by their number of open-count records and include the mean hour for each."""
    return slot_reports.weekday_popularity(Export(spark, folder).read(COUNTS))


WEEKDAY_POPULARITY_SQL = """
SELECT count(count_opens) AS cells, for_weekday AS avg_weekday, trunc(avg(for_hourofday))::INT AS avg_hour
FROM stored_counts GROUP BY ALL"""
