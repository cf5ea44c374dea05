"""Approximate distinct counts of users who open emails."""

from pyspark.sql import DataFrame, SparkSession

from mailclock.operators.activity import filter_lookback
from mailclock.operators.reach import rolling_reach, slot_reach
from mailclock.plans.history import summarize_reach
from mailclock.queries.presets import NOW
from mailclock.settings import STANDARD_RULES
from mailclock.sources.export import Export
from mailclock.sources.scratch import new_folder


def approx_slot_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct openers per list and slot over 90 days, so frequent openers do not skew the heatmap."""
    return slot_reach(
        filter_lookback(
            Export(spark, folder).read("activity"), NOW, STANDARD_RULES.lookback_days
        )
    )


def approx_rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily summaries per list and use them to estimate distinct openers over 5, 20 and 90 days."""
    return rolling_reach(
        summarize_reach(Export(spark, folder), new_folder(spark, "reach"))
    )
