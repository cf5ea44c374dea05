"""Approximate distinct opener counts using HyperLogLog sketches.

Sketches have a fixed size and merge without double counting, so user IDs are never shuffled and a
user with many opens is counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.clock import weekday_and_hour
from mailclock.functions.codes import is_open, all_not_null

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
_HLL_LG_CONFIG_K = 14


def _aggregate_reach(activity: DataFrame, *group_cols: Column | str) -> DataFrame:
    opens = activity.filter(is_open() & all_not_null("userid", "dt")).groupBy(
        *group_cols
    )
    return opens.agg(
        F.count("*").alias("opens"),
        F.hll_sketch_agg("userid", _HLL_LG_CONFIG_K).alias("sketch"),
    )


def _estimate_distinct_openers(sketch: Column) -> Column:
    """Estimate the distinct users in a sketch, independently of row order.

    The estimate of an unmerged sketch depends on insertion order, so duplicate or reordered rows
    could change it. Unioning the sketch with itself discards that order-dependent state.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def slot_reach(activity: DataFrame) -> DataFrame:
    """Return exact ``opens`` and estimated ``openers`` per list, weekday and hour."""
    slots = _aggregate_reach(activity, "listid", *weekday_and_hour("dt"))
    return slots.withColumn(
        "openers", _estimate_distinct_openers(F.col("sketch"))
    ).drop("sketch")


def daily_reach_summaries(activity: DataFrame) -> DataFrame:
    """Return ``opens`` and a ``sketch`` of the openers (a few kilobytes) per list and ``event_date``."""
    return _aggregate_reach(
        activity.filter(all_not_null("listid")),
        "listid",
        F.col("dt").cast("date").alias("event_date"),
    )


def rolling_reach(
    summaries: DataFrame, windows: Sequence[int] = (5, 20, 90)
) -> DataFrame:
    """Return ``opens`` and ``openers`` over each trailing window of ``days``, for every summarized date.

    Reads only the output of :func:`daily_reach_summaries`, which has one row per list and calendar day.
    """
    date_window = Window.partitionBy("listid").orderBy(F.unix_date("event_date"))

    def build_reach_struct(days: int) -> Column:
        window = date_window.rangeBetween(1 - days, Window.currentRow)
        openers = _estimate_distinct_openers(F.hll_union_agg("sketch").over(window))
        return F.struct(
            F.lit(days).alias("days"),
            F.sum("opens").over(window).alias("opens"),
            openers.alias("openers"),
        )

    with_reach = summaries.withColumn(
        "reach", F.array(*map(build_reach_struct, windows))
    )
    return with_reach.select(
        "listid", F.col("event_date").alias("end_date"), F.inline("reach")
    )
