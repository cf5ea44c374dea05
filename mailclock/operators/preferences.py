"""Select send times from cell counts: per-user preferences and population-level defaults.

Ties are always broken by the lowest weekday, then the lowest hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.aggregates import descending, highest, lowest
from mailclock.functions.codes import all_not_null
from mailclock.operators.counts import SLOT_KEY
from mailclock.settings import STANDARD_RULES, Rules

TIME_COLUMNS = ("weekday", "hour", "any_day_hour")
WEIGHTS = ("cells", "opens")

_SCORE_COLUMNS = ("slot_score", "day_score", "hour_score")


def filter_valid_cells(counts: DataFrame) -> DataFrame:
    """Drop rows with a null user, slot or count, and rename the slot columns to ``weekday`` and ``hour``."""
    valid_cells = counts.filter(all_not_null("userid", *SLOT_KEY, "count_opens"))
    return valid_cells.withColumnsRenamed(
        {"for_weekday": "weekday", "for_hourofday": "hour"}
    )


def _select_times_by_max_count(
    cells: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Select ``weekday``, ``hour`` and ``any_day_hour`` from the cells with the highest count.

    Ties are broken first, among cells with the same count. Both steps then compare numeric values, so
    Spark uses hash aggregation with no sort. Any integer weekday and hour can be packed into one bigint.
    """
    packed_slot = F.shiftleft(F.col("weekday").cast("bigint"), 32) + (
        F.col("hour").cast("bigint") + 2**31
    )
    slots_by_count = cells.groupBy(*group_cols, "count_opens").agg(
        F.min(packed_slot).alias("slot"),
        F.min("hour").alias("hour"),
        F.sum("count_opens").alias("opens"),
    )
    top_slot = F.max_by("slot", "count_opens")
    return slots_by_count.groupBy(*group_cols).agg(
        F.shiftright(top_slot, 32).cast("int").alias("weekday"),
        (top_slot.bitwiseAND(2**32 - 1) - 2**31).cast("int").alias("hour"),
        F.max_by("hour", "count_opens").alias("any_day_hour"),
        F.sum("opens").alias("opens"),
    )


def _with_scores(
    cells: DataFrame, rules: Rules, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate cells per group and slot, adding slot, weekday and hour scores."""
    agg_func = F.max if rules.score == "peak" else F.sum
    slot_scores = cells.groupBy(*group_cols, "weekday", "hour").agg(
        agg_func("count_opens").alias("slot_score"),
        F.sum("count_opens").alias("count_opens"),
    )
    # Both windows and the downstream aggregation reuse one shuffle of at most 168 rows per user.
    return slot_scores.repartition(*group_cols).withColumns(
        {
            "day_score": agg_func("slot_score").over(
                Window.partitionBy(*group_cols, "weekday")
            ),
            "hour_score": agg_func("slot_score").over(
                Window.partitionBy(*group_cols, "hour")
            ),
        }
    )


def preferred_times(
    counts: DataFrame,
    rules: Rules = STANDARD_RULES,
    group_cols: Sequence[str] = ("userid",),
) -> DataFrame:
    """Select each user's preferred send times. Only weekdays and hours that have cells are ranked.

    Returns:
        The ``group_cols``, the top-ranked ``weekday``, the top-ranked ``hour`` on that weekday,
        the top-ranked ``any_day_hour`` across all weekdays, and the total count as ``opens``.
    """
    if rules.by_largest_cell:
        return _select_times_by_max_count(filter_valid_cells(counts), group_cols)
    scores = [F.col(name) for name in _SCORE_COLUMNS]
    slot_rank, day_rank, hour_rank = (
        map(descending, scores) if rules.pick == "strongest" else scores
    )
    grouped = _with_scores(filter_valid_cells(counts), rules, group_cols).groupBy(
        *group_cols
    )
    preferences = grouped.agg(
        lowest(day_rank, "weekday", slot_rank.alias("slot_rank"), "hour").alias("slot"),
        lowest(hour_rank, "hour")["hour"].alias("any_day_hour"),
        F.sum("count_opens").alias("opens"),
    )
    return preferences.select(
        *group_cols, "slot.weekday", "slot.hour", "any_day_hour", "opens"
    )


def preference_margins(counts: DataFrame) -> DataFrame:
    """Compute the margin of each user's top slot. Most cells have one open, so the tie-breaker often decides.

    Returns:
        Per ``userid``, the number of ``slots``, the maximum count as ``top_opens``, the number of ``tied_slots``
        with that count, and the ``margin`` over the runner-up slot, which is null if there is none.
    """
    slot_scores = (
        filter_valid_cells(counts)
        .groupBy("userid", "weekday", "hour")
        .agg(F.max("count_opens").alias("score"))
    )
    # The collected array is bounded to one score per slot.
    user_scores = slot_scores.groupBy("userid").agg(
        F.sort_array(F.collect_list("score"), asc=False).alias("scores")
    )
    top_score = F.col("scores")[0]
    return user_scores.select(
        "userid",
        F.size("scores").alias("slots"),
        top_score.alias("top_opens"),
        F.size(F.filter("scores", lambda score: score == top_score)).alias(
            "tied_slots"
        ),
        (top_score - F.get("scores", 1)).alias("margin"),
    )


def slot_support(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the ``cells`` and ``opens`` per group and slot."""
    grouped = filter_valid_cells(counts).groupBy(*group_cols, "weekday", "hour")
    return grouped.agg(F.count("*").alias("cells"), F.sum("count_opens").alias("opens"))


def _select_peak_times(
    support: DataFrame, weight_col: str, group_cols: Sequence[str]
) -> DataFrame:
    hourly_support = support.groupBy(*group_cols, "hour").agg(
        highest(F.col(weight_col), "weekday", "hour").alias("slot"),
        F.sum(weight_col).alias("hour_support"),
        F.sum("cells").alias("cells"),
    )
    peak_times = hourly_support.groupBy(*group_cols).agg(
        F.min("slot").alias("slot"),
        highest(F.col("hour_support"), "hour")["hour"].alias("any_day_hour"),
        F.sum("cells").alias("cells"),
    )
    return peak_times.select(
        *group_cols, "slot.weekday", "slot.hour", "any_day_hour", "cells"
    )


def default_times(
    counts: DataFrame, rules: Rules = STANDARD_RULES, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the peak slot and, independently, the peak hour as ``weekday, hour, any_day_hour``.

    Without ``group_cols`` the result is always exactly one row, which holds nulls if there are no cells.
    """
    return _select_peak_times(
        slot_support(counts, group_cols), rules.weight, group_cols
    ).drop("cells")


def _select_top_per_weight(support: DataFrame, time_cols: Sequence[str]) -> DataFrame:
    def select_top(weight_col: str) -> Column:
        top = highest(F.col(weight_col), *time_cols, F.col(weight_col).alias("support"))
        return F.struct(
            F.lit(weight_col).alias("weight"),
            *[top[name].alias(name) for name in (*time_cols, "support")],
        )

    return support.agg(F.array(*map(select_top, WEIGHTS)).alias("winners")).select(
        F.inline("winners")
    )


def default_slot(counts: DataFrame) -> DataFrame:
    """Return the fallback ``weekday`` and ``hour`` with their ``support``, one row per ``weight``."""
    return _select_top_per_weight(slot_support(counts), ["weekday", "hour"])


def default_hour(counts: DataFrame) -> DataFrame:
    """Return the fallback any-day ``hour`` with its ``support``, one row per ``weight``."""
    grouped = filter_valid_cells(counts).groupBy("hour")
    return _select_top_per_weight(
        grouped.agg(F.count("*").alias("cells"), F.sum("count_opens").alias("opens")),
        ["hour"],
    )


def defaults_by_locale(
    classification: DataFrame, counts: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return fallback times for each locale of the enrolled users, with its ``users`` and ``cells`` counts.

    Null is treated as a separate locale, and a user enrolled under two locales counts in both.
    """
    members = classification.select("myslocaleid", "userid").distinct()
    support = (
        slot_support(counts, ["userid"])
        .join(members, "userid")
        .groupBy(F.col("myslocaleid").alias("locale"), "weekday", "hour")
        .agg(*[F.sum(weight_col).alias(weight_col) for weight_col in WEIGHTS])
    )
    peak_times = _select_peak_times(support, rules.weight, ["locale"])
    user_counts = members.groupBy("myslocaleid").agg(F.count("userid").alias("users"))
    return user_counts.join(
        peak_times, F.col("myslocaleid").eqNullSafe(F.col("locale")), "left"
    ).select(
        "myslocaleid", "users", F.zeroifnull("cells").alias("cells"), *TIME_COLUMNS
    )
