"""Build and update the classification table, which stores send times with one row per enrolled user locale."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.clock import instant
from mailclock.functions.codes import all_not_null
from mailclock.operators.numbering import to_table_rows, last_id, assign_sequential_ids
from mailclock.operators.preferences import (
    TIME_COLUMNS,
    default_times,
    preferred_times,
    filter_valid_cells,
)
from mailclock.operators.skew import join_dimension, join_salted
from mailclock.settings import STANDARD_RULES, Rules
from mailclock.sources.schemas import CLASSIFICATION
from mailclock.sources.scratch import checkpoint, materialize

CHOICE_COLUMNS = ("preferred_weekday", "preferred_hour", "perfect_hour")


def to_classification_rows(
    audience: DataFrame, as_of: datetime, after_id: int = 0
) -> DataFrame:
    """Convert audience rows to classification rows with ids above ``after_id`` and no send times yet."""
    return to_table_rows(
        assign_sequential_ids(audience, after_id), CLASSIFICATION, as_of
    )


def get_unenrolled_users(classification: DataFrame, audience: DataFrame) -> DataFrame:
    """Return the audience rows whose user is not in the classification table under any list."""
    return join_salted(
        materialize(audience),
        classification.select("userid").distinct(),
        ["userid"],
        "left_anti",
    )


def enroll_audience(
    classification: DataFrame,
    audience: DataFrame,
    as_of: datetime,
    all_new: bool = False,
) -> DataFrame:
    """Append the rows from :func:`get_unenrolled_users` with higher ids, leaving existing rows unchanged.

    Args:
        all_new: skip the anti join because the audience is known to contain only unenrolled users.
    """
    unenrolled = audience if all_new else get_unenrolled_users(classification, audience)
    new_rows = to_classification_rows(unenrolled, as_of, last_id(classification))
    return classification.unionByName(new_rows, allowMissingColumns=True)


def _set_times(
    df: DataFrame,
    condition: Column,
    times: Column,
    has_default: Column,
    as_of: datetime,
) -> DataFrame:
    """Set ``times`` on rows matching ``condition``, cast to strings because the mailer compares them as text."""
    values = {
        "preferred_weekday": times["weekday"].cast("string"),
        "preferred_hour": times["hour"].cast("string"),
        "perfect_hour": times["any_day_hour"].cast("string"),
        "has_default": has_default.cast("int"),
        "modified_dt": instant(as_of),
    }
    updated = df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )
    return updated.drop("_personal", "_fallback")


def _join_personal_times(
    classification: DataFrame, counts: DataFrame, rules: Rules
) -> DataFrame:
    personal_times = preferred_times(counts, rules).select(
        "userid", F.struct(*TIME_COLUMNS).alias("_personal")
    )
    return join_salted(classification, personal_times, ["userid"])


def _join_fallback_times(
    df: DataFrame, counts: DataFrame, rules: Rules, per_list: bool = False
) -> DataFrame:
    fallback = F.struct(*TIME_COLUMNS).alias("_fallback")
    if not per_list:
        return df.withColumn(
            "_fallback", default_times(counts, rules).select(fallback).scalar()
        )
    list_fallbacks = checkpoint(
        default_times(counts, rules, ["listid"]).select("listid", fallback)
    )
    return join_dimension(df, list_fallbacks, ["listid"], "left").select(
        *df.columns, "_fallback"
    )


def apply_preferences(
    classification: DataFrame,
    counts: DataFrame,
    as_of: datetime,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Set personalized send times for users with valid cells in ``counts``. Other rows are unchanged."""
    joined = _join_personal_times(classification, counts, rules)
    return _set_times(
        joined, all_not_null("_personal"), F.col("_personal"), F.lit(False), as_of
    )


def apply_defaults(
    classification: DataFrame,
    counts: DataFrame,
    as_of: datetime,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Set global default send times for users without valid cells in ``counts``. Other rows are unchanged.

    If there are no cells at all, every row is retained and its send times are set to null.
    """
    users_with_cells = (
        filter_valid_cells(counts)
        .select("userid", F.lit(True).alias("_personal"))
        .distinct()
    )
    joined = _join_fallback_times(
        join_salted(classification, users_with_cells, ["userid"]), counts, rules
    )
    return _set_times(
        joined, ~all_not_null("_personal"), F.col("_fallback"), F.lit(True), as_of
    )


def apply_send_times(
    classification: DataFrame,
    counts: DataFrame,
    as_of: datetime,
    rules: Rules = STANDARD_RULES,
    per_list: bool = False,
) -> DataFrame:
    """Combine :func:`apply_preferences` and :func:`apply_defaults` in a single join.

    With ``per_list``, each row's fallback is computed only from the cells of its own list.
    """
    joined = _join_fallback_times(
        _join_personal_times(classification, counts, rules), counts, rules, per_list
    )
    return _set_times(
        joined,
        F.lit(True),
        F.coalesce("_personal", "_fallback"),
        ~all_not_null("_personal"),
        as_of,
    )


def summarize_choices_and_opens(
    classification: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return the three send time ``choices`` and total ``opens`` per ``userid`` in a rebuilt classification."""
    opens = counts.groupBy("userid").agg(F.sum("count_opens").alias("opens"))
    choices = classification.select(
        "userid", F.struct(*CHOICE_COLUMNS).alias("choices")
    ).distinct()
    return choices.join(opens, "userid", "left").fillna(0, ["opens"])


def compare_choices(
    classification: DataFrame, counts: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Compare a rebuild from filtered events with an unfiltered baseline from :func:`summarize_choices_and_opens`.

    Returns:
        The classification with each user's ``excluded_opens`` and a ``moved`` flag, true if any send time changed.
    """
    opens = counts.groupBy("userid").agg(F.sum("count_opens").alias("permitted"))
    return join_salted(
        classification, baseline.join(opens, "userid", "left"), ["userid"]
    ).select(
        *classification.columns,
        (F.col("opens") - F.zeroifnull("permitted")).alias("excluded_opens"),
        (F.struct(*CHOICE_COLUMNS) != F.col("choices")).alias("moved"),
    )


def classification_changes(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return each user's old and new weekly slot and the change type: added, removed, moved or same.

    The old slot comes from the user's stored row with the highest id.
    """
    slot = F.struct(
        F.col("preferred_weekday").alias("weekday"),
        F.col("preferred_hour").alias("hour"),
    )
    old_slots = (
        stored.filter(all_not_null("userid"))
        .groupBy("userid")
        .agg(F.max_by(slot, "id").alias("old"))
    )
    new_slots = (
        rebuilt.filter(all_not_null("userid"))
        .groupBy("userid")
        .agg(F.max(slot).alias("new"))
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("moved")
    )
    slot_cols = [
        F.col(f"{side}.{field}").alias(f"{side}_{field}")
        for side in ("old", "new")
        for field in ("weekday", "hour")
    ]
    return old_slots.join(new_slots, "userid", "full").select(
        "userid", *slot_cols, change_type.alias("outcome")
    )
