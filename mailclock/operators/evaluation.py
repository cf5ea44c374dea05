"""Do the chosen times work, and how much do they depend on the rules and on the day of the run?"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.clock import (
    EPOCH,
    circular_hour_distance,
    instant,
    periods_between,
)
from mailclock.functions.codes import is_open, all_not_null
from mailclock.functions.slots import SLOTS_IN_WEEK, slot_number, slot_parts
from mailclock.operators.activity import (
    filter_time_range,
    filter_lookback,
    filter_lookback_as_of,
    restrict_campaigns,
)
from mailclock.operators.counts import (
    MEMBER_KEY,
    SLOT_KEY,
    group_by_cell,
    count_cells,
    filter_reactions,
)
from mailclock.operators.mails import mail_outcomes, open_rate_columns
from mailclock.operators.preferences import default_times, preferred_times
from mailclock.operators.skew import join_facts
from mailclock.settings import STANDARD_RULES, Rules
from mailclock.sources.scratch import materialize


def _is_in_lookback(as_of: datetime, days: int) -> Column:
    return (F.col("dt") > instant(as_of - timedelta(days=days))) & (
        F.col("dt") <= instant(as_of)
    )


def _get_top_slots_per_period(
    events: DataFrame, owner: Sequence[str], periods: Sequence[Column]
) -> DataFrame:
    """Each owner's strongest slot in several overlapping periods, from one pass over the events.

    Per period, the array ``opens`` holds the owner's total and ``slots`` the slot number, if any.
    """
    cells = group_by_cell(events, owner).agg(
        *[F.count_if(inside).alias(f"period_{n}") for n, inside in enumerate(periods)]
    )
    counts = [F.col(f"period_{n}") for n in range(len(periods))]

    def strongest(count: Column) -> Column:
        # One number ranks by count and then by slot, which keeps this a plain hash aggregation.
        rank = slot_number(*map(F.col, SLOT_KEY)) - F.nullifzero(count) * SLOTS_IN_WEEK
        return F.pmod(F.min(rank), F.lit(SLOTS_IN_WEEK))

    return cells.groupBy(*owner).agg(
        F.array(*map(strongest, counts)).alias("slots"),
        F.array(*map(F.sum, counts)).alias("opens"),
    )


def build_preference_snapshots(
    activity: DataFrame, run_times: Sequence[datetime], rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Everyone's strongest slot per list as it stood at each run time. Later events never count.

    Returns:
        ``as_of, userid, listid, weekday, hour`` and the user's total ``opens``.
    """
    rules.require_largest_cell()
    days = rules.lookback_days
    events = filter_time_range(
        filter_reactions(activity, rules),
        min(run_times) - timedelta(days=days),
        max(run_times),
    )
    chosen = _get_top_slots_per_period(
        events, MEMBER_KEY, [_is_in_lookback(as_of, days) for as_of in run_times]
    )
    as_of = F.array(*map(instant, run_times))[F.col("run")]
    return (
        chosen.select(*MEMBER_KEY, "opens", F.posexplode("slots").alias("run", "slot"))
        .filter(all_not_null("slot"))
        .select(
            as_of.alias("as_of"),
            *MEMBER_KEY,
            *slot_parts(F.col("slot")),
            F.col("opens")[F.col("run")].alias("opens"),
        )
    )


def flag_slot_changes(
    snapshots: DataFrame, interval: timedelta = timedelta(days=7)
) -> DataFrame:
    """Add ``changed``: the slot differs from the one ``interval`` earlier; null if there was none."""
    step = interval // timedelta.resolution
    by_time = Window.partitionBy(*MEMBER_KEY).orderBy(
        periods_between(instant(EPOCH), F.col("as_of"), timedelta.resolution)
    )
    slot = slot_number(F.col("weekday"), F.col("hour"))
    return snapshots.withColumn(
        "changed", slot != F.max(slot).over(by_time.rangeBetween(-step, -step))
    )


def compute_lookback_sensitivity(
    audience: DataFrame,
    taxonomy: DataFrame,
    activity: DataFrame,
    listid: int,
    as_of: datetime,
    lookbacks: Sequence[int] = (30, 60, 90),
    thresholds: Sequence[int] = (1, 2, 5),
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """How each pair of look-back ``days`` and ``viewed_over`` threshold would divide the audience.

    Returns:
        Per pair, ``personal_users``, ``default_users``, and the ``same_slot_users`` whose strongest
        slot is the one they have under ``rules``.
    """
    rules.require_largest_cell()
    spans = sorted({*lookbacks, rules.lookback_days})
    events = filter_lookback(
        filter_reactions(activity, rules), as_of, max(spans)
    ).filter(F.col("listid") == listid)
    periods = [F.col("dt") > instant(as_of - timedelta(days=days)) for days in spans]
    members = (
        audience.select("userid")
        .distinct()
        .join(
            taxonomy.groupBy("userid").agg(F.max("mails_viewed").alias("viewed")),
            "userid",
            "left",
        )
        .join(_get_top_slots_per_period(events, ["userid"], periods), "userid", "left")
    )

    def personal_slot(days: int, viewed_over: int) -> Column:
        return F.when(F.col("viewed") > viewed_over, F.col("slots")[spans.index(days)])

    def outcome(days: int, viewed_over: int) -> Column:
        slot = personal_slot(days, viewed_over)
        unmoved = slot == personal_slot(rules.lookback_days, rules.viewed_over)
        return F.struct(
            F.lit(days).alias("days"),
            F.lit(viewed_over).alias("viewed_over"),
            F.count(slot).alias("personal_users"),
            F.count_if(slot.isNull()).alias("default_users"),
            F.count_if(unmoved).alias("same_slot_users"),
        )

    outcomes = F.array(*[outcome(*pair) for pair in product(lookbacks, thresholds)])
    return members.agg(outcomes.alias("outcomes")).select(F.inline("outcomes"))


def backtest_preferences(
    activity: DataFrame, chosen_at: datetime, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Choose slots from the history up to ``chosen_at`` and score them on the opens after it.

    Returns:
        A row for each ``strategy``: ``strongest``, ``weakest`` and ``default``. ``users`` counts those
        with both history and later opens. ``weekday_share``, ``hour_share`` and ``slot_share`` are the
        mean fractions of a user's later opens that fall on the chosen weekday, hour, and both.
    """
    events = filter_lookback(
        filter_reactions(activity, rules), chosen_at, rules.lookback_days
    )
    known = F.col("dt") <= instant(chosen_at)
    cells = materialize(
        group_by_cell(events, ["userid"]).agg(
            F.count_if(known).alias("count_opens"),
            F.count_if(~known & is_open()).alias("later_opens"),
        )
    )
    history = cells.filter("count_opens > 0")
    slot = F.struct("weekday", "hour")

    tested = cells.filter("later_opens > 0").withColumn(
        "default", default_times(history, rules).select(slot).scalar()
    )
    for pick in ("strongest", "weakest"):
        chosen = preferred_times(history, replace(rules, pick=pick))
        tested = tested.join(chosen.select("userid", slot.alias(pick)), "userid")

    def shares(strategy: str) -> Column:
        on_day = F.col("for_weekday") == F.col(strategy)["weekday"]
        in_hour = F.col("for_hourofday") == F.col(strategy)["hour"]
        hits = {
            "weekday_share": on_day,
            "hour_share": in_hour,
            "slot_share": on_day & in_hour,
        }
        opens = F.col("later_opens")
        return F.struct(
            *[
                (F.sum(opens * hit.cast("int")) / F.sum(opens)).alias(name)
                for name, hit in hits.items()
            ]
        )

    def summary(strategy: str) -> Column:
        means = [
            F.avg(F.col(strategy)[name]).alias(name)
            for name in ("weekday_share", "hour_share", "slot_share")
        ]
        return F.struct(
            F.lit(strategy).alias("strategy"), F.count("*").alias("users"), *means
        )

    strategies = ("strongest", "weakest", "default")
    per_user = tested.groupBy("userid").agg(
        *[shares(strategy).alias(strategy) for strategy in strategies]
    )
    return per_user.agg(F.array(*map(summary, strategies)).alias("summaries")).select(
        F.inline("summaries")
    )


def compute_send_time_lift(
    activity: DataFrame,
    randomized: DataFrame,
    chosen_at: datetime,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """The open rate of later mails by ``hours_off``, their distance from the user's any-day hour.

    Args:
        randomized: the ``campaignid`` of campaigns that went out at random times. Only for those
            does a higher rate near the chosen hour show that the hour matters.
        chosen_at: hours are chosen from the history up to this time, and tested on mails after it.
    """
    history = count_cells(
        filter_lookback_as_of(
            filter_reactions(activity, rules), chosen_at, rules.lookback_days
        ),
        ["userid"],
    )
    hours = preferred_times(history, rules).select("userid", "any_day_hour")
    mails = mail_outcomes(restrict_campaigns(activity, allowed=randomized))
    later = join_facts(
        mails.filter(F.col("sent_dt") > instant(chosen_at)), hours, ["userid"], "inner"
    )
    hours_off = circular_hour_distance(F.hour("sent_dt"), F.col("any_day_hour"))
    return later.groupBy(hours_off.alias("hours_off")).agg(*open_rate_columns())
