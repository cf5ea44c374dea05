"""Send-time experiments on regular newsletters.

Sending every mail at the preferred time would create a feedback loop in which opens only confirm that
choice. Newsletters therefore explore other slots: at random, or where the user's open rate is most uncertain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.clock import weekday_and_hour
from mailclock.functions.codes import all_not_null
from mailclock.operators.mails import mail_outcomes
from mailclock.operators.skew import join_low_cardinality
from mailclock.operators.triggers import firing_times
from mailclock.settings import SENDING_HOURS, WEEKDAYS, Schedule
from mailclock.sources.scratch import checkpoint

# Prior strength: the weight, in mails, given to the user's overall open rate in each slot.
_PRIOR_MAILS = 2.0

# Weight of a mail sent at the same hour on another weekday, relative to one sent in the slot itself.
_OTHER_WEEKDAY_WEIGHT = 0.3


def _get_distinct_users(audience: DataFrame) -> DataFrame:
    return audience.filter(all_not_null("userid")).select("userid").distinct()


def assign_random_slots(
    audience: DataFrame,
    issues: Sequence[int],
    seed: int = 0,
    sending_hours: range = SENDING_HOURS,
) -> DataFrame:
    """Assign a uniformly random ``weekday`` and sending ``hour`` to each ``userid`` and newsletter ``issue``.

    The assignment is a hash of the seed, user and issue, so it is deterministic across reruns and
    task retries, and independent of the rest of the audience.
    """
    slot_index = F.pmod(
        F.xxhash64(F.lit(seed), "userid", "issue"),
        F.lit(len(WEEKDAYS) * len(sending_hours)),
    )
    return (
        _get_distinct_users(audience)
        .withColumn("issue", F.explode(F.lit(list(issues)).cast("array<int>")))
        .withColumn(
            "weekday",
            (F.floor(slot_index / len(sending_hours)) + WEEKDAYS[0]).cast("int"),
        )
        .withColumn(
            "hour", (slot_index % len(sending_hours) + sending_hours[0]).cast("int")
        )
    )


def assign_random_triggers(
    audience: DataFrame, issues: DataFrame, schedule: Schedule, seed: int = 0
) -> DataFrame:
    """Assign each member one uniformly random trigger time for each issue of their list.

    As in :func:`assign_random_slots`, the assignment is deterministic: a hash of the seed, campaign and user.

    Args:
        issues: one row per ``campaignid``, with its ``listid`` and ``start_date``.

    Returns:
        ``campaignid``, ``start_dt`` and ``userid``.
    """
    trigger_times = F.sort_array(F.collect_list("start_dt")).alias("times")
    campaign_triggers = checkpoint(
        firing_times(issues, schedule)
        .groupBy("listid", "campaignid")
        .agg(trigger_times)
    )
    members = (
        audience.filter(all_not_null("userid")).select("listid", "userid").distinct()
    )
    trigger_index = F.pmod(
        F.xxhash64(F.lit(seed), "campaignid", "userid"), F.size("times")
    )
    mails = join_low_cardinality(
        members, campaign_triggers, ["listid"], spread_by="userid"
    )
    return mails.select(
        "campaignid", F.col("times")[trigger_index].alias("start_dt"), "userid"
    )


def _count_trials_per_user(newsletter_activity: DataFrame) -> DataFrame:
    """Return each user's smoothed open rate (``usual_rate``) and a map of at most 24 hours to mail and open counts."""
    day_filters = [F.col("weekday") == weekday for weekday in WEEKDAYS]
    hourly_counts = (
        mail_outcomes(newsletter_activity)
        .select("userid", "opened", *weekday_and_hour("sent_dt"))
        .groupBy("userid", "hour")
        .agg(
            F.count("*").alias("mails"),
            F.count_if("opened").alias("opens"),
            F.array(*[F.count_if(matches_day) for matches_day in day_filters]).alias(
                "mails_by_day"
            ),
            F.array(
                *[
                    F.count_if(matches_day & F.col("opened"))
                    for matches_day in day_filters
                ]
            ).alias("opens_by_day"),
        )
    )
    entry = F.struct("hour", F.struct("mails", "opens", "mails_by_day", "opens_by_day"))
    return hourly_counts.groupBy("userid").agg(
        F.map_from_entries(F.collect_list(entry)).alias("trials"),
        ((F.sum("opens") + 1) / (F.sum("mails") + 2)).alias("usual_rate"),
    )


def _posterior(weekday: int, seed: int) -> Column:
    """Return the posterior for ``weekday`` and the row's ``hour`` as a struct that sorts by uncertainty, then by a hash."""

    def get_slot_count(field: str) -> Column:
        return F.zeroifnull(F.col("tried")[f"{field}_by_day"][WEEKDAYS.index(weekday)])

    def get_weighted_count(field: str) -> Column:
        return get_slot_count(field) + _OTHER_WEEKDAY_WEIGHT * (
            F.zeroifnull(F.col("tried")[field]) - get_slot_count(field)
        )

    sample_size = get_weighted_count("mails") + _PRIOR_MAILS
    rate = (
        get_weighted_count("opens") + _PRIOR_MAILS * F.col("usual_rate")
    ) / sample_size
    return F.struct(
        F.sqrt(rate * (1 - rate) / (sample_size + 1)).alias("uncertainty"),
        F.xxhash64(F.lit(seed), "userid", F.lit(weekday), "hour").alias("lot"),
        F.lit(weekday).alias("weekday"),
        "hour",
        get_slot_count("mails").alias("mails_sent"),
        rate.alias("expected_rate"),
    )


def select_exploration_slots(
    audience: DataFrame,
    newsletter_activity: DataFrame,
    issues: int = 3,
    seed: int = 0,
    sending_hours: range = SENDING_HOURS,
) -> DataFrame:
    """Select the slots with the most uncertain open rate for each user's next issues.

    Each slot's open rate has a Beta posterior. The prior is the user's overall open rate, updated with
    newsletters sent in that slot and, at a lower weight, at the same hour on other weekdays. Issues
    get the highest-variance slots, each at a different hour. Ties are broken by a hash, which
    spreads users without history evenly over the week.

    Returns:
        ``userid, issue, weekday, hour``, the ``mails_sent`` in that slot so far, and the posterior's
        mean ``expected_rate`` and standard deviation ``uncertainty``.
    """
    if not 1 <= issues <= len(sending_hours):
        raise ValueError(
            f"issues must be from 1 to {len(sending_hours)}, the number of sending hours"
        )
    candidates = (
        _get_distinct_users(audience)
        .join(_count_trials_per_user(newsletter_activity), "userid", "left")
        .fillna({"usual_rate": 0.5})
        .withColumn("hour", F.explode(F.lit(list(sending_hours))))
        .withColumn("tried", F.try_element_at("trials", "hour"))
        .select(
            "userid",
            F.greatest(*[_posterior(weekday, seed) for weekday in WEEKDAYS]).alias(
                "candidate"
            ),
        )
    )
    # One candidate per sending hour. The rows are still partitioned by user, so this does not shuffle.
    most_uncertain = F.slice(
        F.sort_array(F.collect_list("candidate"), asc=False), 1, issues
    )
    ranked = candidates.groupBy("userid").agg(most_uncertain.alias("chosen"))
    return ranked.select(
        "userid", F.posexplode("chosen").alias("position", "slot")
    ).select(
        "userid",
        (F.col("position") + 1).alias("issue"),
        *[
            f"slot.{name}"
            for name in (
                "weekday",
                "hour",
                "mails_sent",
                "expected_rate",
                "uncertainty",
            )
        ],
    )
