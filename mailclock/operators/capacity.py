"""Balance send load with a stable matching of users to capacity-limited slots.

Users prefer the slots in which they open most, and slots prefer the users who open most in them.
This is deferred acceptance (Gale and Shapley, 1962) in its cutoff form (Azevedo and Leshno, 2016).
Each user applies to their best slot whose cutoff they meet, and each slot over capacity tightens
its cutoff to the last applicant it can accept. This repeats until no slot exceeds capacity.

The only state between iterations is one cutoff per slot. Each iteration reads the same
materialized table and shuffles little more than block counts, so lineage does not grow.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.aggregates import descending
from mailclock.functions.codes import all_not_null
from mailclock.functions.numbers import bigint_array, integer_divide
from mailclock.functions.slots import SLOTS_IN_WEEK, slot_number, slot_parts
from mailclock.operators.numbering import assign_sequential_ids
from mailclock.operators.preferences import filter_valid_cells
from mailclock.settings import SENDING_HOURS, WEEKDAYS
from mailclock.sources.scratch import materialize

_NO_CUTOFF = 2**63 - 1


def _rank_candidate_slots(counts: DataFrame, window: range) -> DataFrame:
    """Return each user's ranked candidate ``slot`` numbers, with their queue position (``place``) in each."""
    in_window = F.col("weekday").between(WEEKDAYS[0], WEEKDAYS[-1]) & F.col(
        "hour"
    ).between(window[0], window[-1])
    slot = slot_number(F.col("weekday"), F.col("hour"))
    candidates = (
        filter_valid_cells(counts)
        .filter(in_window)
        .groupBy("userid", slot.alias("slot"))
        .agg(descending(F.max("count_opens")).alias("rank"))
    )
    ranked = assign_sequential_ids(candidates, order_by=["slot", "rank", "userid"])
    # The collected list is bounded: at most one entry per slot of the week.
    preferences = F.sort_array(
        F.collect_list(F.struct("rank", "slot", F.col("id").alias("place")))
    )
    return ranked.groupBy("userid").agg(preferences.alias("wishes"))


def _select_first_eligible_slots(
    preferences: DataFrame, cutoffs: Mapping[int, int]
) -> DataFrame:
    """Select each user's highest-ranked slot whose cutoff they meet, or nulls if there is none."""
    cutoff_array = bigint_array(
        cutoffs.get(slot, _NO_CUTOFF) for slot in range(SLOTS_IN_WEEK)
    )
    meets_cutoff = F.transform(
        "wishes",
        lambda candidate: candidate["place"] <= cutoff_array[candidate["slot"]],
    )
    with_rank = preferences.withColumn(
        "choice_rank", F.nullifzero(F.array_position(meets_cutoff, True)).cast("int")
    )
    choice = F.get("wishes", F.col("choice_rank") - 1)
    return with_rank.select(
        "userid",
        choice["slot"].alias("slot"),
        choice["place"].alias("place"),
        "choice_rank",
    )


def _tighten_cutoffs(
    applications: DataFrame, capacity: int, block_size: int
) -> dict[int, int]:
    """Return the queue position of the last accepted applicant for each slot over capacity.

    To avoid sorting all of a slot's applicants, they are counted in blocks of consecutive
    positions, and only the block in which the slot reaches capacity is ranked.
    """
    block = integer_divide(F.col("place"), block_size)
    applicants = applications.filter(all_not_null("slot")).select(
        "slot", "place", block.alias("block")
    )
    slot_window = Window.partitionBy("slot")
    cutoff_blocks = (
        applicants.groupBy("slot", "block")
        .count()
        .withColumn(
            "room",
            capacity
            - F.sum("count").over(slot_window.orderBy("block"))
            + F.col("count"),
        )
        .withColumn("overfull", F.sum("count").over(slot_window) > capacity)
        .filter(F.col("overfull") & F.col("room").between(1, F.col("count")))
    )
    # Both the broadcast and the collected result hold at most one row per slot of the week.
    last_accepted = (
        applicants.join(F.broadcast(cutoff_blocks), ["slot", "block"])
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("slot", "block").orderBy("place")),
        )
        .filter("position = room")
    )
    return dict(last_accepted.select("slot", "place").collect())


def balance_slots(
    counts: DataFrame, capacity: int | None = None, window: range = SENDING_HOURS
) -> DataFrame:
    """Assign each user to their best available slot, subject to slot capacity.

    A user's candidates are their slots within the sending window, scored by maximum cell open count.
    Users prefer higher scores, then earlier slots. Slots prefer higher scores, then lower user ids.
    Both sides follow one global ordering, so the stable matching is unique, and each iteration
    finalizes at least one more slot.

    Args:
        capacity: maximum users per slot. Defaults to the user count divided by the slot count, rounded up.

    Returns:
        For each ``userid`` with candidates, the assigned ``weekday`` and ``hour`` and the 1-based
        ``choice_rank``. All three are null if all of the user's candidate slots are full.
    """
    if capacity is not None and capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    preferences = materialize(_rank_candidate_slots(counts, window))
    num_users, num_candidates = preferences.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("wishes")))
    ).first()
    if capacity is None:
        num_slots = len(WEEKDAYS) * len(window)
        capacity = (num_users + num_slots - 1) // num_slots

    cutoffs: dict[int, int] = {}
    while new_cutoffs := _tighten_cutoffs(
        _select_first_eligible_slots(preferences, cutoffs),
        capacity,
        isqrt(num_candidates) + 1,
    ):
        cutoffs.update(new_cutoffs)

    return _select_first_eligible_slots(preferences, cutoffs).select(
        "userid", *slot_parts(F.col("slot")), "choice_rank"
    )
