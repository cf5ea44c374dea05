"""Reaction counts per user, list, weekday and hour. Each such count is called a cell.

Events are always aggregated before joining to a user table. A user has at most 168 cells per list, so
even a shared mailbox with a third of the log cannot skew the join. Inner joins to distinct users are
used instead of semi joins, which Spark may push below the aggregation onto the raw events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from mailclock.functions.clock import instant, weekday_and_hour
from mailclock.functions.codes import is_open, is_reaction, all_not_null
from mailclock.operators.activity import filter_lookback, filter_lookback_as_of
from mailclock.operators.audience import get_engaged_users
from mailclock.operators.numbering import to_table_rows, last_id, assign_sequential_ids
from mailclock.operators.skew import join_facts, join_salted
from mailclock.settings import STANDARD_RULES, Rules
from mailclock.sources.schemas import COUNTS

MEMBER_KEY = ("userid", "listid")
SLOT_KEY = ("for_weekday", "for_hourofday")
CELL_KEY = (*MEMBER_KEY, *SLOT_KEY)


def group_by_cell(
    events: DataFrame, keys: Sequence[str] = MEMBER_KEY, split_by: Sequence[str] = ()
) -> GroupedData:
    """Group events by ``keys``, slot and any ``split_by`` columns, dropping those with a null key or timestamp."""
    return events.filter(all_not_null(*keys, "dt")).groupBy(
        *keys, *weekday_and_hour("dt", *SLOT_KEY), *split_by
    )


def count_cells(
    events: DataFrame, keys: Sequence[str] = MEMBER_KEY, split_by: Sequence[str] = ()
) -> DataFrame:
    """Count events per key and slot as ``count_opens``, including duplicates."""
    return group_by_cell(events, keys, split_by).agg(F.count("*").alias("count_opens"))


def filter_reactions(activity: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Filter to opens and clicks, or to opens alone if ``rules.opens_only`` is set."""
    return activity.filter(is_open() if rules.opens_only else is_reaction())


def filter_recent_reactions(
    activity: DataFrame,
    listid: int | None,
    as_of: datetime,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Filter to reactions in the lookback window for one list, or for all lists if ``listid`` is ``None``."""
    recent = filter_lookback(
        filter_reactions(activity, rules), as_of, rules.lookback_days
    )
    return recent if listid is None else recent.filter(F.col("listid") == listid)


def get_eligible_users(
    enrolled: DataFrame,
    taxonomy: DataFrame,
    rules: Rules = STANDARD_RULES,
    keys: Sequence[str] = ("userid",),
) -> DataFrame:
    """Return the distinct ``keys`` of enrolled users who pass the engagement threshold."""
    return (
        enrolled.select(*keys)
        .distinct()
        .join(get_engaged_users(taxonomy, rules), "userid")
    )


def count_opens(
    activity: DataFrame,
    taxonomy: DataFrame,
    enrolled: DataFrame,
    listid: int | None,
    as_of: datetime,
    rules: Rules = STANDARD_RULES,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Count recent reactions per cell for enrolled, engaged users on one list.

    With ``listid=None``, each user is counted on the list under which they are enrolled.

    Args:
        split_by: extra grouping columns, with null as its own group. :func:`sum_cells` rolls them back up.
    """
    join_keys = list(MEMBER_KEY) if listid is None else ["userid"]
    cells = count_cells(
        filter_recent_reactions(activity, listid, as_of, rules), split_by=split_by
    )
    eligible_users = get_eligible_users(enrolled, taxonomy, rules, join_keys)
    if not split_by:
        return cells.join(eligible_users, join_keys)
    # Split cells can be skewed by user and may span tasks. With a hash join, each task holds only user ids and skips the sort.
    return join_facts(cells, eligible_users.hint("shuffle_hash"), join_keys, "inner")


def sum_cells(split_cells: DataFrame) -> DataFrame:
    """Roll up the split counts from :func:`count_opens` to one row per cell."""
    return split_cells.groupBy(*CELL_KEY).agg(F.sum("count_opens").alias("count_opens"))


def count_first_opens(
    activity: DataFrame, as_of: datetime, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count opens per cell, using only the first open of each mail.

    First opens are determined over the full log, so a mail first opened before the lookback window is excluded.
    """
    opens = activity.filter(is_open() & all_not_null(*MEMBER_KEY, "campaignid", "dt"))
    first_opens = opens.groupBy(*MEMBER_KEY, "campaignid").agg(F.min("dt").alias("dt"))
    return count_cells(filter_lookback(first_opens, as_of, rules.lookback_days))


def to_count_rows(
    cells: DataFrame, as_of: datetime, after_id: int = 0, in_key_order: bool = False
) -> DataFrame:
    """Convert cells to new counts table rows, created at ``as_of`` and with ids above ``after_id``."""
    return to_table_rows(
        assign_sequential_ids(cells, after_id, CELL_KEY if in_key_order else ()),
        COUNTS,
        as_of,
    )


def get_new_cells(incoming: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the incoming cells whose key (user, list and slot) is not in the counts table."""
    return incoming.join(
        counts.select(*CELL_KEY).distinct(), list(CELL_KEY), "left_anti"
    )


def upsert_counts(counts: DataFrame, incoming: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert incoming cells into the counts table and return the result.

    Every matched row has its count overwritten, not incremented, and its ``modified_dt`` updated.
    Unmatched incoming cells are inserted with higher ids. Unmatched existing rows are retained.
    """
    is_new = F.col("_stored").isNull()
    flagged = incoming.join(
        counts.select(*CELL_KEY, F.lit(True).alias("_stored")).distinct(),
        list(CELL_KEY),
        "left",
    )
    # Assigning ids materializes the incoming cells once for both the updates and the inserts.
    incoming = assign_sequential_ids(flagged, last_id(counts), only=is_new)
    joined = join_salted(
        counts,
        incoming.filter(~is_new).select(
            *CELL_KEY, F.col("count_opens").alias("_fresh")
        ),
        CELL_KEY,
    )
    updated = joined.withColumns(
        {
            "count_opens": F.coalesce("_fresh", "count_opens"),
            "modified_dt": F.when(all_not_null("_fresh"), instant(as_of)).otherwise(
                F.col("modified_dt")
            ),
        }
    )
    inserted = to_table_rows(incoming.filter(is_new), COUNTS, as_of)
    return updated.drop("_fresh").unionByName(inserted, allowMissingColumns=True)


def count_cells_as_of(
    activity: DataFrame, as_of: datetime, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count reactions per cell for all users in the lookback window ending at ``as_of``."""
    return count_cells(
        filter_lookback_as_of(
            filter_reactions(activity, rules), as_of, rules.lookback_days
        )
    )


def compute_count_changes(
    cells: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Compute the change set for ``cells`` from added and removed counts. ``cells`` must include the removed counts.

    Returns:
        A row per changed cell with ``old_count``, ``new_count`` and an ``action``, which is
        ``insert``, ``update`` or ``delete``.
    """
    deltas = added.unionByName(removed.withColumn("count_opens", -F.col("count_opens")))
    net_deltas = (
        deltas.groupBy(*CELL_KEY)
        .agg(F.sum("count_opens").alias("_move"))
        .filter("_move != 0")
    )

    old_count = F.zeroifnull("count_opens")
    new_count = old_count + F.col("_move")
    action = (
        F.when(new_count == 0, "delete")
        .when(old_count == 0, "insert")
        .otherwise("update")
    )
    changed = net_deltas.join(cells, list(CELL_KEY), "left")
    return changed.select(
        *CELL_KEY,
        old_count.alias("old_count"),
        new_count.alias("new_count"),
        action.alias("action"),
    )


def apply_count_changes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change set from :func:`compute_count_changes`, deleting cells whose count drops to zero."""
    upserts = changes.filter("action != 'delete'").select(
        *CELL_KEY, F.col("new_count").alias("count_opens")
    )
    return cells.join(changes, list(CELL_KEY), "left_anti").unionByName(upserts)
