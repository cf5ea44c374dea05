"""Jobs that maintain the per-user tables.

The first update to a table reads it from the source. Later updates read the version published
under ``output``, so the jobs build on each other's results.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.operators import members
from mailclock.settings import STANDARD_RULES, Rules
from mailclock.sources.published import LayeredSource, TableSet
from mailclock.sources.schemas import CLASSIFICATION, COUNTS, Source


def update_segment(
    source: Source,
    output: str,
    as_of: datetime,
    weekday: int,
    hour: int,
    country: int,
    days: int = members.SEGMENT_DAYS,
) -> DataFrame:
    """Set each user's segment counter to their recent opens in a slot, then publish and return the user table."""
    tables = TableSet(source.spark, output)
    activity = source.read("activity")
    customers = source.read("crm_customers")
    with tables.publishing() as draft:
        users = LayeredSource(tables, source).read("mail_users")
        updated = members.update_segment_counts(
            users, activity, customers, as_of, weekday, hour, country, days
        )
        return draft.replace("mail_users", updated)


def refresh_taxonomy(
    source: Source, output: str, as_of: datetime, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Publish a new engagement rollup and compare it with the source's to show who crossed the threshold."""
    users, activity, previous_rollup = map(
        source.read, ("mail_users", "activity", "taxonomy")
    )
    rollup = members.aggregate_engagement(users, activity, as_of, rules)
    return members.compare_engagement(
        TableSet(source.spark, output).replace("taxonomy", rollup),
        previous_rollup,
        rules,
    )


def prune_members(
    source: Source, output: str, last_active_state: int = members.LAST_ACTIVE_STATE
) -> DataFrame:
    """Remove inactive members from the user, classification and counts tables and publish all three atomically.

    Returns:
        ``deleted_rows`` and ``kept_rows`` per ``table_name`` and ``listid``.
    """
    tables = TableSet(source.spark, output)
    with tables.publishing() as draft:
        users = LayeredSource(tables, source).read("mail_users")
        inactive_users = members.get_inactive_users(users, last_active_state)
        before = {
            name: LayeredSource(tables, source).read(name)
            for name in (CLASSIFICATION, COUNTS)
        }
        pruned = {
            name: members.exclude_users(df, inactive_users)
            for name, df in before.items()
        }
        before["mail_users"], pruned["mail_users"] = users, members.get_active_users(
            users, last_active_state
        )
        after = draft.replace_all(pruned)

    def build_deletion_report(name: str) -> DataFrame:
        return members.deletion_report(before[name], after[name]).select(
            F.lit(name).alias("table_name"), "*"
        )

    return reduce(DataFrame.unionByName, map(build_deletion_report, after))
