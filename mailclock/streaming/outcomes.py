"""Streaming job that matches send and open events, which may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailclock.functions.codes import all_not_null
from mailclock.functions.numbers import integer_divide
from mailclock.operators.mails import MAIL_KEY, get_first_opens, filter_mail_events
from mailclock.operators.skew import count_rows, join_dimension
from mailclock.sources.published import PART, TableSet
from mailclock.sources.scratch import materialize
from mailclock.streaming.feed import pin_settings, start_job

MAIL_OUTCOMES = "mail_outcomes"
WAITING_OPENS = "waiting_opens"

CAMPAIGNS_PER_PART = 100
USER_BUCKETS = 2

# For batches up to this size, semi-join the stored outcomes to the batch's mail keys before the shuffle.
SMALL_BATCH_ROWS = 250_000

_SEND, _OPEN = 0, -1


def _event_struct(probe_id: int, timestamp_col: str) -> Column:
    return F.struct(F.lit(probe_id).alias("probeid"), F.col(timestamp_col).alias("dt"))


def mail_partition_keys(campaigns_per_part: int, user_buckets: int) -> list[Column]:
    """Return a mail's partition key expressions. Campaign IDs increase over time, so old partitions go cold."""
    return [
        integer_divide(F.col("campaignid"), campaigns_per_part),
        F.pmod(F.hash("userid"), user_buckets),
    ]


def merge_outcomes(
    tables: TableSet, batch_df: DataFrame, part: Sequence[Column]
) -> None:
    """Recompute and upsert the outcome of each mail in the batch, reading only the affected partitions.

    A send time can only move earlier, so opens after a mail's first open cannot affect the result and
    are dropped. An open that precedes every known send stays pending until an earlier send arrives.

    Stored outcomes and pending opens are read as events and combined with the batch in a single shuffle.
    A superseded outcome still describes a real send and open, so it need not be filtered out first.
    Each side is counted once to prune partitions, detect skewed mail keys and size the tasks.
    """
    events = filter_mail_events(batch_df).select(
        *MAIL_KEY, "probeid", "dt", F.lit(True).alias("touched")
    )
    counts = count_rows(events, part, MAIL_KEY)
    partition_sizes = {
        "_".join(map(str, key_values)): size
        for key_values, size in counts.per_group.items()
    }
    partition_col = F.concat_ws("_", *part)
    if tables.has(MAIL_OUTCOMES):
        stored_outcomes = tables.read_unmerged(MAIL_OUTCOMES).filter(
            F.col(PART).isin(sorted(partition_sizes))
        )
        if sum(partition_sizes.values()) <= SMALL_BATCH_ROWS:
            stored_outcomes = join_dimension(
                stored_outcomes,
                events.select(*MAIL_KEY).distinct(),
                MAIL_KEY,
                "left_semi",
            )
        unpivot_expr = F.inline(
            F.array(
                _event_struct(_SEND, "sent_dt"), _event_struct(_OPEN, "first_open_dt")
            )
        )
        stored_events = stored_outcomes.select(*MAIL_KEY, unpivot_expr).unionByName(
            tables.read_parts(WAITING_OPENS, partition_sizes).drop(PART)
        )
        counts += count_rows(filter_mail_events(stored_events), part, MAIL_KEY)
        events = events.unionByName(stored_events.withColumn("touched", F.lit(False)))

    is_pending = all_not_null("early_dt")
    first_opens = get_first_opens(
        events, keep_early=True, marks=["touched"], counts=counts
    )
    updates = materialize(first_opens.filter(is_pending | F.col("touched")))
    outcomes = updates.filter(~is_pending).select(*MAIL_KEY, "sent_dt", "first_open_dt")
    pending_opens = updates.filter(is_pending).select(
        *MAIL_KEY, F.lit(_OPEN).alias("probeid"), F.col("early_dt").alias("dt")
    )
    with tables.publishing() as draft:
        draft.upsert(
            MAIL_OUTCOMES,
            outcomes.withColumn(PART, partition_col),
            [*MAIL_KEY, PART],
            rebalance=False,
        )
        draft.replace_parts(
            WAITING_OPENS,
            pending_opens.withColumn(PART, partition_col),
            partition_sizes,
            rebalance=False,
        )


def start_mail_outcomes(
    events: DataFrame,
    output: str,
    every: str | None = None,
    campaigns_per_part: int = CAMPAIGNS_PER_PART,
    user_buckets: int = USER_BUCKETS,
) -> StreamingQuery:
    """Start a query that maintains :data:`MAIL_OUTCOMES`: each mail's ``sent_dt`` and ``first_open_dt``.

    State is kept in tables rather than the state store, where all of a mail's pending opens
    would have to fit in a single row. For a large list, lower ``campaigns_per_part`` and
    raise ``user_buckets``; neither can change after the first run.
    """
    partition_config = {
        "campaigns_per_part": campaigns_per_part,
        "user_buckets": user_buckets,
    }
    pin_settings(events.sparkSession, output, MAIL_OUTCOMES, **partition_config)
    tables = TableSet(events.sparkSession, output)
    partition_keys = mail_partition_keys(**partition_config)
    return start_job(
        events,
        lambda batch_df: merge_outcomes(tables, batch_df, partition_keys),
        output,
        MAIL_OUTCOMES,
        every,
    )
