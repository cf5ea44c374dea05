"""Streaming job that converts queued triggers into outbox rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailclock.functions.codes import all_not_null
from mailclock.operators.recipients import (
    SEND_KEY,
    join_on_send_keys,
    trigger_keys,
    user_keys,
)
from mailclock.operators.triggers import FIRING_KEY, with_parameters
from mailclock.sources.published import TableSet
from mailclock.sources.scratch import materialize
from mailclock.streaming.feed import start_job

OUTBOX = "outbox"
DISPATCHED = "dispatched_triggers"
UNREADABLE = "unreadable_triggers"


def _filter_new_rows(tables: TableSet, name: str, df: DataFrame) -> DataFrame:
    return df.subtract(tables.read(name)) if tables.has(name) else df.distinct()


def _exclude_already_mailed(
    tables: TableSet, firings: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Drop recipient rows that are already in the outbox.

    The outbox is large, so it is read only when a dispatched firing is requeued with a different send key.
    """
    if not tables.has(DISPATCHED):
        return recipients
    requeued = firings.select(*FIRING_KEY).intersect(
        tables.read(DISPATCHED).select(*FIRING_KEY)
    )
    if requeued.isEmpty():
        return recipients
    already_mailed = tables.read(OUTBOX).join(requeued, list(FIRING_KEY), "left_semi")
    return recipients.join(already_mailed, recipients.columns, "left_anti")


def dispatch(tables: TableSet, triggers: DataFrame, users: DataFrame) -> None:
    """Join a batch of triggers to ``users`` on the send keys and append the recipients to the outbox.

    Dispatched triggers are tracked in a small table that is committed atomically with their outbox
    rows, so duplicate triggers are dropped before the join.
    """
    malformed_triggers = (
        with_parameters(triggers).filter(~F.col("readable")).select(*triggers.columns)
    )
    valid_triggers = trigger_keys(triggers).filter(all_not_null(*SEND_KEY))
    with tables.publishing() as draft:
        draft.append(
            UNREADABLE, _filter_new_rows(tables, UNREADABLE, malformed_triggers)
        )
        firings = draft.append(
            DISPATCHED, _filter_new_rows(tables, DISPATCHED, valid_triggers)
        )
        if not tables.has(OUTBOX) or not firings.isEmpty():
            draft.append(
                OUTBOX,
                _exclude_already_mailed(
                    tables, firings, join_on_send_keys(firings, users)
                ),
            )
        # Do not compact the outbox: a mailer that consumes each new directory would resend the compacted rows.
        draft.compact(UNREADABLE)
        draft.compact(DISPATCHED)


def start_dispatch(
    triggers: DataFrame,
    classification: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains :data:`OUTBOX`: one row per ``campaignid, start_dt, userid`` to be mailed.

    Triggers with a malformed payload go to the dead-letter table :data:`UNREADABLE` without failing the query.
    """
    tables = TableSet(triggers.sparkSession, output)
    users = materialize(user_keys(classification))
    return start_job(
        triggers,
        lambda batch_df: dispatch(tables, batch_df, users),
        output,
        OUTBOX,
        every,
    )
