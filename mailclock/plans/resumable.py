"""A rebuild job that can stop after any step and resume later."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.functions.clock import instant
from mailclock.operators.classification import (
    apply_defaults,
    apply_preferences,
    to_classification_rows,
)
from mailclock.operators.counts import to_count_rows, count_opens
from mailclock.plans.tenants import list_id_of, read_audience, tenant_tables
from mailclock.settings import STANDARD_RULES, Rules, Tenant, require_one_of
from mailclock.sources import files
from mailclock.sources.published import TableSet
from mailclock.sources.schemas import CLASSIFICATION, COUNTS, Source

STEPS = ("enroll", "count", "prefer", "default")
JOURNAL = "journal"


def _load_progress(
    run_tables: TableSet, as_of: datetime, settings: str
) -> tuple[int, datetime]:
    """Return the last attempt number that completed a step (0 if none) and the run's ``as_of`` time."""
    if not run_tables.has(JOURNAL):
        return 0, as_of
    last_entry = run_tables.read(JOURNAL).orderBy(F.desc("attempt")).first()
    if last_entry.settings != settings:
        raise ValueError(
            f"this run was started with {last_entry.settings} and cannot continue with {settings}"
        )
    return last_entry.attempt, last_entry.as_of


def resumable_rebuild(
    source: Source,
    output: str,
    tenant: Tenant,
    run_id: str,
    as_of: datetime,
    rules: Rules = STANDARD_RULES,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the rebuild steps that previous attempts with this ``run_id`` have not completed.

    Each step's output and journal entry are committed atomically. Later attempts reuse the first
    attempt's ``as_of``, so the result matches an uninterrupted rebuild. The tenant's published
    tables are updated once, after all steps complete.

    Args:
        stop_after: end this attempt after the named step, for example to fit a maintenance window.

    Returns:
        The journal: each completed ``step`` with its ``attempt``, ``row_count``, ``as_of`` and ``settings``.
    """
    require_one_of("stop_after", stop_after, None, *STEPS)
    listid = list_id_of(source, tenant.mail_list)
    tables = tenant_tables(source.spark, output, listid)
    run_tables = TableSet(source.spark, f"{tables.root}/runs/{run_id}")
    settings = f"countries {sorted(tenant.countries)}, {rules}"
    last_attempt, as_of = _load_progress(run_tables, as_of, settings)

    def build_enrollment() -> DataFrame:
        return to_classification_rows(
            read_audience(source, listid, tenant.countries, rules), as_of
        )

    def build_counts() -> DataFrame:
        activity = source.read("activity")
        taxonomy = source.read("taxonomy")
        return to_count_rows(
            count_opens(
                activity, taxonomy, run_tables.read("enroll"), listid, as_of, rules
            ),
            as_of,
        )

    def build_preferences() -> DataFrame:
        return apply_preferences(
            run_tables.read("enroll"), run_tables.read("count"), as_of, rules
        ).filter("has_default = 0")

    def build_defaults() -> DataFrame:
        return apply_defaults(
            run_tables.read("enroll"), run_tables.read("count"), as_of, rules
        ).filter("has_default = 1")

    builders: dict[str, Callable[[], DataFrame]] = dict(
        zip(STEPS, (build_enrollment, build_counts, build_preferences, build_defaults))
    )
    for step, build in builders.items():
        if not run_tables.has(step):
            with run_tables.publishing() as draft:
                journal_entry = draft.replace(step, build()).agg(
                    F.lit(step).alias("step"),
                    F.lit(last_attempt + 1).alias("attempt"),
                    F.count("*").alias("row_count"),
                    instant(as_of).alias("as_of"),
                    F.lit(settings).alias("settings"),
                )
                draft.append(JOURNAL, journal_entry)
        if step == stop_after:
            return run_tables.read(JOURNAL)

    # The marker file prevents a rerun of a completed run from overwriting a newer rebuild.
    marker_path = f"{run_tables.root}/_FINISHED"
    if not files.exists(source.spark, marker_path):
        classification = run_tables.read("prefer").unionByName(
            run_tables.read("default")
        )
        with tables.publishing() as draft:
            draft.replace_all(
                {COUNTS: run_tables.read("count"), CLASSIFICATION: classification}
            )
        files.create_text_file(source.spark, marker_path, "")
    return run_tables.read(JOURNAL)
