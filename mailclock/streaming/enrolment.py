"""Streaming job that enrols users as their opt-ins arrive."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailclock.operators.audience import get_opted_in_users, exclude_users, join_locales
from mailclock.operators.classification import to_classification_rows
from mailclock.operators.numbering import last_id
from mailclock.operators.skew import join_salted
from mailclock.plans.tenants import list_id_of, tenant_tables
from mailclock.settings import STANDARD_RULES, Rules, Tenant
from mailclock.sources.published import PART, TableSet, collect_partition_names
from mailclock.sources.schemas import CLASSIFICATION, Source
from mailclock.sources.scratch import new_folder
from mailclock.streaming.feed import start_job

USERS_PER_PARTITION = 100_000

_ELIGIBLE = "eligible"


class Enroller:
    """Enrols batches of opt-ins without rescanning the user tables or the classification table.

    Members still eligible for enrolment are precomputed and stored hash-partitioned by user id.
    Each batch reads and rewrites only its users' partitions. The eligible members are recomputed
    only if another job has modified the classification table since the last batch.
    """

    def __init__(
        self, source: Source, output: str, tenant: Tenant, rules: Rules = STANDARD_RULES
    ):
        listid = list_id_of(source, tenant.mail_list)
        self._members = source.read("mail_users").filter(F.col("listid") == listid)
        self._locales = source.read("locales")
        self._countries = tenant.countries
        self._rules = rules
        self._part = F.pmod(
            F.hash("userid"), self._members.count() // USERS_PER_PARTITION + 1
        ).cast("string")
        self.tables = tenant_tables(source.spark, output, listid)
        self.tables.create_if_absent(CLASSIFICATION, source.read(CLASSIFICATION))
        self._work: TableSet | None = None
        self._seen, self._last_id = [], 0

    def enroll(self, optins: DataFrame, as_of: datetime) -> None:
        """Append classification rows for the batch's eligible users who are not yet enrolled."""
        opted_in = get_opted_in_users(optins, self._rules)
        partitions = collect_partition_names(opted_in.withColumn(PART, self._part))
        with self.tables.publishing() as draft:
            if self.tables.locations(CLASSIFICATION) != self._seen:
                self._catch_up()
            candidates = self._work.read_parts(_ELIGIBLE, partitions)
            new_df = to_classification_rows(
                join_salted(candidates, opted_in, ["userid"], "left_semi"),
                as_of,
                self._last_id,
            )
            added_count = draft.append(CLASSIFICATION, new_df).count()
            draft.compact(CLASSIFICATION)
        with self._work.publishing() as scratch_draft:
            scratch_draft.replace_parts(
                _ELIGIBLE,
                join_salted(candidates, opted_in, ["userid"], "left_anti"),
                partitions,
            )
        self._seen, self._last_id = (
            draft.locations(CLASSIFICATION),
            self._last_id + added_count,
        )

    def _catch_up(self) -> None:
        locations = self.tables.locations(CLASSIFICATION)
        enrolled = self.tables.read(CLASSIFICATION)
        unenrolled = exclude_users(self._members, enrolled).select(
            F.col("id").alias("userid"), "listid"
        )
        eligible = join_locales(unenrolled, self._locales, self._countries)
        self._work = TableSet(
            enrolled.sparkSession, new_folder(enrolled.sparkSession, "enrolment")
        )
        with self._work.publishing() as scratch_draft:
            scratch_draft.replace_parts(
                _ELIGIBLE, eligible.withColumn(PART, self._part), ()
            )
        self._seen, self._last_id = locations, last_id(enrolled)


def start_enrolment(
    optins: DataFrame,
    source: Source,
    output: str,
    tenant: Tenant,
    rules: Rules = STANDARD_RULES,
    as_of: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends newly opted-in members to the tenant's classification table.

    The table is initialized from ``source``. Enrolled users are read from the table on every start, so
    repeated opt-ins and replayed batches create no duplicates. The next refresh assigns send times to
    the new rows.

    Args:
        as_of: the creation time of new rows; defaults to the batch's processing time.
    """
    enroller = Enroller(source, output, tenant, rules)

    def enroll_batch(batch_df: DataFrame) -> None:
        enroller.enroll(batch_df, as_of or datetime.now(timezone.utc))

    return start_job(optins, enroll_batch, enroller.tables.root, "enrolment", every)
