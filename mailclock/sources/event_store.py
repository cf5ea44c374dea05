"""A deduplicated event log, partitioned by event date."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from mailclock.operators.skew import TASK_COLUMN, repartition_by_group
from mailclock.sources import files
from mailclock.sources.schemas import SCHEMAS

# Spark's directory name for a null partition value.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_SCANS = 16

# The ids of a batch up to this size are broadcast.
SMALL_BATCH_ROWS = 250_000

# Approximate row limit per task, small enough to sort in memory.
ROWS_PER_TASK = 2_000_000


class PartitionStats(NamedTuple):
    """A date partition's minimum id, maximum id, row count and date in days since the Unix epoch."""

    lowest: int
    highest: int
    rows: int
    day: int


def event_date() -> Column:
    """Return the ``event_date`` partition column, derived from the event timestamp."""
    return F.col("dt").cast("date").alias("event_date")


def _day() -> Column:
    """Return ``event_date`` in days since the Unix epoch. Null dates map to day 0 for repartitioning."""
    return F.zeroifnull(F.unix_date("event_date"))


def collect_partition_stats(events: DataFrame) -> dict[str, PartitionStats]:
    """Collect statistics for each event date, keyed by partition directory name."""
    stats_df = events.groupBy(event_date()).agg(F.min("id"), F.max("id"), F.count("*"))
    rows = (
        stats_df.withColumn("day", _day())
        .withColumn("event_date", F.col("event_date").cast("string"))
        .collect()
    )
    return {
        f"event_date={date or _NULL_DATE_PARTITION}": PartitionStats(*stats)
        for date, *stats in rows
    }


def _repartition_by_date_and_id(
    df: DataFrame, row_counts: Iterable[tuple[int, int]]
) -> DataFrame:
    """Repartition by date and id, so that low-volume days share a task and high-volume days span several.

    Args:
        row_counts: ``(day, row count)`` pairs; counts for the same day are summed.
    """
    rows_per_day = Counter()
    for day, count in row_counts:
        rows_per_day[(day,)] += count
    return repartition_by_group(df, [_day()], rows_per_day, ["id"], ROWS_PER_TASK)


class EventStore:
    """A plain date-partitioned Parquet table that deduplicates events on write.

    Duplicates share an event date, so no separate index is needed: only the ids in the incoming
    dates' partitions are read. This handles arbitrarily late duplicates, and retrying a partial
    write appends only the missing events. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = SCHEMAS["activity"]
    ):
        self.spark = spark
        self.path = path
        self._schema = schema

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the currently stored events, including their ``event_date``.

        Args:
            partitions: list and read only these directories, as named by :func:`collect_partition_stats`.
        """
        existing = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("event_date=")
        ]
        paths = [
            f"{self.path}/{name}"
            for name in existing
            if partitions is None or name in partitions
        ]
        reader = self.spark.read.schema(
            StructType([*self._schema.fields, StructField("event_date", DateType())])
        )
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def add(self, events: DataFrame) -> None:
        """Deduplicate the events and append those whose id is not stored yet.

        A single shuffle and sort ranks each event after any stored row or earlier duplicate with its id,
        and leaves the new events in the table's sort order. Row counts per date balance the tasks.
        """
        partition_stats = collect_partition_stats(events)
        row_counts = [(stats.day, stats.rows) for stats in partition_stats.values()]
        df = events.select(
            *self._schema.names, event_date(), F.lit(True).alias("_arriving")
        )
        if files.exists(self.spark, self.path):
            stored_ids = self._stored_ids_within(partition_stats)
            if sum(count for _, count in row_counts) <= SMALL_BATCH_ROWS:
                stored_ids = stored_ids.join(
                    F.broadcast(events.select("id")), "id", "left_semi"
                )
            else:
                row_counts += stored_ids.groupBy(_day()).count().collect()
            df = df.unionByName(
                stored_ids.withColumn("_arriving", F.lit(False)),
                allowMissingColumns=True,
            )
        dedup_window = Window.partitionBy("event_date", "id", TASK_COLUMN).orderBy(
            "_arriving"
        )
        ranked_df = _repartition_by_date_and_id(df, row_counts).withColumn(
            "_copy", F.row_number().over(dedup_window)
        )
        new_df = ranked_df.filter(F.col("_arriving") & (F.col("_copy") == 1)).drop(
            "_arriving", "_copy", TASK_COLUMN
        )
        new_df.sortWithinPartitions("event_date", "id").write.partitionBy(
            "event_date"
        ).parquet(self.path, "append")

    def _stored_ids_within(
        self, partition_stats: Mapping[str, PartitionStats]
    ) -> DataFrame:
        """Read the stored ids in each partition's id range. Files are sorted by id, so most pages are skipped.

        Each range needs its own scan. If a batch spans many dates, adjacent dates share a scan.
        """
        ranges = sorted(partition_stats.items())
        step = len(ranges) // _MAX_SCANS + 1
        df = self.read(())
        for start in range(0, len(ranges), step):
            partitions, scan_stats = zip(*ranges[start : start + step])
            min_ids, max_ids, *_ = zip(*scan_stats)
            df = df.union(
                self.read(partitions).filter(
                    F.col("id").between(min(min_ids), max(max_ids))
                )
            )
        return df.select("id", "event_date")
