"""Generate gapless surrogate ids without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.clock import instant
from mailclock.functions.numbers import bigint_array
from mailclock.operators.skew import join_dimension
from mailclock.sources.schemas import conform_to_schema
from mailclock.sources.scratch import checkpoint, materialize


def last_id(df: DataFrame) -> int:
    """Return the maximum ``id`` in a table, or 0 if it is empty."""
    return df.agg(F.max("id")).first()[0] or 0


def to_table_rows(df: DataFrame, table_name: str, as_of: datetime) -> DataFrame:
    """Conform rows that already have ids to a table's schema, setting ``created_dt`` to ``as_of``."""
    return conform_to_schema(df.withColumn("created_dt", instant(as_of)), table_name)


def _materialize_row_positions(df: DataFrame) -> DataFrame:
    """Add partition and row ids and materialize them, so that recomputation after executor loss cannot change them."""
    return materialize(
        df.withColumns(
            {
                "_partition": F.spark_partition_id(),
                "id": F.monotonically_increasing_id(),
            }
        )
    )


def assign_sequential_ids(
    df: DataFrame,
    after: int = 0,
    order_by: Sequence[Column | str] = (),
    only: Column | None = None,
) -> DataFrame:
    """Set ``id`` to consecutive numbers starting at ``after + 1``.

    Rows are numbered within each partition, then offset by the row counts of the preceding partitions.

    With ``order_by``, the ids follow that order and are reproducible across runs, at the cost of a sort.
    Without it, the rows are not shuffled. Rows that do not match the ``only`` predicate get a null id.
    """
    needs_id = F.lit(True) if only is None else only
    if order_by:
        df = df.repartitionByRange(*order_by)
    indexed = _materialize_row_positions(
        df.sortWithinPartitions(needs_id.desc(), *order_by)
    )

    # Collects at most one row per partition, regardless of table size.
    partition_stats = sorted(
        indexed.filter(needs_id)
        .groupBy("_partition")
        .agg(F.min("id"), F.count("*"))
        .collect()
    )
    offsets, next_id = {}, after + 1
    for partition, min_id, row_count in partition_stats:
        offsets[partition] = next_id - min_id
        next_id += row_count
    offset_array = bigint_array(
        offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)
    )
    return indexed.withColumn(
        "id", F.when(needs_id, F.col("id") + offset_array[F.col("_partition")])
    ).drop("_partition")


def assign_sequential_ids_by_group(df: DataFrame, group_col: str) -> DataFrame:
    """Set ``id`` to consecutive numbers from 1 for each value of ``group_col``, which must not contain nulls."""
    indexed = _materialize_row_positions(df.sortWithinPartitions(group_col))
    partition_stats = indexed.groupBy(group_col, "_partition").agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    start_id = (
        F.sum("size").over(Window.partitionBy(group_col).orderBy("_partition"))
        - F.col("size")
        + 1
    )
    offsets = checkpoint(
        partition_stats.select(
            group_col, "_partition", (start_id - F.col("first")).alias("_shift")
        )
    )
    with_offsets = join_dimension(indexed, offsets, [group_col, "_partition"])
    return with_offsets.withColumn("id", F.col("id") + F.col("_shift")).drop(
        "_partition", "_shift"
    )
