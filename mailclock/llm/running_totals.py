"""Per-group running totals for skewed data, where one group may hold a large fraction of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.llm.columns import unique_column_name

RANGES_PER_PARTITION = 4


def add_shuffled_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_col: str,
    id_cols: Sequence[str],
    seed: int,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows in the same group.

    Rows in a group are sorted in a pseudorandom order that depends only on ``seed`` and ``id_cols``.
    The sort key is split into range buckets. Each bucket is summed independently and then offset by
    the totals of the preceding buckets, so no task sorts an entire group. ``group_col`` must not
    contain nulls.
    """
    bucket_col = unique_column_name(df, "stretch")
    offset_col = unique_column_name(df, "shift")
    min_buckets = RANGES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_key = F.xxhash64(F.lit(seed), F.lit("order"), *id_cols)
    bucketed_df = df.withColumn(
        bucket_col, F.shiftright(sort_key, 64 - min_buckets.bit_length())
    )

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    totals = bucketed_df.groupBy(group_col, bucket_col).agg(
        F.sum(amount).alias(offset_col)
    )
    offsets = totals.withColumn(
        offset_col, sum_preceding(F.col(offset_col), [group_col], [bucket_col])
    )
    local_sum = sum_preceding(amount, [group_col, bucket_col], [sort_key, *id_cols])
    return (
        bucketed_df.join(offsets, [group_col, bucket_col])
        .withColumn(output_col, F.col(offset_col) + local_sum)
        .drop(bucket_col, offset_col)
    )
