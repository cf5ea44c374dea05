"""Join and partitioning helpers that preserve parallelism on skewed keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.codes import all_not_null
from mailclock.functions.numbers import bigint_array, integer_divide

BROADCAST_SETTING = "spark.mailclock.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# A table below this size is read by a single task anyway, so salting would not help.
SALTING_SETTING = "spark.mailclock.minSaltedBytes"
MIN_SALTED_BYTES = 1024 * 1024

# A hash bucket is skewed when its row count exceeds the average by this factor.
SKEW_FACTOR = 8
MIN_BUCKETS = 1024

# Fewer rows than this do not justify a separate task and output file.
MIN_ROWS_PER_TASK = 100_000

TASK_COLUMN = "_task"


@dataclass(frozen=True)
class RowCounts:
    """A table's row counts per value of the ``group`` columns and per hash bucket of its keys."""

    group: Sequence[Column]
    per_group: Counter[tuple[int, ...]]
    per_bucket: Counter[int]

    def __add__(self, other: RowCounts) -> RowCounts:
        return RowCounts(
            self.group,
            self.per_group + other.per_group,
            self.per_bucket + other.per_bucket,
        )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df``, serialized as JSON, is within the size limit in :data:`BROADCAST_SETTING`."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return (df.agg(F.sum(F.octet_length(row_json))).first()[0] or 0) <= max_bytes


def join_facts(
    df: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to ``facts`` (one row per key), scanning each side once.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle, which is not true of facts just aggregated on the join keys. Null-safe equality
    gives the join its own partitioning. This costs an extra shuffle of the facts, but lets Spark
    split hot keys and see the facts' actual size. Null keys still never match.
    """
    aliases = {key: f"_fact_{key}" for key in keys}
    aliased_facts = facts.filter(all_not_null(*keys)).withColumnsRenamed(aliases)
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(aliased_facts, join_condition, how).drop(*aliases.values())


def join_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a dimension table, falling back to :func:`join_facts` if it is too large."""
    if fits_broadcast(dimension):
        return df.join(F.broadcast(dimension), list(keys), how)
    return join_facts(df, dimension, keys, how)


def join_low_cardinality(
    df: DataFrame, other: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join on keys with too few distinct values to parallelize across a cluster.

    ``other`` is broadcast if it is small enough. Otherwise ``df`` is salted by the ``spread_by``
    column, and ``other`` is replicated once per salt value.
    """
    if fits_broadcast(other):
        return df.join(F.broadcast(other), list(keys))
    num_salts = _shuffle_partitions(df)
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(num_salts)))
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"]).drop("_salt")


def _hash_bucket(df: DataFrame, keys: Sequence[str]) -> tuple[Column, int]:
    """Return the hash bucket expression for ``keys`` and the number of buckets."""
    num_buckets = max(MIN_BUCKETS, SKEW_FACTOR * _shuffle_partitions(df))
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)), num_buckets


def count_rows(
    df: DataFrame, group_cols: Sequence[Column], keys: Sequence[str]
) -> RowCounts:
    """Compute the row counts for :func:`repartition_by_group` and :func:`split_skewed_keys` in one scan."""
    bucket, _ = _hash_bucket(df, keys)
    group_names = [f"group_{i}" for i in range(len(group_cols))]
    bucketed = df.select(bucket, *group_cols).toDF("bucket", *group_names)
    counts = (
        bucketed.groupingSets([["bucket"], group_names], *bucketed.columns)
        .count()
        .collect()
    )
    per_group = Counter(
        {
            tuple(values): count
            for bucket_id, *values, count in counts
            if bucket_id is None
        }
    )
    per_bucket = Counter(
        {bucket_id: count for bucket_id, *_, count in counts if bucket_id is not None}
    )
    return RowCounts(group_cols, per_group, per_bucket)


def repartition_by_group(
    df: DataFrame,
    group_cols: Sequence[Column],
    group_sizes: Mapping[tuple[int, ...], int],
    keys: Sequence[str],
    rows_per_task: int,
) -> DataFrame:
    """Repartition into evenly sized tasks, combining small groups and splitting large ones.

    Groups get consecutive offset ranges, a key's hash determines its offset within the group, and
    each task covers an equal range. This avoids the extra scan that range partitioning needs to
    sample its bounds.

    Args:
        group_cols: non-null integer columns that identify a row's partition directory.
        group_sizes: the row count of each group. Affects only how evenly the tasks are balanced.
        rows_per_task: target task size. The task count may exceed the session's shuffle partitions to meet it.

    Returns:
        ``df`` with :data:`TASK_COLUMN` added. A grouping that includes this column needs no further shuffle.
    """
    groups = sorted(group_sizes)
    lengths = [group_sizes[group] for group in groups]
    *starts, total_rows = accumulate(lengths, initial=0)
    num_tasks = max(
        total_rows // rows_per_task + 1,
        min(ceil(total_rows / MIN_ROWS_PER_TASK), _shuffle_partitions(df)),
    )
    ranges_table = pa.table({"_group": groups, "_start": starts, "_length": lengths})
    group_ranges = df.sparkSession.createDataFrame(
        ranges_table, "_group array<long>, _start long, _length long"
    )
    join_condition = [
        column == F.col("_group")[i] for i, column in enumerate(group_cols)
    ]
    offset = F.col("_start") + F.pmod(F.xxhash64(*keys), F.col("_length"))
    task_id = F.zeroifnull(integer_divide(offset, total_rows // num_tasks + 1)).cast(
        "int"
    )
    with_task_id = df.join(F.broadcast(group_ranges), join_condition, "left").select(
        *df.columns, task_id.alias(TASK_COLUMN)
    )
    return with_task_id.repartitionById(num_tasks, TASK_COLUMN)


def _splits_per_bucket(
    df: DataFrame, keys: Sequence[str], counts: RowCounts | None = None
) -> tuple[Column, list[int]]:
    """Return the hash bucket expression and the number of tasks to split each bucket across.

    Counting over a fixed number of buckets takes one scan of the keys and a negligible shuffle. A
    split is never larger than an average shuffle partition.
    """
    bucket, num_buckets = _hash_bucket(df, keys)
    bucket_sizes = (
        counts.per_bucket if counts else dict(df.groupBy(bucket).count().collect())
    )
    rows_per_split = SKEW_FACTOR * max(sum(bucket_sizes.values()) / num_buckets, 1)
    return bucket, [
        ceil(bucket_sizes.get(bucket_id, 1) / rows_per_split)
        for bucket_id in range(num_buckets)
    ]


def _is_worth_salting(df: DataFrame) -> bool:
    min_bytes = int(df.sparkSession.conf.get(SALTING_SETTING, str(MIN_SALTED_BYTES)))
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() >= min_bytes


def join_salted(
    df: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a stored table to ``facts`` (one row per key), salting only the skewed keys.

    Unlike :func:`join_facts`, this detects skew by row count. It therefore also handles skew from
    duplicate rows, which compress too well for AQE to detect, but it scans the table's keys twice.
    Replication grows ``facts`` by about an eighth at most. Without skewed keys this is a plain join.
    """
    columns = df.columns
    if _is_worth_salting(df):
        bucket, split_counts = _splits_per_bucket(df, keys)
        if max(split_counts) > 1:
            num_salts = bigint_array(split_counts)[bucket]
            # Only the partition ID can distinguish duplicate rows, and it is stable across task retries.
            row_hash = F.hash(
                *(name for name, dtype in df.dtypes if "<" not in dtype)
            ).cast("bigint")
            df = df.withColumn(
                "_salt", F.pmod(row_hash + F.spark_partition_id(), num_salts)
            )
            cast_keys = {
                key: F.col(key).try_cast(df.select(key).schema[0].dataType)
                for key in keys
            }
            facts = facts.withColumns(cast_keys).withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            keys = [*keys, "_salt"]
    joined = df.join(facts, list(keys), how)
    return joined.select(
        *columns, *[name for name in joined.columns if name not in df.columns]
    )


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], counts: RowCounts | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split off the rows of keys that may be too large for one task. Rows with the same key stay together.

    Args:
        counts: precomputed :func:`count_rows` result for the same data and keys, to avoid a scan.

    Returns:
        The non-skewed rows, in which no key is larger than an average shuffle partition, and the
        skewed rows, or ``None`` if there are none.
    """
    bucket, split_counts = _splits_per_bucket(df, keys, counts)
    skewed_buckets = [
        bucket_id for bucket_id, num_splits in enumerate(split_counts) if num_splits > 1
    ]
    if not skewed_buckets:
        return df, None
    return df.filter(~bucket.isin(skewed_buckets)), df.filter(
        bucket.isin(skewed_buckets)
    )
