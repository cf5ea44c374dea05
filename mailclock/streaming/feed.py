"""Helpers for reading file streams, running micro-batch jobs and replaying stored tables as streams."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailclock.functions.clock import to_naive_utc
from mailclock.sources import files
from mailclock.sources.schemas import SCHEMAS, Source
from mailclock.sources.scratch import new_folder


def read_feed(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Recursively stream the Parquet files under ``input_dir`` using the table's schema."""
    # By default Spark would skip a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def _get_or_create_metadata(
    spark: SparkSession, output: str, filename: str, initial_text: str
) -> str:
    """Read a metadata file stored next to the job's checkpoint, creating it with ``initial_text`` if missing."""
    path = f"{output}/_progress/{filename}"
    if not files.exists(spark, path):
        files.create_text_file(spark, path, initial_text)
    return files.read_text(spark, path)


def pin_settings(
    spark: SparkSession, output: str, name: str, **settings: object
) -> None:
    """Persist a job's initial settings and raise ``ValueError`` if they change, since its state depends on them."""
    requested = json.dumps(settings, sort_keys=True)
    if (
        stored := _get_or_create_metadata(spark, output, f"{name}.settings", requested)
    ) != requested:
        raise ValueError(
            f"{name} was started with {stored} and cannot continue with {requested}"
        )


def pin_initial_as_of(
    spark: SparkSession, output: str, name: str, as_of: datetime
) -> datetime:
    """Persist ``as_of`` on a job's first run and return the stored value."""
    return datetime.fromisoformat(
        _get_or_create_metadata(
            spark, output, f"{name}.start", to_naive_utc(as_of).isoformat()
        )
    )


def digest(df: DataFrame) -> str:
    """Return a short checksum for change detection. Assumes ``df`` has no duplicate rows."""
    return "{}/{}".format(*df.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first())


def start_job(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start an idempotent job that does not need the batch ID. See :func:`start_job_with_batch_id`."""
    return start_job_with_batch_id(
        stream, lambda batch_df, _: process_batch(batch_df), output, name, every
    )


def start_job_with_batch_id(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows and its ID to ``process_batch``, resuming from the checkpoint.

    Args:
        every: a trigger interval such as ``"5 minutes"``, or ``None`` to process the available data and stop.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/_progress/{name}")
        .foreachBatch(process_batch)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def replay(
    source: Source,
    table: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Replay a stored table through a streaming job, to backfill history or test a change.

    Every row is delivered exactly once, unmodified. Rows are assigned to deliveries round-robin, so they
    arrive far out of event-time order. The job starts and stops once per delivery, as under a scheduler.
    """
    spark = source.spark
    staging_dir = new_folder(spark, f"{table}-feed")
    with_delivery = source.read(table).withColumn(
        "delivery", F.pmod(F.monotonically_increasing_id(), F.lit(deliveries))
    )
    with_delivery.write.partitionBy("delivery").parquet(f"{staging_dir}/pending")
    files.make_folder(spark, f"{staging_dir}/inbox")
    for delivery_id in range(deliveries):
        pending_dir = f"{staging_dir}/pending/delivery={delivery_id}"
        if not files.exists(spark, pending_dir):
            source.read(table).filter(F.lit(False)).write.parquet(pending_dir)
        files.move(spark, pending_dir, f"{staging_dir}/inbox/{delivery_id}")
        start_query(read_feed(spark, f"{staging_dir}/inbox", table)).awaitTermination()
