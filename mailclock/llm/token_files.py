"""Store a corpus as a single stream of Simple-8b encoded token ids, and read it back in full or by range.

A token directory contains two Parquet tables, so Spark can write it safely to any file system:

``tokens``
    One row per document, in ascending ``doc_id`` order within and across files: ``doc_id``,
    ``part``, ``offset`` (token offset within the partition), ``n_tokens``, ``words`` (little-endian
    64-bit words) and ``block_starts`` (word offset of each block of ids).
``parts``
    One row per ``part``, with ``part_start``: the total token count of all preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailclock.llm import simple8b
from mailclock.llm.batches import (
    to_binary_array,
    to_list_array,
    concat_bytes,
    get_lengths,
    map_slices,
    lengths_to_offsets,
    iter_slices,
)
from mailclock.llm.columns import sanitize_text
from mailclock.operators.skew import join_dimension

TOKENS_SCHEMA = "doc_id long, part int, offset long, n_tokens long, words binary, block_starts array<int>"
PARTS_SCHEMA = "part int, part_start long"
ROW_GROUP_BYTES = 1 << 24
TEXT_SLICE_BYTES = 1 << 21


def write_token_files(
    documents: DataFrame,
    token_dir: str,
    encode: Callable[[pa.Array], pa.ListArray],
    eos_id: int,
) -> None:
    """Tokenize each full text, append ``eos_id`` and write the ids to a new directory in ``doc_id`` order.

    Null or empty text produces only ``eos_id``. Rows with a null ``doc_id`` sort first, and rows with
    duplicate ids are all written, ordered by text. Other columns are ignored. An empty corpus
    produces empty tables. Fails if the directory already contains tokens.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in chain.from_iterable(map(_iter_text_slices, batches)):
            encoded = encode(batch["text"])
            lengths = get_lengths(encoded).astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy().astype(np.int64),
                np.cumsum(lengths),
                eos_id,
            )
            offsets = lengths_to_offsets(lengths + 1)
            packed = simple8b.pack(ids, offsets)
            columns = {
                "doc_id": batch["doc_id"],
                "part": batch["part"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": lengths + 1,
                "words": to_binary_array(
                    packed.words.astype("<u8").view(np.uint8), 8 * packed.word_offsets
                ),
                "block_starts": to_list_array(
                    packed.block_starts.astype(np.int32), packed.block_offsets
                ),
            }
            tokens_written += len(ids)
            yield pa.record_batch(columns)

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    tokens = sorted_df.withColumn("part", F.spark_partition_id()).mapInArrow(
        pack_partition, TOKENS_SCHEMA
    )
    tokens.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        f"{token_dir}/tokens"
    )

    part_sizes = (
        _stored(documents.sparkSession, token_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{token_dir}/parts"
    )


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and decoded ``ids``."""
    return _read_with_global_offsets(spark, token_dir).select(
        "doc_id", "start", "n_tokens", _unpack_ids(F.col("words")).alias("ids")
    )


def read_token_span(
    spark: SparkSession, token_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at stream positions ``[start, stop)``, decoding only the blocks that contain them.

    Returns:
        ``doc_id``, ``start`` and ``ids`` for the portion of each document that overlaps the span.
    """
    doc_start = F.col("start")
    block_starts = F.col("block_starts")
    low = F.greatest(start - doc_start, F.lit(0))
    high = F.least(stop - doc_start, F.col("n_tokens"))
    start_word = block_starts[F.floor(low / simple8b.IDS_PER_BLOCK).cast("int")]
    stop_word = F.get(block_starts, F.ceil(high / simple8b.IDS_PER_BLOCK).cast("int"))
    blocks = F.substring(
        "words",
        8 * start_word + 1,
        F.coalesce(8 * stop_word, F.length("words")) - 8 * start_word,
    )
    ids = F.slice(
        _unpack_ids(blocks),
        (low % simple8b.IDS_PER_BLOCK + 1).cast("int"),
        (high - low).cast("int"),
    )
    return (
        _read_with_global_offsets(spark, token_dir)
        .filter(low < high)
        .select("doc_id", (doc_start + low).alias("start"), ids.alias("ids"))
    )


def _iter_text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for row_slice in iter_slices(
            get_lengths(batch["text"]), TEXT_SLICE_BYTES, len(batch)
        )
    )


def _stored(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).parquet(f"{token_dir}/tokens")


def _read_with_global_offsets(spark: SparkSession, token_dir: str) -> DataFrame:
    parts = spark.read.schema(PARTS_SCHEMA).parquet(f"{token_dir}/parts")
    return join_dimension(_stored(spark, token_dir), parts, ["part"]).withColumn(
        "start", F.expr("part_start + offset")
    )


def _unpack_ids(words: Column) -> Column:
    def unpack(packed: pa.Array) -> pa.ListArray:
        return to_list_array(
            *simple8b.unpack(
                concat_bytes(packed).view("<u8"),
                lengths_to_offsets(get_lengths(packed)) // 8,
            )
        )

    return map_slices(unpack, words, "array<long>")
