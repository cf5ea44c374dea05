"""Preconfigured queries that run the corpus operators on a directory of Parquet tables.

Each query takes a Spark session and the data directory, applies one operator to a full table, and returns
per-row results. Tokenizer files are loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.llm.batches import (
    concat_bytes,
    get_lengths,
    map_slices,
    lengths_to_offsets,
)
from mailclock.llm.columns import WORD_PATTERN
from mailclock.llm.line_templates import find_recurring_lines
from mailclock.llm.main_text import extract_main_text
from mailclock.llm.mixing import Mixture, assign_cyclic_weights, plan_mixture
from mailclock.llm.near_duplicates import find_near_duplicate_groups
from mailclock.llm.neighbours import find_nearest_neighbours
from mailclock.llm.pieces import PieceModel, encode_documents, decode_ids
from mailclock.llm.quality_rules import apply_cascade, order_rules, build_prose_rules
from mailclock.llm.quality_votes import VotingModel, fit_voting_model, score_quality
from mailclock.llm.sharding import ShardLayout, assign_shards
from mailclock.llm.text_encoder import TextEncoder
from mailclock.llm.text_measures import TextMetrics
from mailclock.llm.token_files import read_token_files, write_token_files
from mailclock.sources.scratch import new_folder

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8
END_ID = 2
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_model() -> PieceModel:
    """Load the default SentencePiece model."""
    return PieceModel.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def held_out() -> Column:
    """Return a predicate for the one-third holdout split used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> VotingModel:
    """Train the default classifier on the ``quality`` labels outside the holdout split."""
    return fit_voting_model(
        documents,
        labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label")),
    )


def plan_weighted_mixture(documents: DataFrame) -> Mixture:
    """Plan the default mixture: 1.5 times the corpus word count, using each document at most twice."""
    return plan_mixture(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        scale=1.5,
        max_epochs=2,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS word
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(word[i:i + 1], ' ') FOR i IN range(1, greatest(len(word), 2))]) AS shingle
    FROM words WHERE len(word) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and target shards under the default mixture."""
    mixture = plan_weighted_mixture(read_table(spark, data_dir, "documents"))
    samples = mixture.draws.select(
        "doc_id", "source", F.col("size").alias("taken"), "shard"
    )
    combined_df = mixture.sizes.unionByName(samples, allowMissingColumns=True)
    report = combined_df.groupBy("doc_id", "source").agg(
        *(F.max(name).alias(name) for name in ("size", "source_size", "target")),
        F.coalesce(F.sum("taken"), F.lit(0)).alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match a recurring template from each document's text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_recurring_lines(documents).dropped()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot (2 regions x 2 racks x 2 shards), and its shard after adding a ninth."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = ShardLayout.even(SHARDS + 1).shard_of("doc_id").alias("grown_shard")
    return assign_shards(metadata_df, ShardLayout.even(SHARDS)).select(
        *metadata_df.columns, "shard", "slot", grown_shard
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    model = load_piece_model()
    vocabulary_size = len(model.ranks)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_strings = pa.array(
            [f"{token_id}," for token_id in range(vocabulary_size)], pa.large_string()
        )
        for batch in batches:
            ids, texts = batch.flatten()
            serialized = id_strings.take(ids.flatten())
            data, offsets = (
                concat_bytes(serialized),
                lengths_to_offsets(get_lengths(serialized))[
                    lengths_to_offsets(get_lengths(ids))
                ],
            )
            columns = {
                "n_tokens": pa.array(get_lengths(ids), pa.int64()),
                "ids_sha256": pa.array(
                    [
                        sha256(data[start:stop][:-1]).hexdigest()
                        for start, stop in pairwise(offsets)
                    ]
                ),
                "decoded_sha256": pa.array(
                    [
                        sha256(text).hexdigest()
                        for text in texts.cast(pa.binary()).to_pylist()
                    ]
                ),
            }
            yield pa.record_batch(columns).to_struct_array()

    encoded_df = encode_documents(read_table(spark, data_dir, "documents"), model)
    digests_df = encoded_df.select(
        "doc_id",
        compute_digests(decode_ids("ids", model, with_ids=True)).alias("digests"),
    )
    return digests_df.select("doc_id", "digests.*")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files in the shared scratch directory, then read back and checksum each document."""

    def compute_checksums(sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten().to_numpy().astype("<u4")
        offsets = lengths_to_offsets(get_lengths(sequences))
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)],
            pa.int64(),
        )

    output_dir = new_folder(spark, "tokens")
    encoder = TextEncoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder, END_ID
    )
    checksum = map_slices(compute_checksums, F.col("ids"), "long").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it passes all prose rules."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics_df = documents.withColumns(TextMetrics.of("text")._asdict())
    rules = build_prose_rules(measures=TextMetrics.stored())
    base_failed = (dict(rules)["too_short"] | dict(rules)["repeated_phrases"]).alias(
        "base_failed"
    )
    evaluated_df = apply_cascade(metrics_df, order_rules(metrics_df, rules))
    return evaluated_df.select("doc_id", *TextMetrics._fields, base_failed, "kept")


RULE_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{WORD_PATTERN}') AS word,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(word) - 3)) AS start,
           unnest([array_to_string(word[i:i + 4], ' ') FOR i IN range(1, len(word) - 3)]) AS words
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS words FROM repeated, range(5) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(word) AS n_words, coalesce(length(array_to_string(word, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.words, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(string_split(whole, chr(10))) AND 5 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 2 * len(regexp_extract_all(whole, '\p{{Lu}}{{2,}}')) <= n_words
           AND 2 * len(regexp_extract_all(whole, '\pL+')) >= n_words AS kept
FROM texts LEFT JOIN covered USING (doc_id)
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the default quality classifier and flag those in the holdout split."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        documents, fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
