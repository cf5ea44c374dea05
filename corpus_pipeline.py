"""Corpus pipeline from raw documents to token IDs: quality filtering, deduplication, source mixing, tokenization.

Each stage takes a Spark session, the output of the previous stage, and the directory of input
tables. All stages but the last preserve the input columns. This module is part of
:mod:`mailclock.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.llm.columns import WORD_PATTERN, unique_column_name
from mailclock.llm.line_templates import find_recurring_lines
from mailclock.llm.near_duplicates import drop_near_duplicates
from mailclock.llm.pieces import encode_documents
from mailclock.llm.quality_votes import SCORE_THRESHOLD, quality_score
from mailclock.llm.queries import (
    load_piece_model,
    fit_quality_model,
    read_table,
    plan_weighted_mixture,
)
from mailclock.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop documents that score below the threshold."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score("text", model) >= SCORE_THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that match a recurring template, and any documents left blank as a result.

    Each template is retained in its first document so that widely duplicated text is not lost entirely.
    """
    dropped_count_col = unique_column_name(docs, "n_dropped_lines")
    cleaned_df = find_recurring_lines(docs).dropped(
        keep_first=True, count_as=dropped_count_col
    )
    is_modified = F.col(dropped_count_col) > 0
    updated_df = cleaned_df.withColumn(
        "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    )
    return updated_df.filter(~is_modified | F.col("text").rlike(WORD_PATTERN)).drop(
        dropped_count_col
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents using the preset mixture weights. Repeated documents keep their ``doc_id``."""
    shard_col = unique_column_name(docs, "shard")
    return plan_weighted_mixture(docs).apply(docs, shard_as=shard_col).drop(shard_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece, replacing its text with token ``ids`` and a token count."""
    encoded_df = encode_documents(docs, load_piece_model())
    return encoded_df.select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
