"""Score text quality by weighted k-nearest-neighbour voting in a latent semantic space.

A text's hashed term frequencies are projected onto the top singular vectors of the labelled
examples' term matrix. The examples' latent vectors are broadcast, exact cosine similarities to all
examples are computed in batches, and the nearest examples' labels are weighted by similarity.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.llm.batches import (
    concat_bytes,
    hash_strings,
    get_lengths,
    map_slices,
    matrix_to_list_array,
    lengths_to_offsets,
    get_row_indices,
    splitmix64,
    split_words,
)
from mailclock.llm.columns import WORD_PATTERN, sanitize_text

# Bucket counts for the three feature groups: words, word-shape bigrams, and distance to a bigram's last occurrence.
WORD_TERMS = 992
SHAPE_TERMS = 1024
ECHO_TERMS = 32
TERMS = WORD_TERMS + SHAPE_TERMS + ECHO_TERMS

BLOCK_ROWS = 256
SCORE_THRESHOLD = 0.5
EPSILON = 1e-9


class VotingModel(NamedTuple):
    """The projection basis and the labelled examples as unit vectors. Model size is independent of corpus size."""

    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vote(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted fraction of positive labels among each text's nearest examples."""
        term_matrix = compute_term_vectors(texts)
        if not len(self.labels):
            return np.where(term_matrix.any(axis=1), 0.5, 0.0)
        similarities = _normalize_rows(term_matrix @ self.basis) @ self.examples.T
        kth_idx = len(self.labels) - min(neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, kth_idx, axis=1)[:, kth_idx, None]
        row_idx, neighbour_idx = np.nonzero(
            similarities >= np.maximum(kth_similarity - EPSILON, EPSILON)
        )
        weights = similarities[row_idx, neighbour_idx]
        positive_weight = np.bincount(
            row_idx, weights * self.labels[neighbour_idx], len(texts)
        )
        return np.round(
            positive_weight
            / np.maximum(np.bincount(row_idx, weights, len(texts)), EPSILON),
            9,
        )


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return :data:`TERMS` weights per text: the square roots of the relative term frequencies over the full text."""
    words = split_words(texts)
    row_idx = get_row_indices(words.offsets)
    has_previous = row_idx == np.append(-1, row_idx[:-1])[: len(row_idx)]

    def hash_bigrams(hashes: np.ndarray) -> np.ndarray:
        return splitmix64(hashes + np.roll(hashes, 1) * has_previous * np.uint64(3))

    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    feature_groups = (
        (word_hashes % np.uint64(WORD_TERMS), WORD_TERMS),
        (
            hash_bigrams(_hash_word_shapes(words.vocabulary)[words.codes])
            % np.uint64(SHAPE_TERMS),
            SHAPE_TERMS,
        ),
        (
            _repeat_distance_buckets(hash_bigrams(word_hashes), row_idx, words.offsets),
            ECHO_TERMS,
        ),
    )
    counts = [
        np.bincount(
            row_idx * size + buckets.astype(np.int64), minlength=len(texts) * size
        ).reshape(-1, size)
        for buckets, size in feature_groups
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(np.diff(words.offsets), 1)[:, None])


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's case and its first and last characters, collapsing letters and digits to one class each."""
    char_classes = np.arange(256, dtype=np.uint64)
    char_classes[[byte for byte in range(256) if byte > 127 or chr(byte).isalpha()]] = (
        ord("a")
    )
    char_classes[ord("0") : ord("9") + 1] = ord("0")
    data = concat_bytes(words)
    offsets = lengths_to_offsets(get_lengths(words))
    shapes = (
        char_classes[data[offsets[:-1]]] * np.uint64(256)
        + char_classes[data[offsets[1:] - 1]]
    )
    for has_case in (pc.utf8_is_lower, pc.utf8_is_upper):
        shapes = shapes * np.uint64(2) + has_case(words).to_numpy(zero_copy_only=False)
    return splitmix64(shapes)


def _repeat_distance_buckets(
    hashes: np.ndarray, row_idx: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the bit length of the distance to each hash's previous occurrence in the same text, or 0 if none."""
    shift = np.uint64(32)
    sort_keys = hashes >> shift << shift | np.arange(len(hashes), dtype=np.uint64)
    for start, stop in pairwise(offsets):
        sort_keys[start:stop].sort()
    is_repeat = (sort_keys[1:] >> shift == sort_keys[:-1] >> shift) & (
        row_idx[1:] == row_idx[:-1]
    )
    distances = np.zeros(len(hashes))
    distances[1:] = np.diff(sort_keys) * is_repeat
    return np.frexp(distances)[1]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), EPSILON)


def _top_singular_vectors(matrix: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration (Halko et al., 2011)."""
    subspace = (
        np.random.default_rng(seed)
        .standard_normal((TERMS, 2 * dimensions))
        .astype(matrix.dtype)
    )
    for _ in range(3):
        subspace = np.linalg.qr(matrix.T @ (matrix @ subspace)).Q
    return (
        subspace
        @ np.linalg.svd(matrix @ subspace, full_matrices=False).Vh[:dimensions].T
    ).astype(np.float64)


def fit_voting_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    dimensions: int = 64,
    seed: int = 0,
) -> VotingModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    The limit bounds the data collected to the driver (8 kB per example, regardless of text length) and
    the broadcast size (0.5 kB per example). Labels other than 0 and 1, null ids, labels without a
    document and texts without words are skipped. Multiple labels for one document are averaged,
    and duplicate ``doc_id`` rows keep the smallest text. Other columns are ignored.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``label``.
    """
    if min(max_examples, dimensions) < 1:
        raise ValueError("max_examples and dimensions must be positive")
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sample = matched_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )
    joined = (
        documents.select("doc_id", "text")
        .filter(F.col("text").rlike(WORD_PATTERN))
        .join(F.broadcast(sample), "doc_id")
    )
    deduped = joined.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    def vectorize_batch(texts: pa.Array) -> pa.ListArray:
        return matrix_to_list_array(compute_term_vectors(texts).astype(np.float32))

    term_vector = map_slices(
        vectorize_batch, sanitize_text("text"), "array<float>", max_rows=BLOCK_ROWS
    )
    examples = deduped.select("doc_id", "label", term_vector.alias("terms")).toArrow()
    order = np.argsort(examples["doc_id"].to_numpy())
    term_matrix = np.array(
        list(examples["terms"].to_numpy()[order]), np.float32
    ).reshape(-1, TERMS)
    basis = _top_singular_vectors(term_matrix, dimensions, seed)
    latent = np.array([row @ basis for row in term_matrix]).reshape(
        len(term_matrix), basis.shape[1]
    )
    return VotingModel(
        basis, _normalize_rows(latent), examples["label"].to_numpy()[order]
    )


def quality_score(
    text: Column | str, model: VotingModel, neighbours: int = 15
) -> Column:
    """Score the full text from 0 to 1. The score depends only on the text and the model.

    All examples tied with the k-th neighbour are included. A null or blank text scores 0. If the
    model has no examples, every other text scores 0.5.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be positive")
    broadcast_model = SparkSession.active().sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(VotingModel(*broadcast_model.value).vote(texts, neighbours))

    return map_slices(score_batch, sanitize_text(text), "double", max_rows=BLOCK_ROWS)


def score_quality(
    documents: DataFrame, model: VotingModel, neighbours: int = 15
) -> DataFrame:
    """Add or replace ``score`` (see :func:`quality_score`) and ``predicted`` (1 if ``score >= 0.5``, else 0).

    Rows are scored independently, including duplicates, and other columns pass through.
    """
    scored = documents.withColumn("score", quality_score("text", model, neighbours))
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
