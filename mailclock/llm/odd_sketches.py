"""Shingle sets, MinHash samples and odd sketches for estimating Jaccard similarity.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash sample.
Samples shared by two sets cancel when the bitmaps are XORed, so the result reflects only the few
that differ. For similar sets, this makes a 128-byte sketch nearly as precise as the 2,048 bytes of
samples it was built from.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from math import ceil, exp

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from mailclock.llm.batches import (
    to_list_array,
    hash_strings,
    map_slices,
    matrix_to_list_array,
    lengths_to_offsets,
    positions_in_rows,
    splitmix64,
    split_words,
)
from mailclock.llm.columns import sanitize_text

NUM_MIN_HASHES = 512
SKETCH_BITS = 1024

# A pair is pruned only if its estimated similarity is this far below the threshold: five standard errors at 0.8.
MARGIN = 0.1

SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint binary, bands array<long>, sketch array<long>"
)


def shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return the 64-bit hashes of a text's distinct shingles."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = _compute_shingle_sets(texts, shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    return map_slices(shingle_batch, sanitize_text(text), "array<long>")


def signature(text: Column | str, shingle_words: int, bands: int) -> Column:
    """Return a :data:`SIGNATURE_SCHEMA` struct: shingle count, 128-bit set hash, LSH band keys and odd sketch."""
    if bands < 1 or NUM_MIN_HASHES % bands:
        raise ValueError(f"bands must divide {NUM_MIN_HASHES}")
    return map_slices(
        partial(_compute_signatures, shingle_words=shingle_words, bands=bands),
        sanitize_text(text),
        SIGNATURE_SCHEMA,
    )


def sketch_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two sketches."""
    return sum(
        F.bit_count(left[word].bitwiseXOR(right[word]))
        for word in range(SKETCH_BITS // 64)
    )


def sketch_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise :func:`sketch_distance` between the rows of two matrices."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.view(np.uint64).T, right.view(np.uint64).T):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def expected_distance(similarity: float) -> float:
    """Return the expected :func:`sketch_distance` of two sets with the given Jaccard similarity."""
    unshared_samples = 2 * NUM_MIN_HASHES * (1 - similarity)
    return SKETCH_BITS / 2 * (1 - exp(-2 * unshared_samples / SKETCH_BITS))


def max_distance(similarity: float) -> int:
    """Return the largest :func:`sketch_distance` at which two sets may still have the given similarity."""
    return ceil(expected_distance(similarity - MARGIN))


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and their offsets."""
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    counts = np.diff(words.offsets)
    position = positions_in_rows(words.offsets)
    remaining_words = np.repeat(counts, counts) - position

    shingles = splitmix64(hashes)
    for step in range(1, shingle_words):
        shingles = np.where(
            remaining_words > step,
            splitmix64(shingles + np.roll(hashes, -step)),
            shingles,
        )
    is_shingle_start = (remaining_words >= shingle_words) | (position == 0)
    shingles = shingles[is_shingle_start]
    offsets = lengths_to_offsets(is_shingle_start)[words.offsets]

    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_first_occurrence = (shingles != np.roll(shingles, 1)) | (
        position[is_shingle_start] == 0
    )
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def _compute_min_hashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of MinHash samples per set, salted by column index so that columns never collide."""
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    values = shingles.astype(np.uint32) | np.uint32(1)
    factors = splitmix64(np.arange(NUM_MIN_HASHES)).astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(values)
    minima = np.zeros((NUM_MIN_HASHES, len(is_nonempty)), np.uint64)
    minima[:, is_nonempty] = [
        np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
        for factor in factors
    ]
    return splitmix64(
        np.ascontiguousarray(minima.T) * np.uint64(NUM_MIN_HASHES)
        + np.arange(NUM_MIN_HASHES, dtype=np.uint64)
    )


def _build_odd_sketches(min_hashes: np.ndarray) -> np.ndarray:
    """Build the odd sketch of each row of MinHash samples, packed into 64-bit words."""
    bits = (min_hashes % np.uint64(SKETCH_BITS)).astype(
        np.int64
    ) + SKETCH_BITS * np.arange(len(min_hashes))[:, None]
    parity = (
        np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(min_hashes)).astype(
            np.uint8
        )
        & 1
    )
    return np.packbits(parity).view(np.int64).reshape(len(min_hashes), -1)


def _compute_signatures(
    texts: pa.Array, shingle_words: int, bands: int
) -> pa.StructArray:
    shingles, offsets = _compute_shingle_sets(texts, shingle_words)
    min_hashes = _compute_min_hashes(shingles, offsets)
    fields = {
        "n_shingles": pa.array(np.diff(offsets)),
        "fingerprint": pa.array(
            [
                xxhash.xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets)
            ]
        ),
        "bands": matrix_to_list_array(
            min_hashes.reshape(len(texts), bands, -1).sum(axis=2).view(np.int64)
        ),
        "sketch": matrix_to_list_array(_build_odd_sketches(min_hashes)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
