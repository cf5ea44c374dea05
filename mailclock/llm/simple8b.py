"""Vectorized Simple-8b encoding (Anh and Moffat, 2010) for batches of integer sequences.

The top 4 bits of a 64-bit word select the layout of its 60-bit payload, from sixty 1-bit ids to one
60-bit id. Selector 1 encodes a run of zeros. Selector 0 is an escape: it stores only the top 4 bits
of the id in the next word, so any 64-bit value can be encoded, including negative values.

Sequences are encoded in blocks of :data:`IDS_PER_BLOCK` ids, each starting on a word boundary. Blocks
can therefore be packed in parallel, and each can be decoded independently from its offset.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from mailclock.llm.batches import lengths_to_offsets, positions_in_rows, get_row_indices

IDS_PER_BLOCK = 512
PAYLOAD_BITS = np.uint64(60)
ESCAPE, SINGLE = 0, 15

# Ids per word and bits per id, indexed by selector.
SELECTOR_COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64
)


class PackedSequences(NamedTuple):
    """Encoded sequences. ``block_starts`` holds word offsets relative to the start of each block's sequence."""

    words: np.ndarray
    word_offsets: np.ndarray
    block_starts: np.ndarray
    block_offsets: np.ndarray


def pack(ids: np.ndarray, offsets: np.ndarray) -> PackedSequences:
    """Encode each sequence, greedily packing as many ids as possible into each word."""
    values = ids.astype(np.int64).view(np.uint64)
    block_offsets = lengths_to_offsets(-(-np.diff(offsets) // IDS_PER_BLOCK))
    row_indices = get_row_indices(block_offsets)
    starts = offsets[row_indices] + IDS_PER_BLOCK * positions_in_rows(block_offsets)
    stops = np.minimum(starts + IDS_PER_BLOCK, offsets[row_indices + 1])

    selectors = _densest_selectors(values, starts)
    word_starts = _find_word_starts(selectors, starts, stops)
    selectors = selectors[word_starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        base_indices = word_starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for field in range(SELECTOR_COUNTS[selector]):
            payload |= (
                values[base_indices + field] << SELECTOR_BIT_WIDTHS[selector] * field
            )
        words[word_indices] |= payload & _mask(PAYLOAD_BITS)

    overflow = values[word_starts] >> PAYLOAD_BITS
    escaped = np.flatnonzero(overflow)
    words = np.insert(words, escaped, overflow[escaped])
    word_starts = np.insert(word_starts, escaped, word_starts[escaped])
    word_offsets = np.searchsorted(word_starts, offsets)
    return PackedSequences(
        words,
        word_offsets,
        np.searchsorted(word_starts, starts) - word_offsets[row_indices],
        block_offsets,
    )


def unpack(
    words: np.ndarray, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode runs of complete blocks, one selector at a time, and return the ids and each run's offset into them."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    word_starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.zeros(word_starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        base_indices = word_starts[word_indices]
        payload = words[word_indices]
        for field in range(SELECTOR_COUNTS[selector]):
            values[base_indices + field] = payload >> SELECTOR_BIT_WIDTHS[
                selector
            ] * field & _mask(SELECTOR_BIT_WIDTHS[selector])
    escapes = np.flatnonzero(selectors == ESCAPE)
    values[word_starts[escapes]] |= words[escapes] << PAYLOAD_BITS
    return values.view(np.int64), word_starts[word_offsets]


def _mask(bits: np.uint64) -> np.uint64:
    return (np.uint64(1) << bits) - np.uint64(1)


def _densest_selectors(values: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most ids into a word starting there."""
    # Float rounding overestimates the bit width of some values above 2**53, but those need a full word anyway.
    bit_widths = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    # An oversized sentinel width at each block start prevents words from crossing block boundaries.
    lookahead_widths = np.append(
        bit_widths, np.full(SELECTOR_COUNTS.max(), 255, np.uint8)
    )
    lookahead_widths[block_starts] = 255

    selectors = np.full(len(values), SINGLE, np.uint8)
    window_size = 1
    for selector in range(SINGLE - 1, ESCAPE, -1):
        for step in range(window_size, SELECTOR_COUNTS[selector]):
            np.maximum(
                bit_widths, lookahead_widths[step : step + len(values)], out=bit_widths
            )
        window_size = SELECTOR_COUNTS[selector]
        fits = bit_widths <= int(SELECTOR_BIT_WIDTHS[selector])
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _find_word_starts(
    selectors: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the index of each word's first id, advancing all blocks by one word per iteration."""
    is_word_start = np.zeros(len(selectors), bool)
    while len(starts):
        is_word_start[starts] = True
        starts = starts + SELECTOR_COUNTS[selectors[starts]]
        starts, stops = starts[starts < stops], stops[starts < stops]
    return np.flatnonzero(is_word_start)
