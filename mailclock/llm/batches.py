"""Working on many texts at once inside a task, as flat NumPy arrays with offsets.

Row ``i`` of such a pair is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Working arrays are some tens of times larger than their input, so input is taken in slices of this size.
SLICE_SIZE = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_lengths(rows: pa.Array) -> np.ndarray:
    """The elements of each list, or the bytes of each string; 0 for null."""
    lengths = (
        pc.list_value_length(rows)
        if pa.types.is_nested(rows.type)
        else pc.binary_length(rows)
    )
    return lengths.fill_null(0).to_numpy()


def concat_bytes(strings: pa.Array) -> np.ndarray:
    """The bytes of all strings, end to end."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    first, last = np.frombuffer(
        offsets, np.int64, len(strings) + 1, 8 * strings.offset
    )[[0, -1]]
    return np.frombuffer(data or b"", np.uint8)[first:last]


def get_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the row that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_rows(offsets: np.ndarray) -> np.ndarray:
    """For each value, its place in its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The rows as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The rows of a byte array as an Arrow array of binary strings."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """One list for each row of a matrix."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def iter_slices(
    lengths: np.ndarray, size: int = SLICE_SIZE, max_rows: int = 1024
) -> Iterator[slice]:
    """Consecutive rows that add up to ``size`` at most. A larger row is a slice of its own, and is never cut."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        fitting = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_slices(
    function: Callable[[pa.Array], pa.Array],
    column: Column,
    returns: str,
    **limits: int
) -> Column:
    """Apply an array function to a column of strings or lists, in :func:`slices` of bounded size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in iter_slices(get_lengths(batch), **limits):
                yield function(batch[part])

    return F.arrow_udf(apply, returns)(column)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers in which every input bit affects every output bit (SplitMix64)."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


class DictionaryEncodedWords(NamedTuple):
    """The words of some texts, as places in a vocabulary, so that work on a word is done once."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    filled = get_lengths(flat) > 0
    coded = flat.filter(filled).dictionary_encode()
    return DictionaryEncodedWords(
        coded.dictionary,
        coded.indices.to_numpy(),
        lengths_to_offsets(filled)[lengths_to_offsets(get_lengths(parts))],
    )
