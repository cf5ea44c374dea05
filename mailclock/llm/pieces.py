"""Vectorised text encoding and decoding with a SentencePiece BPE model.

The distinct words in a slice of texts are concatenated into one array of symbols. Each round finds
every word's best-ranked pair with a segmented minimum, merges its leftmost occurrence in all words at
once and compacts the array, dropping words with no mergeable pair. The sentencepiece library is used
only to load the model file; the ids match those it would produce.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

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

SPACE_MARKER = "▁"
NO_PAIR = np.iinfo(np.int32).max
CODE_POINTS = 0x110000

# Vectorised rounds are quadratic in word length, so longer words use an equivalent heap-based merge.
MAX_ROUND_SYMBOLS = 256

TEXT_SLICE_BYTES = 1 << 22

# Each task caches the ids of the first distinct words it sees, up to this size. These include the frequent words.
KNOWN_WORD_BYTES = 1 << 22

# Words are merged in blocks small enough for their arrays to fit in the CPU cache.
WORD_BLOCK_BYTES = 1 << 17

PAIR_HASH_BITS = 20

# Control pieces decode to a byte that UTF-8 never uses. Any other invalid byte becomes U+FFFD.
CONTROL_BYTE = 0xFF
INVALID_BYTE_REPLACEMENTS = {
    0xDC00 + byte: "" if byte == CONTROL_BYTE else "�" for byte in range(0x80, 0x100)
}

# Detects models that normalise text, trim spaces, or lack the leading space or byte fallback.
PROBE_TEXT = "  The ﬁrst Ｗide\tline,  unbelievably <s> 2024\r\n\U000e0041 énd   "


class WordCache:
    """Cache of distinct words and their piece ids for a single model."""

    def __init__(self) -> None:
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def keep_first(self, words: pa.BinaryArray, ids: pa.ListArray) -> None:
        """Replace the cache with as many leading words as fit in :data:`KNOWN_WORD_BYTES`."""
        count = (
            int(
                np.searchsorted(
                    lengths_to_offsets(get_lengths(words)), KNOWN_WORD_BYTES, "right"
                )
            )
            - 1
        )
        self.words, self.ids = words[:count], ids[:count]


@dataclass(frozen=True)
class PieceModel:
    """BPE lookup tables, a few megabytes in size. A symbol is a piece id, or ``-1 - code point`` if out of vocabulary.

    Attributes:
        characters: A (code point, id) row for each single-character piece.
        pairs: The sorted keys ``left * size + right`` of the pairs whose concatenation is a piece.
        merged: The id of the merged piece for each pair.
        ranks: The merge priority of each piece, lowest first. Pieces with equal scores share a rank.
        byte_ids: The fallback piece id for each byte.
        surfaces: The decoded bytes of every piece, followed by the variants used at the start of a text.
    """

    characters: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    byte_ids: np.ndarray
    is_control: np.ndarray
    surfaces: pa.BinaryArray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a BPE model with byte fallback and no text normalisation. Raise ``ValueError`` for any other."""
        processor = SentencePieceProcessor(model_file=path)
        vocab_ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(SPACE_MARKER, " ")
            for piece in processor.id_to_piece(vocab_ids)
        ]
        is_control = np.array(processor.is_control(vocab_ids))
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])

        special = {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        special[byte_ids[CONTROL_BYTE]] = "�".encode()
        special[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        special |= dict.fromkeys(
            np.flatnonzero(is_control).tolist(), bytes([CONTROL_BYTE])
        )
        surfaces = [
            special.get(piece_id, piece.encode())
            for piece_id, piece in enumerate(pieces)
        ]
        start_surfaces = [
            special.get(piece_id, piece.removeprefix(" ").encode())
            for piece_id, piece in enumerate(pieces)
        ]

        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in special
        }
        splits = (
            (piece[:i], piece[i:], piece_id)
            for piece, piece_id in ids.items()
            for i in range(1, len(piece))
        )
        merges = sorted(
            (ids[a] * len(vocab_ids) + ids[b], piece_id)
            for a, b, piece_id in splits
            if a in ids and b in ids
        )
        model = cls(
            characters=np.array(
                [
                    (ord(piece), piece_id)
                    for piece, piece_id in ids.items()
                    if len(piece) == 1
                ]
            ),
            pairs=np.array([key for key, _ in merges], np.int64),
            merged=np.array([piece_id for _, piece_id in merges], np.int32),
            ranks=np.unique(
                -np.array(processor.get_score(vocab_ids)), return_inverse=True
            )[1].astype(np.int32),
            byte_ids=np.array(byte_ids, np.int32),
            is_control=is_control,
            surfaces=pa.array(surfaces + start_surfaces, pa.binary()),
        )
        spans_words = any(" " in piece.lstrip(" ") for piece in ids)
        if spans_words or model.encode(pa.array([PROBE_TEXT]))[
            0
        ].as_py() != processor.encode(PROBE_TEXT):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that leaves text as it is"
            )
        return model

    def encode(self, texts: pa.Array, known: WordCache | None = None) -> pa.ListArray:
        """Encode texts, which must not be null, as piece ids. ``known`` caches encoded words across calls."""
        known = known or WordCache()
        words, word_offsets = _pretokenize(texts)
        dict_encoded = pa.concat_arrays([known.words, words]).dictionary_encode()
        uncached = dict_encoded.dictionary[len(known.words) :]
        codes = dict_encoded.indices[len(known.words) :]
        blocks = iter_slices(
            get_lengths(uncached), WORD_BLOCK_BYTES, max_rows=WORD_BLOCK_BYTES
        )
        ids_by_code = pa.concat_arrays(
            [known.ids, *(self._encode_words(uncached[block]) for block in blocks)]
        )
        known.keep_first(dict_encoded.dictionary, ids_by_code)
        ids = ids_by_code.take(codes)
        return to_list_array(ids.flatten(), ids.offsets.to_numpy()[word_offsets])

    def decode(self, sequences: pa.Array) -> pa.StringArray:
        """Decode each list of ids to text. Raise ``ValueError`` for a null or out-of-vocabulary id."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(get_lengths(sequences))
        if ((ids < 0) | (ids >= len(self.ranks))).any():
            raise ValueError("a piece id is null or outside the vocabulary")
        non_control_idx = np.append(np.flatnonzero(~self.is_control[ids]), len(ids))
        first_idx = non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
        surface_idx = ids.copy()
        surface_idx[first_idx[first_idx < offsets[1:]]] += len(self.ranks)
        parts = self.surfaces.take(surface_idx)
        joined = to_binary_array(
            concat_bytes(parts), lengths_to_offsets(get_lengths(parts))[offsets]
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    data.decode(errors="surrogateescape").translate(
                        INVALID_BYTE_REPLACEMENTS
                    )
                    for data in joined.to_pylist()
                ]
            )

    @cached_property
    def _symbol_of(self) -> np.ndarray:
        """Lookup table from code point to symbol."""
        symbols = -1 - np.arange(CODE_POINTS, dtype=np.int32)
        symbols[self.characters[:, 0]] = self.characters[:, 1]
        return symbols

    @cached_property
    def _place_of(self) -> np.ndarray:
        """Lookup table from hash to candidate index in ``pairs``, or -1 on a hash collision."""
        hashes = _hash_pairs(self.pairs)
        indices = np.zeros(1 << PAIR_HASH_BITS, np.int32)
        indices[hashes] = np.where(
            np.bincount(hashes)[hashes] > 1, -1, np.arange(len(hashes))
        )
        return indices

    def __getstate__(self) -> dict[str, object]:
        """Exclude the two cached lookup tables from pickling; rebuilding them in tasks is faster than sending them."""
        return {
            name: table
            for name, table in vars(self).items()
            if not name.startswith("_")
        }

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        code_points = np.frombuffer(
            concat_bytes(words).tobytes().decode().encode("utf-32-le"), "<i4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(words.cast(pa.string())).to_numpy())
        symbols, keep_mask = self._merge(self._symbol_of.take(code_points), offsets)
        symbols, offsets = symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

        is_unknown = symbols < 0
        unknown_chars = pa.array(
            [chr(-1 - symbol) for symbol in symbols[is_unknown].tolist()], pa.string()
        )
        id_counts = np.ones(len(symbols), np.int64)
        id_counts[is_unknown] = get_lengths(unknown_chars)
        ids = np.repeat(symbols, id_counts)
        ids[ids < 0] = self.byte_ids[concat_bytes(unknown_chars)]
        return to_list_array(ids, lengths_to_offsets(id_counts)[offsets])

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's merge rank (:data:`NO_PAIR` if it cannot be merged) and merged piece id."""
        keys = left.astype(np.int64) * len(self.ranks) + right
        indices = self._place_of.take(_hash_pairs(keys)).astype(np.intp)
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = np.minimum(
            np.searchsorted(self.pairs, keys[collisions]), len(self.pairs) - 1
        )
        merged = self.merged.take(indices)
        return (
            np.where(
                (self.pairs.take(indices) == keys) & (right >= 0),
                self.ranks.take(merged),
                NO_PAIR,
            ),
            merged,
        )

    def _merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges. Each piece is stored at its first character's position, flagged in the returned mask."""
        symbols, keep_mask = symbols.copy(), np.ones(len(symbols), bool)
        lengths = np.diff(offsets)
        ranks, merged = self._look_up(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = NO_PAIR
        for word_idx in np.flatnonzero(lengths > MAX_ROUND_SYMBOLS):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            symbols[span], keep_mask[span] = self._merge_long_word(
                symbols[span].tolist()
            )
            ranks[span] = NO_PAIR

        positions = np.arange(len(symbols))
        while len(lengths):
            starts = lengths_to_offsets(lengths)[:-1]
            # With the position in the low bits, the minimum is the leftmost pair of the best rank.
            best = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ranks)), starts
            )
            has_pair = best >> 32 != NO_PAIR
            merge_idx, starts, stops = (
                best[has_pair] & 0xFFFFFFFF,
                starts[has_pair],
                (starts + lengths)[has_pair],
            )
            symbols[positions[merge_idx]] = merged[merge_idx]
            keep_mask[positions[merge_idx + 1]] = False

            ranks[merge_idx] = NO_PAIR
            before = merge_idx[merge_idx > starts] - 1
            after = merge_idx[merge_idx + 2 < stops]
            ranks[before], merged[before] = self._look_up(
                symbols[positions[before]], symbols[positions[before + 1]]
            )
            ranks[after], merged[after] = self._look_up(
                symbols[positions[after]], symbols[positions[after + 2]]
            )

            is_active = np.repeat(has_pair, lengths)
            is_active[merge_idx + 1] = False
            active = np.flatnonzero(is_active)
            positions = positions.take(active)
            ranks = ranks.take(active)
            merged = merged.take(active)
            lengths = lengths[has_pair] - 1
        return symbols, keep_mask

    def _merge_long_word(self, symbols: list[int]) -> tuple[list[int], list[bool]]:
        """Apply the same merges as :meth:`_merge` to one word, using a heap and a linked list of its symbols."""
        end = len(symbols)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        keep_mask = [True] * end
        heap, pair_cache = [], {}

        def push_pair(left: int) -> None:
            if left >= 0 and next_idx[left] < end:
                pair = symbols[left], symbols[next_idx[left]]
                if pair not in pair_cache:
                    pair_cache[pair] = tuple(
                        result.item()
                        for result in self._look_up(*np.array(pair)[:, None])
                    )
                if pair_cache[pair][0] != NO_PAIR:
                    heapq.heappush(heap, (pair_cache[pair][0], left, pair))

        for position in range(end):
            push_pair(position)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_idx[left]
            if (
                keep_mask[left]
                and right < end
                and pair == (symbols[left], symbols[right])
            ):
                symbols[left], keep_mask[right], next_idx[left] = (
                    pair_cache[pair][1],
                    False,
                    next_idx[right],
                )
                prev_idx[next_idx[left]] = left
                push_pair(prev_idx[left])
                push_pair(left)
        return symbols, keep_mask


def _hash_pairs(keys: np.ndarray) -> np.ndarray:
    """Hash each key to :data:`PAIR_HASH_BITS` bits using multiply-shift hashing."""
    return (
        keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        >> np.uint64(64 - PAIR_HASH_BITS)
    ).view(np.int64)


def _pretokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Prefix each non-empty text with a space and split before every run of spaces, a boundary no piece crosses."""
    texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
    texts = pc.if_else(
        pa.array(get_lengths(texts) > 0),
        pc.binary_join_element_wise(" ", texts, ""),
        texts,
    )
    data = concat_bytes(texts)
    offsets = lengths_to_offsets(get_lengths(texts))
    is_space = data == ord(" ")
    is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def encode_text(text: Column | str, model: PieceModel) -> Column:
    """Encode the full text as piece ids, without BOS or EOS. A null or empty text yields an empty array."""
    encode = partial(model.encode, known=WordCache())
    return map_slices(
        encode,
        sanitize_text(text),
        "array<int>",
        size=TEXT_SLICE_BYTES,
        max_rows=10_000,
    )


def decode_ids(ids: Column | str, model: PieceModel, with_ids: bool = False) -> Column:
    """Decode an array of piece ids to text. A null or empty array yields an empty string.

    Args:
        with_ids: Return a struct of the ``ids`` and their ``text``. If nothing else reads the result of
            :func:`encode_text`, Spark encodes and decodes in one Python worker, with no intermediate transfer.
    """

    def decode_with_ids(sequences: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [sequences, model.decode(sequences)], ["ids", "text"]
        )

    column = F.col(ids) if isinstance(ids, str) else ids
    if with_ids:
        return map_slices(
            decode_with_ids, column, "struct<ids: array<int>, text: string>"
        )
    return map_slices(model.decode, column, "string")


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``ids`` by encoding each row's ``text`` independently. Other columns pass through."""
    return documents.withColumn("ids", encode_text("text", model))
