"""Encoding many texts with a ``tokenizers`` file, doing the work for each distinct word once."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mailclock.llm.batches import (
    to_binary_array,
    to_list_array,
    concat_bytes,
    get_lengths,
    lengths_to_offsets,
    split_words,
)

IDS_TYPE = pa.list_(pa.int32())
MAX_CACHED_WORDS = 1 << 20

# The letters of ASCII and Latin-1, and the marks that are cut from the end of a word and encoded on their own.
PLAIN_WORD_PATTERN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
PUNCTUATION = '.,!?;:")#$%&*'

# Encodes differently word by word if a tokenizer notices white space, or cuts plain words in another way.
PROBE_TEXT = (
    " Two  spaces,\ta tab\r\nand it's 12 lines . ! ÉtéCamelCase?! Straße"
    + " word".join(PUNCTUATION)
)


class TextEncoder:
    """Turns arrays of texts into the library's own ids, without special tokens.

    If the tokenizer drops white space, a text's ids are those of its words and the marks after them,
    which the encoder remembers. Preparing a word costs the library several times as much as merging
    it, so plain words are spelled from a table of its prepared characters and go straight to its
    model. Any other tokenizer gets each text whole.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {code: self._prepared(chr(code)) for code in range(256)}
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], IDS_TYPE)

        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        could_miss_added = any(
            PLAIN_WORD_PATTERN.fullmatch(text) or set(text) & set(f"{PUNCTUATION} ")
            for text in added
        )
        agrees = self._encode_by_word(pa.array([PROBE_TEXT]))[
            0
        ].as_py() == self._encode(PROBE_TEXT)
        self._by_word = agrees and not could_miss_added

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._encode_by_word(texts)
            if self._by_word
            else pa.array(map(self._encode, texts.to_pylist()), IDS_TYPE)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts.cast(pa.string()))
        halves = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
        by_half = self._ids_of_words(halves.dictionary).take(halves.indices)
        ids = to_list_array(by_half.flatten(), by_half.offsets.to_numpy()[::2]).take(
            words.codes
        )
        return to_list_array(ids.flatten(), ids.offsets.to_numpy()[words.offsets])

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        wanted_as = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[wanted_as[wanted_as >= 0]] = np.flatnonzero(wanted_as >= 0)
        new = words.filter(places < 0)
        places[places < 0] = len(self._known_words) + np.arange(len(new))
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new)])
        if len(ids) <= MAX_CACHED_WORDS:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new]),
                ids,
            )
        return ids.take(places)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids = []
        offsets = [0]
        merge = self._tokenizer.model.tokenize
        for word in words.to_numpy(zero_copy_only=False):
            if PLAIN_WORD_PATTERN.fullmatch(word):
                ids += [token.id for token in merge(word.translate(self._spelling))]
            else:
                ids += self._encode(word)
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def _encode(self, text: str) -> list[int]:
        # A task has one core. Left alone, the library would start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _prepared(self, character: str) -> str:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = character if normalizer is None else normalizer.normalize_str(character)
        return (
            text
            if splitter is None
            else "".join(part for part, _ in splitter.pre_tokenize_str(text))
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.StringArray:
    """Each word in two halves. The second holds the :data:`MARKS` after a final ASCII letter, if there are any."""
    data = concat_bytes(words)
    offsets = lengths_to_offsets(get_lengths(words))
    stem_ends = offsets[:-1] + get_lengths(pc.ascii_rtrim(words, PUNCTUATION))
    last = data[stem_ends - 1] | 0x20
    cuts = np.repeat(offsets, 2)[1:]
    cuts[1::2] = np.where(
        (last >= ord("a")) & (last <= ord("z")), stem_ends, offsets[1:]
    )
    return to_binary_array(data, cuts).view(pa.string())
