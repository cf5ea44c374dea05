"""Exact full-text metrics as SQL expressions that require no shuffle. Null text is treated as empty."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailclock.llm.columns import WORD_PATTERN, let, sanitize_text, word_count

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


class TextMetrics(NamedTuple):
    """Text metrics used by the quality rules.

    Attributes:
        n_words: Number of words, delimited by ASCII whitespace.
        word_chars: Number of code points in words.
        n_symbols: Number of characters matching :data:`SYMBOL_PATTERN`.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words covered by an n-gram of :data:`REPEAT_WINDOW` words that occurs more than once.
    """

    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def of(cls, text: Column | str) -> TextMetrics:
        """Build lazily evaluated expressions that compute each metric from the text."""
        sanitized = sanitize_text(text)
        word_chars = F.length(sanitized) - count_matches(text, WHITESPACE_PATTERN)
        return cls(
            word_count(text),
            word_chars,
            count_matches(text, SYMBOL_PATTERN),
            _count_duplicate_lines(sanitized),
            _count_repeated_words(sanitized),
        )

    @classmethod
    def stored(cls) -> TextMetrics:
        """Return references to a DataFrame's precomputed metric columns."""
        return cls(*map(F.col, cls._fields))


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of a regular expression in the text."""
    return F.regexp_count(sanitize_text(text), F.lit(pattern)).cast("long")


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).cast(
        "long"
    )


def _index_range(count: Column) -> Column:
    """Return the indices in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _count_repeated_words(text: Column) -> Column:
    """Count words covered by repeated n-grams. Compares 64-bit hashes, assuming no collisions within one text."""

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = _index_range(F.size(word_hashes) - REPEAT_WINDOW + 1)
        return F.transform(
            starts,
            lambda start: F.xxhash64(F.slice(word_hashes, start + 1, REPEAT_WINDOW)),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        """Return the start positions of duplicate n-grams, which are adjacent after sorting."""
        duplicate_indices = F.filter(
            _index_range(F.size(sorted_ngrams) - 1),
            lambda i: sorted_ngrams[i]["window"] == sorted_ngrams[i + 1]["window"],
        )
        return F.flatten(
            F.transform(
                duplicate_indices,
                lambda i: F.array(
                    sorted_ngrams[i]["start"], sorted_ngrams[i + 1]["start"]
                ),
            )
        )

    def count_covered_words(starts: Column) -> Column:
        """Count the words covered by n-grams at ascending ``starts``, without double-counting overlaps."""
        return F.aggregate(
            _index_range(F.size(starts) - 1),
            F.lit(REPEAT_WINDOW),
            lambda acc, i: acc
            + F.least(starts[i + 1] - starts[i], F.lit(REPEAT_WINDOW)),
        )

    def count_words_in_duplicates(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        starts = F.sort_array(let(F.sort_array(indexed_ngrams), find_duplicate_starts))
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams),
            let(starts, count_covered_words),
        ).otherwise(0)

    word_hashes = F.transform(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )
    return let(let(word_hashes, hash_ngrams), count_words_in_duplicates).cast("long")
