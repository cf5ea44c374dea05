"""Remove lines that match a template recurring across documents, such as footers and log lines.

Lines are parsed with a fixed-depth tree, as in log parsing (He et al., 2017): first by token
count, then by leading tokens. Tokens that look like values, because they contain a digit, an email
address or a URL, are masked as wildcards up front.

The lines in each leaf are then generalised further. The tokens after the leading ones are split
into four equal parts, and lines that differ in at most two given parts share a template. Log
parsers cluster a leaf's lines sequentially. Here each line emits a few candidate templates, which
are then counted, so a leaf of any size is distributed across the cluster and the result does not
depend on line order.

Long lines are also treated as passages. Two texts are unlikely to share one verbatim by chance, so
a passage is kept in the first text that contains it and treated as a duplicate in all later ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.llm.batches import (
    to_list_array,
    hash_strings,
    get_lengths,
    map_slices,
    lengths_to_offsets,
    positions_in_rows,
    splitmix64,
    split_words,
)
from mailclock.llm.columns import WORD_PATTERN, let, unique_column_name, sanitize_text
from mailclock.operators.skew import join_facts
from mailclock.sources.scratch import materialize

VALUE_TOKEN_PATTERN = r"[0-9]|.@.|://"
WILDCARD = "<*>"
PART_COLUMNS = ("part_0", "part_1", "part_2", "part_3")
VARIABLE_PARTS = 2

# A line gets one variable part per word beyond this count, so short sentences stay distinct.
FIXED_WORDS = 4

# Lines with more than this many tokens are treated as passages.
PASSAGE_TOKENS = 50

PARSED_LINE_SCHEMA = f"line_no: int, leaf: long, passage: long, freedom: int, {', '.join(f'{part}: int' for part in PART_COLUMNS)}"


@dataclass(frozen=True)
class RecurringLines:
    """The lines of a corpus that match a recurring template.

    Attributes:
        documents: The input corpus.
        matches: One row per line and recurring template it matches: ``doc_id``, ``text_hash``,
            zero-based ``line_no``, ``template_id``, and the template's ``n_texts`` and ``first_doc_id``.
            A repeated passage also counts as a template, but has no rows for its first text.
    """

    documents: DataFrame
    matches: DataFrame

    def dropped(
        self, keep_first: bool = False, count_as: str = "n_dropped_lines"
    ) -> DataFrame:
        """Return every row of the corpus with matched lines removed and counted in the column ``count_as``.

        Other lines, including blank ones, and other columns are unchanged. A null text stays null, and
        a text with every line removed becomes empty. With ``keep_first``, a line is kept unless one of
        its templates also occurs in a document with a smaller ``doc_id``.
        """
        matches = (
            self.matches.filter("doc_id > first_doc_id") if keep_first else self.matches
        )
        temp_col = unique_column_name(self.documents, "found")
        matches_per_text = matches.groupBy("doc_id", "text_hash").agg(
            F.collect_set("line_no").alias("line_nos")
        )
        matched_line_nos = F.col(temp_col)["line_nos"]

        def remove_matched_lines(lines: Column) -> Column:
            remaining_line_nos = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), matched_line_nos
            )
            return F.array_join(
                F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        text = F.when(matched_line_nos.isNull(), F.col("text")).otherwise(
            let(F.split("text", "\n"), remove_matched_lines)
        )
        n_dropped = F.coalesce(F.array_size(matched_line_nos), F.lit(0)).cast("long")
        return (
            self._beside_texts(matches_per_text, temp_col, "left")
            .withColumns({"text": text, count_as: n_dropped})
            .drop(temp_col)
        )

    def templates(self) -> DataFrame:
        """Return each ``template`` as a string, with :data:`WILDCARD` where its lines differ, and its ``n_texts``."""
        temp_col = unique_column_name(self.documents, "found")
        match_set = F.collect_set(F.struct("line_no", "template_id", "n_texts")).alias(
            "fits"
        )
        joined = self._beside_texts(
            self.matches.groupBy("doc_id", "text_hash").agg(match_set),
            temp_col,
            "inner",
        )

        def add_line_text(lines: Column) -> Column:
            return F.transform(
                F.col(temp_col)["fits"],
                lambda match: match.withField("line", lines[match["line_no"]]),
            )

        lines = joined.select(F.inline(let(F.split("text", "\n"), add_line_text)))
        tokens = lines.select(
            "template_id",
            "n_texts",
            F.posexplode(F.regexp_extract_all("line", F.lit(WORD_PATTERN), 0)),
        )
        token_or_wildcard = F.when(
            F.min("col") == F.max("col"), F.min("col")
        ).otherwise(WILDCARD)
        template_tokens = tokens.groupBy("template_id", "n_texts", "pos").agg(
            token_or_wildcard.alias("field")
        )
        template_text = F.array_join(
            F.sort_array(F.collect_list(F.struct("pos", "field")))["field"], " "
        )
        rendered_templates = template_tokens.groupBy("template_id", "n_texts").agg(
            template_text.alias("template")
        )
        return rendered_templates.groupBy("template").agg(
            F.max("n_texts").alias("n_texts")
        )

    def _beside_texts(
        self, per_text_df: DataFrame, struct_col: str, how: str
    ) -> DataFrame:
        """Join ``per_text_df`` to the corpus on ``doc_id`` and text hash, as the struct column ``struct_col``."""
        join_condition = [
            F.col("doc_id").eqNullSafe(F.col(struct_col)["doc_id"]),
            F.xxhash64("text") == F.col(struct_col)["text_hash"],
        ]
        return self.documents.join(
            per_text_df.select(F.struct("*").alias(struct_col)), join_condition, how
        )


def find_recurring_lines(
    documents: DataFrame,
    min_texts: int = 5,
    leading_tokens: int = 2,
    min_tokens: int = 1,
) -> RecurringLines:
    """Find the lines whose template occurs in at least ``min_texts`` distinct texts.

    Lines are split on ``\\n`` and tokens on ASCII whitespace; matching is case-sensitive. Lines with
    fewer than ``min_tokens`` tokens, by default only blank ones, are ignored. In a line that is mostly
    values, such as a row of numbers or a bare URL, the values are the content and are not masked.

    A line of more than :data:`PASSAGE_TOKENS` tokens also matches if an earlier text has a line with
    exactly the same tokens. Texts are ordered by their smallest ``doc_id``, nulls last, then by hash.

    Repeats within a text count once. So do duplicate rows and exact copies of a text, which would
    otherwise all be emptied. Null and empty texts have no lines. A null ``doc_id`` is treated like
    any other, except that for ``keep_first`` it sorts neither before nor after another id.
    """
    if min_texts < 2 or leading_tokens < 1 or min_tokens < 1:
        raise ValueError(
            "min_texts must be at least 2, and leading_tokens and min_tokens at least 1"
        )
    parse = partial(_parse_lines, leading_tokens=leading_tokens, min_tokens=min_tokens)
    parsed = map_slices(
        parse, sanitize_text("text"), f"array<struct<{PARSED_LINE_SCHEMA}>>"
    )
    lines = materialize(
        documents.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), F.inline(parsed)
        )
    )

    frequent_leaves = (
        lines.groupBy("leaf").count().filter(F.col("count") >= min_texts).select("leaf")
    )
    candidates = join_facts(lines, frequent_leaves, ["leaf"], "left_semi").select(
        "doc_id",
        "text_hash",
        "line_no",
        F.explode(_candidate_template_ids()).alias("template_id"),
    )
    template_stats = candidates.groupBy("template_id").agg(
        F.count_distinct("text_hash").alias("n_texts"),
        F.min("doc_id").alias("first_doc_id"),
    )
    recurring_templates = template_stats.filter(F.col("n_texts") >= min_texts)
    matches = join_facts(candidates, recurring_templates, ["template_id"], "inner")
    return RecurringLines(
        documents, matches.unionByName(_find_repeated_passages(lines))
    )


def _find_repeated_passages(lines: DataFrame) -> DataFrame:
    """Return matches for passages outside their first text, so exact copies of that text stay identical."""
    passage_lines = lines.filter(F.col("passage").isNotNull()).select(
        "doc_id", "text_hash", "line_no", F.col("passage").alias("template_id")
    )
    passage_stats = passage_lines.groupBy("template_id").agg(
        F.count_distinct("text_hash").alias("n_texts"),
        F.min("doc_id").alias("first_doc_id"),
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash"))["text_hash"].alias(
            "first_text"
        ),
    )
    repeated = join_facts(
        passage_lines,
        passage_stats.filter(F.col("n_texts") > 1),
        ["template_id"],
        "inner",
    )
    return repeated.filter(F.col("text_hash") != F.col("first_text")).drop("first_text")


def _candidate_template_ids() -> Column:
    """Return a parsed line's template ids, one for each way to wildcard ``freedom`` of its parts."""

    def build_template_ids(n_wildcards: int) -> Column:
        fixed_part_sets = combinations(PART_COLUMNS, len(PART_COLUMNS) - n_wildcards)
        return F.array(
            *(
                F.xxhash64("leaf", F.lit(",".join(fixed_parts)), *fixed_parts)
                for fixed_parts in fixed_part_sets
            )
        )

    return F.coalesce(
        *(
            F.when(F.col("freedom") == n, build_template_ids(n))
            for n in range(VARIABLE_PARTS + 1)
        )
    )


def _hash_prefix_sums(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return prefix sums of position-dependent token hashes, so a token range's hash is the difference of two sums."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(splitmix64(hashes + positions), out=prefix_sums[1:])
    return prefix_sums


def _parse_lines(texts: pa.Array, leading_tokens: int, min_tokens: int) -> pa.ListArray:
    """Parse each text into one :data:`PARSED_LINE_SCHEMA` struct per line with at least ``min_tokens`` tokens."""
    lines = pc.split_pattern(texts, "\n")
    tokens = split_words(lines.flatten())
    starts = tokens.offsets[:-1]
    n_tokens = np.diff(tokens.offsets)

    is_value = pc.match_substring_regex(
        tokens.vocabulary, VALUE_TOKEN_PATTERN
    ).to_numpy(zero_copy_only=False)[tokens.codes]
    n_words = n_tokens - np.diff(lengths_to_offsets(is_value)[tokens.offsets])
    hashes = hash_strings(tokens.vocabulary)[tokens.codes]
    positions = positions_in_rows(tokens.offsets).view(np.uint64)
    exact_line_hashes = np.diff(_hash_prefix_sums(hashes, positions)[tokens.offsets])
    hashes[is_value & np.repeat(2 * n_words >= n_tokens, n_tokens)] = 0

    prefix_sums = _hash_prefix_sums(hashes, positions)
    n_leading = np.minimum(n_tokens, leading_tokens)
    boundary_sums = [
        prefix_sums[
            starts + n_leading + (n_tokens - n_leading) * part // len(PART_COLUMNS)
        ]
        for part in range(len(PART_COLUMNS) + 1)
    ]

    line_offsets = lengths_to_offsets(get_lengths(lines))
    fields = {
        "line_no": positions_in_rows(line_offsets).astype(np.int32),
        "leaf": (
            splitmix64(boundary_sums[0] - prefix_sums[starts])
            + n_tokens.view(np.uint64)
        ).view(np.int64),
        "passage": np.ma.array(
            exact_line_hashes.view(np.int64), mask=n_tokens <= PASSAGE_TOKENS
        ),
        "freedom": np.clip(n_words - FIXED_WORDS, 0, VARIABLE_PARTS).astype(np.int32),
        **dict(zip(PART_COLUMNS, np.diff(boundary_sums, axis=0).astype(np.int32))),
    }
    has_min_tokens = n_tokens >= min_tokens
    parsed = pa.StructArray.from_arrays(
        [values[has_min_tokens] for values in fields.values()], list(fields)
    )
    return to_list_array(parsed, lengths_to_offsets(has_min_tokens)[line_offsets])
