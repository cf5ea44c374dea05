"""Filter texts with a cascade of rules that short-circuits on the first rejection.

Rule order affects the cost of filtering, but not which texts are kept. Each rule is timed on a
sample, and rules are ordered greedily by how many of the remaining texts they reject per second. The
cascade is one ``CASE`` expression, so later rules are not evaluated for a rejected text.
"""

from __future__ import annotations

from collections.abc import Sequence
from time import perf_counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.llm.text_measures import TextMetrics, count_matches
from mailclock.sources.scratch import checkpoint

# Timing differences below this many seconds are noise.
CLOCK_RESOLUTION = 0.005


class Rule(NamedTuple):
    """A named predicate that rejects a row when true. A null result does not reject."""

    name: str
    rejects: Column


class CascadeStep(NamedTuple):
    """A rule in a cascade, with its runtime on the sample in seconds and its rejection rate among remaining rows."""

    rule: Rule
    cost: float
    rejection: float


def build_prose_rules(
    text: Column | str = "text", measures: TextMetrics | None = None
) -> list[Rule]:
    """Build rules that accept ordinary prose in any language with space-delimited words.

    Pass :meth:`TextMetrics.stored` as ``measures`` to avoid recomputing metrics that are already columns.
    """
    metrics = measures or TextMetrics.of(text)
    word_count = metrics.n_words
    char_count = metrics.word_chars
    return [
        Rule("too_short", word_count < 10),
        Rule("repeated_phrases", 100 * metrics.n_repeat_words > 20 * word_count),
        Rule(
            "repeated_lines", 2 * metrics.n_dup_lines > count_matches(text, r"\n") + 1
        ),
        Rule("symbols", 100 * metrics.n_symbols > 20 * word_count),
        Rule(
            "word_length",
            (char_count < 2 * word_count) | (char_count > 15 * word_count),
        ),
        Rule("shouting", 2 * count_matches(text, r"\p{Lu}{2,}") > word_count),
        Rule("few_letters", 2 * count_matches(text, r"\p{L}+") < word_count),
    ]


def order_rules(
    documents: DataFrame,
    rules: Sequence[Rule],
    sample_rows: int = 1000,
    sample_by: str = "doc_id",
) -> list[CascadeStep]:
    """Order rules by rejection rate per unit cost, measured on a hash-based sample of about ``sample_rows`` rows.

    Rejection rates are computed over the rows that pass the earlier rules, so redundant rules are
    placed late. Rules that reject no additional rows are ordered cheapest first. Costs are
    wall-clock timings, so the order of similarly ranked rules may vary between runs.
    """
    is_sampled = (
        F.pmod(F.xxhash64(sample_by), F.lit(max(documents.count(), 1))) < sample_rows
    )
    sample = checkpoint(documents.filter(is_sampled).limit(2 * sample_rows))

    def time_predicate(predicate: Column) -> float:
        start_time = perf_counter()
        sample.select(predicate.alias("verdict")).write.format("noop").mode(
            "overwrite"
        ).save()
        return perf_counter() - start_time

    # This pass also warms up every rule's code before it is timed.
    reject_flags = F.array(*(F.coalesce(rule.rejects, F.lit(False)) for rule in rules))
    flag_counts = [
        tuple(row)
        for row in sample.groupBy(reject_flags.alias("verdicts")).count().collect()
    ]
    overhead = min(time_predicate(F.lit(False)) for _ in range(2))
    costs = {
        idx: max(time_predicate(rule.rejects) - overhead, CLOCK_RESOLUTION)
        for idx, rule in enumerate(rules)
    }

    steps = []
    while costs:
        num_remaining = sum(count for _, count in flag_counts) or 1
        reject_rates = {
            idx: sum(count for flags, count in flag_counts if flags[idx])
            / num_remaining
            for idx in costs
        }
        _, _, best_idx = min(
            (-reject_rates[idx] / cost, cost, idx) for idx, cost in costs.items()
        )
        steps.append(
            CascadeStep(rules[best_idx], costs.pop(best_idx), reject_rates[best_idx])
        )
        flag_counts = [
            (flags, count) for flags, count in flag_counts if not flags[best_idx]
        ]
    return steps


def apply_cascade(documents: DataFrame, steps: Sequence[CascadeStep]) -> DataFrame:
    """Add or replace ``kept`` and ``rejected_by`` (the name of the first rule to reject the row, or null).

    Rows are evaluated independently, including duplicates, and other columns pass through. With
    :func:`build_prose_rules`, a null or empty text is too short and a text exactly at a threshold passes.
    """
    rejected_by = F.when(F.lit(False), F.lit(None).cast("string"))
    for step in steps:
        rejected_by = rejected_by.when(step.rule.rejects, step.rule.name)
    return documents.withColumn("rejected_by", rejected_by).withColumn(
        "kept", F.col("rejected_by").isNull()
    )
