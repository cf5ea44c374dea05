import random
from collections import Counter

from pyspark.sql import functions as F

from mailclock.llm.quality_rules import (
    Rule,
    CascadeStep,
    apply_cascade,
    order_rules,
    build_prose_rules,
)
from mailclock.llm.text_measures import TextMetrics
from tests.llm.corpus import (
    make_corpus,
    generate_words,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.support import get_executed_plan, rows


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_steps(rules):
    return [CascadeStep(rule, 0, 0) for rule in rules]


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \n \n",
        "a b c d",
        "a " * 5,
        "a " * 6,
        "x\r\nx\nx\n\n",
        "𓀀 <\x0b>\x1c",
        generate_text(9, 1) * 30_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t"], k=rng.randrange(80)))
        for _ in range(300)
    ]
    metrics_df = make_corpus(spark, enumerate(texts)).select(
        "doc_id", *TextMetrics.of("text")
    )
    assert rows(metrics_df) == [
        (doc_id, *brute_force_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_rejects_matching_low_quality_text(spark):
    # The low-quality samples are synthetic.
    words = generate_words(50, 1)
    cases = [
        (generate_text(10, 1), None),
        (" ".join(words[:45] + words[:5]), None),
        (None, "too_short"),
        ("", "too_short"),
        (generate_text(9, 1), "too_short"),
        (" ".join(words[:44] + words[:5]), "repeated_phrases"),
        (f"{generate_text(50, 1)}\nagain\nagain\nagain\nagain", "repeated_lines"),
        (" | ".join(words), "symbols"),
        (" ".join(word * 5 for word in words), "word_length"),
        (generate_text(50, 1).upper(), "shouting"),
        (" ".join(map(str, range(100, 150))), "few_letters"),
    ]
    documents = make_corpus(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    result_df = apply_cascade(documents, make_steps(build_prose_rules()))
    assert rows(result_df, "doc_id", "rejected_by") == [
        (doc_id, rule) for doc_id, (_, rule) in enumerate(cases)
    ]
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("Python", "Arrow", "Pandas", "Exchange")
    )
    reordered_df = apply_cascade(documents, order_rules(documents, build_prose_rules()))
    assert rows(reordered_df, "doc_id", "kept") == [
        (doc_id, rule is None) for doc_id, (_, rule) in enumerate(cases)
    ]


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    documents = make_corpus(spark, [(i, generate_text(20, i)) for i in range(400)])
    doc_id = F.col("doc_id")
    expensive_predicate = F.sha2(F.repeat("text", 8000), 512) != ""
    rules = [
        Rule("never", doc_id < 0),
        Rule("costly", expensive_predicate & (doc_id >= 190)),
        Rule("cheap", doc_id < 200),
    ]
    steps = order_rules(documents, rules)
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("cheap", 0.5),
        ("costly", 1),
        ("never", 0),
    ]
    assert steps[1].cost > steps[0].cost


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("short", F.length("text") < 5),
        Rule("trap", F.raise_error("text").isNull()),
    ]
    assert rows(
        apply_cascade(make_corpus(spark, [(1, "a")]), make_steps(rules)), "rejected_by"
    ) == [("short",)]


def test_cascade_handles_edge_cases(spark):
    records = [(None, generate_text(20, 1))] * 2 + [
        (1, None),
        (2, generate_text(100_000, 2)),
    ]
    documents = with_extra_columns(
        make_corpus(spark, records), "kept", "verdicts", "count"
    )
    rules = [*build_prose_rules(), Rule("undecided", F.lit(None).cast("boolean"))]
    result_df = apply_cascade(documents, order_rules(documents, rules))
    assert rows(result_df, "doc_id", "kept") == [
        (None, True),
        (None, True),
        (1, False),
        (2, True),
    ]
    assert rows(result_df, "count") == [("mine",)] * 4
    assert (
        rows(apply_cascade(documents, order_rules(documents, [])), "kept")
        == [(True,)] * 4
    )
    empty_df = make_corpus(spark, [])
    assert rows(apply_cascade(empty_df, order_rules(empty_df, rules))) == []
