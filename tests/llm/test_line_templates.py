import random
import re
from collections import defaultdict
from itertools import combinations

from mailclock.llm.line_templates import find_recurring_lines
from tests.llm.corpus import (
    make_corpus,
    generate_words,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.support import rows


def get_line_templates(line):
    tokens = split_words(line)
    masked = [None if re.search(r"[0-9]|.@.|://", token) else token for token in tokens]
    n_words = len(masked) - masked.count(None)
    tokens = masked if 2 * n_words >= len(tokens) else tokens
    suffix = tokens[2:]
    segments = [
        (i, *suffix[len(suffix) * i // 4 : len(suffix) * (i + 1) // 4])
        for i in range(4)
    ]
    segment_subsets = combinations(segments, 4 - min(max(n_words - 4, 0), 2))
    return [
        (len(tokens), *tokens[:2], fixed_segments)
        for fixed_segments in segment_subsets
        if tokens
    ]


def brute_force(texts, min_texts):
    texts_by_template = defaultdict(set)
    for text in texts:
        for line in text.split("\n"):
            for template in get_line_templates(line):
                texts_by_template[template].add(text)
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if all(
                len(texts_by_template[template]) < min_texts
                for template in get_line_templates(line)
            )
        ]
        yield doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines)


def test_matches_brute_force_on_random_lines(spark):
    rng = random.Random(5)

    def generate_line():
        return " ".join(
            rng.choices(["a", "a", "a", "A", "A", "7", "x9"], k=rng.randrange(12))
        )

    texts = ["\n".join(generate_line() for _ in range(8)) for _ in range(400)]
    expected = list(brute_force(texts, 4))
    assert (
        rows(
            find_recurring_lines(
                make_corpus(spark, enumerate(texts)), min_texts=4
            ).dropped()
        )
        == expected
    )
    assert 500 < sum(n_dropped for *_, n_dropped in expected) < 2500


def test_variable_fields_become_wildcards(spark):
    names = generate_words(6, 1)
    sections = generate_words(6, 2)
    texts = [
        f"Page {i} of 12\n{generate_text(30, i)}\n\nPosted by {name} in the {section} section of this site"
        for i, (name, section) in enumerate(zip(names, sections))
    ]
    result = find_recurring_lines(make_corpus(spark, enumerate(texts)))
    assert rows(result.templates()) == [
        ("Page <*> of 12", 6),
        ("Posted by <*> in the <*> section of this site", 6),
    ]
    cleaned = [(doc_id, f"{generate_text(30, doc_id)}\n", 2) for doc_id in range(6)]
    assert rows(result.dropped()) == cleaned
    assert rows(result.dropped(keep_first=True)) == [(0, texts[0], 0), *cleaned[1:]]


def test_single_token_lines_require_exact_match(spark):
    # The footers and links are synthetic.
    footer = "Advertisement\nhttps://example.com/terms\n版权所有"
    bodies = [
        f"{generate_text(9, i)}\n\n \n{i}\nhttps://example.com/{i}" for i in range(5)
    ]
    result = find_recurring_lines(
        make_corpus(spark, enumerate(f"{body}\n{footer}" for body in bodies))
    )
    assert rows(result.dropped()) == [
        (doc_id, body, 3) for doc_id, body in enumerate(bodies)
    ]


def test_duplicate_long_passage_is_kept_only_in_first_text(spark):
    passage = f"{generate_text(50, 1)} 1999"
    shorter = generate_text(50, 2)
    common = generate_text(60, 3)
    first = f"{passage}\n{shorter}"
    similar = passage.replace("1999", "2000")
    records = [
        (None, f"{passage}\nunnumbered"),
        (1, first),
        (2, f"{shorter}\n{passage}"),
        (3, first),
        (4, similar),
    ]
    records += [(doc_id, f"{common}\n{doc_id}") for doc_id in range(5, 10)]
    result = find_recurring_lines(make_corpus(spark, records))
    expected_rare = [(1, first, 0), (2, shorter, 1), (3, first, 0), (4, similar, 0)]
    expected_common = [(doc_id, str(doc_id), 1) for doc_id in range(5, 10)]
    assert rows(result.dropped()) == [
        (None, "unnumbered", 1),
        *expected_rare,
        *expected_common,
    ]
    assert rows(result.dropped(keep_first=True)) == [
        (*records[0], 0),
        *expected_rare,
        (*records[5], 0),
        *expected_common[1:],
    ]


def test_template_frequency_counts_only_distinct_texts(spark):
    texts = ["a copied text"] * 9 + ["the same refrain\n" * 9]
    texts += [
        f"{generate_text(9, i)}\njust four times\n{i} {i + 1} {i + 2}" for i in range(4)
    ]
    texts += [f"{i} {i} {i}" for i in range(9)]
    result = find_recurring_lines(make_corpus(spark, enumerate(texts))).dropped()
    assert rows(result) == [(doc_id, text, 0) for doc_id, text in enumerate(texts)]


def test_handles_edge_case_rows(spark):
    footer = "All rights reserved."
    long_text = "\n".join(f"{word}\n{footer}" for word in generate_words(50_000, 1))
    records = [
        (None, f"x\n{footer}"),
        (1, None),
        (2, ""),
        (3, footer),
        (3, footer),
        (3, "other text"),
        (4, long_text),
    ]
    documents = with_extra_columns(
        make_corpus(spark, records), "found", "text_hash", "n_dropped_lines"
    )
    result = find_recurring_lines(documents, min_texts=3).dropped()
    assert result.columns == documents.columns
    assert rows(result, "doc_id", "text", "n_dropped_lines") == [
        (None, "x", 1),
        (1, None, 0),
        (2, "", 0),
        (3, "", 1),
        (3, "", 1),
        (3, "other text", 0),
        (4, "\n".join(generate_words(50_000, 1)), 50_000),
    ]
    assert rows(result.select("found", "text_hash").distinct()) == [("mine", "mine")]


def test_empty_corpus_returns_no_templates(spark):
    result = find_recurring_lines(make_corpus(spark, []))
    assert rows(result.dropped()) == rows(result.templates()) == []
