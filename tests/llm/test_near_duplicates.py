import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailclock.llm import near_duplicates, odd_sketches
from mailclock.llm.components import connected_components
from mailclock.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from mailclock.operators.skew import BROADCAST_SETTING
from tests.llm.corpus import (
    make_corpus,
    generate_words,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.support import rows, settings


def brute_force_clusters(texts, shingle_words):
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(words, edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("shingle_words", "edits", "block_load"), [(2, 2, 1 << 20), (5, 1, 30_000)]
)
def test_clusters_near_threshold_match_brute_force(
    spark, shingle_words, edits, block_load
):
    rng = random.Random(shingle_words)
    texts = [
        apply_random_edits(generate_words(60, seed), edits, rng)
        for seed in range(3)
        for _ in range(70)
    ]
    chain_words = generate_words(400, 7)
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)
    ] + texts[:20]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts, shingle_words)
    with settings(
        spark, {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result = find_near_duplicate_groups(
            make_corpus(spark, enumerate(texts)), shingle_words, block_load=block_load
        )
        assert rows(result) == expected
    assert 3 < sum(is_canonical for *_, is_canonical in expected) < 200


@pytest.fixture
def dealt(monkeypatch):
    """Capture the rows that ``_tiles`` distributes for blockwise comparison."""
    captured = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: captured.append(original_tiles(*args)) or captured[0],
    )
    return captured


def test_variants_similar_only_to_original_skip_pairwise_comparison(spark, dealt):
    original = generate_words(100, 1)
    rng = random.Random(0)
    texts = [
        *(apply_random_edits(original, 5, rng) for _ in range(400)),
        " ".join(original),
    ]
    assert (
        rows(
            find_near_duplicate_groups(make_corpus(spark, enumerate(texts)), 2),
            "component_id",
        )
        == [(0,)] * 401
    )
    assert dealt[0].isEmpty()


def test_shared_passage_avoids_all_pairs_comparison_without_missing_matches(
    spark, dealt
):
    passage = generate_text(100, 1)
    suffixes = [
        [f"own{doc_id}-{position}" for position in range(13 + doc_id % 20)]
        for doc_id in range(600)
    ]
    suffixes += [
        suffixes[5][:-1],
        suffixes[19][:-1],
        suffixes[30][:11],
        ["short"] * 3,
        [f"few{position}" for position in range(10)],
    ]
    texts = [" ".join([passage, *suffix]) for suffix in suffixes]
    result = find_near_duplicate_groups(
        make_corpus(spark, enumerate(texts)), 2, block_load=30_000
    )
    assert rows(result) == brute_force_clusters(texts, 2)
    assert dealt[0].count() < 3 * len(texts)


def test_handles_edge_case_texts_and_exact_threshold(spark):
    long_doc_words = generate_words(200_000, 1)
    unique_words = [f"w{i}" for i in range(101)]
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE ",
        "É",
        "é",
        "a b",
        "A\nB",
        "b a",
        "a b",
    ]
    texts += [" ".join(long_doc_words), " ".join(long_doc_words[9000:])]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:81]),
        " ".join(unique_words[21:]),
    ]
    documents = with_extra_columns(
        make_corpus(spark, enumerate(texts)), "pivot", "kept", "signature"
    )
    result = rows(find_near_duplicate_groups(documents, shingle_words=2))
    assert result == brute_force_clusters(texts, 2)
    assert [label for _, _, label, _ in result[-5:]] == [12, 12, 14, 14, 16]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    first = generate_text(40, 1)
    second = generate_text(40, 2)
    third = generate_text(40, 3)
    records = [
        (None, first),
        (3, first),
        (3, first),
        (4, first),
        (4, third),
        (5, second),
        (6, second + " more"),
    ]
    documents = with_extra_columns(
        make_corpus(spark, [*records, (7, None), (7, None)]),
        "kept",
        "copy",
        "count",
        "text_hash",
    )
    documents = documents.withColumn("tags", F.create_map(F.lit("id"), "doc_id"))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    expected = [
        (None, first),
        (3, first),
        (4, third),
        (5, second),
        (7, None),
        (7, None),
    ]
    assert rows(deduplicated, "doc_id", "text", "kept", "copy") == [
        (*row, "mine", "mine") for row in expected
    ]


def test_duplicate_rows_do_not_multiply_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_with_both_sides = near_duplicates._with_both_sides

    def spy_with_both_sides(*args):
        pairs = original_with_both_sides(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "_with_both_sides", spy_with_both_sides)
    text = generate_text(40, 1)
    documents = make_corpus(
        spark, [(1, text), (2, text + " more"), (3, generate_text(40, 2))] * 12
    )
    expected = [(1, 1)] * 12 + [(2, 1)] * 12 + [(3, 3)] * 12
    assert (
        rows(find_near_duplicate_groups(documents), "doc_id", "component_id")
        == expected
    )
    assert pair_counts == [1, 1]


def test_empty_corpus_returns_no_groups(spark):
    assert rows(find_near_duplicate_groups(make_corpus(spark, []))) == []


def test_sketch_distances_reflect_jaccard_similarity(spark):
    word_lists = [[f"w{pair_id}-{i}" for i in range(500)] for pair_id in range(60)]
    texts = [
        " ".join(window) for words in word_lists for window in (words[:450], words[50:])
    ]
    sketch_df = make_corpus(spark, enumerate(texts)).select(
        "doc_id", odd_sketches.signature("text", 1, 64)["sketch"]
    )
    sketches = np.array([sketch for _, sketch in rows(sketch_df)])
    distances = odd_sketches.sketch_distances(sketches[::2], sketches[1::2])
    assert distances.diagonal().mean() == pytest.approx(
        odd_sketches.expected_distance(0.8), rel=0.04
    )
    assert (
        (distances <= odd_sketches.max_distance(0.8)) == np.eye(60, dtype=bool)
    ).all()
    distance_col = odd_sketches.sketch_distance(
        *(F.lit(sketch.tolist()) for sketch in sketches[:2])
    )
    assert spark.range(1).select(distance_col).first()[0] == distances[0, 0]


def test_connected_components_on_path_and_star_graphs(spark):
    shuffled = random.Random(1).sample(range(100, 160), 60)
    edges = [(node + 1, node) for node in range(60)] + [
        (node, 200) for node in range(201, 260)
    ]
    edges += [(max(pair), min(pair)) for pair in zip(shuffled, shuffled[1:])]
    result = connected_components(
        spark.createDataFrame(edges * 2, "high long, low long")
    )
    nodes = sorted({node for edge in edges for node in edge if node % 100})
    assert rows(result) == [(node, node - node % 100) for node in nodes]
