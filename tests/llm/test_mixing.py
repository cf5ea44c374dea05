from collections import Counter, defaultdict
from itertools import groupby, product
from math import comb, prod

import pytest
from pyspark.sql import functions as F

from mailclock.llm.mixing import assign_cyclic_weights, plan_mixture
from mailclock.llm.splitting_tree import (
    hypergeometric,
    multivariate_hypergeometric,
    split_quotas,
)
from tests.llm.corpus import make_corpus, with_extra_columns
from tests.support import get_executed_plan, rows, settings


def make_source_corpus(spark, records):
    return make_corpus(spark, records, "source string")


def weights(spark, records):
    return spark.createDataFrame(records, "source string, weight double")


@pytest.fixture(scope="module")
def documents(spark):
    sources = ["a"] * 40 + ["b"] * 200 + [None] * 360
    return make_source_corpus(
        spark,
        [
            (doc_id, "w " * (1 + doc_id % 20), source)
            for doc_id, source in enumerate(sources)
        ],
    )


def sample_hypergeometric(spark, successes, total, draws, n_samples):
    args = (F.lit(value).cast("long") for value in (successes, total, draws))
    return spark.range(n_samples).select(
        hypergeometric(*args, F.col("id")).alias("got")
    )


def test_samples_follow_hypergeometric_distribution(spark):
    counts = dict(
        sample_hypergeometric(spark, 7, 12, 8, 40_000).groupBy("got").count().collect()
    )
    expected = {
        k: 40_000 * comb(7, k) * comb(5, 8 - k) / comb(12, 8) for k in range(3, 8)
    }
    assert counts.keys() == expected.keys()
    assert all(abs(counts[k] - mean) < 4 * mean**0.5 for k, mean in expected.items())

    mean, variance = (
        sample_hypergeometric(spark, 10**5, 4 * 10**5, 2 * 10**5, 1000)
        .agg(F.avg("got"), F.variance("got"))
        .first()
    )
    assert mean == pytest.approx(50_000, abs=20)
    assert variance == pytest.approx(18_750, rel=0.15)


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    category_sizes = [3, 1, 0, 4, 2]
    total, draws = (F.lit(value).cast("long") for value in (10, 4))
    sample_col = multivariate_hypergeometric(
        F.lit(category_sizes).cast("array<long>"), total, draws, F.col("id")
    )
    counts = {
        tuple(outcome): count
        for outcome, count in spark.range(40_000).groupBy(sample_col).count().collect()
    }
    outcomes = [
        outcome
        for outcome in product(*(range(count + 1) for count in category_sizes))
        if sum(outcome) == 4
    ]
    expected = {
        outcome: 40_000 * prod(map(comb, category_sizes, outcome)) / comb(10, 4)
        for outcome in outcomes
    }
    assert counts.keys() == expected.keys()
    assert all(
        abs(counts[outcome] - mean) < 4 * mean**0.5
        for outcome, mean in expected.items()
    )


@pytest.mark.parametrize(
    ("shards", "small_sources"), [(1, 0), (7, 0), (300, 0), (32, 20_000)]
)
def test_split_quotas_preserves_totals_and_balances_shards(
    spark, shards, small_sources
):
    quotas = {1: 1000, 2: 0, 3: 37, 4: 2500, 5: 1} | {
        6 + i: i % 3 for i in range(small_sources)
    }
    allocations = split_quotas(
        spark.createDataFrame(quotas.items(), "source_no int, blocks long"),
        shards,
        seed=3,
    )
    block_ids = defaultdict(list)
    shard_totals = Counter()
    for shard, source, first_block, blocks in rows(allocations):
        block_ids[source] += range(first_block, first_block + blocks)
        shard_totals[shard] += blocks
    assert all(
        block_ids[source] == list(range(blocks)) for source, blocks in quotas.items()
    )
    assert sorted(shard_totals) == list(range(shards))
    assert max(shard_totals.values()) - min(shard_totals.values()) <= 1


def test_sources_meet_targets_after_redistributing_excess(spark, documents):
    mixture = plan_mixture(
        documents,
        assign_cyclic_weights(documents, (5, 2, 1)),
        1.5,
        2,
        block_words=32,
        shard_blocks=30,
    )
    targets = rows(mixture.sizes.select("source", "source_size", "target").distinct())
    assert targets == [(None, 3780, 4410), ("a", 420, 840), ("b", 2100, 4200)]

    draws = mixture.draws.collect()
    for source, _, target in targets:
        assert (
            abs(sum(draw["size"] for draw in draws if draw.source == source) - target)
            <= 10
        )
    assert set(Counter(draw.doc_id for draw in draws).values()) == {1, 2}
    assert len({(draw.doc_id, draw.epoch) for draw in draws}) == len(draws)
    assert {draw.shard for draw in draws if draw.source == "b"} == set(range(10))


def test_mixture_depends_on_seed_but_not_partitioning(spark, documents):
    def collect_draws(df, seed):
        return rows(
            plan_mixture(
                df, assign_cyclic_weights(df, (1,)), 0.3, block_words=16, seed=seed
            ).draws
        )

    baseline = collect_draws(documents, 0)
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert collect_draws(documents.repartition(5), 0) == baseline
    assert collect_draws(documents, 1) != baseline


def test_shards_are_shuffled_locally_without_python_udfs(spark, documents):
    mixed = plan_mixture(
        documents, assign_cyclic_weights(documents, (1,)), block_words=64
    ).apply(documents)
    mixed_rows = mixed.collect()
    assert sorted(row.doc_id for row in mixed_rows) == list(range(600))
    assert len(list(groupby(row.shard for row in mixed_rows))) == 8
    assert len(list(groupby(row.source for row in mixed_rows))) > 200
    assert not any(
        node in get_executed_plan(mixed) for node in ("Python", "Arrow", "Pandas")
    )


def test_handles_edge_case_rows(spark):
    records = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "z", "a"),
    ]
    records += [
        (4, "w " * 300_000, None),
        (5, "unweighted", "b"),
        (6, "", "c"),
        (7, "weightless", "d"),
    ]
    documents = with_extra_columns(
        make_source_corpus(spark, records), "size", "draw", "shard"
    )
    source_weights = weights(
        spark,
        [("a", 1.0), ("a", 1.0), (None, 1.0), ("c", 9.0), ("d", None), ("gone", 4.0)],
    )
    mixture = plan_mixture(documents, source_weights, scale=5, max_epochs=2)
    assert rows(mixture.sizes, "doc_id", "size", "target") == [
        (None, 1, 10),
        (1, 0, 10),
        (2, 0, 10),
        (3, 4, 10),
        (4, 300_000, 600_000),
        (5, 1, 0),
        (6, 0, 0),
        (7, 1, 0),
    ]
    mixed = mixture.apply(documents)
    assert Counter(row.doc_id for row in mixed.collect()) == {None: 2, 3: 4, 4: 2}
    assert mixed.columns == documents.columns


def test_empty_corpus_returns_empty_mixture(spark):
    documents = make_source_corpus(spark, [])
    assert (
        rows(
            plan_mixture(documents, assign_cyclic_weights(documents, (1,))).apply(
                documents
            )
        )
        == []
    )
