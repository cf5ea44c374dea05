import numpy as np
import pytest

from mailclock.llm import neighbours
from mailclock.llm.kd_tree import KdTree, find_leaves
from mailclock.llm.neighbours import (
    Projection,
    ProjectionIndex,
    chi_square_quantile,
    find_nearest_neighbours,
)
from tests.llm.corpus import with_extra_columns
from tests.support import rows


def embeddings(spark, records):
    return spark.createDataFrame(list(records), "vec_id long, embedding array<double>")


@pytest.mark.parametrize(
    ("chance", "degrees", "value"),
    [(0.95, 1, 3.841), (0.5, 7, 6.346), (0.95, 12, 21.026)],
)
def test_chi_square_quantiles(chance, degrees, value):
    assert chi_square_quantile(chance, degrees) == pytest.approx(value, abs=1e-3)


@pytest.mark.parametrize("count", [1, 9, 1000])
def test_kd_tree_visits_each_point_once_in_leaf_distance_order(count):
    points = np.random.default_rng(count).random((count, 3))
    query = np.array([0.1, 0.5, 1.2])
    tree = KdTree(points, leaf_size=8)
    leaves, bounds = (
        np.hstack(chunks)[0] for chunks in zip(*tree.nearest_first(query[None]))
    )
    assert sorted(row for leaf in leaves for row in tree.leaves[leaf]) == list(
        range(count)
    )
    assert bounds.tolist() == sorted(bounds)
    for leaf, bound in zip(leaves, bounds):
        leaf_points = points[tree.leaves[leaf]]
        assert ((leaf_points - query) ** 2).sum(axis=1).min() >= bound - 1e-12
        assert (find_leaves(leaf_points, tree.axes, tree.cuts) == leaf).all()


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.standard_normal((200, 64)), 40, axis=0
    ) + 0.15 * rng.standard_normal((8000, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_search_terminates_early_on_clustered_data(clustered):
    index = ProjectionIndex(
        np.arange(8000), clustered, Projection(1.0, 12, chi_square_quantile(0.95, 12))
    )
    result = index.search(
        10, np.arange(0, 8000, 80), clustered[::80], np.full(100, np.inf)
    )
    ground_truth = np.argsort(-clustered[::80] @ clustered.T)[:, 1:11]
    hits = sum(
        len(set(ids) & set(true_ids))
        for ids, true_ids in zip(
            result["vec_id"].to_numpy().reshape(100, 10), ground_truth
        )
    )
    assert hits >= 0.95 * 1000
    assert index.verified < 0.02 * 100 * 8000


def test_queries_probe_few_cells_on_clustered_data(spark, clustered, monkeypatch):
    probe_counts = []
    original_search = neighbours._search_cells
    monkeypatch.setattr(
        neighbours,
        "_search_cells",
        lambda *args: probe_counts.append(args[2].count()) or original_search(*args),
    )
    df = embeddings(spark, enumerate(clustered.tolist()))
    result = rows(
        find_nearest_neighbours(df, df.filter("vec_id % 80 = 0"), 10, shard_rows=125),
        "query_id",
        "vec_id",
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 8000, 80)
        for vec_id in np.argsort(-clustered @ clustered[query_id])[1:11]
    }
    assert len(ground_truth.intersection(result)) >= 0.95 * len(ground_truth)
    assert sum(probe_counts) < 0.4 * 100 * 64


@pytest.mark.parametrize("spread_of_lengths", [0, 0.5])
def test_recall_against_brute_force_over_many_tiles(spark, spread_of_lengths):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 48))
    vectors *= rng.lognormal(0, spread_of_lengths, (3000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    result = rows(
        find_nearest_neighbours(
            df, df.filter("vec_id % 20 = 0"), 20, shard_rows=1100, block_rows=60
        )
    )

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in result}
    ) >= 0.93 * len(ground_truth)
    assert [rank for _, rank, _, _ in result] == list(range(1, 21)) * 150
    assert [score for *_, score in result] == pytest.approx(
        [scores[query_id, vec_id] for query_id, _, vec_id, _ in result]
    )
    assert result == sorted(result, key=lambda row: (row[0], -row[3]))


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vector = np.random.default_rng(2).standard_normal(33).tolist()
    df = embeddings(spark, ((vec_id, vector) for vec_id in range(900)))
    result = find_nearest_neighbours(
        df, df.filter("vec_id IN (1, 500)"), 3, shard_rows=400
    )
    assert rows(result, "query_id", "rank", "vec_id") == [
        (1, 1, 0),
        (1, 2, 2),
        (1, 3, 3),
        (500, 1, 0),
        (500, 2, 1),
        (500, 3, 2),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    records = [
        (1, [1.0, 2.0]),
        (2, [-3.0, 0.0]),
        (2, [-3.0, 0.0]),
        (2, [9.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    records += [(3, [1.0] * 5000), *enumerate(invalid_vectors, 10)]
    df = with_extra_columns(embeddings(spark, records), "shard", "length", "score")
    assert rows(find_nearest_neighbours(df, df, 20)) == [
        (1, 1, 2, -3.0),
        (2, 1, 1, -3.0),
    ]
    assert rows(find_nearest_neighbours(embeddings(spark, []), df, 20)) == []
    assert rows(find_nearest_neighbours(df, embeddings(spark, []), 20)) == []
