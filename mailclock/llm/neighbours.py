"""Approximate maximum inner product search (MIPS) over a compact random projection index.

Vectors are augmented to a common norm, which reduces MIPS to nearest neighbour search, and projected
onto a few Gaussian directions (Sun et al., 2014). These projections are 2-stable: a projected
squared distance is the true one times a chi-square variable. A kd-tree yields candidates leaf by
leaf, nearest first, and they are verified against their full vectors. The search stops at the search
radius (``reach``): the squared projected distance within which a vector as close as the current
k-th result would lie with the requested confidence.

The top of the tree partitions the vectors into cells, and tasks build the subtrees. A query searches
its own cell first, then only the cells that its search radius cannot prune. To handle skew, a large
cell's vectors are split into shards and its queries into blocks, and each shard-block pair (a tile)
is searched separately.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, erf, exp, inf, lgamma, log, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from mailclock.functions.numbers import bigint_array
from mailclock.llm.batches import (
    get_lengths,
    map_slices,
    matrix_to_list_array,
    lengths_to_offsets,
    positions_in_rows,
)
from mailclock.llm.kd_tree import KdTree, squared_box_distances, find_leaves
from mailclock.sources.scratch import materialize

FOUND = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})

# Scores closer than this, relative to the vector norms, may be ties that differ only by rounding error.
ROUNDING = 1e-12

SAMPLES_PER_CELL = 64


def chi_square_cdf(value: float, degrees: int) -> float:
    """Return the chi-square CDF at ``value``, which must be positive."""
    half = value / 2
    probability = erf(sqrt(half)) if degrees % 2 else 1.0
    orders = (step / 2 for step in range(degrees % 2, degrees, 2))
    return probability - sum(
        exp(order * log(half) - half - lgamma(order + 1)) for order in orders
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class Projection:
    """Random projection of queries, and of vectors with norm at most ``radius``, to a few ``dimensions``.

    Attributes:
        stop_ratio: The chi-square quantile of the requested confidence.
    """

    radius: float
    dimensions: int
    stop_ratio: float
    seed: int = 0

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Project each row after scaling it and adding a coordinate that gives it unit norm."""
        scaled = vectors / self.radius
        padding = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
        return np.column_stack([padding, scaled]) @ self._directions(vectors.shape[1])

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Normalise queries to unit norm and project them."""
        return (
            queries
            / np.linalg.norm(queries, axis=1, keepdims=True)
            @ self._directions(queries.shape[1])[1:]
        )

    def reach(
        self, score: np.ndarray | Column, query_norm: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return the squared projected distance beyond which a vector is unlikely to score at least ``score``."""
        return self.stop_ratio * 2 * (1 + ROUNDING - score / query_norm / self.radius)

    def _directions(self, input_dim: int) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (input_dim + 1, self.dimensions)
        )


class _TopKResults:
    """Running top ``k`` per query, best first, in parallel arrays ``asker`` (query index), ``ids`` and ``scores``."""

    def __init__(self, num_queries: int, k: int):
        self._k = k
        self.asker = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.worst_score = np.full(num_queries, -inf)
        self.worst_id = np.zeros(num_queries, np.int64)

    def add(self, candidates: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        query_idx, ids, scores = map(
            np.concatenate, zip((self.asker, self.ids, self.scores), *candidates)
        )
        order = np.lexsort((ids, -scores, query_idx))
        rank = positions_in_rows(lengths_to_offsets(np.bincount(query_idx))) + 1
        top_k = order[rank <= self._k]
        kth = order[rank == self._k]
        self.asker, self.ids, self.scores = query_idx[top_k], ids[top_k], scores[top_k]
        self.worst_score[query_idx[kth]], self.worst_id[query_idx[kth]] = (
            scores[kth],
            ids[kth],
        )


class ProjectionIndex:
    """One shard's vectors, indexed by a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        self._points = projection.of_vectors(vectors)
        self._tree = KdTree(self._points)
        self.verified = 0

    def search(
        self, k: int, query_ids: np.ndarray, queries: np.ndarray, sq_radius: np.ndarray
    ) -> pa.Table:
        """Return each query's top ``k`` vectors within its initial ``sq_radius``, with schema :data:`FOUND`."""
        points = self._projection.of_queries(queries)
        norms = np.linalg.norm(queries, axis=1)
        results = _TopKResults(len(queries), k)

        def verify_candidates(
            rows: np.ndarray, query_idx: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            in_radius = (
                _squared_distances(points[query_idx], self._points[rows])
                <= sq_radius[query_idx, None]
            )
            query_mask = in_radius.any(axis=1)
            row_mask = in_radius.any(axis=0)
            query_idx = query_idx[query_mask]
            rows = rows[row_mask]
            in_radius = in_radius[query_mask][:, row_mask]
            self.verified += np.count_nonzero(in_radius)

            ids = self._ids[rows]
            tolerance = ROUNDING * self._projection.radius * norms[query_idx, None]
            margin = (
                queries[query_idx] @ self._vectors[rows].T
                - results.worst_score[query_idx, None]
            )
            is_better = (margin > tolerance) | (
                (margin >= -tolerance) & (ids < results.worst_id[query_idx, None])
            )
            query_pos, row_pos = np.nonzero(
                in_radius & is_better & (ids != query_ids[query_idx, None])
            )
            # Recompute with a fixed summation order so that equal vectors get equal scores regardless of position.
            scores = np.cumsum(
                queries[query_idx[query_pos]] * self._vectors[rows[row_pos]], axis=1
            )[:, -1].copy()
            return query_idx[query_pos], ids[row_pos], scores

        for leaves, distances in self._tree.nearest_first(points):
            should_visit = distances <= sq_radius[:, None]
            if not should_visit.any():
                break
            active_idx, leaves = np.nonzero(should_visit)[0], leaves[should_visit]
            results.add(
                [
                    verify_candidates(
                        self._tree.leaves[leaf], active_idx[leaves == leaf]
                    )
                    for leaf in np.unique(leaves)
                ]
            )
            sq_radius = np.minimum(
                sq_radius, self._projection.reach(results.worst_score, norms)
            )
        return pa.table([query_ids[results.asker], results.ids, results.scores], FOUND)


def _squared_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        (first * first).sum(axis=1)[:, None]
        + (second * second).sum(axis=1)
        - 2 * first @ second.T
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    num_projections: int = 12,
    confidence: float = 0.95,
    shard_rows: int = 16384,
    block_rows: int = 1024,
    max_cells: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Find each query's ``k`` largest inner products, excluding the vector with the query's own id.

    Each true neighbour is found with probability at least ``confidence``. Every vector is indexed
    and candidates are not capped, so on data without close neighbours a search verifies much of the
    index. ``num_projections`` trades a deeper tree against fewer verifications. The partition tree is
    fitted to a sample of at most :data:`SAMPLES_PER_CELL` points for each of up to ``max_cells`` cells.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if
    its id is null, or its vector is null, empty, zero or has a null or non-finite component.
    Only vectors of the same dimension are compared. Duplicate ids keep the smallest vector.
    A query with fewer than ``k`` candidates returns them all, and one with none returns no rows.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in double
        precision. Ties are broken by the smaller id.
    """
    if (
        min(k, num_projections, shard_rows, block_rows, max_cells) < 1
        or not 0 < confidence < 1
    ):
        raise ValueError(
            "sizes must be positive and confidence strictly between 0 and 1"
        )
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_vectors, max_norm = vectors.agg(F.count("*"), F.max("norm")).first()
    projection = Projection(
        max_norm or 1.0,
        num_projections,
        chi_square_quantile(confidence, num_projections),
        seed,
    )
    tree = _build_partition_tree(
        vectors, num_vectors, min(ceil(num_vectors / shard_rows), max_cells), projection
    )
    index = materialize(_assign_cells(vectors, projection.of_vectors, tree))
    queries = materialize(_assign_cells(queries, projection.of_queries, tree))

    bounds = (
        F.array(*(agg_fn(F.col("point")[axis]) for axis in range(num_projections)))
        for agg_fn in (F.min, F.max)
    )
    cells = [
        _Cell(*row)
        for row in index.groupBy("cell").agg(F.count("*"), *bounds).collect()
    ]

    def search(visits: DataFrame) -> DataFrame:
        shards = {cell.number: ceil(cell.size / shard_rows) for cell in cells}
        blocks = {
            cell_id: ceil(size / block_rows)
            for cell_id, size in visits.groupBy("cell").count().collect()
        }
        return _search_cells(index, shards, visits, blocks, k, projection)

    local_top_k = materialize(
        _select_top_k(search(queries.withColumn("reach", F.lit(inf))), k)
    )
    kth_scores = local_top_k.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "score"
    )
    sq_radius = F.coalesce(projection.reach(F.col("score"), F.col("norm")), F.lit(inf))
    bounded = queries.join(kth_scores, "vec_id", "left").withColumn("reach", sq_radius)
    routed = materialize(
        bounded.withColumn(
            "further", F.array_remove(_cells_within_radius(cells), F.col("cell"))
        )
    )
    return _select_top_k(
        local_top_k.drop("rank").unionByName(
            search(routed.withColumn("cell", F.explode("further")))
        ),
        k,
    )


class _Cell(NamedTuple):
    number: int
    size: int
    low: list[float]
    high: list[float]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    with_norm = df.select(F.col("vec_id").cast("long"), "embedding", norm.alias("norm"))
    return with_norm.filter(
        F.col("vec_id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < inf)
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def _project_embedding(project: Callable[[np.ndarray], np.ndarray]) -> Column:
    def project_batch(embeddings: pa.Array) -> pa.Array:
        lengths = get_lengths(embeddings)
        by_length = [
            project(_to_matrix(embeddings.filter(lengths == length)))
            for length in np.unique(lengths)
        ]
        return matrix_to_list_array(
            np.vstack(by_length)[np.argsort(np.argsort(lengths, kind="stable"))]
        )

    return map_slices(project_batch, F.col("embedding"), "array<double>")


def _build_partition_tree(
    vectors: DataFrame, num_vectors: int, cells: int, projection: Projection
) -> KdTree:
    sample_size = SAMPLES_PER_CELL * cells
    sample = (
        vectors.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(max(num_vectors, 1))) < sample_size
        )
        .orderBy("vec_id")
        .limit(sample_size)
    )
    points = (
        sample.select(_project_embedding(projection.of_vectors))
        .toArrow()[0]
        .combine_chunks()
    )
    return KdTree(
        _to_matrix(points) if len(points) else np.zeros((1, projection.dimensions)),
        SAMPLES_PER_CELL,
    )


def _assign_cells(
    df: DataFrame, project: Callable[[np.ndarray], np.ndarray], tree: KdTree
) -> DataFrame:
    """Deduplicate by id, then add each vector's projected ``point`` and the ``cell`` that contains it."""
    axes, cuts = tree.axes, tree.cuts
    cell = map_slices(
        lambda points: pa.array(find_leaves(_to_matrix(points), axes, cuts)),
        F.col("point"),
        "int",
    )
    deduped = df.groupBy("vec_id").agg(
        F.min(F.struct("embedding", "norm")).alias("vector")
    )
    return (
        deduped.select("vec_id", "vector.*")
        .withColumn("point", _project_embedding(project))
        .withColumn("cell", cell)
    )


def _cells_within_radius(cells: list[_Cell]) -> Column:
    cell_ids = np.array([cell.number for cell in cells], np.int32)
    low = np.array([cell.low for cell in cells])
    high = np.array([cell.high for cell in cells])

    def find_cells(rows: pa.Array) -> pa.Array:
        return pa.array(
            [
                cell_ids[squared_box_distances(low, high, row[:-1]) <= row[-1]]
                for row in _to_matrix(rows)
            ]
        )

    return (
        map_slices(find_cells, F.array_append("point", F.col("reach")), "array<int>")
        if cells
        else F.array("cell")
    )


def _search_cells(
    index: DataFrame,
    shards: dict[int, int],
    visits: DataFrame,
    blocks: dict[int, int],
    k: int,
    projection: Projection,
) -> DataFrame:
    """Return the top ``k`` per shard for each query-cell pair in ``visits``, given shard and block counts by cell."""

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return FOUND.empty_table()
        # Sort so that a retried task builds the same tree.
        shard = shard.sort_by("vec_id")
        vectors, queries = (
            _to_matrix(table["embedding"].combine_chunks()) for table in (shard, block)
        )
        subtree = ProjectionIndex(shard["vec_id"].to_numpy(), vectors, projection)
        return subtree.search(
            k, block["vec_id"].to_numpy(), queries, block["reach"].to_numpy()
        )

    cell_ids = range(max([0, *shards, *blocks]) + 1)
    bucket_counts = {
        name: bigint_array(by_cell.get(cell_id, 0) for cell_id in cell_ids)[
            F.col("cell")
        ]
        for name, by_cell in (("shard", shards), ("block", blocks))
    }
    tile_keys = ("cell", "shard", "block", "length")
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def group_by_tile(
        df: DataFrame, salt_col: str, replicate_col: str, *extra_cols: str
    ) -> GroupedData:
        salted = df.filter(bucket_counts[replicate_col] > 0).select(
            "cell",
            F.pmod(
                F.xxhash64("vec_id", F.lit(salt_col)), bucket_counts[salt_col]
            ).alias(salt_col),
            F.explode(F.sequence(F.lit(0), bucket_counts[replicate_col] - 1)).alias(
                replicate_col
            ),
            F.size("embedding").alias("length"),
            "vec_id",
            "embedding",
            *extra_cols,
        )
        # Tiles are compute-heavy for their size, so adaptive query execution must not coalesce the partitions.
        return salted.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)

    tiles = group_by_tile(visits, "block", "shard", "reach").cogroup(
        group_by_tile(index, "shard", "block")
    )
    return tiles.applyInArrow(search_shard, "query_id long, vec_id long, score double")


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
