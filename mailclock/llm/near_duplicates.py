"""Group near-duplicate documents by the similarity of their word shingles.

Documents that share a MinHash LSH band are candidates. Candidates are filtered with odd sketches,
and only those that pass are verified on their full shingle sets. The pairs in a bucket are never
enumerated:

1. Documents with identical shingle sets are deduplicated.
2. Each document is compared with the *pivot* of each of its buckets: the member with the most bucket
   collisions, typically the original of many near copies. This connects nearly all of such a group,
   however large, in time linear in its size.
3. Bucket peers that are still in different components are compared block by block, so no edge that
   would merge two components is missed. Each pair of blocks returns only a spanning forest. Large
   groups that merely share a passage are pruned first, using a bound that is also lossless.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.llm.batches import get_lengths, lengths_to_offsets, get_row_indices
from mailclock.llm.columns import unique_column_name
from mailclock.llm.components import connected_components, relabel
from mailclock.llm.odd_sketches import (
    max_distance,
    shingle_set,
    signature,
    sketch_distance,
    sketch_distances,
)
from mailclock.operators.skew import join_dimension, join_facts
from mailclock.sources.scratch import materialize

# A document's load is its shingle count plus this overhead, which bounds a block's row count as well as its bytes.
DOCUMENT_LOAD = 2048
SHINGLES_PER_PRODUCT = 4096

# Grouping key for a tile: two blocks of one pivot's candidates that are compared in a single task.
TILE = ("pivot", "left", "right")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 64,
    block_load: int = 1 << 20,
    with_hash: bool = False,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Words are compared after ASCII lowercasing. A text with fewer than ``shingle_words`` words is one
    shingle. There are no false positives. With the default bands, the false negative rate is about 1
    in 100,000 for a pair at exactly 80% and 1 in a billion at 85%; lower thresholds need more bands.
    ``block_load`` controls task size in the last step and does not affect the result.

    A null, empty or blank text has no shingles and never matches. Neither does a row with a null
    ``doc_id``, which is kept and has a null component. Duplicate rows all get the same result.
    Distinct texts with the same ``doc_id`` each get their own, and may connect the groups they
    belong to. Columns other than ``doc_id`` and ``text`` are ignored.

    Returns:
        One row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
        in its connected component) and ``kept`` (whether that is the document itself). ``with_hash``
        adds ``text_hash``, the text's ``xxhash64``, to distinguish texts with the same ``doc_id``.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingle_words must be positive and min_percent from 1 to 100")
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    with_signatures = documents.withColumn(
        "signature", signature("text", shingle_words, bands)
    )
    id_cols = ["doc_id", "text_hash"] if with_hash else ["doc_id"]
    signatures = materialize(
        with_signatures.withColumn("text_hash", F.xxhash64("text")).select(
            *id_cols, "signature.*"
        )
    )

    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    canonical_ids = (
        signatures.filter(is_eligible)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    deduplicate = _make_deduplicator(signatures.filter(is_eligible))
    canonical_docs = deduplicate(
        signatures.join(canonical_ids, ["doc_id", "fingerprint"], "left_semi").select(
            "doc_id", "bands"
        )
    )
    sketches = deduplicate(signatures.select("doc_id", "n_shingles", "sketch"))
    candidates = materialize(
        _find_candidate_pairs(
            materialize(_find_shared_buckets(canonical_docs)), sketches, min_percent
        )
    )
    shingle_sets = materialize(
        deduplicate(_shingle_candidates(documents, candidates, shingle_words))
    )

    pivot_components = connected_components(
        _find_pivot_edges(candidates, shingle_sets, min_percent)
    )
    peers = candidates.filter("has_mates").select(
        "pivot", "doc_id", "n_shingles", "sketch"
    )
    peers = relabel(
        peers.withColumn("component", F.col("doc_id")), "component", pivot_components
    )
    peer_components = connected_components(
        _find_peer_edges(materialize(peers), shingle_sets, min_percent, block_load)
    )

    result = signatures.select(
        *id_cols,
        "n_shingles",
        F.when(is_eligible, F.col("fingerprint")).alias("fingerprint"),
    )
    result = join_facts(
        result,
        canonical_ids.withColumnRenamed("doc_id", "component_id"),
        ["fingerprint"],
    )
    result = result.select(
        *id_cols,
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
    result = relabel(
        relabel(result, "component_id", pivot_components),
        "component_id",
        peer_components,
    )
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep one row, with all columns, for the first document in each group from :func:`find_near_duplicate_groups`.

    Rows with the same ``doc_id`` and text are also deduplicated: one is kept, chosen by a hash of all
    its columns. Distinct texts with the same ``doc_id`` are each kept or dropped by their own result.
    Rows with a null id or no words never match and are all kept.
    """
    groups = find_near_duplicate_groups(documents, with_hash=True, **options)
    eligible = groups.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    duplicate_keys = materialize(
        eligible.groupBy("doc_id", "text_hash", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    temp_col = unique_column_name(documents, "copy")

    def join_documents(keys: DataFrame, how: str) -> DataFrame:
        join_condition = [
            F.col("doc_id") == F.col(temp_col)["doc_id"],
            F.xxhash64("text") == F.col(temp_col)["text_hash"],
        ]
        return documents.join(
            keys.select(F.struct("doc_id", "text_hash").alias(temp_col)),
            join_condition,
            how,
        )

    unique_docs = join_documents(duplicate_keys, "left_anti")
    kept_duplicate_keys = duplicate_keys.filter("kept")
    if kept_duplicate_keys.isEmpty():
        return unique_docs
    canonical_row = F.min_by(F.struct("*"), F.xxhash64(F.to_json(F.struct("*"))))
    deduplicated = (
        join_documents(kept_duplicate_keys, "left_semi")
        .groupBy("doc_id", F.xxhash64("text"))
        .agg(canonical_row.alias(temp_col))
    )
    return unique_docs.union(deduplicated.select(f"{temp_col}.*"))


def _is_similar(
    intersection_size: Column | np.ndarray,
    total_size: Column | np.ndarray,
    min_percent: int,
) -> Column | np.ndarray:
    """Check the exact Jaccard threshold, given the intersection size and the sum of both set sizes."""
    return 100 * intersection_size >= min_percent * (total_size - intersection_size)


def _make_deduplicator(signatures: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that prevents fan-out in joins on ``doc_id``. It shuffles only if there are duplicate rows."""
    duplicates = (
        signatures.groupBy("doc_id", "fingerprint").count().filter(F.col("count") > 1)
    )
    return (lambda df: df) if duplicates.isEmpty() else (lambda df: df.distinct())


def _with_both_sides(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Join each pair to its document's row in ``table``, and add the pivot's value of ``column`` as ``theirs``."""
    pivots = table.select(F.col("doc_id").alias("pivot"), F.col(column).alias("theirs"))
    return join_facts(pairs.join(table, "doc_id"), pivots, ["pivot"], "inner")


def _find_shared_buckets(canonical_docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and bucket ``size`` for each member of a bucket with multiple entries."""
    bucket_entries = canonical_docs.select("doc_id", F.explode("bands").alias("bucket"))
    bucket_sizes = bucket_entries.groupBy("bucket").agg(F.count("*").alias("size"))
    return join_facts(
        bucket_entries, bucket_sizes.filter(F.col("size") > 1), ["bucket"], "inner"
    )


def _find_candidate_pairs(
    bucket_entries: DataFrame, sketches: DataFrame, min_percent: int
) -> DataFrame:
    """Pair each document with the pivots of its buckets.

    ``plausible`` is true if the pair passes the sketch distance filter. ``has_mates`` is true if a
    third document shares one of their buckets.
    """
    scored = bucket_entries.withColumn(
        "company", F.sum("size").over(Window.partitionBy("doc_id"))
    )
    most_central_id = F.min(F.struct(-F.col("company"), "doc_id"))["doc_id"]
    pivots = scored.groupBy("bucket").agg(most_central_id.alias("pivot"))
    members = join_facts(bucket_entries, pivots, ["bucket"], "inner").filter(
        "doc_id != pivot"
    )
    pairs = members.groupBy("pivot", "doc_id").agg(
        (F.max("size") > 2).alias("has_mates")
    )
    with_sketches = _with_both_sides(pairs, sketches, "sketch")
    is_plausible = sketch_distance(F.col("sketch"), F.col("theirs")) <= max_distance(
        min_percent / 100
    )
    return (
        with_sketches.withColumn("plausible", is_plausible)
        .filter("plausible OR has_mates")
        .drop("theirs")
    )


def _shingle_candidates(
    documents: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingle sets for the remaining candidates, which is cheaper than storing them for every document."""
    candidate_ids = candidates.select(
        F.explode(F.array("pivot", "doc_id")).alias("doc_id")
    ).distinct()
    candidate_docs = join_dimension(documents, candidate_ids, ["doc_id"], "left_semi")
    return candidate_docs.select(
        "doc_id", shingle_set("text", shingle_words).alias("shingles")
    )


def _find_pivot_edges(
    candidates: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    pairs = _with_both_sides(
        candidates.filter("plausible").select("pivot", "doc_id"),
        shingle_sets,
        "shingles",
    )
    intersection_size = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    similar_pairs = pairs.filter(
        _is_similar(
            intersection_size, F.size("shingles") + F.size("theirs"), min_percent
        )
    )
    return similar_pairs.select(
        F.greatest("doc_id", "pivot").alias("high"),
        F.least("doc_id", "pivot").alias("low"),
    )


def _find_peer_edges(
    mates: DataFrame, shingle_sets: DataFrame, min_percent: int, block_load: int
) -> DataFrame:
    """Find edges between the components of documents that share a pivot."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        return tile.take(np.union1d(*_filter_by_sketch_distance(tile, min_percent)))

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_blocks(tile, min_percent)

    mates = mates.withColumn("side", F.col("component"))
    skewed_pivots = materialize(
        _count_blocks(mates, block_load)
        .filter(F.col("outer_blocks") > 1)
        .select("pivot")
    )
    if not skewed_pivots.isEmpty():
        pruned_peers = _prune_peers(
            join_facts(mates, skewed_pivots, ["pivot"], "left_semi"),
            shingle_sets,
            min_percent,
        )
        mates = materialize(
            join_facts(mates, skewed_pivots, ["pivot"], "left_anti").unionByName(
                pruned_peers
            )
        )
    tiles = _tiles(mates, block_load)
    filtered_tiles = tiles.groupBy(*TILE).applyInArrow(
        filter_tile, tiles.schema.toNullable()
    )
    return (
        filtered_tiles.join(shingle_sets, "doc_id")
        .groupBy(*TILE)
        .applyInArrow(compare_tile, "high long, low long")
    )


def _prune_peers(
    mates: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Prune pairs in a large group, such as documents sharing a passage, using the shingles unique to each document.

    A document with too many unique shingles to match anything is dropped. Those with fewer, but still
    too many to match each other, all get a null ``side``.
    """
    peer_sets = shingle_sets.join(
        mates.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    shingles = peer_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("owners")
    )
    unique_counts = (
        doc_frequencies.filter(F.col("owners") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    size = F.col("n_shingles")
    max_overlap = size - F.zeroifnull("private")
    candidates = mates.join(unique_counts, "doc_id", "left").filter(
        _is_similar(max_overlap, size + max_overlap, min_percent)
    )
    return candidates.withColumn(
        "side", F.when(_is_similar(max_overlap, 2 * size, min_percent), F.col("side"))
    ).drop("private")


def _count_blocks(mates: DataFrame, block_load: int) -> DataFrame:
    """Return each pivot's ``largest`` side, with block counts for it (``inner_blocks``) and the rest (``outer_blocks``)."""
    loads = mates.groupBy("pivot", "side").agg(
        F.sum(F.col("n_shingles") + DOCUMENT_LOAD).alias("load")
    )
    return loads.groupBy("pivot").agg(
        F.max(F.struct("load", "side"))["side"].alias("largest"),
        F.ceil(F.max("load") / block_load).alias("inner_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / block_load).alias("outer_blocks"),
    )


def _tiles(mates: DataFrame, block_load: int) -> DataFrame:
    """Hash-partition each pivot's candidates into blocks, and replicate each block once per block it is compared with.

    Documents on the same ``side`` need no comparison. The largest side gets dedicated blocks, which
    are therefore not compared with each other.
    """
    n_inner = F.col("inner_blocks")
    n_outer = F.col("outer_blocks")
    doc_hash = F.xxhash64("doc_id")
    in_largest = F.col("side").eqNullSafe(F.col("largest"))
    replicated = join_facts(
        mates, _count_blocks(mates, block_load).filter(n_outer > 0), ["pivot"], "inner"
    ).select(
        "*",
        F.when(in_largest, n_outer + F.pmod(doc_hash, n_inner))
        .otherwise(F.pmod(doc_hash, n_outer))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
            )
        ).alias("partner"),
    )
    with_tile_keys = replicated.withColumns(
        {"left": F.least("block", "partner"), "right": F.greatest("block", "partner")}
    )
    return with_tile_keys.select(*TILE, "block", "doc_id", "component", "sketch")


def _filter_by_sketch_distance(
    tile: pa.Table, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices with a sketch close to one from another component in the opposite block."""
    block = tile["block"].to_numpy()
    component = tile["component"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("left", "right")
    )
    sketches = (
        tile["sketch"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    is_plausible = sketch_distances(sketches[left], sketches[right]) <= max_distance(
        min_percent / 100
    )
    is_plausible &= component[left, None] != component[right]
    return left[is_plausible.any(axis=1)], right[is_plausible.any(axis=0)]


def _compare_blocks(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return a spanning forest of the similarity edges between components in a tile's left and right blocks."""
    left, right = _filter_by_sketch_distance(tile, min_percent)
    component = tile["component"].to_numpy()
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = get_lengths(shingle_sets).astype(np.int64)
    intersection_sizes = _intersection_sizes(shingle_sets, left, right)
    left_matches, right_matches = np.nonzero(
        _is_similar(intersection_sizes, sizes[left, None] + sizes[right], min_percent)
    )
    return _build_spanning_forest(
        component[left[left_matches]], component[right[right_matches]]
    )


def _intersection_sizes(
    shingle_sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of different sets by multiplying their incidence matrices."""
    set_indices = np.union1d(left, right)
    selected_sets = shingle_sets.take(set_indices)
    _, codes, counts = np.unique(
        selected_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[codes] > 1
    rows = set_indices[
        get_row_indices(lengths_to_offsets(get_lengths(selected_sets)))[is_shared]
    ]
    columns = lengths_to_offsets(counts > 1)[codes[is_shared]]

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    n_columns = int((counts > 1).sum())
    for chunk_start in range(0, n_columns, SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(shingle_sets), min(SHINGLES_PER_PRODUCT, n_columns - chunk_start)),
            np.float32,
        )
        in_chunk = (columns >= chunk_start) & (
            columns < chunk_start + SHINGLES_PER_PRODUCT
        )
        incidence[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes


def _build_spanning_forest(first: np.ndarray, second: np.ndarray) -> pa.Table:
    """Reduce the edges to one per non-root node, pointing to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([first, second]), return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_non_root = nodes != nodes[parent]
    return pa.table({"high": nodes[is_non_root], "low": nodes[parent][is_non_root]})
