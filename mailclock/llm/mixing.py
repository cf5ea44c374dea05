"""Mix sources according to target weights, in shards that each hold a representative sample.

Each source's documents are concatenated in random order, once per epoch if the source is
oversampled, and the stream is split into blocks of whole documents. The source's target size
determines its block quota. A splitting tree distributes the quotas across shards, and each shard
draws its share from a permutation of the source's blocks, then shuffles its own rows locally.
Everything is a DataFrame expression, and no text is shuffled until the plan is complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailclock.llm.columns import unique_column_name, word_count
from mailclock.llm.running_totals import add_shuffled_running_total
from mailclock.llm.splitting_tree import split_quotas
from mailclock.operators.skew import join_dimension
from mailclock.sources.scratch import materialize

# A prime larger than any quota, so stepping by it visits each of a source's blocks exactly once.
STRIDE = 4_354_685_564_936_845_357


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    Attributes:
        sizes: ``doc_id``, ``source`` and ``size`` in words of every document, sampled or not, with its
            source's ``source_size`` and ``target``.
        draws: One row for each time a document is sampled: ``doc_id``, ``source``, ``size``,
            zero-based ``epoch``, ``shard`` and ``order``, the sort key within a shard.
        shards: The number of shards.
    """

    sizes: DataFrame
    draws: DataFrame
    shards: int

    def apply(self, documents: DataFrame, shard_as: str = "shard") -> DataFrame:
        """Return the sampled documents, shuffled within each shard, with the column ``shard_as`` added or replaced."""
        temp_col = unique_column_name(documents, "draw")
        draw = F.col(temp_col)
        draws = self.draws.select(
            F.struct("doc_id", "source", "shard", "order").alias(temp_col)
        )
        sampled = documents.join(
            draws, [F.col(key).eqNullSafe(draw[key]) for key in ("doc_id", "source")]
        )
        shuffled = sampled.repartitionById(
            self.shards, draw["shard"]
        ).sortWithinPartitions(draw["shard"], draw["order"])
        return shuffled.withColumn(shard_as, draw["shard"]).drop(temp_col)


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights to sources by cycling through ``pattern``, in code point order with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.lit([float(weight) for weight in pattern])[source_index % len(pattern)]
    return documents.select("source").distinct().withColumn("weight", weight)


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    shard_blocks: int = 2048,
    min_shards: int = 8,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``scale`` times the corpus word count, allocated to sources by weight.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the
    others. Documents are never split, so a source meets its target to within half a document. The
    mixture has ``min_shards`` shards, or more if needed to keep each within ``shard_blocks`` blocks.
    The plan is deterministic for a given seed, regardless of row order or partitioning.

    A null source is treated like any other. Sources without a positive weight are not sampled, and
    multiple weights for one source are summed. A null or blank text has size 0 and is never sampled.
    Rows with the same ``doc_id``, null or not, and ``source`` count as one document: their sizes are
    summed and they are sampled together. An empty corpus produces an empty plan.

    Args:
        documents: Rows with ``doc_id``, ``source`` and ``text``. Other columns are ignored.
        weights: Rows with ``source`` and ``weight``.
    """
    if scale < 0 or min(max_epochs, block_words, shard_blocks, min_shards) < 1:
        raise ValueError(
            "scale must not be negative, and the other sizes must be positive"
        )
    sizes = materialize(
        documents.groupBy("doc_id", "source").agg(
            F.sum(word_count("text")).alias("size")
        )
    )
    targets = _compute_source_targets(sizes, weights, scale, max_epochs)
    sources = materialize(
        targets.withColumn("blocks", F.ceil(F.col("target") / block_words))
    )
    n_shards = max(
        min_shards, ceil((sources.agg(F.sum("blocks")).first()[0] or 0) / shard_blocks)
    )

    # Wrap the source in a struct to make the join null-safe.
    join_key = {"key": F.struct("source")}
    sizes = join_dimension(
        sizes.withColumns(join_key),
        sources.withColumns(join_key).drop("source"),
        ["key"],
    )
    draws = _split_into_blocks(sizes, block_words, seed).join(
        _assign_draws_to_shards(sources, n_shards, seed), ["source_no", "draw_no"]
    )
    sort_key = F.xxhash64(F.lit(seed), "source_no", "doc_id", "epoch").alias("order")
    return Mixture(
        sizes.select("doc_id", "source", "size", "source_size", "target"),
        draws.select("doc_id", "source", "size", "epoch", "shard", sort_key),
        n_shards,
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its target word count, computed by water-filling.

    Sources reach their caps in order of cap-to-weight ratio. Each row computes the fill level (words
    per unit of weight) assuming only the preceding sources are capped; the true level is the maximum.
    """
    sizes_and_weights = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = sizes_and_weights.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight"),
    )
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    ratio_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    full_window = ratio_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated_words = (
        F.sum(cap).over(ratio_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(ratio_window) + weight
    )
    fill_level = F.when(
        weight > 0,
        F.try_divide(
            scale * F.sum("source_size").over(full_window) - allocated_words,
            remaining_weight,
        ),
    )
    source_levels = sources.filter(F.col("source_size").isNotNull()).withColumn(
        "level", fill_level
    )
    target = F.least(
        cap, weight * F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    )
    source_no = F.row_number().over(ratio_window)
    return source_levels.select(
        "source", source_no.alias("source_no"), "source_size", target.alias("target")
    )


def _split_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return each document once per epoch in which its midpoint is within the target, with its block's ``draw_no``."""
    eligible = sizes.filter((F.col("size") > 0) & (F.col("target") > 0))
    with_offsets = add_shuffled_running_total(
        eligible, "before", F.col("size"), "source_no", ["doc_id"], seed
    )
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    )
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("before") + F.col("size") / 2
    )
    strided_index = F.floor(midpoint / block_words).cast(
        "decimal(18,0)"
    ) * STRIDE + F.xxhash64(F.lit(seed), "source_no")
    sampled = with_offsets.withColumn("epoch", F.explode(epochs)).filter(
        midpoint < F.col("target")
    )
    return sampled.withColumn(
        "draw_no", F.pmod(strided_index, F.col("blocks")).cast("long")
    )


def _assign_draws_to_shards(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``source_no`` and ``draw_no``."""
    n_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_quotas = split_quotas(sources, n_shards, seed).repartition(
        n_partitions, "shard", "source_no"
    )
    draw_nos = F.sequence(F.col("first"), F.col("first") + F.col("blocks") - 1)
    # Force a sort-merge join: these rows derive from one root row, so Spark would underestimate and broadcast them.
    return shard_quotas.select(
        "shard", "source_no", F.explode(draw_nos).alias("draw_no")
    ).hint("merge")
