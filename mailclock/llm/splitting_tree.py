"""Split exact per-source quotas across shards as a uniform random permutation would, without computing one.

If all blocks were randomly permuted and the first half assigned to the first half of the shards, that half's
per-source counts would be multivariate hypergeometric. The tree samples those counts directly and recurses,
so its cost depends on the number of sources and shards and is nearly independent of the number of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.llm.columns import let, hash_uniform

# Outcomes more than this many standard deviations from the mean are negligible at double precision.
TAIL = 10
LEVELS_PER_STAGE = 8


def hypergeometric(
    successes: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample the success count in ``draws`` draws without replacement, given ``successes`` among ``total`` items.

    Uses weighted reservoir sampling over the outcomes in ascending order: each replaces the current
    choice with probability equal to its share of the cumulative mass. This only requires ratios of
    consecutive probabilities. The result is deterministic for a given ``key``.
    """
    mean = successes / F.greatest(total, F.lit(1)) * draws
    margin = TAIL * (F.sqrt(mean) + 1)
    lower_bound = F.greatest(
        F.lit(0), draws + successes - total, F.floor(mean - margin)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + margin))

    def update_reservoir(acc: Column, outcome: Column) -> Column:
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (total - successes - draws + outcome + 1)
        )
        choice = F.when(hash_uniform(key, outcome) < acc["share"], outcome).otherwise(
            acc["choice"]
        )
        odds = acc["share"] * ratio
        return F.struct((odds / (1 + odds)).alias("share"), choice.alias("choice"))

    initial_state = F.struct(F.lit(1.0).alias("share"), lower_bound.alias("choice"))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["choice"]


def multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of items drawn per category, given a non-empty ``counts`` array that sums to ``total``.

    Draws are split across chunks of categories first, then within each chunk. The distribution is
    unchanged, and incrementally built arrays are no longer than the square root of the category count.
    """

    def split_into_chunks(values: Column) -> Column:
        chunk_size = F.ceil(F.sqrt(F.size(values))).cast("int")
        return F.transform(
            F.sequence(F.lit(1), F.size(values), chunk_size),
            lambda start: F.slice(values, start, chunk_size),
        )

    def sum_counts(chunk: Column) -> Column:
        return F.aggregate(chunk, F.lit(0).cast("long"), lambda acc, count: acc + count)

    def sample_chunks(chunks: Column) -> Column:
        chunk_draws = _sample_sequentially(
            F.transform(chunks, sum_counts), total, draws, key
        )
        return F.transform(
            chunk_draws,
            lambda n, i: _sample_sequentially(
                chunks[i], sum_counts(chunks[i]), n, F.xxhash64(i, key)
            ),
        )

    return F.flatten(let(let(counts, split_into_chunks), sample_chunks))


def _sample_sequentially(
    counts: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample each category's count in turn, conditional on the remaining items and draws."""

    def build_state(
        remaining_items: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return F.struct(
            remaining_items.alias("unseen"),
            remaining_draws.alias("wanted"),
            samples.alias("drawn"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        remaining_items = acc["unseen"]
        remaining_draws = acc["wanted"]
        samples = acc["drawn"]
        return let(
            hypergeometric(
                count,
                remaining_items,
                remaining_draws,
                F.xxhash64(key, F.size(samples)),
            ),
            lambda n: build_state(
                remaining_items - count,
                remaining_draws - n,
                F.concat(samples, F.array(n)),
            ),
        )

    return F.aggregate(
        counts,
        build_state(total, draws, F.array().cast("array<long>")),
        sample_category,
    )["drawn"]


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Distribute each ``source_no``'s ``blocks`` across shards so that shard totals differ by at most one block.

    Each tree node is one row with a small struct per source that has blocks in that node, so a tree
    level never holds more entries than there are blocks.

    Returns:
        ``shard``, ``source_no``, ``first`` and ``blocks``. For each source, the ranges
        ``[first, first + blocks)`` are disjoint and together cover its quota, starting at 0.
    """
    quota = F.struct(
        "source_no",
        F.lit(0).cast("long").alias("first"),
        F.col("blocks").cast("long").alias("blocks"),
    )
    positive_quotas = quotas.filter(F.col("blocks") > 0)
    nodes = positive_quotas.agg(
        F.sort_array(F.collect_list(quota)).alias("quotas"),
        F.sum("blocks").alias("total"),
    )
    nodes = nodes.withColumns({"shard": F.lit(0), "width": F.lit(num_shards)}).filter(
        F.col("total") > 0
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                "shard",
            )
        nodes = nodes.select(F.inline(_children(seed)))
    return nodes.select("shard", F.inline("quotas"))


def _children(seed: int) -> Column:
    """Split a node covering ``width`` shards starting at ``shard`` into two children, dropping any without blocks."""
    quotas, total, shard, width = map(F.col, ("quotas", "total", "shard", "width"))
    left_width = F.shiftright(width + 1, 1)
    left_total = F.call_function("div", total * left_width, width)

    def build_quota(parent: Column, first: Column, blocks: Column) -> Column:
        return F.struct(
            parent["source_no"].alias("source_no"),
            first.alias("first"),
            blocks.alias("blocks"),
        )

    def build_node(child_quotas: Column, *fields: Column) -> Column:
        values = F.filter(child_quotas, lambda quota: quota["blocks"] > 0), *fields
        return F.struct(
            *(
                value.alias(name)
                for value, name in zip(values, ("quotas", "total", "shard", "width"))
            )
        )

    def split_node(left_counts: Column) -> Column:
        left = F.zip_with(
            quotas,
            left_counts,
            lambda parent, n: build_quota(parent, parent["first"], n),
        )
        right = F.zip_with(
            quotas,
            left_counts,
            lambda parent, n: build_quota(
                parent, parent["first"] + n, parent["blocks"] - n
            ),
        )
        return F.array(
            build_node(left, left_total, shard, left_width),
            build_node(
                right, total - left_total, shard + left_width, width - left_width
            ),
        )

    left_counts = multivariate_hypergeometric(
        quotas["blocks"], total, left_total, F.xxhash64(F.lit(seed), shard, width)
    )
    return F.filter(let(left_counts, split_node), lambda child: child["total"] > 0)
