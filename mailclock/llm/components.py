"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.operators.skew import join_facts
from mailclock.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node with the smallest node reachable via ``edges_df`` (``high`` and ``low``, with high > low).

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star. The edge count never grows, and even a path graph converges in a logarithmic number of steps.
    Neighbours are aggregated, never collected into lists, and each iteration is materialized in
    shared scratch storage.

    Returns:
        ``node`` and ``component`` for every node except the smallest in each component.
    """
    edges_df = materialize(edges_df.select("high", "low").distinct())
    while True:
        bidirectional_df = edges_df.select(
            F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "other")
        )
        node_stats_df = bidirectional_df.groupBy("node").agg(
            F.min("other").alias("component"), F.count("*").alias("degree")
        )
        non_roots_df = materialize(
            node_stats_df.filter(F.col("component") < F.col("node"))
        )
        if non_roots_df.filter(F.col("degree") > 1).isEmpty():
            return non_roots_df.drop("degree")
        edges_df = materialize(_small_star(_large_star(edges_df, non_roots_df)))


def _large_star(edges_df: DataFrame, non_roots_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_facts(
        edges_df, non_roots_df.select(F.col("node").alias("low"), "component"), ["low"]
    )
    return joined_df.select("high", F.coalesce("component", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = join_facts(
        edges_df,
        edges_df.groupBy("high").agg(F.min("low").alias("lowest")),
        ["high"],
        "inner",
    )
    child_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        child_node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component IDs from :func:`connected_components`."""
    mapping_df = components_df.select(
        F.col("node").alias(column), F.col("component").alias("_smallest")
    )
    return (
        join_facts(df, mapping_df, [column])
        .withColumn(column, F.coalesce("_smallest", column))
        .drop("_smallest")
    )
