"""Cluster users by the hours of the day at which they open email.

Implements k-means (Lloyd, 1982) with one aggregation per iteration. Centroids are initialized by grouping
users by peak hour (up to 24 clusters) and merging with Ward's method, and hourly shares are summed as
integers. Unlike random initialization, this gives the same clusters regardless of how the log is
partitioned, and it converges in a few iterations.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.numbers import bigint_array
from mailclock.models.profiles import (
    SHARE_UNITS,
    build_hourly_profiles,
    sum_hourly_shares,
)
from mailclock.sources.scratch import materialize

# Stop iterating once the mean squared distance from users to their centroids improves by less than this.
# That distance is below 1, so termination is guaranteed.
_TOLERANCE = 1e-5


@dataclass(frozen=True, eq=False)
class _Cluster:
    users: int
    mean: np.ndarray


def _summarize_clusters(profiles: DataFrame, label: Column) -> dict[int, _Cluster]:
    """Compute each cluster's size and centroid, collecting at most 24 rows of 24 values to the driver."""
    totals = (
        profiles.withColumn("label", label)
        .groupBy("label")
        .agg(F.count("*"), sum_hourly_shares())
        .collect()
    )
    return {
        label: _Cluster(num_users, np.array(shares) / SHARE_UNITS / num_users)
        for label, num_users, shares in sorted(totals)
    }


def _merge_cost(pair: tuple[_Cluster, _Cluster]) -> float:
    left, right = pair
    return (
        left.users
        * right.users
        / (left.users + right.users)
        * float(((left.mean - right.mean) ** 2).sum())
    )


def _merge_clusters(clusters: list[_Cluster], max_clusters: int) -> list[_Cluster]:
    while len(clusters) > max_clusters:
        pair = min(combinations(clusters, 2), key=_merge_cost)
        num_users = sum(cluster.users for cluster in pair)
        merged = _Cluster(
            num_users, sum(cluster.users * cluster.mean for cluster in pair) / num_users
        )
        clusters = [*(cluster for cluster in clusters if cluster not in pair), merged]
    return sorted(clusters, key=lambda cluster: cluster.mean.argmax())


def _nearest_cluster(clusters: list[_Cluster]) -> Column:
    """Return the index of the centroid nearest to a user's hourly shares, breaking ties by lowest index.

    Centroids are passed as one array literal, so every iteration reuses the code Spark compiled for the first.
    """
    centroid_records = [
        {"shares": cluster.mean.tolist(), "offset": cluster.mean @ cluster.mean / 2}
        for cluster in clusters
    ]
    centroids = F.from_json(
        F.lit(json.dumps(centroid_records)),
        "array<struct<shares: array<double>, offset: double>>",
    )

    def score_centroid(centroid: Column, index: Column) -> Column:
        products = F.zip_with(
            "by_hour", centroid["shares"], lambda opens, share: opens * share
        )
        dot_product = F.aggregate(
            products, F.lit(0.0), lambda acc, product: acc + product
        )
        return F.struct(
            (dot_product - F.col("opens") * centroid["offset"]).alias("closeness"),
            (-index).alias("earliness"),
        )

    return -F.array_max(F.transform(centroids, score_centroid))["earliness"]


def _clustering_score(clusters: list[_Cluster]) -> float:
    """Return a score equal to a constant minus the mean squared distance from users to their centroids."""
    return sum(
        cluster.users * float(cluster.mean @ cluster.mean) for cluster in clusters
    ) / sum(cluster.users for cluster in clusters)


def cluster_open_habits(
    activity: DataFrame, max_clusters: int = 6, min_opens: int = 5
) -> DataFrame:
    """Group users with at least ``min_opens`` opens into at most ``max_clusters`` clusters by hourly profile.

    A user's feature vector is the share of their opens in each hour, so light and heavy readers are
    weighted equally. The number of clusters never exceeds the number of distinct user peak hours.

    Returns:
        ``userid``, ``opens``, ``habit`` (zero-based cluster label) and ``peak_hour`` (the hour at
        which the cluster's centroid is highest).
    """
    if max_clusters < 1:
        raise ValueError(f"habits must be at least 1, not {max_clusters}")
    profiles = materialize(
        build_hourly_profiles(activity).filter(F.col("opens") >= min_opens)
    )
    peak_hour_clusters = _summarize_clusters(
        profiles, F.array_position("by_hour", F.array_max("by_hour"))
    )
    clusters = _merge_clusters(list(peak_hour_clusters.values()), max_clusters)
    if not clusters:
        return profiles.select(
            "userid", "opens", F.lit(0).alias("habit"), F.lit(0).alias("peak_hour")
        )

    while True:
        cluster_label = _nearest_cluster(clusters)
        previous_score = _clustering_score(clusters)
        clusters_by_label = _summarize_clusters(profiles, cluster_label)
        clusters = list(clusters_by_label.values())
        if _clustering_score(clusters) - previous_score < _TOLERANCE:
            break

    peak_hours = bigint_array(
        int(clusters_by_label[label].mean.argmax()) if label in clusters_by_label else 0
        for label in range(max_clusters)
    )
    labelled_df = profiles.select("userid", "opens", cluster_label.alias("habit"))
    return labelled_df.withColumn("peak_hour", peak_hours[F.col("habit")].cast("int"))
