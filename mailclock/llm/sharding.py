"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored by a hash of the row key and the child's name, scaled by its weight,
and the highest score is selected (as in CRUSH straw2). A child's score is independent of its siblings,
so a weight change only moves rows into or out of the changed subtrees, never between two unchanged ones.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.llm.columns import hash_uniform
from mailclock.llm.running_totals import add_shuffled_running_total

LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A leaf node that receives its rack's rows in proportion to its weight. A weight of 0 drains it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, int]:
        """The path from the root to this shard."""
        return self.region, self.rack, self.number


@dataclass(frozen=True)
class ShardLayout:
    """A set of shards and their region and rack topology.

    The weight of a rack or region is the sum of its children's weights, so each shard receives rows
    in proportion to its weight. Adding a shard to a rack therefore moves rows into that rack and
    region, including into their existing shards. Rows move only to the new shard if it is in a new
    region, or if its ancestors' weights are fixed in ``pinned``, keyed by ``(region,)`` and
    ``(region, rack)``.
    """

    shards: Sequence[Shard]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must differ")
        if (
            not any(weights)
            or min(weights) < 0
            or min(self.pinned.values(), default=1) <= 0
        ):
            raise ValueError(
                "some shard and every pinned subtree needs a positive weight, and none may be negative"
            )

    @classmethod
    def even(
        cls, num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> ShardLayout:
        """Build a layout of equally weighted shards, filling racks and regions sequentially."""
        racks = ((number, number // shards_per_rack) for number in range(num_shards))
        return cls(
            [
                Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
                for number, rack in racks
            ]
        )

    def shard_of(self, key: Column | str, seed: int = 0) -> Column:
        """Return the shard number for a key. Keys are cast to string, and null is a valid key."""
        schema = "int"
        for _ in LEVELS:
            schema = f"array<struct<name: string, weight: double, below: {schema}>>"
        active_shards = sorted(
            (shard for shard in self.shards if shard.weight > 0),
            key=lambda shard: shard.path,
        )
        key_hash = F.xxhash64(
            F.lit(seed), (F.col(key) if isinstance(key, str) else key).cast("string")
        )

        def score_child(child: Column) -> Column:
            score = F.log(hash_uniform(key_hash, child["name"])) / child["weight"]
            return F.struct(score.alias("length"), child["below"].alias("below"))

        subtree = F.from_json(
            F.lit(json.dumps(self._children(active_shards, 1))), schema
        )
        for _ in LEVELS:
            subtree = F.array_max(F.transform(subtree, score_child))["below"]
        return subtree

    def _children(self, shards: Sequence[Shard], depth: int) -> list[dict]:
        """Recursively build the tree nodes at ``depth`` that contain the given shards."""
        nodes = []
        for path, group in groupby(shards, lambda shard: shard.path[:depth]):
            members = list(group)
            if depth == len(LEVELS):
                subtree, weight = members[0].number, members[0].weight
            else:
                subtree = self._children(members, depth + 1)
                weight = self.pinned.get(
                    path, sum(child["weight"] for child in subtree)
                )
            nodes.append(
                {"name": json.dumps(path), "weight": float(weight), "below": subtree}
            )
        return nodes


def assign_shards(
    df: DataFrame,
    layout: ShardLayout,
    key: str = "doc_id",
    id_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add or replace the ``shard`` column and ``slot``, a contiguous zero-based index within the shard.

    The shard depends only on the ``key`` column, the layout and the seed; with ``key="text"``,
    identical texts are co-located. Slots follow a pseudorandom ordering of ``id_cols`` and are
    computed in parallel regardless of shard size. Rows with equal ``id_cols`` values, including
    nulls, get consecutive slots. Other columns pass through, and no rows are added or dropped.
    """
    sharded_df = df.withColumn("shard", layout.shard_of(key, seed))
    return add_shuffled_running_total(
        sharded_df, "slot", F.lit(1), "shard", id_cols, seed
    )
