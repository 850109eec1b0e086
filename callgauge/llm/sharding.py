"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from the hash of its name and the
document id, with its weight as the rate, and the lowest score is selected. A child's score does not
depend on its siblings. So when weights change, a document can only move into or out of a subtree
whose weight changed, never between two unchanged subtrees.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    from_json,
    lit,
    log,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from callgauge.llm.rows import pack_rows, unpack_rows
from callgauge.operators.joins import join_lookup, get_rows_per_slice
from callgauge.sources.workspace import materialize

DEFAULT_NUM_SHARDS = 24
TOPOLOGY_LEVELS = ("region", "rack", "shard")

_RANGES_PER_TASK = 16


class Shard(NamedTuple):
    """A leaf of the topology tree. A weight of 0 drains the shard."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


@dataclass(frozen=True)
class Topology:
    """A set of shards, with optional `pinned` weights for regions, keyed by `(region,)`, or
    racks, keyed by `(region, rack)`.

    The weight of any other region or rack is the sum of its children's weights. Pinning a rack
    confines rebalancing to that rack when its shards are added, drained or reweighted.
    """

    shards: Sequence[Shard]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len({leaf.shard for leaf in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be unique")
        if not self._branches(self.shards):
            raise ValueError("at least one shard must have a positive weight")

    @classmethod
    def uniform(
        cls,
        num_shards: int = DEFAULT_NUM_SHARDS,
        per_rack: int = 4,
        per_region: int = 8,
    ) -> "Topology":
        """Create equally weighted shards numbered from 0, filling racks and regions in order."""
        paths = (
            (f"region-{n // per_region}", f"rack-{n // per_rack}", n)
            for n in range(num_shards)
        )
        return cls([Shard(*path) for path in paths])

    def grown(self, weight: float = 1.0) -> "Topology":
        """Return a copy with a new shard in its own region, so documents move only to that shard.

        For a `uniform` topology with full regions, this equals `uniform` with one more shard.
        """
        shard_id = max(leaf.shard for leaf in self.shards) + 1
        new_shard = Shard(
            self._unused_name("region"), self._unused_name("rack"), shard_id, weight
        )
        return Topology([*self.shards, new_shard], self.pinned)

    def place(self, key: Column, seed: int = 0) -> Column:
        """Map a key to a struct of `region`, `rack` and `shard`. Null is a valid key."""
        schema = "struct<region: string, rack: string, shard: int>"
        for _ in TOPOLOGY_LEVELS:
            schema = f"array<struct<name: string, weight: double, below: {schema}>>"

        def score_child(child: Column) -> Column:
            key_hash = xxhash64(lit(seed), child["name"], key.cast("string"))
            uniform = (shiftrightunsigned(key_hash, 11) + 1) / 2.0**53
            return struct(
                (-log(uniform) / child["weight"]).alias("time"), child.alias("child")
            )

        node = from_json(lit(json.dumps(self._branches(self.shards))), schema)
        for _ in TOPOLOGY_LEVELS:
            node = array_min(transform(node, score_child))["child"]["below"]
        return node

    def _unused_name(self, level: str) -> str:
        used_names = {getattr(leaf, level) for leaf in self.shards}
        return next(name for n in count() if (name := f"{level}-{n}") not in used_names)

    def _branches(self, leaves: Iterable[Shard], depth: int = 1) -> list[dict]:
        """Build the subtrees at `depth`, omitting those that cannot accept documents."""
        nodes = []
        for path, members in groupby(sorted(leaves), lambda leaf: leaf[:depth]):
            if depth == len(TOPOLOGY_LEVELS):
                subtree, weight = dict(zip(TOPOLOGY_LEVELS, path)), next(members).weight
            else:
                subtree = self._branches(members, depth + 1)
                weight = self.pinned.get(
                    path, sum(child["weight"] for child in subtree)
                )
            if subtree and weight > 0:
                nodes.append(
                    {"name": json.dumps(path), "weight": weight, "below": subtree}
                )
        return nodes


def assign_shards(
    docs: DataFrame, topology: Topology, tiebreak: str = "text", seed: int = 0
) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot`, a contiguous zero-based index within the shard.

    The shard depends only on `doc_id`, so rows with the same id (including null) share a shard
    regardless of text. Slots are ordered by a hash of the id, which randomizes each shard's order.
    Ties are broken by a hash of the `tiebreak` column, and duplicate rows get distinct slots.
    """
    placement = topology.place(col("doc_id"), seed)
    sort_key = xxhash64(lit("slot"), lit(seed), "doc_id")
    assigned = pack_rows(
        docs, "doc_id", place=placement, order=sort_key, tie=xxhash64(tiebreak)
    )
    assigned = assigned.withColumns(
        {level: col("place")[level] for level in TOPOLOGY_LEVELS}
    ).drop("place")
    with_ranges = _split_into_ranges(assigned, len(topology.shards))

    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("count")
    range_counts = with_ranges.groupBy("shard", "range").count()
    offsets = materialize(
        range_counts.select("shard", "range", preceding_rows.alias("offset"))
    )
    slot_window = Window.partitionBy("shard", "offset").orderBy(
        "order", "doc_id", "tie"
    )
    slot = col("offset") + row_number().over(slot_window) - 1
    return unpack_rows(
        join_lookup(with_ranges, offsets, ["shard", "range"]),
        *TOPOLOGY_LEVELS,
        slot=slot,
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by region, rack and shard, each file sorted by slot."""
    assigned.sortWithinPartitions(*TOPOLOGY_LEVELS, "slot").write.partitionBy(
        *TOPOLOGY_LEVELS
    ).parquet(path)


def _split_into_ranges(assigned: DataFrame, num_shards: int) -> DataFrame:
    """Add `range`, a sort key range within the shard that is small enough for one task to number.

    Rows of a skewed id, one too large for a single task, sort last in their shard and are split by
    Spark partition id. A checkpoint keeps that split stable while they are counted and numbered.
    """
    spark = assigned.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prefix_bits = (_RANGES_PER_TASK * num_partitions // num_shards + 1).bit_length()
    hash_range = array(shiftrightunsigned("order", 64 - prefix_bits))
    key_counts = assigned.groupBy("order").count()
    skewed_keys = materialize(
        key_counts.filter(col("count") > get_rows_per_slice(spark)).select("order")
    )
    if skewed_keys.isEmpty():
        return assigned.withColumn("range", hash_range)
    skewed_range = array(lit(1 << prefix_bits), "order", spark_partition_id())
    skewed_rows = join_lookup(assigned, skewed_keys, ["order"], "left_semi").withColumn(
        "range", skewed_range
    )
    regular_rows = join_lookup(
        assigned, skewed_keys, ["order"], "left_anti"
    ).withColumn("range", hash_range)
    return regular_rows.unionByName(materialize(skewed_rows))
