"""Weighted rendezvous hashing over a tree of regions, racks and shards, entirely in the JVM.

At each level, every child gets an exponentially distributed score from a hash of the row's key
and the child's id, with the child's weight as the rate. The lowest score wins. Scores are
independent of siblings, so a row can only move into or out of a subtree whose weight has changed.
See Weil et al., "CRUSH: Controlled, Scalable, Decentralized Placement of Replicated Data" (2006).

A vacant shard reserves its weight but receives no rows. If a subtree would assign a row to a
vacant shard, its score is increased by the gap to its lowest-scoring active shard. The exponential
distribution is memoryless, so active shards still fill in exact proportion to their weights, and
activating a shard moves rows only into that shard.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.frames import unique_column_names, with_running_total
from docketry.runtime import get_shuffle_partitions

TOPOLOGY_LEVELS = ("region", "rack", "shard")
PARTS_PER_TASK = 16
HASH_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology tree. A rack's or region's weight is the sum of its shard weights."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0
    vacant: bool = False


def build_uniform_layout(
    num_shards: int, racks_per_region: int = 2, shards_per_rack: int = 5
) -> list[Shard]:
    """Build equal-weight shards numbered from 0. Vacant shards pad the last region for growth."""
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            shard_id // shards_per_region,
            shard_id // shards_per_rack,
            shard_id,
            vacant=shard_id >= num_shards,
        )
        for shard_id in range(
            math.ceil(num_shards / shards_per_region) * shards_per_region
        )
    ]


def place(df: DataFrame, layout: Sequence[Shard], key: str = "doc_id") -> DataFrame:
    """Add `region`, `rack` and `shard` columns, determined only by `key` and the layout.

    Rows with equal keys, including null keys, are co-located, so using a hash of the text as the
    key keeps duplicate texts in one shard. Existing columns with these three names are replaced.
    """
    if all(shard.vacant for shard in layout) or not all(
        shard.weight > 0 for shard in layout
    ):
        raise ValueError("A layout needs a working shard, and only positive weights.")
    if len({shard.shard for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must differ.")
    hash_col, *choice_cols = unique_column_names(df, "key", *TOPOLOGY_LEVELS)
    df = df.withColumn(hash_col, F.xxhash64(F.col(key).cast("string")))
    children = F.from_json(F.lit(json.dumps(_build_subtrees(layout, 0))), _node_type(0))
    placement = {}
    for depth, choice_col in enumerate(choice_cols):
        scores = _min_rendezvous_scores(children, F.col(hash_col), depth)
        df = df.withColumn(choice_col, scores)
        df = df.withColumn(
            choice_col,
            F.array_position(choice_col, F.array_min(choice_col)).cast("int"),
        )
        selected_node = F.element_at(children, F.col(choice_col))
        placement[TOPOLOGY_LEVELS[depth]] = selected_node["id"]
        children = selected_node["children"]
    return df.withColumns(placement).drop(hash_col, *choice_cols)


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Apply `place` and add `slot`, a consecutive zero-based row number within each shard.

    Slots are ordered by a hash of `doc_id`, which interleaves the sources within a shard. Each
    shard is numbered in buckets, so it need not fit in one task. Duplicate rows and null ids each
    get their own slot, in nondeterministic relative order. The text column is never read, and
    empty input gives empty output.
    """
    bucket_col, hash_col = unique_column_names(df, "part", "draw")
    num_buckets = math.ceil(
        PARTS_PER_TASK * get_shuffle_partitions(df.sparkSession) / len(layout)
    )
    placed = place(df, layout, key).drop("slot")
    id_hash = F.xxhash64("doc_id")
    bucketed = placed.withColumns(
        {hash_col: id_hash, bucket_col: F.pmod(id_hash, F.lit(num_buckets))}
    )
    numbered = with_running_total(
        bucketed, "slot", F.lit(1), bucket_col, [hash_col, "doc_id"], ["shard"]
    )
    return numbered.drop(bucket_col, hash_col)


def write_shards(
    df: DataFrame, layout: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write the output of `assign_shards` to a new directory, as `region=*/rack=*/shard=*`."""
    assigned = assign_shards(df, layout, key).sortWithinPartitions(
        *TOPOLOGY_LEVELS, "slot"
    )
    assigned.write.partitionBy(*TOPOLOGY_LEVELS).parquet(path)


def _build_subtrees(shards: Sequence[Shard], depth: int) -> list[dict]:
    """Build the subtrees at `depth`. `whole` is true for a subtree with no vacant shards."""
    if depth == len(TOPOLOGY_LEVELS):
        return []
    get_node_id = attrgetter(TOPOLOGY_LEVELS[depth])
    shards_by_node = {
        key: list(group)
        for key, group in groupby(sorted(shards, key=get_node_id), get_node_id)
    }
    return [
        {
            "id": key,
            "weight": math.fsum(shard.weight for shard in node_shards),
            "whole": not any(shard.vacant for shard in node_shards),
            "children": _build_subtrees(node_shards, depth + 1),
        }
        for key, node_shards in shards_by_node.items()
    ]


def _node_type(depth: int) -> str:
    if depth == len(TOPOLOGY_LEVELS):
        return "array<int>"
    return f"array<struct<id:int,weight:double,whole:boolean,children:{_node_type(depth + 1)}>>"


def _rendezvous_score(node: Column, key: Column, depth: int) -> Column:
    bits = F.shiftrightunsigned(
        F.xxhash64(key, F.lit(depth), node["id"]), 64 - HASH_BITS
    )
    return -F.log((bits + 0.5) / float(1 << HASH_BITS)) / node["weight"]


def _min_rendezvous_scores(nodes: Column, key: Column, depth: int) -> Column:
    """Return, for each node, the lowest score among its active shards."""

    def vacancy_penalty(node: Column) -> Column:
        if depth == len(TOPOLOGY_LEVELS) - 1:
            return F.lit(math.inf)
        child_scores = F.transform(
            node["children"], lambda child: _rendezvous_score(child, key, depth + 1)
        )
        return F.array_min(
            _min_rendezvous_scores(node["children"], key, depth + 1)
        ) - F.array_min(child_scores)

    def adjusted_score(node: Column) -> Column:
        return _rendezvous_score(node, key, depth) + F.when(
            node["whole"], 0.0
        ).otherwise(vacancy_penalty(node))

    return F.transform(nodes, adjusted_score)
