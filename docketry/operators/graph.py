"""Graph operators whose iteration count is logarithmic in the size of the graph.

Edges are DataFrames with `source` and `target` columns. Each iteration is materialised to a
scratch table, which truncates lineage and lets the work survive executor loss.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.operators.joins import lookup_join
from docketry.runtime import materialise

ENDPOINT_COLUMNS = ("source", "target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with a `component`, a member's id.

    Each iteration contracts nodes into nearby nodes with a lower hash and drops the resulting
    self-loops, so the graph shrinks by a constant factor on average, even for a single chain. See
    Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    contractions = []
    edges = materialise(_normalise_edges(edges))
    while not edges.isEmpty():
        contractions.append(
            materialise(_find_merge_targets(edges, seed=len(contractions)))
        )
        for endpoint in ENDPOINT_COLUMNS:
            edges = _relabel(edges, endpoint, contractions[-1])
        edges = materialise(_normalise_edges(edges))
    if not contractions:
        return edges.toDF("node", "component")
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return materialise(labels)


def find_reachable_nodes(
    start_nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return every `node` reachable from `start_nodes`, given at most one outgoing edge per node.

    `keys` identify independent graphs. Uses pointer jumping: each iteration doubles the distance
    that an edge spans.
    """
    node_key = [*keys, "node"]
    visited = materialise(start_nodes.select(*node_key))
    jumps = edges.select(*keys, F.col("source").alias("node"), "target")
    while True:
        successors = visited.join(jumps, node_key).select(
            *keys, F.col("target").alias("node")
        )
        new_nodes = materialise(
            successors.distinct().join(visited, node_key, "left_anti")
        )
        if new_nodes.isEmpty():
            return visited
        visited = visited.unionByName(new_nodes)
        next_jumps = jumps.withColumnsRenamed({"node": "via"})
        doubled_jumps = jumps.withColumnsRenamed({"target": "via"}).join(
            next_jumps, [*keys, "via"]
        )
        jumps = materialise(doubled_jumps.drop("via"))


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least(*ENDPOINT_COLUMNS).alias("source"), F.greatest(
        *ENDPOINT_COLUMNS
    ).alias("target")
    return edges.where(F.col("source") != F.col("target")).select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours, then jump twice more."""

    def with_hash_rank(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    parents = (
        edges.select(
            F.explode(F.array(*ENDPOINT_COLUMNS)).alias("node"),
            F.least(*map(with_hash_rank, ENDPOINT_COLUMNS)).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("component"))
    )
    return _relabel(_relabel(parents, "component", parents), "component", parents)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `labels`, if it has one."""
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined_df = lookup_join(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop("_label")
