"""Connected components of a graph with integer nodes, using per-partition graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.frames import map_batches
from docketry.llm.ragged import mix
from docketry.operators.joins import lookup_join
from docketry.runtime import materialise

EDGES_PER_TASK = 1_000_000


def components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label each `node` in `source` or `target` with the smallest node ID in its `component`.

    Each task contracts a bounded partition of the edges into star graphs. Stars that share a node
    are then connected by an edge, and the smaller graph is solved recursively. Every step is
    materialised to shared storage. `edges` is read twice, so it should be materialised too.
    """
    num_partitions = max(math.ceil(edges.count() / EDGES_PER_TASK), 1)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.column_stack([batch["source"], batch["target"]]) for batch in batches
        ]
        if edge_arrays:
            endpoints = np.concatenate(edge_arrays)
            # Rehash the centre order at each depth so even a sorted chain shrinks by a constant factor.
            ranks = (
                endpoints
                if num_partitions == 1
                else mix(endpoints + depth).view(np.int64)
            )
            ranks, first_indices, local_ids = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            nodes = endpoints.ravel()[first_indices]
            centres = _label_components(local_ids.reshape(-1, 2))
            yield pa.record_batch(
                {"node": nodes, "centre": nodes[centres], "rank": ranks[centres]}
            )

    partitioned_edges = edges.select("source", "target").repartition(num_partitions)
    stars = materialise(
        map_batches(
            partitioned_edges, contract_partition, "node long, centre long, rank long"
        )
    )
    if num_partitions == 1:
        return stars.select("node", F.col("centre").alias("component"))

    node_centres = materialise(
        stars.groupBy("node").agg(F.min_by("centre", "rank").alias("target"))
    )
    centre_edges = lookup_join(stars, node_centres, ["node"]).where("centre != target")
    centre_edges = centre_edges.select(
        F.col("centre").alias("source"), "target"
    ).distinct()
    centre_components = components(
        materialise(centre_edges), depth + 1
    ).withColumnRenamed("node", "target")
    node_roots = lookup_join(node_centres, centre_components, ["target"], "left")
    node_roots = node_roots.select(
        "node", F.coalesce("component", "target").alias("root")
    )
    component_ids = node_roots.groupBy("root").agg(F.min("node").alias("component"))
    return materialise(
        lookup_join(node_roots, component_ids, ["root"]).select("node", "component")
    )


def _label_components(edges: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, for nodes indexed from 0."""
    parents = np.arange(edges.max() + 1)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    return parents
