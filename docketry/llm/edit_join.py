"""Exact edit-similarity join for texts that hashing alone could not resolve.

The similarity of two texts is 1 - d / n, where d is the edit distance between their shingle
sequences and n is the length of the longer sequence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.alignment import edit_distance_within
from docketry.llm.components import components
from docketry.llm.frames import map_chunks
from docketry.llm.order_minhash import OrderMinHash, hash_with_occurrence
from docketry.llm.ragged import Ragged
from docketry.operators.joins import lookup_join
from docketry.runtime import materialise, union_all

EDGE_SCHEMA = "source long, target long"
POSTING_CHUNK_BYTES = 1 << 20
# Target block size. Each text counts as its byte length plus a fixed overhead.
BLOCK_BYTES = 1 << 20
TEXT_OVERHEAD_BYTES = 1 << 10
SHINGLES_PER_MATMUL = 2048


@dataclass(frozen=True)
class EditSimilarity:
    """Match criterion: two texts are similar if their edit similarity is at least `threshold`."""

    threshold: float = 0.8
    hashing: OrderMinHash = OrderMinHash()

    def required(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum shingle overlap that a text of each size needs with a similar text."""
        return np.ceil(self.threshold * sizes - 1e-9).astype(np.int64)

    def aligns(self, left: np.ndarray, right: np.ndarray) -> bool:
        max_length = max(len(left), len(right))
        return edit_distance_within(
            left, right, int(max_length - self.required(max_length))
        )


def find_cross_component_edges(
    texts: DataFrame, similarity: EditSimilarity
) -> DataFrame:
    """Return enough edges to connect every pair of components that contain similar texts.

    `texts` must be materialised and have `node`, `component` and `text`. Texts are first grouped by
    shared rare shingles, so common passages do not merge groups. Within a group, the texts outside
    the largest component are compared with all texts, and each task handles one tile (a pair of
    size-bounded blocks). Candidate pairs are never expanded into rows.
    """
    candidate_groups = components(materialise(_rare_shingle_edges(texts, similarity)))
    grouped_texts = materialise(
        texts.join(candidate_groups.withColumnRenamed("component", "area"), "node")
    )
    component_sizes = grouped_texts.groupBy("area", "component").agg(
        F.sum(F.octet_length("text") + TEXT_OVERHEAD_BYTES).alias("bytes")
    )
    tile_grids = component_sizes.groupBy("area").agg(
        F.max(F.struct("bytes", "component"))["component"].alias("largest"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / BLOCK_BYTES).alias("rows"),
        F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("columns"),
    )
    members = lookup_join(grouped_texts, tile_grids.where("rows > 0"), ["area"])

    def assign_block(num_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), num_blocks_col)

    def explode_blocks(num_blocks_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(num_blocks_col) - 1))

    outside_largest = members.where("component != largest")
    queries = outside_largest.select(
        "*",
        assign_block("rows").alias("row"),
        explode_blocks("columns").alias("column"),
    )
    candidates = members.select(
        "*",
        explode_blocks("rows").alias("row"),
        assign_block("columns").alias("column"),
    )
    tiles = union_all([queries.withColumn("asks", F.lit(True)), candidates]).fillna(
        {"asks": False}
    )
    return tiles.groupBy("area", "row", "column").applyInArrow(
        lambda tile: _find_tile_edges(tile, similarity), EDGE_SCHEMA
    )


def _rare_shingle_edges(texts: DataFrame, similarity: EditSimilarity) -> DataFrame:
    """Use prefix filtering to build edges that put any two similar texts in the same component.

    A text that needs an overlap of r shingles can skip its r - 1 most frequent ones and still keep
    the rarest shingle it shares with a similar text. See Bayardo, Ma and Srikant, "Scaling Up All
    Pairs Similarity Search" (2007).
    """

    def build_postings(chunk: pa.RecordBatch) -> dict:
        shingles = hash_with_occurrence(
            similarity.hashing.shingles(chunk["text"].to_pylist())
        )
        unique_shingles, counts = np.unique(shingles.values, return_counts=True)
        min_overlaps = pa.array(similarity.required(shingles.sizes))
        entries = pa.StructArray.from_arrays(
            [chunk["node"], min_overlaps], ["node", "required"]
        )
        entries = entries.take(shingles.owners[np.argsort(shingles.values)])
        posting_lists = Ragged.of_sizes(entries, counts).to_lists()
        return {"shingle": unique_shingles.view(np.int64), "holders": posting_lists}

    schema = "shingle long, holders array<struct<node:long,required:long>>"
    postings = map_chunks(
        texts.select("node", "text"), build_postings, schema, POSTING_CHUNK_BYTES
    )
    doc_frequencies = postings.groupBy("shingle").agg(
        F.sum(F.size("holders")).alias("texts")
    )
    shared_shingles = doc_frequencies.where("texts > 1")
    most_frequent_first = Window.partitionBy("node").orderBy(F.desc("texts"), "shingle")
    rare_shingles = materialise(
        postings.join(shared_shingles, "shingle")
        .select("shingle", "texts", F.inline("holders"))
        .withColumn("rank", F.row_number().over(most_frequent_first))
        .where("rank >= required")
        .select("shingle", F.col("node").alias("source"))
    )
    representatives = rare_shingles.groupBy("shingle").agg(
        F.min("source").alias("target")
    )
    edges = lookup_join(rare_shingles, representatives, ["shingle"]).where(
        "source != target"
    )
    return edges.select("source", "target").distinct()


def _find_tile_edges(tile: pa.Table, similarity: EditSimilarity) -> pa.Table:
    """Verify pairs with enough shingle overlap, highest first, skipping those already connected."""
    nodes = tile["node"].to_numpy()
    component_ids = tile["component"].to_numpy().copy()
    is_query = tile["asks"].to_numpy()
    shingles = similarity.hashing.shingles(tile["text"].to_pylist())
    query_rows = np.flatnonzero(is_query)
    candidate_rows = np.flatnonzero(~is_query)
    min_overlaps = similarity.required(shingles.sizes)
    edges = []
    for source, overlaps in zip(
        query_rows, _count_shared_shingles(hash_with_occurrence(shingles), is_query)
    ):
        eligible = np.flatnonzero(
            overlaps >= np.maximum(min_overlaps[source], min_overlaps[candidate_rows])
        )
        pending = candidate_rows[eligible[np.argsort(-overlaps[eligible])]]
        while len(pending := pending[component_ids[pending] != component_ids[source]]):
            target, pending = pending[0], pending[1:]
            if similarity.aligns(shingles[source], shingles[target]):
                edges.append((nodes[source], nodes[target]))
                component_ids[component_ids == component_ids[source]] = component_ids[
                    target
                ]
    sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"source": sources, "target": targets})


def _count_shared_shingles(shingles: Ragged, is_query: np.ndarray) -> np.ndarray:
    """Return a matrix of shared shingle counts, with a row per query and a column per candidate."""
    rows = shingles.owners
    shared_shingles = np.intersect1d(
        shingles.values[is_query[rows]], shingles.values[~is_query[rows]]
    )
    order = np.argsort(shingles.values)
    order = order[np.isin(shingles.values[order], shared_shingles)]
    rows = rows[order]
    columns = np.searchsorted(shared_shingles, shingles.values[order])
    overlaps = np.zeros((is_query.sum(), (~is_query).sum()))
    for start in range(0, len(shared_shingles), SHINGLES_PER_MATMUL):
        batch = slice(*np.searchsorted(columns, [start, start + SHINGLES_PER_MATMUL]))
        incidence = np.zeros((len(is_query), SHINGLES_PER_MATMUL), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        overlaps += incidence[is_query] @ incidence[~is_query].T
    return overlaps
