"""Near-duplicate detection using Order MinHash, verified by banded alignment.

Texts that share a sketch form an LSH bucket. Each text is aligned only with its bucket's
representative (the most central text), so a cluster of any size is resolved in linear time. If a
bucket's other texts still span several connected components, an exact similarity join finds the
remaining edges, so bucket sizes are never capped.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.components import components
from docketry.llm.edit_join import (
    EDGE_SCHEMA,
    EditSimilarity,
    find_cross_component_edges,
)
from docketry.llm.frames import prefilter_by_keys, map_chunks, select_texts
from docketry.llm.order_minhash import OrderMinHash, hash_with_occurrence
from docketry.operators.joins import lookup_join
from docketry.runtime import materialise


def cluster_near_duplicates(
    docs: DataFrame, similarity: EditSimilarity = EditSimilarity()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `class_id` and `kept` for each input row.

    A cluster is a connected component of the graph of similar pairs. Its smallest id becomes the
    `class_id`, and that document is marked `kept`. Case and punctuation are ignored. A text with
    fewer than five words matches only texts with the same words, and a text without words matches
    only exact copies. Null text is treated as empty. Rows that share an id are treated as one
    document. A row with a null id is never compared: it is kept, with a null `class_id`. Other
    columns are ignored.
    """
    texts = select_texts(docs)
    sketches = materialise(_compute_sketches(texts, similarity.hashing))
    sketch_aggs = (F.any_value(name).alias(name) for name in ("size", "buckets"))
    by_content = sketches.where("doc_id IS NOT NULL").groupBy("content")
    nodes = materialise(by_content.agg(F.min("doc_id").alias("node"), *sketch_aggs))
    node_components = _build_components(
        materialise(_find_bucket_collisions(nodes)), texts, similarity
    )
    clusters = _with_component(nodes, node_components).select("content", "component")
    class_id = F.when(F.col("doc_id").isNotNull(), F.col("component"))
    return lookup_join(
        sketches.select("doc_id", "content"), clusters, ["content"], "left"
    ).select(
        "doc_id",
        class_id.alias("class_id"),
        class_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: EditSimilarity = EditSimilarity()
) -> DataFrame:
    """Return the input rows that `cluster_near_duplicates` marks as `kept`, unchanged."""
    clusters = cluster_near_duplicates(docs, similarity)
    duplicate_ids = materialise(
        clusters.where(~F.col("kept")).select("doc_id").distinct()
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_sketches(texts: DataFrame, hashing: OrderMinHash) -> DataFrame:
    """Compute each text's LSH buckets, shingle count and a 128-bit hash of its shingles."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles = hashing.shingles(batch["text"].to_pylist())
        return {
            "doc_id": batch["doc_id"],
            "content": [blake2b(row, digest_size=16).digest() for row in shingles],
            "size": shingles.sizes,
            "buckets": hashing.sketch(shingles).signed().to_lists(),
        }

    return map_chunks(
        texts,
        sketch_batch,
        "doc_id long, content binary, size long, buckets array<long>",
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return members of buckets with two or more nodes. `central` sums a node's bucket sizes."""
    members = sketches.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = materialise(members.groupBy("bucket").count().where("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node"))
    collisions = prefilter_by_keys(members, shared_buckets, "bucket").join(
        shared_buckets, "bucket"
    )
    return collisions.withColumn("central", centrality).drop("count")


def _build_components(
    members: DataFrame, texts: DataFrame, similarity: EditSimilarity
) -> DataFrame:
    """Compute the connected components over all similar pairs that share a bucket."""
    texts = texts.withColumnRenamed("doc_id", "node")
    candidate_ids = members.select("node").distinct()
    prefiltered = prefilter_by_keys(texts, members, "node").distinct()
    candidates = materialise(prefiltered.join(candidate_ids, "node", "left_semi"))
    most_central = F.max(F.struct("central", "node", "size"))
    representatives = members.groupBy("bucket").agg(most_central.alias("lead"))
    other_members = materialise(
        lookup_join(members, representatives, ["bucket"]).where("node != lead.node")
    )
    edges = materialise(
        _verify_against_representatives(other_members, candidates, similarity)
    )
    node_components = components(edges)

    other_members = _with_component(
        other_members.select("bucket", "node"), node_components
    )
    spans_components = (F.min("component") < F.max("component")).alias("apart")
    unresolved_buckets = (
        other_members.groupBy("bucket").agg(spans_components).where("apart")
    )
    unresolved = lookup_join(other_members, unresolved_buckets, ["bucket"], "left_semi")
    unresolved = materialise(
        candidates.join(unresolved.select("node", "component").distinct(), "node")
    )
    if unresolved.isEmpty():
        return node_components
    return components(
        edges.unionByName(
            materialise(find_cross_component_edges(unresolved, similarity))
        )
    )


def _verify_against_representatives(
    members: DataFrame, texts: DataFrame, similarity: EditSimilarity
) -> DataFrame:
    size_cols = "size", "lead.size"
    pairs = (
        members.where(
            F.least(*size_cols)
            >= F.floor(similarity.threshold * F.greatest(*size_cols))
        )
        .select(F.col("node").alias("source"), F.col("lead.node").alias("target"))
        .distinct()
    )
    for side in ("source", "target"):
        side_texts = texts.select(
            F.col("node").alias(side), F.col("text").alias(f"{side}_text")
        )
        pairs = lookup_join(pairs, side_texts, [side])

    def verify_batch(batch: pa.RecordBatch) -> dict:
        sources = similarity.hashing.shingles(batch["source_text"].to_pylist())
        targets = similarity.hashing.shingles(batch["target_text"].to_pylist())
        overlaps = [
            len(np.intersect1d(*pair, assume_unique=True))
            for pair in zip(
                hash_with_occurrence(sources), hash_with_occurrence(targets)
            )
        ]
        is_similar = overlaps >= similarity.required(
            np.maximum(sources.sizes, targets.sizes)
        )
        for pair_idx in np.flatnonzero(is_similar):
            is_similar[pair_idx] = similarity.aligns(
                sources[pair_idx], targets[pair_idx]
            )
        return {side: batch[side].filter(is_similar) for side in ("source", "target")}

    return map_chunks(pairs, verify_batch, EDGE_SCHEMA)


def _with_component(df: DataFrame, node_components: DataFrame) -> DataFrame:
    """Add a `component` column, which defaults to the node's own id if it has no edges."""
    joined = df.join(node_components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))
