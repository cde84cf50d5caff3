"""Test near-duplicate clustering against brute-force pairwise alignment."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from docketry.llm.components import components
from docketry.llm.edit_join import EditSimilarity, find_cross_component_edges
from docketry.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from docketry.llm.order_minhash import OrderMinHash
from docketry.runtime import materialise
from tests.llm.test_alignment import levenshtein
from tests.llm.texts import (
    documents,
    apply_random_edits,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import collect_multiset, local, collect_rows


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for source, target in edges:
        low, high = sorted((labels[source], labels[target]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_clusters(texts):
    shingles = [
        list(zip(*(plain_words(text)[offset:] for offset in range(5))))
        for text in texts
    ]
    shingle_counts = [*map(Counter, shingles)]

    def is_near_duplicate(a, b):
        max_length = max(len(shingles[a]), len(shingles[b]))
        is_candidate = (
            5 * (shingle_counts[a] & shingle_counts[b]).total() >= 4 * max_length
        )
        return is_candidate and 5 * levenshtein(shingles[a], shingles[b]) <= max_length

    doc_ids = range(len(texts))
    return label_connected_components(
        doc_ids, [pair for pair in combinations(doc_ids, 2) if is_near_duplicate(*pair)]
    )


@pytest.fixture(scope="module")
def tangled():
    """Return test texts and their expected cluster labels.

    Covers copies above and below the similarity threshold, a transitive chain of edits,
    a shared passage and a reordered copy.
    """
    texts = [
        apply_random_edits(generate_text(90, seed), edits, seed)
        for seed in range(8)
        for edits in (0, 1, 3, 8)
    ]
    texts += [
        apply_random_edits(generate_text(80, 50), 1 + seed % 5, seed)
        for seed in range(50)
    ]
    texts += [
        generate_text(70, 60) + " " + generate_text(8 + seed, 100 + seed)
        for seed in range(50)
    ]
    chained_text = generate_text(100, 70)
    texts += [
        chained_text := apply_random_edits(chained_text, 2, seed) for seed in range(12)
    ]
    first = generate_text(60, 80)
    second = generate_text(60, 81)
    texts += [
        f"{first} {second}",
        f"{second} {first}",
        "Ho " * 60,
        "Ho " * 66,
        "Ho " * 100,
    ]
    Random(1).shuffle(texts)
    return texts, brute_force_clusters(texts)


def test_clusters_match_brute_force_alignment(spark, tangled):
    texts, expected = tangled
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert collect_multiset(clusters_df) == Counter(
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    )
    assert 20 < len(set(expected.values())) < len(texts) - 50


def test_exact_join_preserves_connectivity_across_blocks(spark, tangled, monkeypatch):
    monkeypatch.setattr("docketry.llm.edit_join.BLOCK_BYTES", 20_000)
    texts, expected = tangled
    singletons_df = documents(spark, texts).selectExpr(
        "doc_id AS node", "doc_id AS component", "text"
    )
    edges = collect_rows(
        find_cross_component_edges(materialise(singletons_df), EditSimilarity())
    )
    assert label_connected_components(expected, edges) == expected


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(shingle_words=1, sketches=400)
    words = [f"w{number}" for number in range(200)]
    texts = [words, words[:190], words[::-1], words * 2]
    original, truncated, reordered, doubled = minhash.sketch(
        minhash.shingles([*map(" ".join, texts)])
    )
    assert np.mean(original == truncated) == pytest.approx(0.95**4, abs=0.07)
    assert not np.any(original == reordered)
    assert np.mean(original == doubled) < 0.15


def test_handles_edge_case_rows(spark):
    long_text = generate_text(60_000, 1)
    rows = [
        (0, None),
        (1, ""),
        (2, "###"),
        (3, "!!!"),
        (4, "Two words"),
        (5, "two, WORDS."),
    ]
    rows += [
        (6, long_text),
        (7, apply_random_edits(long_text, 200, 2)),
        (7, apply_random_edits(long_text, 200, 2)),
        (None, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = zip([doc_id for doc_id, _ in rows], [0, 0, 2, 3, 4, 4, 6, 6, 6, None])
    assert collect_multiset(
        cluster_near_duplicates(docs), "doc_id", "class_id"
    ) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (0, 2, 3, 4, 6, None)
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_components_are_independent_of_edge_partitioning(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr("docketry.llm.components.EDGES_PER_TASK", edges_per_task)
    rng = Random(3)
    edges = [(node, node + 1) for node in range(-100, 100)] + [
        (999, n) for n in range(200, 300)
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(500, 700)) for _ in range(150)]
    components_df = components(local(spark, "source long, target long", edges))
    assert dict(collect_rows(components_df)) == label_connected_components(
        {n for edge in edges for n in edge}, edges
    )
