"""Tests for hierarchical hash sharding: balance, minimal data movement and contiguous slots."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from docketry.llm.queries import shard_assignment
from docketry.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    place,
    write_shards,
)
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.tables import collect_multiset, collect_rows

NUM_KEYS = 30_000


def get_shard_assignments(spark, layout):
    return dict(
        collect_rows(
            place(spark.range(NUM_KEYS).toDF("doc_id"), layout), "doc_id", "shard"
        )
    )


def assert_proportional(assignments, layout):
    counts = Counter(assignments.values())
    active_shards = [shard for shard in layout if not shard.vacant]
    assert counts.keys() == {shard.shard for shard in active_shards}
    for shard in active_shards:
        expected = (
            NUM_KEYS * shard.weight / sum(other.weight for other in active_shards)
        )
        assert abs(counts[shard.shard] - expected) < 4 * expected**0.5


def assert_gapless(assigned_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(assigned_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "shards", [1, 40, 43, 45], ids=["first", "region", "shard", "rack"]
)
def test_adding_shard_moves_only_its_proportional_share_of_keys(spark, shards):
    before, after = (
        get_shard_assignments(spark, build_uniform_layout(count))
        for count in (shards, shards + 1)
    )
    assert {after[key] for key in before if before[key] != after[key]} == {shards}
    assert_proportional(after, build_uniform_layout(shards + 1))


def test_increasing_shard_weight_moves_rows_only_into_its_ancestor_subtrees(spark):
    layout = build_uniform_layout(30)
    reweighted = [
        replace(shard, weight=3.0) if shard.shard == 0 else shard for shard in layout
    ]
    before = get_shard_assignments(spark, layout)
    after = get_shard_assignments(spark, reweighted)
    assert_proportional(after, reweighted)
    for old, new in {(layout[before[key]], layout[after[key]]) for key in before}:
        if old.region != new.region:
            assert new.region == 0
        elif old.rack != new.rack:
            assert new.rack == 0
        else:
            assert new.shard in (old.shard, 0)


def test_shard_assignment_computes_size_checksum_and_slot_for_every_document(
    spark, sample
):
    result_df = shard_assignment(spark, sample)
    assert_gapless(result_df)
    actual_by_id = collect_by_doc_id(result_df)
    rows = read_table_rows(sample)
    assert len(actual_by_id) == len(rows)
    for row in rows:
        content = row["text"].encode()
        actual = actual_by_id[row["doc_id"]]
        assert (actual["size"], actual["text_crc32"]) == (
            len(content) + 16,
            zlib.crc32(content),
        )
        assert (
            actual["grown_shard"] in (actual["shard"], 40) and 0 <= actual["shard"] < 40
        )


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        (-2, "long " * 200_000),
        (2**63 - 1, "b"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    write_shards(docs, build_uniform_layout(3), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(written_df, "doc_id", "text", "_part") == Counter(
        (*row, "theirs") for row in rows
    )
    assert_gapless(written_df)


def test_sharding_by_text_colocates_duplicates(spark):
    docs = documents(spark, [f"text {i % 5}" for i in range(50)])
    assert (
        len(
            collect_multiset(
                place(docs, build_uniform_layout(40), key="text"), "text", "shard"
            )
        )
        == 5
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), build_uniform_layout(4)).isEmpty()


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, 0, 0, weight=0)], [Shard(0, 0, 0), Shard(1, 1, 0)]]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        place(documents(spark, ["a"]), layout)
