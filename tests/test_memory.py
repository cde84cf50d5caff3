"""Tests that broadcasts, shuffles and per-task memory stay bounded as tables grow."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from docketry.changes.high_water import compute_batch_watermarks, filter_above_watermark
from docketry.changes.upsert import deduplicate_table, upsert, with_merge_action
from docketry.models.mart import build_mart, with_line_counts
from docketry.models.staging import get_staged_tables
from docketry.operators.multisets import deduplicate_by_id
from docketry.operators.neighbours import find_nearest_neighbours
from docketry.plans.load import inspect_download
from docketry.plans.reconcile import preview_reload_changes
from docketry.quality.gate import check_lines_have_headers
from docketry.runtime import materialise
from docketry.schema import LINES
from docketry.session import MEMORY_SETTINGS
from docketry.sources.extract import Extract
from docketry.sources.pages import (
    select_first_usable_responses,
    read_records,
    with_records,
)
from docketry.sources.record_keys import RECORD_MAP_TYPE
from docketry.storage.store import create_scratch_store
from tests.catalogue import QUERIES
from tests.stops import Stopped
from tests.tables import collect_multiset, make_df, local, get_query_plan, response


@pytest.fixture
def plain_session(spark, settings):
    """Return the Spark session with the library's memory settings unset."""
    settings(MEMORY_SETTINGS)
    for name in MEMORY_SETTINGS:
        spark.conf.unset(name)
    return spark


@pytest.fixture
def many_keys(monkeypatch):
    monkeypatch.setattr("docketry.operators.key_sets.BROADCAST_KEYS", 0)


def lines(spark, *rows):
    return local(spark, "row_id long, funding_year string", rows)


def test_large_highly_compressed_table_is_not_broadcast(plain_session):
    table = create_scratch_store(plain_session).staged_lines
    application_number = F.expr("string(id DIV 10)").alias("application_number")
    table.replace(plain_session.range(4_000_000).select(application_number))
    assert "Broadcast" not in get_query_plan(
        table.read().join(table.read(), "application_number")
    )


def test_explicit_session_config_is_not_overridden(plain_session):
    config_key = "spark.sql.sources.fileCompressionFactor"
    plain_session.conf.set(config_key, "3.0")
    create_scratch_store(plain_session)
    assert plain_session.conf.get(config_key) == "3.0"


def test_large_patch_keys_are_not_broadcast(spark, store, many_keys):
    table = store.raw(LINES)
    table.replace(lines(spark, (1, "2024"), (2, "2024"), (3, "2024"), (None, "2024")))
    table.patch(lines(spark, (2, "2025"), (3, "2025")))
    table.patch(lines(spark, (3, "2026"), (None, "2026")))
    expected = [(1, "2024"), (2, "2025"), (3, "2026"), (None, "2026")]
    assert collect_multiset(table.read(), "row_id", "funding_year") == dict.fromkeys(
        expected, 1
    )
    assert not re.search(
        r"BroadcastHashJoin \[coalesce\(row_id", get_query_plan(table.read(), "simple")
    )


def test_mart_joins_lines_to_headers_with_shuffled_hash_join(spark, awkward):
    mart_df = build_mart(*map(materialise, get_staged_tables(Extract(spark, awkward))))
    assert re.findall(r"(\w+Join) .* Inner", get_query_plan(mart_df, "simple")) == [
        "ShuffledHashJoin"
    ]


def test_year_partitioned_write_avoids_sort_in_default_session(plain_session):
    table = create_scratch_store(plain_session).raw(LINES)
    table.replace(lines(plain_session, (1, "2024"), (2, "2025")))
    parquet_df = plain_session.read.parquet(table.location)
    plan = plain_session.sql(
        "EXPLAIN INSERT INTO {files} TABLE {files}", files=parquet_df
    ).first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan


def test_single_patch_is_read_without_inner_join(spark, store):
    table = store.raw(LINES)
    table.replace(lines(spark, (1, "2024"), (2, "2024")))
    table.patch(lines(spark, (2, "2025")))
    assert collect_multiset(table.read(), "row_id", "funding_year") == {
        (1, "2024"): 1,
        (2, "2025"): 1,
    }
    assert "Inner" not in get_query_plan(table.read())


def test_unique_rows_skip_shuffle_even_with_many_duplicate_keys(
    spark, settings, many_keys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = materialise(lines(spark, (1, "2024"), *[(2, "2025"), (None, "2026")] * 2))
    deduplicated_df = deduplicate_by_id(df, "row_id")
    assert (
        "Exchange"
        not in get_query_plan(deduplicated_df, "simple").partition("FileScan")[0]
    )
    assert collect_multiset(deduplicated_df) == {
        (1, "2024"): 1,
        (2, "2025"): 1,
        (None, "2026"): 2,
    }


def test_stored_rows_are_prefiltered_before_joining_large_change_set(
    spark, awkward, many_keys
):
    extract = Extract(spark, awkward)
    schema = create_scratch_store(spark).raw(LINES).schema
    actions_df = with_merge_action(
        extract.deliveries(LINES), extract.records(LINES).to(schema), LINES
    )
    joins = re.findall(r"(\w+Join) .* LeftSemi", get_query_plan(actions_df, "simple"))
    assert joins == ["ShuffledHashJoin", "BroadcastHashJoin"]


def test_pages_are_deduplicated_without_sorting_parsed_records(spark):
    first = response([{"a": "first"}])
    only = response([{"a": "only"}], offset=100)
    rows = [first, first, response([{"a": "later"}]), only, response("[", offset=200)]
    rows += [response([{"a": "retried"}], offset=200)]
    pages_df = select_first_usable_responses(
        make_df(spark, "feed_pages", rows), lambda df: with_records(df, RECORD_MAP_TYPE)
    )
    assert not re.search("Sort|Window", get_query_plan(pages_df))
    values = collect_multiset(pages_df.select(F.col("records")[0]["a"]))
    assert values == {("first",): 1, ("only",): 1, ("retried",): 1}


def test_read_records_avoids_sort(spark, awkward):
    records_df = read_records(Extract(spark, awkward).responses(), LINES)
    assert not re.search("Sort|Window", get_query_plan(records_df))


def test_latest_year_slice_uses_shuffled_hash_join(spark, settings, awkward):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(QUERIES["latest_year_slice"](spark, awkward), "simple")
    assert re.findall(r"(\w+Join) .* Inner", plan) == ["ShuffledHashJoin"]


def test_nearest_neighbour_grids_are_not_broadcast(spark):
    points_df = local(
        spark, "id long, lat double, lon double", [(n, n / 99, 1.0) for n in range(9)]
    )
    plan = get_query_plan(find_nearest_neighbours(points_df, 2, 25), "simple")
    assert re.findall(r"(\w+Join) \[.*\bcube#", plan) == ["SortMergeJoin"]


def test_deduplicate_table_does_not_rewrite_existing_files(spark, store):
    table = store.raw(LINES)
    table.replace(
        lines(spark, (1, "2024"), *[(2, "2025"), (3, None), (None, "2026")] * 2)
    )
    original_files = set(table.read().inputFiles())
    deduplicate_table(table)
    expected = {(1, "2024"): 1, (2, "2025"): 1, (3, None): 1, (None, "2026"): 2}
    assert collect_multiset(table.read(), "row_id", "funding_year") == expected
    assert original_files < set(table.read().inputFiles())


def test_upsert_replaces_deduplicated_record(spark, store, many_keys):
    table = store.raw(LINES)
    table.replace(lines(spark, (1, "2024"), *[(2, "2024"), (3, "2025")] * 2))
    deduplicate_table(table)
    upsert(table, lines(spark, (2, "2026")).withColumn("delivery_id", F.lit(1)))
    expected = {(1, "2024"): 1, (2, "2026"): 1, (3, "2025"): 1}
    assert collect_multiset(table.read(), "row_id", "funding_year") == expected
    table.fold()
    assert collect_multiset(table.read(), "row_id", "funding_year") == expected


def test_mart_finds_headers_without_lines_without_sorting(spark, settings, awkward):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mart_df = build_mart(*map(materialise, get_staged_tables(Extract(spark, awkward))))
    assert "Sort" not in get_query_plan(mart_df, "simple")


def test_reload_diff_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("docketry.operators.multisets.COMPARED_PER_TASK", 2)
    num_tasks = spark.sparkContext.defaultParallelism + 9
    filing = {"application_number": "1", "funding_year": "2025"}
    incoming_rows = [{**filing, "quantity": str(n)} for n in range(num_tasks)]
    stored_rows = [
        {**line, "row_id": n}
        for n, line in enumerate([incoming_rows[0], *incoming_rows[:-1]])
    ]
    pages_df = make_df(
        spark, "feed_pages", [{**response(incoming_rows), "dataset": LINES.name}]
    )
    changes_df = preview_reload_changes(
        make_df(spark, "raw_services", stored_rows), pages_df, LINES
    )
    post_shuffle, pre_shuffle = re.split(
        rf"Exchange hashpartitioning.*, {num_tasks}\)",
        get_query_plan(changes_df, "simple"),
    )
    assert "partial_count" in post_shuffle and "partial_count" not in pre_shuffle
    assert collect_multiset(changes_df) == {("1", 2025, num_tasks - 1, 1, 1): 1}


def test_watermark_filter_does_not_shuffle_by_batch_id(spark, settings, awkward):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deliveries_df = Extract(spark, awkward).deliveries(LINES)
    filtered_df = filter_above_watermark(
        deliveries_df, materialise(compute_batch_watermarks(deliveries_df, F.lit(0)))
    )
    assert "hashpartitioning(batch_id" not in get_query_plan(filtered_df, "simple")


@pytest.mark.parametrize("keep_new_keys", [False, True])
@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_load_drops_duplicate_responses_without_shuffling_other_records(
    spark, settings, store, monkeypatch, broadcast_keys, keep_new_keys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("docketry.operators.key_sets.BROADCAST_KEYS", broadcast_keys)
    responses = [
        {
            **response([{"funding_year": "2025", "unit": unit}], offset=offset),
            "dataset": LINES.name,
        }
        for unit, offset in [("first", 0), ("later", 0), ("only", 100)]
    ]
    pages_df = make_df(spark, "feed_pages", responses)
    records_df = inspect_download(
        store, pages_df, LINES, keep_new_keys=keep_new_keys
    ).records
    plan = get_query_plan(records_df, "simple")
    assert "Sort" not in plan and "Exchange" not in plan.partition("FileScan")[0]
    assert collect_multiset(records_df, "unit") == {("first",): 1, ("only",): 1}


def test_with_line_counts_avoids_sort(spark, settings, awkward):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts_df = with_line_counts(
        *map(materialise, get_staged_tables(Extract(spark, awkward)))
    )
    assert "Sort" not in get_query_plan(counts_df, "simple")


def test_orphan_line_check_avoids_sort(spark, settings, awkward):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = check_lines_have_headers(
        *map(materialise, get_staged_tables(Extract(spark, awkward)))
    )
    assert "Sort" not in get_query_plan(result_df, "simple")


@pytest.mark.parametrize(
    "name",
    [
        "refresh_stored_tables",
        "build_models",
        "run_all_reports",
        "append_past_high_water",
        "load_audit_log",
        "load_with_new_columns",
        "load_service_lines",
        "stage_service_lines",
        "quality_gate",
    ],
)
def test_memory_settings_are_applied_before_first_write(
    plain_session, awkward, monkeypatch, name
):
    def check_settings_and_stop(writer, path):
        assert {
            key: plain_session.conf.get(key) for key in MEMORY_SETTINGS
        } == MEMORY_SETTINGS
        raise Stopped

    monkeypatch.setattr(DataFrameWriter, "parquet", check_settings_and_stop)
    with pytest.raises(Stopped):
        QUERIES[name](plain_session, awkward)
