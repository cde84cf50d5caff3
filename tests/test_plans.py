"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from docketry.plans.load import inspect_download, load_downloads
from docketry.schema import LINES
from docketry.sources.scan import scan_resources
from tests.catalogue import QUERIES
from tests.tables import get_query_plan

READ_ONLY_QUERIES = [
    "amendment_field_changes",
    "category_split",
    "check_orphan_lines",
    "check_version_distribution",
    "column_profile",
    "forecast_line_demand",
    "geo_grid_demand",
    "latest_year_slice",
    "lines_with_header_as_of",
    "manufacturer_share",
    "mart_cube",
    "nearby_entities",
    "service_mix_drift",
    "source_count",
    "state_yearly_trend",
    "top_billed_entities",
    "top_service_types",
    "typed_headers",
]


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def written(monkeypatch):
    """Capture the query plan of every DataFrame written to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def shuffles_response_bodies(plan):
    return re.search(r"Exchange\nInput \[\d+\]: \[.*\bbody#", plan)


def get_scanned_columns(plan):
    schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(spark, sample, name):
    plan = get_query_plan(QUERIES[name](spark, sample))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )


def test_volume_by_year_reads_only_key_columns(spark, sample):
    assert get_scanned_columns(
        get_query_plan(QUERIES["volume_by_year"](spark, sample))
    ) == [
        {"row_id", "application_number", "funding_year", "form_version"},
        {"application_number", "funding_year"},
    ]


def test_superseded_headers_are_dropped_before_shuffle(spark, sample):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_query_plan(QUERIES["top_states"](spark, sample)),
    )


def test_pages_are_parsed_once_and_dataset_filter_is_pushed_down(spark, sample):
    plan = get_query_plan(
        QUERIES["source_projection"](spark, sample).where("funding_year = '2025'")
    )
    assert plan.count("from_json(") == 1
    assert "EqualTo(dataset,basic)" in plan


def test_load_selects_responses_without_shuffle(spark, settings, store, awkward):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    download = inspect_download(
        store, spark.read.parquet(f"{awkward}/feed_pages.parquet"), LINES
    )
    assert "Exchange hashpartitioning" not in get_query_plan(download.records, "simple")


@pytest.mark.parametrize("keep_new_keys", [False, True])
def test_load_parses_bodies_once_without_shuffling_them(
    spark, store, awkward, written, keep_new_keys
):
    responses_df = spark.read.parquet(f"{awkward}/feed_pages.parquet")
    load_downloads(
        store, inspect_download(store, responses_df, LINES, keep_new_keys=keep_new_keys)
    )
    assert "".join(written).count("from_json(") == 1
    assert not shuffles_response_bodies("".join(written))


def test_scan_pushes_down_status_filter_and_does_not_shuffle_bodies(
    spark, awkward, written
):
    scan = scan_resources(spark.read.parquet(f"{awkward}/feed_pages.parquet"))
    plan = get_query_plan(scan.records(LINES))
    assert "EqualTo(http_status,200)" in plan
    assert not shuffles_response_bodies("".join([plan, *written]))


def test_mart_scans_full_lines_once_and_pushes_down_year_filter(spark, sample):
    plan = get_query_plan(QUERIES["latest_year_slice"](spark, sample))
    assert sum("quantity" in columns for columns in get_scanned_columns(plan)) == 1
    assert plan.count("StringContains(funding_year,2026)") == 2
