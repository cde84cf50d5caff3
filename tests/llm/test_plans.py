"""Tests for the query plan properties that the text queries need to perform at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from docketry.llm import queries
from docketry.llm.corpus import read_documents
from docketry.llm.exact_duplicates import drop_exact_duplicates, lower_ascii
from tests.tables import get_query_plan


@pytest.fixture
def plans_of(spark, settings, monkeypatch, data_root):
    """Capture the plans of a query's intermediate writes and result, with auto-broadcast off."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    def capture_plans(query):
        monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        final_plan = get_query_plan(query(spark, str(data_root / "sf0.001")))
        return "".join([*plans, final_plan])

    return capture_plans


def count_text_shuffles(plans):
    return len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*\b(text|_content)#", plans))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(queries.shard_assignment, 0), (queries.exact_dedup, 1)],
)
def test_native_queries_avoid_python_udfs_and_shuffle_text_at_most_once(
    plans_of, query, shuffles
):
    plans = plans_of(query)
    assert not re.search(
        "Python|InPandas|InArrow|ExistingRDD|CartesianProduct|NestedLoop", plans
    )
    assert count_text_shuffles(plans) == shuffles


def test_decontamination_shuffles_only_benchmark_text(plans_of):
    plans = plans_of(queries.benchmark_contamination)
    assert not re.search("CartesianProduct|NestedLoop|BroadcastExchange", plans)
    assert count_text_shuffles(plans) == 1


def test_packing_does_not_shuffle_text(plans_of):
    assert count_text_shuffles(plans_of(queries.sequence_packing)) == 0


def test_exact_dedup_with_unique_ids_normalises_each_text_once(plans_of):
    plans = plans_of(
        lambda *args: drop_exact_duplicates(read_documents(*args), lower_ascii)
    )
    assert plans.count("translate(") == 1
