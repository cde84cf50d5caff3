import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docketry.operators.joins import (
    HOT_KEY_FRACTION,
    find_hot_keys,
    lookup_join,
    skew_join,
)
from docketry.operators.multisets import multiset_diff, deduplicate_by_id
from docketry.runtime import get_shuffle_partitions
from tests.tables import collect_multiset, local, get_query_plan


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_skew_join_matches_nested_loop_join(spark, how):
    rng = random.Random(1)
    keys = [("hot", None)] * 300 + [(None, "a")] * 200 + [("lost", "a")] * 200
    keys += [(f"k{rng.randrange(90)}", rng.choice(["a", None])) for _ in range(200)]
    fact_rows = [(*key, rng.randrange(2)) for key in keys]
    dim_keys = ["hot", None, "unused", "k1", "k2", "k3"]
    dim_rows = [
        (key, side, f"{key}/{side}") for key in dim_keys for side in ("a", None)
    ]

    def keys_match(a, b):
        return a[0] is not None and a[:2] == b[:2]

    expected = [(*f, d[2]) for f in fact_rows for d in dim_rows if keys_match(f, d)]
    if how == "left":
        expected += [
            (*f, None) for f in fact_rows if not any(keys_match(f, d) for d in dim_rows)
        ]
    if how == "right":
        expected += [
            (*d[:2], None, d[2])
            for d in dim_rows
            if not any(keys_match(f, d) for f in fact_rows)
        ]

    left_df = local(spark, "key string, side string, n int", fact_rows)
    right_df = local(spark, "key string, side string, label string", dim_rows)
    joined_df = skew_join(left_df, right_df, ["key"], how, null_safe=["side"])
    assert collect_multiset(joined_df, "key", "side", "n", "label") == Counter(expected)


def test_find_hot_keys_returns_only_keys_above_threshold(spark):
    num_keys = int(get_shuffle_partitions(spark) / HOT_KEY_FRACTION)
    uniform_df = spark.range(100 * num_keys).select(
        (F.col("id") % num_keys).alias("key")
    )
    assert find_hot_keys(uniform_df, ["key"]).isEmpty()
    assert collect_multiset(
        find_hot_keys(uniform_df.union(uniform_df.where("key = 3")), ["key"])
    ) == {(3,): 1}


def test_lookup_join_allows_aqe_skew_handling(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(50_000, numPartitions=8).withColumn("key", key)
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
    assert len(totals_df.collect()) == 5_000
    assert "skew=true" in get_query_plan(totals_df)


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    df = local(spark, "id long, text string", [(1, None)] * 3 + [(2, "a"), (3, "a")])
    assert collect_multiset(deduplicate_by_id(df, "id")) == {
        (1, None): 1,
        (2, "a"): 1,
        (3, "a"): 1,
    }


def test_multiset_diff_counts_duplicates_and_is_null_safe(spark):
    before_df = local(
        spark, "key string, text string", [(None, None)] * 3 + [("a", "x"), ("a", "")]
    )
    after_df = local(
        spark, "key string, text string", [(None, None), ("a", "x"), ("a", None)]
    )
    assert collect_multiset(multiset_diff(before_df, after_df, ["key"])) == {
        (None, 1, 2, 0): 1,
        ("a", 1, 1, 1): 1,
    }
