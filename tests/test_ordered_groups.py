"""Compare running aggregates, quantiles and as-of joins to brute force, with and without bucketing."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docketry.operators.asof import asof_join
from docketry.operators.quantiles import exact_median, exact_percentiles
from docketry.operators.running import (
    BUCKET_COLUMN,
    OrderedGroups,
    max_preceding,
    min_following,
    sum_preceding,
)
from tests.tables import collect_multiset, local, collect_rows

KEYS = ["hot"] * 6 + ["b", "c", None]


@pytest.fixture(params=["whole", "sliced"], autouse=True)
def either_way(request):
    if request.param == "sliced":
        request.getfixturevalue("tiny_tasks")


def test_running_aggregates(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(KEYS), rng.randrange(-40, 40), n, rng.choice([None, -3, 5, n]))
        for n in range(200)
    ]
    df = local(spark, "key string, at long, n int, value int", rows)
    value = F.col("value")
    result_df = OrderedGroups.sized_for(df, ["key"], "at").accumulate(
        df,
        ["n"],
        total=sum_preceding(value),
        high=max_preceding(value),
        low=min_following(value),
    )

    def compute_expected(row):
        group_rows = [
            other for other in rows if other[0] == row[0] and other[3] is not None
        ]
        preceding = [other[3] for other in group_rows if other[1:3] < row[1:3]]
        following = [other[3] for other in group_rows if other[1:3] > row[1:3]]
        total = sum(preceding) if preceding else None
        return (*row, total, max(preceding, default=None), min(following, default=None))

    assert collect_multiset(result_df) == Counter(map(compute_expected, rows))


def test_exact_quantiles(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 1.0, rng.gauss(0, 9)]) for _ in range(300)]
    rows = [(rng.choice(KEYS), value) for value in values]
    rows += [("one", 4.0), ("two", 1.0), ("two", 2.0), ("none", None)]
    df = local(spark, "key string, value double", rows)
    groups = {
        key: sorted(v for k, v in rows if k == key and v is not None) for key, _ in rows
    }
    del groups["none"]

    assert dict(collect_rows(exact_median(df, ["key"], "value", "median"))) == {
        key: statistics.median(values) for key, values in groups.items()
    }
    assert dict(collect_rows(exact_percentiles(df, ["key"], "value", p=95))) == {
        key: values[math.ceil(95 * len(values) / 100) - 1]
        for key, values in groups.items()
    }


def test_asof_join(spark):
    rng = random.Random(4)
    states = [
        (rng.choice(KEYS), rng.randrange(5, 30), tiebreaker) for tiebreaker in range(60)
    ]
    events = [(rng.choice([*KEYS, "unknown"]), rng.randrange(35)) for _ in range(150)]
    joined_df = asof_join(
        local(spark, "key string, at long", events),
        local(spark, "key string, at long, tie int", states),
        "key",
        "at",
        "tie",
    )

    def find_latest_match(key, event_time):
        candidates = [
            state[1:]
            for state in states
            if key and state[0] == key and state[1] <= event_time
        ]
        return max(candidates)[1] if candidates else None

    expected = Counter(
        (key, event_time, find_latest_match(key, event_time))
        for key, event_time in events
    )
    assert collect_multiset(joined_df, "key", "at", "state.tie") == expected


def test_large_group_is_bucketed_evenly_despite_skewed_values(spark):
    df = spark.range(1, 150_000).select(
        F.lit("hot").alias("key"), (1 / F.col("id")).alias("at")
    )
    bucketed_df = OrderedGroups.sized_for(df, ["key"], "at").with_slices(df)
    assert (
        bucketed_df.groupBy(BUCKET_COLUMN).count().agg(F.max("count")).first()[0]
        < 10_000
    )
