"""Running aggregates over ordered groups that may be too large for one task.

A plain window sorts each group in a single task. When any group exceeds `ROWS_PER_TASK`, the
ordering column is split into range buckets at its quantiles. The window then runs per group and
bucket, and one summary row per bucket carries the aggregate across bucket boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.operators.joins import join_on
from docketry.runtime import get_shuffle_partitions

ROWS_PER_TASK = 100_000
BUCKETS_PER_TASK = 4
BUCKET_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = F.asc

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Build the window expression that applies this aggregate to `value`."""
        window = Window.partitionBy(*keys).orderBy(*map(self.direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_preceding(value: Column) -> RunningAggregate:
    """Sum the group's preceding rows. The result is null if they have no non-null value."""
    return RunningAggregate(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def max_preceding(value: Column) -> RunningAggregate:
    """Take the maximum over preceding rows. Pass a (position, ...) struct to get the latest."""
    return RunningAggregate(value, F.max, F.greatest)


def min_following(value: Column) -> RunningAggregate:
    """Take the minimum over following rows. Pass a (position, ...) struct to get the next."""
    return RunningAggregate(value, F.min, F.least, F.desc)


@dataclass(frozen=True)
class OrderedGroups:
    """Groups partitioned by nullable `keys` and ordered by the non-null numeric column `position`.

    Rows with the same position share a bucket, so pre-aggregate any large ties.
    """

    keys: Sequence[str]
    position: str
    cuts: Sequence[float] = ()

    @classmethod
    def sized_for(
        cls, df: DataFrame, keys: Sequence[str], position: str
    ) -> "OrderedGroups":
        """Measure the group sizes in `df` and compute bucket boundaries if any is too large."""
        group_sizes = df.groupBy(*keys).agg(F.count("*").alias("rows"))
        if group_sizes.agg(F.zeroifnull(F.max("rows"))).first()[0] <= ROWS_PER_TASK:
            return cls(keys, position)
        num_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        probabilities = [index / num_buckets for index in range(1, num_buckets)]
        boundaries = df.approxQuantile(
            position, probabilities, relativeError=0.25 / num_buckets
        )
        return cls(keys, position, sorted(set(filter(math.isfinite, boundaries))))

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add `BUCKET_COLUMN`, so that a window partitioned by keys and bucket fits in one task."""
        if not self.cuts:
            return df.withColumn(BUCKET_COLUMN, F.lit(0.0))
        splits = [-math.inf, *self.cuts, math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol=self.position, outputCol=BUCKET_COLUMN
        )
        return bucketizer.setHandleInvalid("keep").transform(df)

    def accumulate(
        self, df: DataFrame, then_by: Sequence[str] = (), **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add one column per running aggregate. `then_by` breaks ties on position."""
        partition_cols = [*self.keys, BUCKET_COLUMN] if self.cuts else self.keys
        order_by = [self.position, *then_by]
        within_bucket = {
            name: agg.over(agg.value, partition_cols, order_by)
            for name, agg in aggregates.items()
        }
        if not self.cuts:
            return df.withColumns(within_bucket)

        bucketed_df = self.with_slices(df)
        bucket_aggs = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        across_buckets = {
            name: agg.over(F.col(name), self.keys, [BUCKET_COLUMN])
            for name, agg in aggregates.items()
        }
        carry_df = (
            bucketed_df.groupBy(*partition_cols)
            .agg(*bucket_aggs)
            .withColumns(across_buckets)
        )
        combined = {
            name: agg.combine(F.col(name), within_bucket[name])
            for name, agg in aggregates.items()
        }
        return (
            join_on(bucketed_df, carry_df, null_safe=partition_cols)
            .withColumns(combined)
            .drop(BUCKET_COLUMN)
        )
