"""Exact quantiles per group.

Spark's built-in exact percentile holds all of a group's distinct values in one task's memory.
These functions use a histogram instead, with cumulative counts computed in range buckets when a
group is large.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.operators.joins import with_group_total
from docketry.operators.running import OrderedGroups, sum_preceding
from docketry.runtime import materialise


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, **percentiles: int
) -> DataFrame:
    """Compute each named percentile (0-100) per group using the nearest-rank method."""

    def make_condition(percent: int) -> Callable[[Column, Column], Column]:
        return lambda cum_count, total: cum_count * 100 >= total * percent

    conditions = {
        name: make_condition(percent) for name, percent in percentiles.items()
    }
    return _first_values_by_cumulative_count(df, keys, column, **conditions)


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Compute the median per group, averaging the two middle values when the count is even."""
    middle_values = _first_values_by_cumulative_count(
        df,
        keys,
        column,
        lower=lambda cum_count, total: cum_count * 2 >= total,
        upper=lambda cum_count, total: cum_count * 2 > total,
    )
    return middle_values.select(
        *keys, ((F.col("lower") + F.col("upper").cast("double")) / 2).alias(output_col)
    )


def _first_values_by_cumulative_count(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    **conditions: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the smallest non-null value meeting each condition on (cumulative count, total)."""
    non_null_df = df.where(F.col(column).isNotNull())
    histogram = materialise(non_null_df.groupBy(*keys, column).count())
    cumulative_df = OrderedGroups.sized_for(histogram, keys, column).accumulate(
        with_group_total(histogram, "count", keys),
        smaller=sum_preceding(F.col("count")),
    )
    cum_count = F.zeroifnull("smaller") + F.col("count")
    return cumulative_df.groupBy(*keys).agg(
        *(
            F.min(F.when(condition(cum_count, F.col("total")), F.col(column))).alias(
                name
            )
            for name, condition in conditions.items()
        )
    )
