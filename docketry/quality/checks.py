"""Data quality checks. Each returns a small DataFrame with `check_name` as its first column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.ratios import rounded_percent
from docketry.operators.joins import with_group_total
from docketry.operators.ranking import parse_sort_order

PASS = "PASS"
FAIL = "FAIL"


def check_unique(name: str, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count the keys that appear in more than one row, including null keys."""
    duplicates = df.groupBy(*key_columns).count().where(F.col("count") > 1)
    counts = duplicates.agg(F.count("*").alias("duplicate_count"))
    return _build_check_result(name, counts, F.col("duplicate_count") == 0)


def check_no_orphans(
    name: str,
    child_df: DataFrame,
    parent_df: DataFrame,
    join_keys: Sequence[str],
    metric_name: str,
) -> DataFrame:
    """Count child rows with no matching parent as `metric_name`. Null keys count as orphans."""
    parent_keys = parent_df.select(*join_keys).hint("shuffle_hash")
    orphans = (
        child_df.groupBy(*join_keys)
        .count()
        .join(parent_keys, list(join_keys), "left_anti")
    )
    counts = orphans.agg(F.zeroifnull(F.sum("count")).alias(metric_name))
    return _build_check_result(name, counts, F.col(metric_name) == 0)


def check_not_null(
    name: str, df: DataFrame, metric_names: Mapping[str, str]
) -> DataFrame:
    """Count nulls per column. `metric_names` maps each checked column to its output name.

    An empty table also fails the check, which catches loads that produced no rows.
    """
    null_counts = [
        F.count_if(F.isnull(column)).alias(metric)
        for column, metric in metric_names.items()
    ]
    counts = df.agg(*null_counts, F.count("*").alias("rows"))
    passed = (sum(map(F.col, metric_names.values())) == 0) & (F.col("rows") > 0)
    return _build_check_result(name, counts, passed).drop("rows")


def compute_distribution(name: str, df: DataFrame, column: str) -> DataFrame:
    """Return the row count and percentage for each value of `column`, most frequent first.

    The result is informational and has no pass/fail status.
    """
    counts = with_group_total(df.groupBy(column).count(), "count")
    return counts.select(
        F.lit(name).alias("check_name"),
        column,
        "count",
        rounded_percent(F.col("count"), F.col("total")).alias("percentage"),
    ).orderBy(parse_sort_order("-count", column))


def _build_check_result(name: str, counts: DataFrame, passed: Column) -> DataFrame:
    status = F.when(passed, PASS).otherwise(FAIL)
    return counts.select(F.lit(name).alias("check_name"), "*", status.alias("status"))
