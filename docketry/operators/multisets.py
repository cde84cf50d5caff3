"""Multiset operations: duplicate detection, deduplication and diffing of tables without a key."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.key_sets import KeySet
from docketry.runtime import materialise

# Target rows per diff task, since each task holds all of its distinct rows in memory.
COMPARED_PER_TASK = 400_000


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values that occur more than once in `column`. Only that column is shuffled."""
    return materialise(
        df.groupBy(column).count().where(F.col("count") > 1).select(column)
    )


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per id, assuming that rows with the same id are identical.

    Duplicates are rare. Nearly all other rows skip the shuffle and keep their order, which helps
    compression. All rows with a null id are kept.
    """
    duplicate_ids = KeySet.of(find_duplicate_values(df, id_column).dropna(), id_column)
    return duplicate_ids.others(df).union(duplicate_ids.matching(df).distinct())


def multiset_diff(
    before: DataFrame,
    after: DataFrame,
    group_cols: Sequence[str],
    size: int | None = None,
) -> DataFrame:
    """Count the rows `kept`, `removed` and `added` per group, using null-safe comparison.

    Both sides go through one aggregation, so duplicates are counted before the shuffle and never
    cause join fan-out.

    When most rows are distinct, partial aggregation holds a whole input split in memory for no
    gain. If `size`, the approximate combined row count, is given and large, the rows are first
    repartitioned to keep each task small. `size` affects only performance.
    """
    combined_df = before.withColumn("_is_new", F.lit(False)).unionByName(
        after.withColumn("_is_new", F.lit(True))
    )
    if size is not None and size > COMPARED_PER_TASK:
        parallelism = combined_df.sparkSession.sparkContext.defaultParallelism
        combined_df = combined_df.repartition(
            max(parallelism, ceil(size / COMPARED_PER_TASK)), *before.columns
        )
    row_counts = combined_df.groupBy(*before.columns).agg(
        F.count_if(~F.col("_is_new")).alias("_old"), F.count_if("_is_new").alias("_new")
    )
    unchanged_count = F.sum(F.least("_old", "_new"))
    return row_counts.groupBy(*group_cols).agg(
        unchanged_count.alias("kept"),
        (F.sum("_old") - unchanged_count).alias("removed"),
        (F.sum("_new") - unchanged_count).alias("added"),
    )
