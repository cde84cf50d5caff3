"""Equi-joins for nullable or heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.runtime import get_shuffle_partitions

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_KEY_FRACTION = 0.25


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = (),
    how: str = "inner",
    *,
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Join on `keys` with standard equality and on `null_safe` with null-safe equality.

    Each key column appears once in the result, taken from the right side for a right join and
    from the left side otherwise.
    """
    key_aliases = {key: f"_twin_{key}" for key in (*keys, *null_safe)}
    if how == "right":
        left = left.withColumnsRenamed(key_aliases)
    else:
        right = right.withColumnsRenamed(key_aliases)
    conditions = [F.col(key) == F.col(key_aliases[key]) for key in keys]
    conditions += [F.col(key).eqNullSafe(F.col(key_aliases[key])) for key in null_safe]
    return left.join(right, conditions, how).drop(*key_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] = (),
    how: str = "inner",
    *,
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Run `join_on` so that AQE can split its skewed partitions. Does not support right joins.

    AQE does not split a join that shares its partitioning with an aggregation just before or after
    it. Adding a hash of the keys to the join condition gives the join its own partitioning.
    """
    key_hash = F.xxhash64(*keys, *null_safe).alias("_key_hash")
    df = df.select("*", key_hash)
    lookup_df = lookup_df.select("*", key_hash)
    return join_on(df, lookup_df, ["_key_hash", *keys], how, null_safe=null_safe).drop(
        "_key_hash"
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] = (),
    how: str = "inner",
    *,
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Run `join_on` on two large tables, where `lookup_df` has at most one row per key.

    Rows with hot keys use a broadcast join, and only the remaining rows are shuffled. Unlike AQE
    skew handling, this also covers right joins. `df` is read three times, once for its keys only,
    so it should be a plain scan.
    """
    all_keys = [*keys, *null_safe]
    if keys and how in ("inner", "right"):
        df = df.dropna(subset=list(keys))
    hot_keys = F.broadcast(find_hot_keys(df, all_keys))
    hot_df, hot_lookup, cold_df, cold_lookup = (
        join_on(side, hot_keys, how=join_type, null_safe=all_keys)
        for join_type in ("left_semi", "left_anti")
        for side in (df, lookup_df)
    )
    if how == "right":
        # Every hot key occurs in `df`, so its lookup row always matches and an inner join suffices.
        hot_joined = join_on(hot_df, F.broadcast(hot_lookup), null_safe=all_keys)
    else:
        hot_joined = join_on(
            hot_df, F.broadcast(hot_lookup), keys, how, null_safe=null_safe
        )
    return join_on(cold_df, cold_lookup, keys, how, null_safe=null_safe).unionByName(
        hot_joined
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with enough rows to skew a shuffle partition.

    Each accounts for more than 1/n of all rows, so there are fewer than n of them, where n depends
    on the shuffle partition count and not on the data. That makes them safe to broadcast.
    """
    min_fraction = HOT_KEY_FRACTION / get_shuffle_partitions(df.sparkSession)
    counts = with_group_total(df.groupBy(*keys).count(), "count")
    return counts.where(F.col("count") > F.col("total") * min_fraction).select(*keys)


def filter_to_batch_keys(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `table` whose keys occur in `batch`.

    Spark cannot broadcast the left side of a left or anti join, so even a tiny batch would make
    it shuffle the whole table. This semi join can be broadcast, and leaves little to shuffle.
    """
    return table.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def with_group_total(
    df: DataFrame, measure: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add `total`, the sum of `measure` per group, without moving the group to one partition."""
    if not keys:
        return df.withColumn("total", df.agg(F.sum(measure)).scalar())
    totals = df.groupBy(*keys).agg(F.sum(measure).alias("total"))
    return lookup_join(df, totals, null_safe=keys)
