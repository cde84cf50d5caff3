"""Append-only incremental loading with a high watermark on `row_id`.

Stored rows are never rewritten, so updates and late-arriving records are missed.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from docketry.changes.upsert import get_latest_records, require_ids
from docketry.functions.years import funding_year
from docketry.operators.joins import filter_to_batch_keys
from docketry.operators.ranking import first_per_key
from docketry.runtime import materialise
from docketry.schema import Dataset, build_schema
from docketry.storage.store import Store
from docketry.storage.table import Table


def append_new_records(store: Store, dataset: Dataset, changes: DataFrame) -> DataFrame:
    """Append records above the saved watermark, as if batch by batch, and save the new watermark.

    Returns `delivered`, `appended`, `mark_after` and `rows_after` per batch. Stored rows above the
    saved watermark come from a run that failed before saving it, and are not appended again.
    """
    table = store.raw(dataset)
    watermarks = watermark_table(store, dataset)
    stored = require_ids(table.read(), table)
    if watermarks.read().isEmpty():
        watermarks.append(stored.agg(F.max("row_id").alias("mark")))
    watermark = F.lit(watermarks.read().agg(F.max("mark")).first()[0]).cast("long")

    batches = materialise(compute_batch_watermarks(changes, watermark))
    already_appended = stored.where(watermark.isNull() | (F.col("row_id") > watermark))
    new_records = filter_above_watermark(changes, batches).join(
        already_appended, "row_id", "left_anti"
    )
    rows_before = stored.agg(F.count("*")).scalar()
    report = materialise(
        batches.join(
            new_records.groupBy("batch_id").count(), "batch_id", "left"
        ).select(
            "batch_id",
            "delivered",
            F.zeroifnull("count").alias("appended"),
            "mark_after",
            (rows_before + F.sum(F.zeroifnull("count")).over(_batch_window())).alias(
                "rows_after"
            ),
        )
    )
    table.append(new_records)
    watermarks.append(batches.agg(F.max("mark_after").alias("mark")))
    return report


def watermark_table(store: Store, dataset: Dataset) -> Table:
    """Return the table of saved watermarks for the dataset. The maximum is the current one."""
    return store.table(f"{dataset.raw_table}_marks", build_schema(mark=LongType()))


def compute_batch_watermarks(
    changes: DataFrame, initial_watermark: Column
) -> DataFrame:
    """Compute `delivered`, `mark_before` and `mark_after` for each batch.

    The watermark is a running maximum of `row_id`, so batches need not be processed sequentially.
    """
    batches = changes.groupBy("batch_id").agg(
        F.count("*").alias("delivered"), F.max("row_id").alias("greatest_id")
    )
    prev_max = F.max("greatest_id").over(
        _batch_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    batches = batches.withColumn("mark_before", F.greatest(initial_watermark, prev_max))
    return batches.withColumn("mark_after", F.greatest("mark_before", "greatest_id"))


def filter_above_watermark(changes: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the first change record for each id above its batch's starting watermark.

    The watermarks (one row per batch) are broadcast, because a shuffle join would sort each batch
    in a single task.
    """
    watermark = F.col("mark_before")
    joined = changes.join(
        F.broadcast(batches.select("batch_id", watermark)), "batch_id"
    )
    filtered = joined.where(watermark.isNull() | (F.col("row_id") > watermark)).drop(
        "mark_before"
    )
    return first_per_key(filtered, ["row_id"], [F.col("delivery_id")])


def count_append_only_gaps(
    stored: DataFrame, changes: DataFrame, dataset: Dataset
) -> DataFrame:
    """Count records an append-only load misses or leaves stale, by post-merge funding year."""
    content = F.struct(*dataset.columns)
    year = funding_year()
    batches = materialise(
        compute_batch_watermarks(changes, stored.agg(F.max("row_id")).scalar())
    )
    appended = filter_above_watermark(changes, batches).select(*stored.columns)
    loaded = filter_to_batch_keys(changes, stored, ["row_id"]).unionByName(appended)
    loaded_content = loaded.select("row_id", content.alias("held")).distinct()
    stored_years = stored.select("row_id", year.alias("held_year")).distinct()
    latest = get_latest_records(changes).select(
        "row_id", content.alias("newest"), year.alias("newest_year")
    )
    missing_count = F.count_if(F.col("newest").isNotNull() & F.col("held").isNull())
    stale_count = F.count_if(F.col("held") != F.col("newest"))
    return (
        latest.join(loaded_content, "row_id", "left")
        .join(stored_years, "row_id", "full")
        .groupBy(F.nvl2("newest", "newest_year", "held_year").alias("funding_year"))
        .agg(
            F.count("*").alias("records"),
            missing_count.alias("missing"),
            stale_count.alias("stale"),
            (missing_count + stale_count > 0).alias("needs_refresh"),
        )
    )


def _batch_window() -> WindowSpec:
    """Return an unpartitioned window, which is safe because its input has one row per batch."""
    return Window.orderBy("batch_id")
