"""Upsert change records into a raw table by record id, keeping the latest version.

The table stores each record's `updated_at` and `delivery_id`, so the result does not depend on
how changes are batched, ordered or replayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.key_sets import KeySet
from docketry.operators.multisets import find_duplicate_values, deduplicate_by_id
from docketry.operators.ranking import first_per_key, parse_sort_order
from docketry.runtime import materialise
from docketry.schema import Dataset
from docketry.storage.patched import MergeOnReadTable

# Both columns are null for a record that was never changed, so any change supersedes it.
LATEST_FIRST_ORDER = ("-updated_at", "-delivery_id")
# Ties between such records from a download with ids go to the higher `resource_id`.
VERSION_COLUMNS = ("updated_at", "delivery_id", "resource_id")


class MissingIdError(ValueError):
    """Raised when a table that receives changes by id contains records with a null `row_id`."""


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record for each `row_id`."""
    return first_per_key(df, ["row_id"], parse_sort_order(*LATEST_FIRST_ORDER))


def require_ids(records: DataFrame, table: MergeOnReadTable) -> DataFrame:
    """Return `records` unchanged, or raise `MissingIdError` if any has a null `row_id`.

    Offset-paginated downloads have no ids, so updating one of their records would duplicate it.
    """
    if not records.where(F.col("row_id").isNull()).isEmpty():
        raise MissingIdError(
            f"{table.path} has records without a row_id and cannot take changes."
        )
    return records


def deduplicate_table(table: MergeOnReadTable) -> None:
    """Deduplicate a raw table by `row_id`, writing only the affected records as a patch."""
    stored = table.read()
    duplicate_ids = KeySet.of(
        find_duplicate_values(stored, "row_id").dropna(), "row_id"
    )
    duplicates = materialise(duplicate_ids.matching(stored))
    table.patch(
        deduplicate_by_id(duplicates, "row_id"),
        duplicates.select("row_id", table.partition),
    )


def get_stored_versions(table: MergeOnReadTable, changes: DataFrame) -> DataFrame:
    """Return the stored partition and version of each changed record and any row with a null id.

    This is the only table scan an upsert needs, and it reads just a few narrow columns.
    """
    ids = changes.select(F.explode(F.array("row_id", F.lit(None))).alias("row_id"))
    stored = table.read().select(
        "row_id", "application_number", table.partition, *VERSION_COLUMNS
    )
    return KeySet.of(ids, "row_id").matching(stored)


def upsert(
    table: MergeOnReadTable, changes: DataFrame, stored: DataFrame | None = None
) -> None:
    """Upsert each record's latest version, unless the table has the same or a newer version.

    `stored` is the materialised result of `get_stored_versions`, if the caller already has it.
    """
    latest = first_per_key(
        changes.to(table.schema), ["row_id"], [*map(F.desc, VERSION_COLUMNS)]
    )
    if not table.exists():
        table.replace(latest)
        return
    stored = require_ids(
        materialise(get_stored_versions(table, changes)) if stored is None else stored,
        table,
    )
    version = F.struct(*VERSION_COLUMNS)
    partitions = F.collect_set(F.struct(table.partition))
    existing = stored.groupBy("row_id").agg(
        F.max(version).alias("held"), partitions.alias("held_in")
    )
    upserts = latest.join(existing, "row_id", "left")
    upserts = upserts.where(F.col("held").isNull() | (version > F.col("held")))
    table.patch(upserts, upserts.select("row_id", F.inline("held_in")))


def with_merge_action(
    changes: DataFrame, stored: DataFrame, dataset: Dataset
) -> DataFrame:
    """Add an `action` column that labels each change 'inserted', 'updated' or 'unchanged'."""
    content = F.struct(*dataset.columns)
    existing = get_latest_records(KeySet.of(changes, "row_id").matching(stored))
    action = (
        F.when(F.col("held").isNull(), "inserted")
        .when(F.col("held") == content, "unchanged")
        .otherwise("updated")
    )
    joined = changes.join(
        existing.select("row_id", content.alias("held")), "row_id", "left"
    )
    return joined.withColumn("action", action).drop("held")
