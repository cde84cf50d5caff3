"""Record history (SCD Type 2) and point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, TimestampType

from docketry.functions.text import fingerprint
from docketry.operators.asof import asof_join
from docketry.operators.ranking import first_per_key
from docketry.operators.running import (
    OrderedGroups,
    max_preceding,
    min_following,
    sum_preceding,
)
from docketry.runtime import materialise, union_all
from docketry.schema import Dataset, string_types, build_schema
from docketry.storage.store import Store
from docketry.storage.table import Table

# Sentinel in epoch microseconds: stored rows have no timestamp and sort before every change.
MIN_TIMESTAMP = -(2**63)

HEADER_ATTRIBUTES = ("form_version", "f470_status", "billed_entity_state")


def build_record_history(
    stored: DataFrame, changes: DataFrame, dataset: Dataset
) -> DataFrame:
    """Build an SCD Type 2 history with one row per record revision and its validity period.

    Revisions are ordered by `updated_at`, not by arrival. A no-op change creates no revision, but
    reverting to earlier content does. Periods are computed on content fingerprints, so the wide
    rows are shuffled only once.
    """
    version_key = ["row_id", "moment"]
    latest_first = [F.desc("delivery_id")]
    versions = union_all([stored, changes]).withColumn(
        "moment", F.coalesce(F.unix_micros("updated_at"), F.lit(MIN_TIMESTAMP))
    )
    content_hash = fingerprint(dataset.columns).alias("content")
    hashes = versions.select(*version_key, "delivery_id", content_hash)
    periods = _build_validity_periods(
        materialise(first_per_key(hashes, version_key, latest_first))
    )
    revisions = first_per_key(versions, version_key, latest_first).join(
        periods, version_key
    )
    return revisions.select(
        "row_id",
        "revision",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_latest"),
        *dataset.columns,
    )


def history_table(store: Store, dataset: Dataset) -> Table:
    """Return the table that stores the output of `build_record_history`."""
    schema = build_schema(
        row_id=LongType(),
        revision=IntegerType(),
        valid_from=TimestampType(),
        valid_to=TimestampType(),
        is_latest=BooleanType(),
        **string_types(dataset.columns),
    )
    return store.table(f"{dataset.name}_history", schema)


def with_header_as_of(
    line_changes: DataFrame, header_changes: DataFrame, staged_headers: DataFrame
) -> DataFrame:
    """Join each line change to its application's header as of the change's `updated_at`.

    `header_source` is 'change' for a header change, 'stored' for the stored header, or 'none' if
    no header matched.
    """
    attributes = [
        "application_number",
        F.col("row_id").alias("header_row_id"),
        *HEADER_ATTRIBUTES,
    ]
    event_time = F.unix_micros("updated_at").alias("moment")
    states = union_all(
        [
            header_changes.select(*attributes, event_time, "delivery_id"),
            staged_headers.select(*attributes, F.lit(MIN_TIMESTAMP).alias("moment")),
        ]
    )
    events = line_changes.select(
        "delivery_id", "application_number", "updated_at", event_time
    )
    header_source = (
        F.when(F.col("state").isNull(), "none")
        .when(F.col("state.delivery_id").isNull(), "stored")
        .otherwise("change")
    )
    return asof_join(
        events, states, "application_number", "moment", tie="delivery_id"
    ).select(
        "delivery_id",
        "application_number",
        "updated_at",
        header_source.alias("header_source"),
        *(f"state.{name}" for name in ("header_row_id", *HEADER_ATTRIBUTES)),
    )


def _build_validity_periods(hashes: DataFrame) -> DataFrame:
    """Drop consecutive duplicate versions and compute `revision` and `valid_to` for the rest."""
    groups = OrderedGroups.sized_for(hashes, ["row_id"], "moment")
    with_previous = groups.accumulate(
        hashes, last=max_preceding(F.struct("moment", "content"))
    )
    changed = with_previous.where(~F.col("content").eqNullSafe(F.col("last.content")))
    numbered = groups.accumulate(
        changed,
        earlier=sum_preceding(F.lit(1)),
        next_moment=min_following(F.col("moment")),
    )
    return numbered.select(
        "row_id",
        "moment",
        (F.zeroifnull("earlier") + 1).cast("int").alias("revision"),
        F.timestamp_micros("next_moment").alias("valid_to"),
    )
