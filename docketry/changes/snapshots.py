"""Incremental snapshots of the staged headers after each batch of changes.

Most headers never change, so a full copy per batch would be mostly redundant. Each batch stores
only its own records (entries), plus a winner change per affected application, which identifies
that application's header from that batch onward. A snapshot is reconstructed from each
application's latest winner change as of the batch.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from docketry.changes.upsert import LATEST_FIRST_ORDER
from docketry.functions.years import funding_year
from docketry.models.staging import header_preference_order, with_integer_year
from docketry.operators.joins import join_on, lookup_join, filter_to_batch_keys
from docketry.operators.ranking import first_per_key, parse_sort_order
from docketry.runtime import materialise, union_all
from docketry.schema import (
    CURRENT,
    FILING_KEY,
    HEADER_COLUMNS,
    HEADERS,
    staged_types,
    build_schema,
)
from docketry.storage.store import Store
from docketry.storage.table import Table


def add_snapshots(store: Store, stored: DataFrame, changes: DataFrame) -> None:
    """Write a snapshot for each new batch in `changes`, leaving existing snapshots unchanged.

    Batches must be complete and arrive in order. The `stored` headers seed the first call and are
    ignored afterwards. Batch ids are committed last, so an interrupted call is safe to retry.
    """
    batches = _batch_table(store)
    entries = _entry_table(store)
    existing_ids = _collect_batch_ids(batches.read())
    new_ids = _collect_batch_ids(changes) - existing_ids
    if not new_ids:
        return
    if existing_ids and min(new_ids) < max(existing_ids):
        raise ValueError(
            f"Batch {min(new_ids)} would alter the snapshot of batch {max(existing_ids)}."
        )

    new_changes = changes.where(F.col("batch_id").isin(list(new_ids)))
    incoming = new_changes if existing_ids else union_all([stored, new_changes])
    incoming = incoming.withColumn("since", F.coalesce("batch_id", F.lit(min(new_ids))))
    latest = first_per_key(
        incoming, ["row_id", "since"], parse_sort_order(*LATEST_FIRST_ORDER)
    )
    entries.replace_partitions(latest)

    history = entries.read().where(entries.within(existing_ids | new_ids))
    if existing_ids:
        history = _get_related_entries(history.where(entries.within(new_ids)), history)
    winners = _compute_winner_changes(materialise(_build_record_states(history)))
    _winner_change_table(store).replace_partitions(
        winners.where(F.col("from_batch") >= min(new_ids))
    )
    batches.append(new_changes.select("batch_id").distinct().coalesce(1))


def read_snapshot(store: Store, batch_id: int) -> DataFrame:
    """Return the staged headers as of the given batch, including `row_id`."""
    if batch_id not in _collect_batch_ids(_batch_table(store).read()):
        raise KeyError(f"There is no snapshot of batch {batch_id}.")
    winners = _read_validity_intervals(store).where(
        _is_valid_at(F.lit(batch_id), "from_batch", "until_batch")
    )
    entries = _entry_table(store).read().where(F.col("since") <= batch_id)
    headers = entries.join(winners, ["row_id", "since"], "left_semi")
    return with_integer_year(headers).select("row_id", *HEADER_COLUMNS)


def snapshot_totals(store: Store) -> DataFrame:
    """Count all headers, current headers and headers from that batch, per snapshot and year."""
    intervals = (
        _read_validity_intervals(store)
        .groupBy("funding_year", "from_batch", "until_batch", "origin")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("form_version") == CURRENT).alias("current"),
        )
        .withColumn(
            "batches",
            _batch_table(store).read().agg(F.collect_list("batch_id")).scalar(),
        )
    )
    covered_ids = F.filter(
        "batches", lambda batch: _is_valid_at(batch, "from_batch", "until_batch")
    )
    rows_from_batch = F.when(
        F.col("origin") == F.col("batch_id"), F.col("rows")
    ).otherwise(0)
    return (
        intervals.withColumn("batch_id", F.explode(covered_ids))
        .groupBy("batch_id", "funding_year")
        .agg(
            F.sum("rows").alias("headers"),
            F.sum("current").alias("current_headers"),
            F.sum(rows_from_batch).alias("from_this_batch"),
        )
    )


def _get_related_entries(changed: DataFrame, entries: DataFrame) -> DataFrame:
    """Return all entries for records that ever shared an application with a changed record."""
    applications = (
        filter_to_batch_keys(changed, entries, ["row_id"])
        .select("application_number")
        .distinct()
    )
    related = join_on(
        entries, applications, how="left_semi", null_safe=applications.columns
    )
    return filter_to_batch_keys(related, entries, ["row_id"])


def _build_record_states(entries: DataFrame) -> DataFrame:
    """Keep entries that were the latest version on arrival, each valid `until` the next one.

    A record has at most one entry per batch here, so the window partitions are small.
    """
    window = Window.partitionBy("row_id").orderBy("since")
    version = F.struct("updated_at", "delivery_id")
    latest = entries.withColumn(
        "is_newest", version == F.max(version).over(window)
    ).where("is_newest")
    until = F.lead("since").over(window).alias("until")
    year = funding_year().alias("funding_year")
    origin = F.col("batch_id").alias("origin")
    header_cols = "application_number", "form_version", year, origin
    return latest.select("row_id", *header_cols, "since", until)


def _compute_winner_changes(states: DataFrame) -> DataFrame:
    """Select each application's winning header, if any, at every batch that changes its records."""
    from_batch = F.explode(F.array_compact(F.array("since", "until"))).alias(
        "from_batch"
    )
    change_points = states.select("application_number", from_batch).distinct()
    candidates = lookup_join(
        states, change_points, null_safe=["application_number"]
    ).where(_is_valid_at(F.col("from_batch"), "since", "until"))
    winners = first_per_key(
        candidates, change_points.columns, header_preference_order(candidates)
    )
    return join_on(change_points, winners, how="left", null_safe=change_points.columns)


def _read_validity_intervals(store: Store) -> DataFrame:
    """Read the winner changes that have a header, each valid until its application's next one."""
    table = _winner_change_table(store)
    winner_changes = table.read().where(
        table.within(_collect_batch_ids(_batch_table(store).read()))
    )
    window = Window.partitionBy("application_number").orderBy("from_batch")
    next_batch = F.lead("from_batch").over(window)
    return winner_changes.withColumn("until_batch", next_batch).where(
        F.col("row_id").isNotNull()
    )


def _collect_batch_ids(df: DataFrame) -> set[int]:
    return {batch_id for (batch_id,) in df.select("batch_id").distinct().collect()}


def _is_valid_at(batch: Column, start_col: str, end_col: str) -> Column:
    return (F.col(start_col) <= batch) & (
        F.col(end_col).isNull() | (batch < F.col(end_col))
    )


def _batch_table(store: Store) -> Table:
    return store.table("snapshot_batches", build_schema(batch_id=LongType()))


def _entry_table(store: Store) -> Table:
    schema = StructType([*HEADERS.delivery_schema, *build_schema(since=LongType())])
    return store.table("snapshot_records", schema, "since")


def _winner_change_table(store: Store) -> Table:
    id_fields = dict.fromkeys(["from_batch", "row_id", "since", "origin"], LongType())
    schema = build_schema(**id_fields, **staged_types([*FILING_KEY, "form_version"]))
    return store.table("snapshot_turns", schema, "from_batch")
