"""Queries that apply an extract's change logs to its stored records in a new scratch store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.changes import screening
from docketry.changes.high_water import append_new_records, count_append_only_gaps
from docketry.changes.history import (
    history_table,
    build_record_history,
    with_header_as_of,
)
from docketry.changes.maintenance import apply_changes
from docketry.changes.snapshots import add_snapshots, snapshot_totals
from docketry.changes.upsert import get_latest_records, upsert, with_merge_action
from docketry.models.mart import build_mart
from docketry.models.staging import stage_headers, stage_lines, get_staged_headers
from docketry.runtime import map_in_parallel, materialise, union_all
from docketry.schema import (
    DATASETS,
    FILING_KEY,
    HEADER_SUMMARY_COLUMNS,
    HEADERS,
    LINES,
    Dataset,
)
from docketry.sources.extract import Extract
from docketry.sources.replay import build_range_filters
from docketry.storage.store import create_scratch_store, create_store_from_extract


def year_floor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each batch by the year floor and report its record counts per year class."""
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)

    def filter_dataset(dataset: Dataset) -> DataFrame:
        return screening.apply_year_floor(store, dataset, extract.deliveries(dataset))

    return _run_per_dataset(spark, filter_dataset).drop("offending_year")


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route change records with invalid keys to the dead-letter table and return them."""
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)
    for dataset in DATASETS:
        screening.quarantine(store, dataset, extract.deliveries(dataset))
    rejected = screening.dead_letter_table(store).read()
    return rejected.select(
        "dataset", "delivery_id", "batch_id", "row_id", "reason", *FILING_KEY
    )


def append_past_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch's new ids in two runs, the second resuming from the saved watermark."""
    extract = Extract(spark, data_dir)
    store = create_store_from_extract(extract, *DATASETS)

    def append_dataset(dataset: Dataset) -> DataFrame:
        changes = extract.deliveries(dataset)
        batch_filters = build_range_filters(changes, "batch_id")
        return union_all(
            [
                append_new_records(store, dataset, changes.where(f))
                for f in batch_filters
            ]
        )

    return _run_per_dataset(spark, append_dataset)


def years_needing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the years in which append-only loading missed late-arriving or updated lines."""
    extract = Extract(spark, data_dir)
    return count_append_only_gaps(
        extract.records(LINES), extract.deliveries(LINES), LINES
    )


def upsert_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert header changes by record id in two runs and return the resulting raw headers."""
    extract = Extract(spark, data_dir)
    table = create_store_from_extract(extract, HEADERS, once_per_id=True).raw(HEADERS)
    changes = extract.deliveries(HEADERS)
    for batch_filter in build_range_filters(changes, "batch_id"):
        upsert(table, changes.where(batch_filter))
    table.fold()
    return table.read().select("row_id", "updated_at", *HEADERS.columns)


def upsert_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert line changes by record id and report the merge action for each record."""
    extract = Extract(spark, data_dir)
    table = create_store_from_extract(extract, LINES, once_per_id=True).raw(LINES)
    latest = get_latest_records(extract.deliveries(LINES))
    changes = materialise(with_merge_action(latest, table.read(), LINES))
    upsert(table, changes)
    table.fold()
    return changes.select("row_id", "action", "updated_at", *LINES.columns)


def incremental_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart after two incremental runs, each recomputing only affected applications."""
    extract = Extract(spark, data_dir)
    store = create_store_from_extract(extract, *DATASETS, once_per_id=True)
    store.staged_headers.replace(stage_headers(store.records(HEADERS)))
    store.mart.replace(
        build_mart(store.staged_headers.read(), stage_lines(store.records(LINES)))
    )
    change_logs = {dataset: extract.deliveries(dataset) for dataset in DATASETS}
    for batch_filter in build_range_filters(
        union_all(change_logs.values()), "batch_id"
    ):
        apply_changes(
            store,
            {dataset: df.where(batch_filter) for dataset, df in change_logs.items()},
        )
    return store.mart.read()


def header_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of the header records."""
    extract = Extract(spark, data_dir)
    table = history_table(create_scratch_store(spark), HEADERS)
    table.replace(
        build_record_history(
            extract.records(HEADERS), extract.deliveries(HEADERS), HEADERS
        )
    )
    scd_cols = ["revision", "valid_from", "valid_to", "is_latest"]
    return table.read().select(
        "row_id", *scd_cols, "application_number", *HEADER_SUMMARY_COLUMNS
    )


def snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the staged headers after each batch and return totals per snapshot and year."""
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)
    add_snapshots(store, extract.records(HEADERS), extract.deliveries(HEADERS))
    return snapshot_totals(store)


def lines_with_header_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line change to its application's header as of the time of the change."""
    extract = Extract(spark, data_dir)
    return with_header_as_of(
        extract.deliveries(LINES),
        extract.deliveries(HEADERS),
        get_staged_headers(extract),
    )


def _run_per_dataset(
    spark: SparkSession, job: Callable[[Dataset], DataFrame]
) -> DataFrame:
    def run_and_label(dataset: Dataset) -> DataFrame:
        return job(dataset).select(F.lit(dataset.name).alias("dataset"), "*")

    return union_all(map_in_parallel(spark, run_and_label, DATASETS))
