"""Load and refresh queries over an extract folder. Each load writes to a new scratch store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.plans.incremental import (
    append_incremental,
    refresh_incrementally,
    get_run_table,
)
from docketry.plans.load import (
    get_audit_table,
    count_populated_columns,
    inspect_download,
    load_downloads,
)
from docketry.plans.reconcile import backfill_headers, preview_reload_changes
from docketry.plans.refresh import refresh
from docketry.runtime import materialise, run_in_parallel, union_all
from docketry.schema import DATASETS, HEADERS, LINES, Dataset
from docketry.sources.extract import Extract
from docketry.storage.store import (
    Store,
    copy_records,
    create_scratch_store,
    create_store_from_extract,
)


def refresh_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on an empty store and return its row counts, checks and reports."""
    return refresh(
        create_scratch_store(spark), Extract(spark, data_dir).responses()
    ).cells()


def refresh_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline over the stored records. Reports are skipped if a check fails."""
    extract = Extract(spark, data_dir)
    return refresh(
        create_store_from_extract(extract, *DATASETS), extract.responses()
    ).cells()


def download_past_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each run's records past the saved watermarks and return the per-resource run log."""
    responses = Extract(spark, data_dir).id_responses()
    store = create_scratch_store(spark)
    for batch in _split_first_run(responses):
        append_incremental(store, batch)
    return get_run_table(store).read()


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the first download, then again with all later fetches and changes."""
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)
    first_run, later_runs = _split_first_run(extract.id_responses())
    deliveries = {dataset: extract.deliveries(dataset) for dataset in DATASETS}
    cells_by_run = {
        "first": materialise(refresh_incrementally(store, first_run).cells()),
        "last": refresh_incrementally(store, later_runs, deliveries).cells(),
    }
    return union_all(
        df.select(F.lit(run).alias("run"), "*") for run, df in cells_by_run.items()
    )


def load_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the downloaded year partitions and return the raw headers."""
    store = _build_reloaded_store(Extract(spark, data_dir), HEADERS)
    return store.raw(HEADERS).read().select(*HEADERS.columns)


def load_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the downloaded year partitions and return the raw service lines."""
    store = _build_reloaded_store(Extract(spark, data_dir), LINES)
    return store.raw(LINES).read().select(*LINES.columns)


def load_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the service lines with schema evolution and count each column's non-null values."""
    return count_populated_columns(
        _build_reloaded_store(Extract(spark, data_dir), LINES, keep_new_keys=True),
        LINES,
    )


def load_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both datasets and return the audit log of rows fetched, dropped, removed and added."""
    return get_audit_table(
        _build_reloaded_store(Extract(spark, data_dir), *DATASETS)
    ).read()


def backfill_late_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill headers below the year floor and return the filings amended since their last load."""
    extract = Extract(spark, data_dir)
    return backfill_headers(
        create_store_from_extract(extract, HEADERS),
        extract.responses(),
        allow_partial=True,
    )


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applications whose stored lines differ from the downloaded ones."""
    extract = Extract(spark, data_dir)
    return preview_reload_changes(extract.records(LINES), extract.responses(), LINES)


def _split_first_run(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    run_number = F.col("run_number")
    first_run_number = responses.agg(F.min("run_number")).first()[0]
    return responses.where(run_number == first_run_number), responses.where(
        run_number > first_run_number
    )


def _build_reloaded_store(
    extract: Extract, *datasets: Dataset, keep_new_keys: bool = False
) -> Store:
    """Seed a scratch store with the extract's records, then load the download into it.

    Inspection reads no stored rows, so it runs in parallel with seeding.
    """
    store = create_scratch_store(extract.spark)
    inspect_dataset = partial(
        inspect_download, store, extract.responses(), keep_new_keys=keep_new_keys
    )
    seed_store = partial(copy_records, extract, store, datasets)
    _, *downloads = run_in_parallel(
        store.spark,
        seed_store,
        *(partial(inspect_dataset, dataset) for dataset in datasets)
    )
    load_downloads(store, *downloads)
    return store
