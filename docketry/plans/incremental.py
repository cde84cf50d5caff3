"""Incrementally update a store from downloads with record ids and from delivered change batches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from docketry.changes.maintenance import apply_changes
from docketry.changes.screening import filter_valid_records
from docketry.changes.upsert import require_ids
from docketry.functions.years import funding_year, meets_year_floor
from docketry.models.build import build_models
from docketry.operators.ranking import first_per_key
from docketry.plans.refresh import RefreshResult
from docketry.quality.gate import run_gate
from docketry.reports.standing import all_reports
from docketry.runtime import map_in_parallel, materialise, union_all
from docketry.schema import (
    DATASETS,
    DEFAULT_YEAR_FLOOR,
    ID_RESPONSE_SCHEMA,
    Dataset,
    string_types,
    build_schema,
)
from docketry.sources.client import FeedClient
from docketry.sources.download import DownloadLimits, get_landing_table
from docketry.sources.pages import RESOURCE_KEY
from docketry.sources.past_mark import (
    RUN_KEY,
    IncrementalFetch,
    download_past_watermarks,
    resolve_incremental_runs,
)
from docketry.sources.scan import COMPLETE
from docketry.storage.store import Store
from docketry.storage.table import Table

RUN_SCHEMA = build_schema(
    run_number=IntegerType(),
    dataset=StringType(),
    resource_id=StringType(),
    outcome=StringType(),
    fetched=LongType(),
    appended=LongType(),
    mark_after=LongType(),
    rows_after=LongType(),
)


def fetch_incremental(
    store: Store,
    resources: DataFrame,
    client: FeedClient,
    limits: DownloadLimits = DownloadLimits(),
) -> DataFrame:
    """Download the records past the watermarks as a new run and return all unmerged responses.

    Pages already landed by an interrupted run are included and are not fetched again.
    """
    landing_table = get_landing_table(
        store.spark, f"{store.root}/id_responses", ID_RESPONSE_SCHEMA
    )
    last_merged_run, last_landed_run = (
        table.read().agg(F.coalesce(F.max("run_number"), F.lit(-1))).first()[0]
        for table in (get_run_table(store), landing_table)
    )
    is_unmerged = F.col("run_number") > last_merged_run
    watermarks = read_watermarks(store)
    if last_landed_run > last_merged_run:
        watermarks = union_all(
            [
                watermarks,
                resolve_incremental_runs(
                    landing_table.read().where(is_unmerged), watermarks
                ).runs,
            ]
        )
    max_watermarks = watermarks.groupBy(*RESOURCE_KEY).agg(
        F.max("mark_after").alias("after_id")
    )
    start_offsets = resources.join(max_watermarks, RESOURCE_KEY, "left").fillna(
        {"after_id": 0}
    )
    download_past_watermarks(
        start_offsets,
        client,
        landing_table,
        max(last_merged_run, last_landed_run) + 1,
        limits,
    )
    return landing_table.read().where(is_unmerged)


def append_incremental(
    store: Store, responses: DataFrame, year_floor: int | None = DEFAULT_YEAR_FLOOR
) -> None:
    """Append the new records in `responses` to the raw tables, then save the watermarks.

    Runs that the store has already committed are skipped. Stored records above a saved watermark
    come from a call that was interrupted before updating it, and are not appended again.
    """
    fetch = resolve_incremental_runs(responses, read_watermarks(store))
    valid_records = _quarantine_and_filter_records(store, fetch, year_floor)

    def append_new_records(dataset: Dataset) -> None:
        table = store.raw(dataset)
        min_row_id = valid_records[dataset].agg(F.min("row_id")).first()[0]
        existing_df = require_ids(table.read(), table).where(
            F.col("row_id") >= min_row_id
        )
        new_df = valid_records[dataset].join(
            existing_df, ["resource_id", "row_id"], "left_anti"
        )
        table.append(new_df)

    map_in_parallel(store.spark, append_new_records, DATASETS)
    _save_watermarks(store, fetch, valid_records)


def refresh_incrementally(
    store: Store,
    responses: DataFrame,
    deliveries: Mapping[Dataset, DataFrame] | None = None,
    year_floor: int | None = DEFAULT_YEAR_FLOOR,
) -> RefreshResult:
    """Upsert new records and whole delivery batches by id, then update models, validate and report.

    The store may be empty. Later calls recompute only the affected applications. Reports are built
    only if the quality gate passes and every resource's latest run is complete; neither failure
    blocks the next call. Watermarks are saved after the merge, which is idempotent, so an
    interrupted call is safe to retry.
    """
    fetch = resolve_incremental_runs(responses, read_watermarks(store))
    downloaded_records = _quarantine_and_filter_records(store, fetch, year_floor)
    changes = dict(downloaded_records)
    for dataset, delivery_df in (deliveries or {}).items():
        valid_df = filter_valid_records(store, dataset, delivery_df).where(
            meets_year_floor(year_floor)
        )
        changes[dataset] = union_all([downloaded_records[dataset], valid_df])
    apply_changes(store, changes)
    _save_watermarks(store, fetch, downloaded_records)
    if not store.mart.is_complete():
        build_models(store)
    gate_result = run_gate(store)
    is_download_complete = get_unfinished_resources(store).isEmpty()
    return RefreshResult(
        store,
        [],
        gate_result,
        all_reports(store) if gate_result.passed and is_download_complete else {},
    )


def get_run_table(store: Store) -> Table:
    """Return the run history table, which has one row per committed run and resource."""
    return store.table("download_runs", RUN_SCHEMA)


def read_watermarks(store: Store) -> DataFrame:
    """Return the latest run table row for each resource."""
    return first_per_key(
        get_run_table(store).read(), RESOURCE_KEY, [F.desc("run_number")]
    )


def get_unfinished_resources(store: Store) -> DataFrame:
    """Return the resources that were not fully downloaded in their latest run."""
    return read_watermarks(store).where(F.col("outcome") != COMPLETE)


def get_quarantine_table(store: Store, dataset: Dataset) -> Table:
    """Return the table of downloaded records missing an id or year, with `reason` and provenance."""
    provenance_types = {
        "response_id": LongType(),
        "place": IntegerType(),
        "row_id": LongType(),
    }
    schema = build_schema(
        **string_types(["reason", "resource_id"]),
        **provenance_types,
        **string_types(dataset.columns),
    )
    return store.table(f"unusable_{dataset.name}", schema)


def _quarantine_and_filter_records(
    store: Store, fetch: IncrementalFetch, year_floor: int | None
) -> dict[Dataset, DataFrame]:
    """Quarantine new records missing an id or year, and return the rest from `year_floor` onward."""
    reason = F.when(F.isnull("row_id"), "no_row_id").when(
        funding_year().isNull(), "no_year"
    )

    def validate_dataset(dataset: Dataset) -> DataFrame:
        records = materialise(fetch.records[dataset].withColumn("reason", reason))
        quarantine_table = get_quarantine_table(store, dataset)
        rejected_df = records.where(F.col("reason").isNotNull())
        quarantine_table.append(
            rejected_df.join(
                quarantine_table.read(), ["response_id", "place"], "left_anti"
            )
        )
        return records.where(F.col("reason").isNull() & meets_year_floor(year_floor))

    return dict(zip(DATASETS, map_in_parallel(store.spark, validate_dataset, DATASETS)))


def _save_watermarks(
    store: Store, fetch: IncrementalFetch, valid_records: Mapping[Dataset, DataFrame]
) -> None:
    counts = union_all(df.groupBy(*RUN_KEY).count() for df in valid_records.values())
    previous_totals = read_watermarks(store).select(*RESOURCE_KEY, "rows_after")
    appended_count = F.zeroifnull("count")
    running_total = F.sum(appended_count).over(
        Window.partitionBy(*RESOURCE_KEY).orderBy("run_number")
    )
    runs = fetch.runs.join(counts, RUN_KEY, "left").join(
        previous_totals, RESOURCE_KEY, "left"
    )
    totals = {
        "appended": appended_count,
        "rows_after": F.zeroifnull("rows_after") + running_total,
    }
    get_run_table(store).append(runs.withColumns(totals))
