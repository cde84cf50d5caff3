"""Incremental model maintenance that recomputes only the applications affected by changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from docketry.changes.upsert import get_stored_versions, upsert
from docketry.models.mart import build_mart
from docketry.models.staging import stage_headers, stage_lines
from docketry.operators.key_sets import KeySet
from docketry.runtime import map_in_parallel, union_all
from docketry.schema import DATASETS, FILING_KEY, HEADERS, Dataset, build_schema
from docketry.storage.patched import MergeOnReadTable
from docketry.storage.store import Store


def apply_changes(
    store: Store, changes_by_dataset: Mapping[Dataset, DataFrame]
) -> None:
    """Upsert changes into the raw tables and incrementally update every model already built.

    Affected applications are queued before any table is updated, because the upsert overwrites a
    record's previous application number. The queue is cleared last, so the next run completes the
    work of an interrupted one.
    """
    changes = {store.raw(dataset): df for dataset, df in changes_by_dataset.items()}

    def load_versions(table: MergeOnReadTable) -> DataFrame:
        return store.keep(
            f"held_{table.name}", get_stored_versions(table, changes[table])
        )

    versions = dict(zip(changes, map_in_parallel(store.spark, load_versions, changes)))
    affected = (
        df.select("application_number")
        for df in (*versions.values(), *changes.values())
    )
    queue = store.table(
        "stale_applications", build_schema(application_number=StringType())
    )
    queue.append(union_all(affected).distinct())
    map_in_parallel(
        store.spark,
        lambda table: upsert(table, changes[table], versions[table]),
        changes,
    )
    _recompute_models(store, queue.read())
    queue.clear()


def _recompute_models(store: Store, applications: DataFrame) -> None:
    tables = (store.staged_headers, store.live_headers, store.staged_lines, store.mart)
    staged_headers, live_headers, staged_lines, mart = tables
    built_tables = [table for table in tables if table.is_complete()]
    if not built_tables:
        return
    required_cols = {
        *FILING_KEY,
        *(column for table in built_tables for column in table.schema.names),
    }
    affected_keys = KeySet.of(applications, "application_number")

    def restage(dataset: Dataset) -> DataFrame:
        stored = store.raw(dataset).read()
        stage_fn = stage_headers if dataset is HEADERS else stage_lines
        df = stage_fn(affected_keys.matching(stored))
        return store.keep(
            f"restaged_{dataset.name}", df.drop(*set(df.columns) - required_cols)
        )

    datasets = (
        DATASETS if staged_lines in built_tables or mart in built_tables else [HEADERS]
    )
    headers, *lines = map_in_parallel(store.spark, restage, datasets)
    updates = {staged_headers: headers, live_headers: headers}
    if lines:
        updates |= {staged_lines: lines[0], mart: build_mart(headers, lines[0])}
    map_in_parallel(
        store.spark,
        lambda table: table.patch(updates[table], applications),
        built_tables,
    )
