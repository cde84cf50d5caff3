"""The job that rebuilds a store's models from its raw tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.models.mart import build_mart
from docketry.models.staging import stage_headers, stage_lines
from docketry.runtime import map_in_parallel, union_all
from docketry.schema import HEADERS, LINES
from docketry.storage.store import Store
from docketry.storage.table import Table


def compute_model(store: Store, model: Table, strict: bool = False) -> DataFrame:
    """Compute the contents of one of the store's models from its upstream tables."""
    if model.name == store.mart.name:
        return build_mart(store.staged_headers.read(), store.staged_lines.read())
    if model.name == store.staged_lines.name:
        return stage_lines(store.records(LINES), strict)
    return stage_headers(store.records(HEADERS), strict)


def build_staging(store: Store, strict: bool = False) -> None:
    """Overwrite both staging tables. In `strict` mode, a malformed year leaves both unchanged."""
    tables = [store.staged_headers, store.staged_lines]
    if store.live_headers.exists():
        tables.append(store.live_headers)
    staged_dfs = {table: compute_model(store, table, strict) for table in tables}
    map_in_parallel(
        store.spark, lambda table: table.replace(staged_dfs[table]), staged_dfs
    )


def build_models(store: Store, strict: bool = False) -> None:
    """Overwrite both staging tables and then the mart.

    Each table stays readable until its replacement is complete. Failures raise and are safe to
    retry.
    """
    build_staging(store, strict)
    store.mart.replace(compute_model(store, store.mart))


def compute_yearly_totals(tables: Iterable[Table]) -> DataFrame:
    """Count rows and distinct applications per funding year for each raw or model table."""
    filings = union_all(
        table.read().select(
            F.lit(table.name).alias("table_name"),
            F.col(table.partition).alias("funding_year"),
            "application_number",
        )
        for table in tables
    )
    return filings.groupBy("table_name", "funding_year").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("application_number").alias("applications"),
    )
