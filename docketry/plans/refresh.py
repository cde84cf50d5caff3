"""End-to-end pipeline: load a download, rebuild the models, run checks and build reports."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.models.build import build_models
from docketry.plans.load import (
    InspectedDownload,
    LoadReport,
    inspect_download,
    load_downloads,
)
from docketry.quality.gate import GateResult, run_gate
from docketry.reports.cells import (
    CELL_SCHEMA,
    unpivot_to_cells,
    build_standard_report_cells,
)
from docketry.reports.standing import all_reports
from docketry.runtime import map_in_parallel, create_local_dataframe, union_all
from docketry.schema import DATASETS, DEFAULT_YEAR_FLOOR, Dataset
from docketry.storage.store import Store
from docketry.storage.table import Table


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh.

    `gate` is None if a load was rejected, and `reports` is empty unless the quality gate passed.
    """

    store: Store
    loads: list[LoadReport]
    gate: GateResult | None = None
    reports: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def succeeded(self) -> bool:
        """Whether the download was complete, the quality gate passed and reports were built."""
        return bool(self.reports)

    def cells(self) -> DataFrame:
        """Return table row counts, check results and any reports as one long-format DataFrame."""
        if self.gate is None:
            return create_local_dataframe(self.store.spark, [], CELL_SCHEMA)
        raw_counts = {
            dataset.raw_table: load.rows_after
            for dataset, load in zip(DATASETS, self.loads)
        }
        count_cells = [
            unpivot_to_cells("tables", _count_table_rows(table, raw_counts))
            for table in self.store.layers()
        ]
        check_cells = unpivot_to_cells(
            "quality_gate", self.gate.checks.drop("gate_passed")
        )
        return union_all(
            [*count_cells, check_cells, *build_standard_report_cells(self.reports)]
        )


def refresh(
    store: Store,
    responses: DataFrame,
    year_floor: int | None = DEFAULT_YEAR_FLOOR,
    keep_new_keys: bool = False,
    strict: bool = False,
) -> RefreshResult:
    """Refresh `store`, which may be empty, from a download's responses.

    A rejected load ends the run and leaves the models unchanged. Lines are never loaded without
    their headers. Every step overwrites its output, so an interrupted run is safe to retry.
    `keep_new_keys` is passed to `inspect_download` and `strict` to `build_models`.
    """

    def inspect_dataset(dataset: Dataset) -> InspectedDownload:
        return inspect_download(store, responses, dataset, year_floor, keep_new_keys)

    headers, lines = map_in_parallel(store.spark, inspect_dataset, DATASETS)
    downloads = [headers] if headers.refusal else [headers, lines]
    load_reports = load_downloads(store, *downloads)
    if headers.refusal or lines.refusal:
        return RefreshResult(store, load_reports)
    build_models(store, strict)
    gate_result = run_gate(store)
    return RefreshResult(
        store,
        load_reports,
        gate_result,
        all_reports(store) if gate_result.passed else {},
    )


def _count_table_rows(table: Table, known_counts: Mapping[str, int]) -> DataFrame:
    position = F.lit(1).alias("position")
    if table.name in known_counts:
        row_count = F.lit(known_counts[table.name]).alias(table.name)
        return table.spark.range(1, numPartitions=1).select(position, row_count)
    return table.read().agg(position, F.count("*").alias(table.name))
