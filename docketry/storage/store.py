"""The data store: a root directory containing the raw tables, models and job state."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType

from docketry.functions.years import funding_year
from docketry.operators.multisets import deduplicate_by_id
from docketry.runtime import map_in_parallel, new_scratch_path, create_local_dataframe
from docketry.schema import (
    DATASETS,
    HEADER_COLUMNS,
    HEADER_SUMMARY_COLUMNS,
    LINE_COLUMNS,
    LINES,
    MART_COLUMNS,
    RAW_METADATA_TYPES,
    RAW_PARTITION,
    Dataset,
    staged_types,
    string_types,
    build_schema,
)
from docketry.session import apply_memory_defaults
from docketry.sources.extract import Extract
from docketry.storage.patched import MergeOnReadTable
from docketry.storage.table import Table


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist or its last build did not complete."""

    def __init__(self, table: Table):
        super().__init__(
            f"No finished table at {table.path}. Run a refresh on this store first."
        )


@dataclass(frozen=True)
class Store:
    """The tables under `root`, which must be on a file system shared by all executors."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        apply_memory_defaults(self.spark)

    def table(
        self,
        name: str,
        schema: StructType,
        partition: str | None = None,
        partition_value: Column | None = None,
    ) -> Table:
        """Return a job-specific table under the store's root."""
        return Table(
            self.spark, f"{self.root}/{name}", schema, partition, partition_value
        )

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize `df` for a long-running job, overwriting the previous result for `name`."""
        table = self.table(f"work/{name}", df.schema)
        table.replace(df)
        return self.spark.read.schema(df.schema).parquet(table.path)

    def raw(self, dataset: Dataset) -> MergeOnReadTable:
        """Return the dataset's raw table, which stores fields as received from the source."""
        schema = build_schema(
            **string_types(self.raw_columns(dataset)), **RAW_METADATA_TYPES
        )
        path = f"{self.root}/{dataset.raw_table}"
        return MergeOnReadTable(
            self.spark, path, schema, RAW_PARTITION, funding_year(), key="row_id"
        )

    def records(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's raw table, raising `MissingTableError` if it does not exist."""
        table = self.raw(dataset)
        if not table.exists():
            raise MissingTableError(table)
        return table.read()

    def raw_columns(self, dataset: Dataset) -> tuple[str, ...]:
        """Return the dataset's declared columns, followed by any added through schema evolution."""
        column_log = self._added_columns(dataset)
        added_columns = (
            sorted(row.column_name for row in column_log.read().collect())
            if column_log.exists()
            else []
        )
        return (*dataset.columns, *added_columns)

    def widen(self, dataset: Dataset, columns: Iterable[str]) -> None:
        """Add string columns to a raw table. Existing files are not rewritten and read as null."""
        new_columns = set(columns) - set(self.raw_columns(dataset))
        if new_columns:
            column_log = self._added_columns(dataset)
            column_log.append(
                create_local_dataframe(
                    self.spark,
                    ({"column_name": c} for c in new_columns),
                    column_log.schema,
                )
            )

    @property
    def staged_headers(self) -> MergeOnReadTable:
        """The preferred header of each application."""
        return self._model("stg_basic", build_schema(**staged_types(HEADER_COLUMNS)))

    @property
    def live_headers(self) -> MergeOnReadTable:
        """The summary columns of each staged header, with the `row_id` of its source record."""
        schema = build_schema(
            application_number=StringType(),
            row_id=LongType(),
            **staged_types(HEADER_SUMMARY_COLUMNS),
        )
        return self._model("live_basic", schema)

    @property
    def staged_lines(self) -> MergeOnReadTable:
        """All service lines, with the funding year cast to an integer."""
        return self._model("stg_services", build_schema(**staged_types(LINE_COLUMNS)))

    @property
    def mart(self) -> MergeOnReadTable:
        """The staged headers joined to their lines."""
        return self._model("mart", build_schema(**staged_types(MART_COLUMNS)))

    def layers(self) -> list[MergeOnReadTable]:
        """Return the five tables that a refresh writes: two raw, two staged and the mart."""
        return [
            *map(self.raw, DATASETS),
            self.staged_headers,
            self.staged_lines,
            self.mart,
        ]

    def create_views(self) -> None:
        """Register the current state of each layer as a temp view named after its table."""
        for table in self.layers():
            table.read().createOrReplaceTempView(table.name)

    def _model(self, name: str, schema: StructType) -> MergeOnReadTable:
        path = f"{self.root}/{name}"
        return MergeOnReadTable(
            self.spark, path, schema, "funding_year", key="application_number"
        )

    def _added_columns(self, dataset: Dataset) -> Table:
        return self.table(
            f"{dataset.raw_table}_columns", build_schema(column_name=StringType())
        )


@dataclass(frozen=True)
class ModelStore(Store):
    """A store that holds only models and reads raw records directly from an extract."""

    extract: Extract

    def records(self, dataset: Dataset) -> DataFrame:
        """Read a dataset from the extract.

        Only lines use `records_to_write`: staging writes them as read, but shuffles headers anyway.
        """
        read_records = (
            self.extract.records_to_write if dataset is LINES else self.extract.records
        )
        return read_records(dataset)


def read_completed_table(table: Table) -> DataFrame:
    """Read a full-refresh table, raising `MissingTableError` unless its last build completed."""
    if not table.is_complete():
        raise MissingTableError(table)
    return table.read()


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the session's shared scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))


def create_model_store(extract: Extract) -> ModelStore:
    """Create a scratch store for the models built from an extract."""
    return ModelStore(extract.spark, new_scratch_path(extract.spark, "store"), extract)


def create_store_from_extract(
    extract: Extract, *datasets: Dataset, once_per_id: bool = False
) -> Store:
    """Create a scratch store whose raw tables are seeded with the extract's stored records.

    `once_per_id` deduplicates by `row_id`, which is required if the table will be merged by ID.
    """
    store = create_scratch_store(extract.spark)
    copy_records(extract, store, datasets, once_per_id)
    return store


def copy_records(
    extract: Extract,
    store: Store,
    datasets: Iterable[Dataset],
    once_per_id: bool = False,
) -> None:
    """Overwrite the raw tables of `datasets` with the extract's stored records."""

    def copy_dataset(dataset: Dataset) -> None:
        if once_per_id:
            store.raw(dataset).replace(
                deduplicate_by_id(extract.records(dataset), "row_id")
            )
        else:
            store.raw(dataset).replace(extract.records_to_write(dataset))

    map_in_parallel(store.spark, copy_dataset, datasets)
