"""Reader for a folder of Parquet inputs: raw records, change logs and response logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docketry.runtime import repartition_if_few_splits
from docketry.schema import ID_RESPONSE_SCHEMA, Dataset
from docketry.session import apply_memory_defaults
from docketry.sources.pages import read_responses

RESPONSE_LOG_TABLE = "feed_pages"
ID_RESPONSE_LOG_TABLE = "id_pages"


@dataclass(frozen=True)
class Extract:
    """Reads `<table>.parquet`, a file or a folder of files, with the table's declared schema."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_memory_defaults(self.spark)

    def records(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's raw records, including duplicates."""
        return self.spark.read.schema(dataset.record_schema).parquet(
            self._path(dataset.raw_table)
        )

    def records_to_write(self, dataset: Dataset) -> DataFrame:
        """Read `records` for a year-partitioned write that runs in parallel even for a single file."""
        return repartition_if_few_splits(self.records(dataset), "funding_year")

    def deliveries(self, dataset: Dataset) -> DataFrame:
        """Read the change log of new and updated records fetched after the initial extract."""
        reader = self.spark.read.schema(dataset.delivery_schema)
        return reader.parquet(self._path(dataset.change_log))

    def responses(self) -> DataFrame:
        """Read the response log for a download of both datasets, including failed attempts."""
        return read_responses(self.spark, self._path(RESPONSE_LOG_TABLE))

    def id_responses(self) -> DataFrame:
        """Read the response log for a download with record ids and its later incremental fetches."""
        return read_responses(
            self.spark, self._path(ID_RESPONSE_LOG_TABLE), ID_RESPONSE_SCHEMA
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
