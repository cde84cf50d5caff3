"""Queries that read and audit the response log in an extract folder."""

from pyspark.sql import DataFrame, SparkSession

from docketry.runtime import map_in_parallel
from docketry.schema import DATASETS, HEADERS, Dataset
from docketry.sources.extract import Extract
from docketry.sources.monitoring import compute_hourly_health, compute_resource_sizes
from docketry.sources.pages import read_records
from docketry.sources.record_keys import profile_record_keys
from docketry.sources.scan import scan_resources
from docketry.storage.store import create_scratch_store

DIRECTORY_FIELDS = (
    "application_number",
    "funding_year",
    "form_version",
    "billed_entity_state",
    "website_url",
)


def paged_resource_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records of each fully downloaded resource and return every resource's outcome."""
    scan = scan_resources(Extract(spark, data_dir).responses())
    store = create_scratch_store(spark)

    def write_records(dataset: Dataset) -> None:
        records = scan.records(dataset)
        store.table(f"scanned_{dataset.name}", records.schema).replace(records)

    map_in_parallel(spark, write_records, DATASETS)
    return scan.outcomes()


def source_projection(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...] = DIRECTORY_FIELDS
) -> DataFrame:
    """Select `fields` from the downloaded headers without loading them into a store."""
    return read_records(Extract(spark, data_dir).responses(), HEADERS, fields)


def source_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and records per resource, for sizing a download and verifying a load."""
    return compute_resource_sizes(Extract(spark, data_dir).responses())


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every key found in the records to show drift from the declared schema."""
    return profile_record_keys(Extract(spark, data_dir).responses())


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly download metrics: requests, failures by type, error rate and latency."""
    return compute_hourly_health(Extract(spark, data_dir).responses())
