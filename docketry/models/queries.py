"""Model queries over an extract directory. Queries that write use a new scratch store."""

from pyspark.sql import DataFrame, SparkSession

from docketry.models import build, mart, typed
from docketry.models.staging import stage_lines, get_staged_headers, get_staged_lines
from docketry.runtime import materialise
from docketry.schema import HEADERS, LINES, MART_HEADER_COLUMNS
from docketry.sources.extract import Extract
from docketry.storage.store import create_scratch_store, create_model_store


def stage_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one header per application, preferring the amended version, and read them back."""
    table = create_scratch_store(spark).staged_headers
    table.replace(get_staged_headers(Extract(spark, data_dir)))
    return table.read()


def stage_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every service line with an integer funding year, and read them back."""
    table = create_scratch_store(spark).staged_lines
    table.replace(stage_lines(Extract(spark, data_dir).records_to_write(LINES)))
    return table.read()


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart, which joins each preferred header to its lines, and read it back."""
    extract = Extract(spark, data_dir)
    table = create_scratch_store(spark).mart
    lines = stage_lines(extract.records_to_write(LINES))
    table.replace(mart.build_mart(_materialise_mart_headers(extract), lines))
    return table.read()


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three models, and count each one's rows and applications per year."""
    store = create_model_store(Extract(spark, data_dir))
    build.build_models(store)
    return build.compute_yearly_totals(
        [store.staged_headers, store.staged_lines, store.mart]
    )


def mart_matching_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart with only each preferred version's lines, to avoid double counting."""
    extract = Extract(spark, data_dir)
    return mart.build_mart(
        _materialise_mart_headers(extract),
        get_staged_lines(extract),
        match_version=True,
    )


def latest_year_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows for the most recent funding year."""
    extract = Extract(spark, data_dir)
    return mart.build_latest_year_mart(
        _materialise_mart_headers(extract), extract.records(LINES)
    )


def typed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged headers with typed dates, coordinates, counts and flags."""
    return typed.typed_headers(Extract(spark, data_dir).records(HEADERS))


def _materialise_mart_headers(extract: Extract) -> DataFrame:
    return materialise(get_staged_headers(extract).select(*MART_HEADER_COLUMNS))
