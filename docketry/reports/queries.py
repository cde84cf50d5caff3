"""Entry points for running reports on the records in an extract directory."""

from pyspark.sql import DataFrame, SparkSession

from docketry.models.build import build_models
from docketry.models.mart import in_latest_year, with_line_counts
from docketry.models.staging import (
    get_staged_headers,
    get_staged_lines,
    get_staged_tables,
)
from docketry.reports import amendments, demand, standing, trends
from docketry.reports.cells import build_standard_report_cells
from docketry.runtime import union_all
from docketry.schema import HEADERS, LINES
from docketry.sources.extract import Extract
from docketry.storage.store import create_model_store


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models in a scratch store and return all standard reports in long format."""
    store = create_model_store(Extract(spark, data_dir))
    build_models(store)
    return union_all(build_standard_report_cells(standing.all_reports(store)))


def volume_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unique application count and mean service lines per application, by year."""
    return standing.volume_by_year(*get_staged_tables(Extract(spark, data_dir)))


def volume_matching_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly volume, excluding lines superseded by an amendment."""
    return standing.volume_by_year(
        *get_staged_tables(Extract(spark, data_dir)), match_version=True
    )


def top_service_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested service types in the latest year, with their shares."""
    return standing.top_service_types(
        _count_latest_year_lines_by_type(Extract(spark, data_dir))
    )


def category_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and shares of Category 1 and Category 2 service lines by year."""
    headers, lines = get_staged_tables(Extract(spark, data_dir))
    return standing.category_split(
        with_line_counts(headers, lines, ["service_category"])
    )


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the most applications across all years."""
    return standing.top_states(get_staged_headers(Extract(spark, data_dir)))


def missing_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of applications with a null state."""
    return standing.missing_state_audit(get_staged_headers(Extract(spark, data_dir)))


def amendment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly share of applications with both an original and a current version."""
    return standing.amendment_rate(Extract(spark, data_dir).records(HEADERS))


def top_billed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten billed entities with the most service lines in the latest year."""
    return standing.top_billed_entities(
        _count_latest_year_lines_by_type(Extract(spark, data_dir))
    )


def amendment_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header fields that differ between each filing's original and current versions."""
    return amendments.diff_header_fields(Extract(spark, data_dir).records(HEADERS))


def amendment_line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of service lines kept, removed and added for each amended filing."""
    extract = Extract(spark, data_dir)
    return amendments.line_changes(extract.records(HEADERS), get_staged_lines(extract))


def mart_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line and application totals cubed by year, state, applicant type and category."""
    return demand.mart_cube(*get_staged_tables(Extract(spark, data_dir)))


def top_entities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three billed entities by line count for each state and year."""
    return demand.rank_entities_by_state(*get_staged_tables(Extract(spark, data_dir)))


def manufacturer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manufacturer's share of lines by service type and year."""
    return demand.manufacturer_share(*get_staged_tables(Extract(spark, data_dir)))


def function_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of functions that are frequently requested together."""
    return demand.function_bundles(Extract(spark, data_dir).records(LINES))


def state_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application counts by state and year, with year-over-year growth and rank."""
    return trends.state_yearly_trend(get_staged_headers(Extract(spark, data_dir)))


def entity_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly retention of billed entities, with cohorts defined by first filing year."""
    return trends.entity_retention(get_staged_headers(Extract(spark, data_dir)))


def filing_season_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily filing counts for each funding year, with cumulative and rolling totals."""
    return trends.filing_season_curve(get_staged_headers(Extract(spark, data_dir)))


def _count_latest_year_lines_by_type(extract: Extract) -> DataFrame:
    headers, lines = get_staged_tables(extract)
    is_latest_year = in_latest_year(headers)
    return with_line_counts(
        headers.where(is_latest_year), lines.where(is_latest_year), ["service_type"]
    )
