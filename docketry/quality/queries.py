"""Data quality checks, diagnostics and profiles for the stored records in an extract folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.models.build import build_staging
from docketry.models.staging import (
    get_staged_headers,
    get_staged_lines,
    get_staged_tables,
)
from docketry.quality import diagnosis, gate, profile, sketches
from docketry.runtime import union_all
from docketry.schema import DATASETS, HEADERS, LINES
from docketry.sources.extract import Extract
from docketry.storage.store import create_scratch_store, create_model_store


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the records in a scratch store, run the quality gate and return its check results."""
    store = create_model_store(Extract(spark, data_dir))
    build_staging(store)
    return gate.run_gate(store).checks.drop("position")


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that application numbers are unique before and after staging."""
    extract = Extract(spark, data_dir)
    raw_result = gate.unique_applications(extract.records(HEADERS), HEADERS.raw_table)
    return raw_result.unionByName(gate.unique_applications(get_staged_headers(extract)))


def check_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the service lines that have no staged header."""
    return gate.check_lines_have_headers(*get_staged_tables(Extract(spark, data_dir)))


def check_critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged headers with a null application number or funding year."""
    return gate.check_headers_have_keys(get_staged_headers(Extract(spark, data_dir)))


def check_version_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of raw headers by form version."""
    return gate.compute_version_distribution(Extract(spark, data_dir).records(HEADERS))


def orphan_line_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned service lines by application and year, with the cause."""
    extract = Extract(spark, data_dir)
    return diagnosis.diagnose_orphan_lines(
        extract.records(HEADERS), get_staged_lines(extract)
    )


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications where version deduplication is ambiguous or drops another funding year."""
    return diagnosis.version_conflicts(Extract(spark, data_dir).records(HEADERS))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate service lines, whether refetched or separate records with identical content."""
    return diagnosis.find_duplicate_rows(Extract(spark, data_dir).records(LINES), LINES)


def line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile service line counts between the raw table and the mart."""
    return diagnosis.reconcile_line_counts(*get_staged_tables(Extract(spark, data_dir)))


def filing_date_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each year's filing dates parse and are in order, and report days to certify."""
    return diagnosis.filing_date_checks(get_staged_headers(Extract(spark, data_dir)))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: nulls, blanks, distinct values, lengths and most frequent value."""
    extract = Extract(spark, data_dir)
    return union_all(
        profile.column_profile(extract.records(dataset), dataset.columns).select(
            F.lit(dataset.raw_table).alias("table_name"), "*"
        )
        for dataset in DATASETS
    )


def missing_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header column's missing-value rate by funding year, flagging large changes."""
    return profile.compute_missing_value_trend(
        Extract(spark, data_dir).records(HEADERS), HEADERS.columns
    )


def service_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in the distribution of requested services."""
    return profile.compute_distribution_drift(
        get_staged_lines(Extract(spark, data_dir))
    )


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service lines whose quantity is an outlier for their function and unit."""
    return profile.quantity_outliers(Extract(spark, data_dir).records(LINES))


def approx_distinct_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an HLL sketch per year and service type, then estimate distinct applications."""
    table = sketches.get_sketch_table(create_scratch_store(spark))
    table.replace(
        sketches.application_sketches(get_staged_lines(Extract(spark, data_dir)))
    )
    return sketches.estimate_distinct_applications(table.read())


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of quantity per service type and unit."""
    return sketches.estimate_quantity_quantiles(Extract(spark, data_dir).records(LINES))


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent applications, manufacturers and RFP identifiers in the line table."""
    return sketches.find_heavy_hitters(Extract(spark, data_dir).records(LINES))
