"""Geospatial and entity resolution queries over the applicants in an extract directory."""

from pyspark.sql import DataFrame, SparkSession

from docketry.entities import geography, identity
from docketry.models.staging import get_staged_headers, get_staged_tables
from docketry.schema import HEADERS
from docketry.sources.extract import Extract


def geo_grid_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications and requested lines per year and half-degree grid cell."""
    return geography.aggregate_demand_by_grid(
        *get_staged_tables(Extract(spark, data_dir))
    )


def misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications over 600 km from the rest of their state.

    Typical causes are swapped coordinates or a missing sign.
    """
    return geography.find_location_outliers(
        get_staged_headers(Extract(spark, data_dir))
    )


def nearby_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each billed entity's five nearest neighbours within 25 km, for joint purchasing."""
    return geography.nearby_entities(Extract(spark, data_dir).records(HEADERS))


def geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster billed entities by density into service areas that may cross state borders."""
    return geography.cluster_entities(Extract(spark, data_dir).records(HEADERS))


def resolve_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entity numbers linked by shared registration numbers or email addresses."""
    return identity.resolve_organisations(Extract(spark, data_dir).records(HEADERS))


def top_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest filers of the latest year, aggregated by resolved organisation."""
    extract = Extract(spark, data_dir)
    groups = identity.resolve_organisations(extract.records(HEADERS))
    return identity.top_organisations(*get_staged_tables(extract), groups)


def entity_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate entity names, which split an entity in reports grouped by name."""
    return identity.find_name_variants(Extract(spark, data_dir).records(HEADERS))
