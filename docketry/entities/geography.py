"""Geospatial analysis of applicant locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.geo import to_cartesian, great_circle_km
from docketry.functions.text import decimal_number
from docketry.models.mart import with_line_counts
from docketry.models.staging import recency_order
from docketry.operators.density import dbscan
from docketry.operators.neighbours import find_nearest_neighbours
from docketry.operators.quantiles import exact_median
from docketry.operators.ranking import first_per_key
from docketry.runtime import materialise


def with_coordinates(headers: DataFrame) -> DataFrame:
    """Add numeric `lat` and `lon` columns. Both are null if either is invalid or both are zero."""
    lat = decimal_number("latitude")
    lon = decimal_number("longitude")
    is_valid = (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))
    return headers.withColumns(
        {"lat": F.when(is_valid, lat), "lon": F.when(is_valid, lon)}
    )


def get_entity_locations(raw_headers: DataFrame) -> DataFrame:
    """Return each entity number as `id`, with the latest valid `lat` and `lon` in its headers."""
    located = with_coordinates(raw_headers).dropna(subset=["ben", "lat"])
    latest = first_per_key(located, ["ben"], recency_order(located))
    return materialise(latest.select(F.col("ben").alias("id"), "lat", "lon"))


def aggregate_demand_by_grid(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count headers, entities and lines per year and half-degree grid cell.

    Each cell is identified by its south-west corner.
    """

    def snap_to_grid(col_name: str) -> Column:
        return (
            (F.floor(F.col(col_name) * 2) / 2)
            .cast("decimal(4,1)")
            .alias(f"cell_{col_name}")
        )

    return (
        with_coordinates(with_line_counts(headers, lines))
        .groupBy("funding_year", snap_to_grid("lat"), snap_to_grid("lon"))
        .agg(
            F.count("*").alias("headers"),
            F.count_distinct("ben").alias("entities"),
            F.sum("line_items").alias("line_items"),
        )
    )


def find_location_outliers(headers: DataFrame, threshold_km: float = 600) -> DataFrame:
    """Return headers located more than `threshold_km` from their state's centre.

    The centre is the median latitude and longitude, which is robust to outliers.
    """
    state_col = "billed_entity_state"
    located = with_coordinates(headers).select(
        "application_number", state_col, "lat", "lon"
    )
    located = materialise(located.dropna(subset=[state_col, "lat"]))
    unpivoted = located.unpivot(state_col, ["lat", "lon"], "axis", "degrees")
    medians = exact_median(unpivoted, [state_col, "axis"], "degrees", "median")
    centres = medians.groupBy(state_col).pivot("axis", ["lat", "lon"]).max("median")
    centres = materialise(centres.toDF(state_col, "centre_lat", "centre_lon"))
    distance = great_circle_km(
        to_cartesian(F.col("lat"), F.col("lon")),
        to_cartesian(F.col("centre_lat"), F.col("centre_lon")),
    )
    return (
        located.join(centres, state_col)
        .select(
            *located.columns, "centre_lat", "centre_lon", distance.alias("distance_km")
        )
        .where(F.col("distance_km") > threshold_km)
        .withColumnsRenamed({"lat": "latitude", "lon": "longitude"})
    )


def nearby_entities(
    raw_headers: DataFrame, k: int = 5, radius_km: float = 25
) -> DataFrame:
    """Return each entity's `k` nearest neighbours within `radius_km`, regardless of state."""
    neighbours = find_nearest_neighbours(
        get_entity_locations(raw_headers), k, radius_km
    )
    return neighbours.withColumnsRenamed({"id": "ben", "neighbour": "neighbour_ben"})


def cluster_entities(
    raw_headers: DataFrame, radius_km: float = 2, min_neighbours: int = 3
) -> DataFrame:
    """Cluster entities by location with DBSCAN and return each one's role and cluster, if any."""
    clusters = dbscan(get_entity_locations(raw_headers), radius_km, min_neighbours)
    return clusters.withColumnsRenamed({"id": "ben", "cluster": "cluster_ben"})
