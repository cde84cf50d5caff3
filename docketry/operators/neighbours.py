"""Exact geospatial k-nearest neighbours (kNN), with work proportional to the number of points.

A single grid would compare all pairs in a dense cell. Instead, each location first gets an upper
bound on the distance to its k-th neighbour from adjacent points on a Z-order curve, and then
searches the finest grid that this bound allows. See Connor and Kumar, "Fast construction of
k-nearest neighbor graphs for point clouds" (2010).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions import geo
from docketry.operators.joins import lookup_join
from docketry.operators.ranking import parse_sort_order, top_k_per_key
from docketry.operators.running import BUCKET_COLUMN, OrderedGroups
from docketry.runtime import materialise

COORDINATE_COLUMNS = ["lat", "lon"]

# Each grid level is this many times finer than the previous one.
GRID_RATIO = 4

# Added to every search radius so that floating-point error cannot exclude a boundary point.
DISTANCE_TOLERANCE_KM = 1e-9

# The Z-order curve is partitioned into ranges of about 1.4 by 1.4 degrees, processed in parallel.
CURVE_RANGE_BITS = 2 * (geo.Z_ORDER_BITS - 8)


def find_nearest_neighbours(points: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Find the `k` nearest neighbours within the radius of each point (`id`, `lat`, `lon`).

    Returns `id`, `place` (1-based rank), `neighbour` and `distance_km`. Ties are broken by the
    smaller id, so only the first k + 1 points at a location can be neighbours, and one search
    covers all points at that location.
    """
    candidates = top_k_per_key(
        points, COORDINATE_COLUMNS, parse_sort_order("id"), k + 1
    )
    candidates = materialise(
        _with_search_radius(candidates, k, geo.arc_to_chord_km(radius_km))
    )

    distance = geo.great_circle_km(F.col("centre"), F.col("point"))
    # The planner does not account for the explode on both sides, and would broadcast one of them.
    matches = (
        _get_search_cells(candidates.where(F.col("place") == 1))
        .join(_index_by_grid_cell(candidates).hint("merge"), ["edge", "cube"])
        .where(geo.chord_km(F.col("centre"), F.col("point")) <= F.col("reach"))
        .select(*COORDINATE_COLUMNS, "neighbour", distance.alias("distance_km"))
        .where(F.col("distance_km") <= radius_km)
    )
    distance_order = parse_sort_order("distance_km", "neighbour")
    location_neighbours = top_k_per_key(
        matches, COORDINATE_COLUMNS, distance_order, k + 1
    ).drop("place")
    point_neighbours = lookup_join(
        points, location_neighbours, COORDINATE_COLUMNS
    ).where(F.col("id") != F.col("neighbour"))
    ranked_df = top_k_per_key(point_neighbours, ["id"], distance_order, k)
    return ranked_df.select("id", "place", "neighbour", "distance_km")


def _with_search_radius(points: DataFrame, k: int, max_chord_km: float) -> DataFrame:
    """Add `reach`, a search radius that guarantees a complete result, and the cell size `edge`."""
    lat, lon = map(F.col, COORDINATE_COLUMNS)
    points = points.withColumns(
        {"point": geo.to_cartesian(lat, lon), "curve": geo.z_order(lat, lon)}
    )
    points = points.withColumn("stretch", F.shiftright("curve", CURVE_RANGE_BITS))
    points = OrderedGroups.sized_for(points, ["stretch"], "curve").with_slices(points)
    curve_window = Window.partitionBy("stretch", BUCKET_COLUMN).orderBy(
        "curve", *COORDINATE_COLUMNS, "place"
    )

    adjacent_points = [
        F.lag("point", offset).over(curve_window)
        for offset in range(-k, k + 1)
        if offset
    ]
    distances = F.transform("beside", lambda other: geo.chord_km(F.col("point"), other))
    search_radius = (
        F.least(F.get(F.array_sort(distances), k - 1), F.lit(max_chord_km))
        + DISTANCE_TOLERANCE_KM
    )
    grid_level = F.floor(
        F.log(
            float(GRID_RATIO), (max_chord_km + DISTANCE_TOLERANCE_KM) / F.col("reach")
        )
    )
    return (
        points.withColumn("beside", F.array(*adjacent_points))
        .select(
            "id", "place", *COORDINATE_COLUMNS, "point", search_radius.alias("reach")
        )
        .withColumn("edge", 2 * max_chord_km / F.pow(F.lit(GRID_RATIO), grid_level))
    )


def _get_search_cells(locations: DataFrame) -> DataFrame:
    """Return the grid cells that overlap each location's search radius, about two per axis."""
    for axis in geo.AXES:
        centre = F.col("point")[axis]
        radius = F.col("reach")
        cell_size = F.col("edge")
        cell_indices = F.sequence(
            F.floor((centre - radius) / cell_size),
            F.floor((centre + radius) / cell_size),
        )
        locations = locations.withColumn(axis, F.explode(cell_indices))
    cell = F.struct(*geo.AXES).alias("cube")
    return locations.select(
        *COORDINATE_COLUMNS, F.col("point").alias("centre"), "reach", "edge", cell
    )


def _index_by_grid_cell(points: DataFrame) -> DataFrame:
    """Index each point by its cell at every grid level in use."""
    with_cell_sizes = points.withColumn(
        "edges", points.agg(F.collect_set("edge")).scalar()
    )
    exploded_df = with_cell_sizes.select(
        F.col("id").alias("neighbour"), "point", F.explode("edges").alias("edge")
    )
    return exploded_df.withColumn("cube", geo.grid_cell(F.col("point"), F.col("edge")))
