"""Exact geospatial DBSCAN clustering that avoids all-pairs comparison in dense areas.

Space is divided into cubic grid cells small enough that any two points in a cell are within the
radius. Clusters are then connected components of cells. See Gan and Tao, "DBSCAN revisited" (2015).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions import geo
from docketry.operators.graph import connected_components
from docketry.operators.joins import lookup_join
from docketry.operators.neighbours import find_nearest_neighbours
from docketry.runtime import materialise, union_all

# Subdivisions per axis of an unresolved cell. A power of two keeps floating-point division exact.
SUBCELLS_PER_AXIS = 4


def dbscan(points: DataFrame, radius_km: float, min_neighbours: int) -> DataFrame:
    """Assign a `role`, `cluster` and `cluster_size` to each point (`id`, `lat`, `lon`).

    A 'core' point has at least `min_neighbours` other points within the radius. Connected core
    points form a cluster, labelled with its smallest core id. A 'border' point joins the
    lowest-labelled cluster that has a core point within the radius. All other points are 'noise'.
    """
    neighbours = materialise(find_nearest_neighbours(points, min_neighbours, radius_km))
    core_ids = neighbours.where(F.col("place") == min_neighbours).select("id")
    core_points = materialise(
        _cluster_core_points(
            points.join(core_ids, "id"), geo.arc_to_chord_km(radius_km)
        )
    )

    # A non-core point has fewer than `min_neighbours` neighbours, so the kNN result has them all.
    border_points = (
        neighbours.join(core_ids, "id", "left_anti")
        .join(core_points.withColumnRenamed("id", "neighbour"), "neighbour")
        .groupBy("id")
        .agg(F.min("cluster").alias("cluster"))
    )
    members = union_all(
        [
            core_points.withColumn("role", F.lit("core")),
            border_points.withColumn("role", F.lit("border")),
        ]
    )
    cluster_sizes = members.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    labelled_df = points.join(
        lookup_join(members, cluster_sizes, ["cluster"]), "id", "left"
    )
    return labelled_df.fillna({"role": "noise"}).select(
        "id", "role", "cluster", "cluster_size"
    )


def _cluster_core_points(core_points: DataFrame, max_chord_km: float) -> DataFrame:
    cell_size = max_chord_km / math.sqrt(3)
    core_points = core_points.select(
        "id", geo.to_cartesian(F.col("lat"), F.col("lon")).alias("point")
    )
    core_points = materialise(
        core_points.withColumn("node", geo.grid_cell(F.col("point"), cell_size))
    )
    components = connected_components(
        _find_connected_cells(core_points, cell_size, max_chord_km)
    )
    point_components = core_points.join(components, "node", "left").select(
        "id", F.coalesce("component", "node").alias("component")
    )
    cluster_labels = point_components.groupBy("component").agg(
        F.min("id").alias("cluster")
    )
    return lookup_join(point_components, cluster_labels, ["component"]).select(
        "id", "cluster"
    )


def _find_connected_cells(
    core_points: DataFrame, cell_size: float, max_chord_km: float
) -> DataFrame:
    """Return the cell pairs linked by two core points within `max_chord_km` of each other.

    A pair is pruned if its bounding boxes are too far apart, and accepted if two of its extreme
    points are within range. Otherwise the checks are repeated on its subcells. The two checks
    agree once each subcell holds a single position, which guarantees termination.
    """
    pairs = _find_adjacent_cells(core_points.select("node").distinct())
    connected_dfs, parent_size = [], cell_size
    while True:
        subcells = _compute_extreme_points(core_points, parent_size, cell_size)
        for side in ("a", "b"):
            # The planner estimates the pairs at the size of the cells and would broadcast them.
            side_df = subcells.toDF(side, "part", f"outline_{side}").hint(
                "shuffle_hash"
            )
            pairs = (
                pairs.join(side_df, side).withColumn(side, F.col("part")).drop("part")
            )
        a, b = F.col("outline_a"), F.col("outline_b")
        checked_pairs = materialise(
            pairs.where(_bounding_box_distance(a, b) <= max_chord_km).select(
                "source",
                "target",
                "a",
                "b",
                _any_pair_within(a, b, max_chord_km).alias("touches"),
            )
        )
        connected_dfs.append(checked_pairs.where("touches").select("source", "target"))
        pairs = checked_pairs.drop("touches").join(
            connected_dfs[-1], ["source", "target"], "left_anti"
        )
        if pairs.isEmpty():
            return union_all(connected_dfs)
        unresolved_cells = pairs.select(
            F.explode(F.array("source", "target")).alias("node")
        )
        core_points = core_points.join(unresolved_cells, "node", "left_semi")
        parent_size = cell_size
        cell_size = cell_size / SUBCELLS_PER_AXIS


def _find_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Pair each cell with those up to two steps away on each axis, emitting each pair once."""
    for axis in geo.AXES:
        index = F.col("node")[axis]
        cells = cells.withColumn(axis, F.explode(F.sequence(index - 2, index + 2)))
    source, target = F.col("source"), F.col("target")
    pairs = cells.select(
        F.col("node").alias("source"), F.struct(*geo.AXES).alias("target")
    )
    return pairs.where(source < target).withColumns({"a": source, "b": target})


def _compute_extreme_points(
    core_points: DataFrame, parent_size: float, subcell_size: float
) -> DataFrame:
    """Return the minimum and maximum point along each axis, per parent cell and subcell."""
    point = F.col("point")
    extremes = [
        agg_fn(point, point[axis])
        for axis in geo.AXES
        for agg_fn in (F.min_by, F.max_by)
    ]
    return core_points.groupBy(
        geo.grid_cell(point, parent_size).alias("whole"),
        geo.grid_cell(point, subcell_size).alias("part"),
    ).agg(F.array(*extremes).alias("outline"))


def _bounding_box_distance(a: Column, b: Column) -> Column:
    """Return the distance between the bounding boxes of two arrays of extreme points."""
    axis_gaps = []
    for index, axis in enumerate(geo.AXES):
        min_idx, max_idx = 2 * index, 2 * index + 1
        gap_ab = a[min_idx][axis] - b[max_idx][axis]
        gap_ba = b[min_idx][axis] - a[max_idx][axis]
        axis_gaps.append(F.greatest(gap_ab, gap_ba, F.lit(0.0)))
    return geo.vector_norm(axis_gaps)


def _any_pair_within(a: Column, b: Column, max_chord_km: float) -> Column:
    return F.exists(
        a, lambda p: F.exists(b, lambda q: geo.chord_km(p, q) <= max_chord_km)
    )
