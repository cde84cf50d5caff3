import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docketry.operators.density import dbscan
from docketry.operators.neighbours import find_nearest_neighbours
from tests.brute_force import groups_of, neighbours_within
from tests.tables import local, collect_rows

DEGREES_PER_KM = 1 / 111.19492664455873


@pytest.fixture(scope="module")
def places():
    """Generate points covering varied densities, duplicates, the antimeridian, a pole and parallel lines."""
    rng = random.Random(6)
    coords = [(40.0, -100.0)] * 30 + [
        (-33.0, 151.0),
        (12.0, 12.0),
        (12.0, 12.0 + DEGREES_PER_KM),
    ]
    for lat, lon, stddev, num_points in (
        (40.0, -100.0, 1e-5, 60),
        (40.0, -100.0, 0.06, 200),
        (45.0, 90.0, 0.4, 60),
        (0.0, 180.0, 0.03, 60),
        (89.97, 0.0, 0.01, 1),
    ):
        for _ in range(num_points):
            wrapped_lon = (lon + rng.gauss(0, stddev) + 180) % 360 - 180
            coords.append((lat + rng.gauss(0, stddev), wrapped_lon))
    coords += [(90 - rng.random() * 0.05, rng.uniform(-180, 180)) for _ in range(40)]

    # Bounding boxes fit diagonal lines poorly. One pair of lines is just under 2 km apart, the other just over.
    for start_lon, gap_km in ((10.0, 1.99), (20.0, 2.01)):
        for lon_shift in (0, gap_km * DEGREES_PER_KM * 2**0.5):
            offsets = [rng.random() * 0.02 for _ in range(40)]
            coords += [(offset, start_lon + offset + lon_shift) for offset in offsets]
    rng.shuffle(coords)
    return {f"e{index}": coord for index, coord in enumerate(coords)}


def make_points(spark, coords_by_id):
    return local(
        spark,
        "id string, lat double, lon double",
        [(id_, *coord) for id_, coord in coords_by_id.items()],
    )


@pytest.mark.parametrize("k, radius_km", [(5, 25), (1, 0.5)])
def test_nearest_neighbours_match_brute_force(spark, places, k, radius_km):
    expected = {
        (point_id, rank, neighbour_id): distance
        for point_id, neighbours in neighbours_within(places, radius_km).items()
        for rank, (distance, neighbour_id) in enumerate(neighbours[:k], 1)
    }
    rows = collect_rows(
        find_nearest_neighbours(make_points(spark, places), k, radius_km)
    )
    assert len(rows) == len(expected)
    assert {row[:3]: row[3] for row in rows} == pytest.approx(expected, abs=1e-8)


def test_dbscan_matches_brute_force(spark, places):
    within_radius = neighbours_within(places, 2)
    neighbours = {
        point_id: [other_id for _, other_id in pairs]
        for point_id, pairs in within_radius.items()
    }
    core_ids = {
        point_id for point_id, other_ids in neighbours.items() if len(other_ids) >= 3
    }
    edges = [
        (src, dst)
        for src in core_ids
        for dst in [src, *neighbours[src]]
        if dst in core_ids
    ]
    labels = {
        point_id: min(component)
        for component in groups_of(edges)
        for point_id in component
    }
    for point_id in places.keys() - core_ids:
        labels[point_id] = min(
            (labels[core_id] for core_id in core_ids & set(neighbours[point_id])),
            default=None,
        )
    cluster_sizes = Counter(filter(None, labels.values()))
    expected = [
        (
            point_id,
            "core" if point_id in core_ids else "border" if label else "noise",
            label,
            cluster_sizes.get(label),
        )
        for point_id, label in sorted(labels.items())
    ]
    assert {row[1] for row in expected} == {"core", "border", "noise"}
    assert sorted(collect_rows(dbscan(make_points(spark, places), 2, 3))) == expected


def test_dbscan_avoids_all_pairs_comparison_in_dense_cluster(spark):
    """A cross join of these points would require ten billion comparisons."""
    lat, lon = (
        F.pmod(F.xxhash64("id", F.lit(axis)), F.lit(10**6)) / 1e9 + 40
        for axis in (1, 2)
    )
    points_df = spark.range(100_000).select("id", lat.alias("lat"), lon.alias("lon"))
    clusters_df = (
        dbscan(points_df, 2, 3).select("role", "cluster", "cluster_size").distinct()
    )
    assert collect_rows(clusters_df) == [("core", 0, 100_000)]
