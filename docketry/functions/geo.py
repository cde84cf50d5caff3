"""Geospatial expressions on a spherical earth model.

Spatial searches use 3D Cartesian coordinates rather than degrees. Chord distance increases
monotonically with great-circle distance, and the poles and antimeridian need no special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
Z_ORDER_BITS = 31


def to_cartesian(lat: Column, lon: Column) -> Column:
    """Convert latitude and longitude in degrees to an earth-centred struct of `AXES`, in km."""
    xy_radius = F.cos(F.radians(lat)) * EARTH_RADIUS_KM
    return F.struct(
        (xy_radius * F.cos(F.radians(lon))).alias("x"),
        (xy_radius * F.sin(F.radians(lon))).alias("y"),
        (F.sin(F.radians(lat)) * EARTH_RADIUS_KM).alias("z"),
    )


def vector_norm(components: list[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(sum(component * component for component in components))


def chord_km(a: Column, b: Column) -> Column:
    """Return the Euclidean (chord) distance between two Cartesian points."""
    return vector_norm([a[axis] - b[axis] for axis in AXES])


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two Cartesian points."""
    diameter = 2 * EARTH_RADIUS_KM
    return F.asin(F.least(chord_km(a, b) / diameter, F.lit(1.0))) * diameter


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the equivalent chord distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * math.sin(min(arc_km / diameter, math.pi / 2))


def grid_cell(point: Column, cell_size_km: Column | float) -> Column:
    """Return the cubic grid cell containing a point, as a struct of per-axis indexes."""
    return F.struct(*(F.floor(point[axis] / cell_size_km).alias(axis) for axis in AXES))


def z_order(lat: Column, lon: Column) -> Column:
    """Interleave the coordinates' bits into a Z-order (Morton) code, which preserves locality."""

    def spread_bits(fraction: Column) -> Column:
        binary = F.bin(F.floor(fraction * (2**Z_ORDER_BITS - 1)))
        return F.conv(binary, 4, 10).cast("long")

    return spread_bits((lon + 180) / 360) * 2 + spread_bits((lat + 180) / 360)
