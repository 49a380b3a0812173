"""Geometry in 3D Cartesian coordinates, which avoids special cases at the poles and the antimeridian.

Chord length increases monotonically with great-circle distance, so "within r km on the surface"
is equivalent to "within a Euclidean distance of ``chord_length(r)``".
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def position(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert latitude and longitude in degrees to Earth-centred Cartesian coordinates in km."""
    xy_radius = F.cos(F.radians(lat)) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * F.cos(F.radians(lon)),
        "y": xy_radius * F.sin(F.radians(lon)),
        "z": F.sin(F.radians(lat)) * EARTH_RADIUS_KM,
    }


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, both in km."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def bounding_box() -> dict[str, Column]:
    """Aggregate: return the midpoint and half-width, per axis, of the bounding box of the rows' positions."""
    midpoints = {f"mid_{axis}": (F.max(axis) + F.min(axis)) * 0.5 for axis in AXES}
    return midpoints | {
        f"half_{axis}": (F.max(axis) - F.min(axis)) * 0.5 for axis in AXES
    }


def squared_distances_to_box() -> tuple[Column, Column]:
    """Return the minimum and maximum squared distance from the row's position to its :func:`bounding_box`."""
    offsets = [
        (F.abs(F.col(axis) - F.col(f"mid_{axis}")), F.col(f"half_{axis}"))
        for axis in AXES
    ]
    min_squared_distance = sum(
        F.greatest(offset - half_width, F.lit(0.0)) ** 2
        for offset, half_width in offsets
    )
    return min_squared_distance, sum(
        (offset + half_width) ** 2 for offset, half_width in offsets
    )
