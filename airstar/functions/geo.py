"""Positions and distances on a spherical Earth, from columns of latitude and longitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def to_cartesian_km(lat: str, lon: str) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    unit_vector = {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }
    return {
        axis: component * EARTH_RADIUS_KM for axis, component in unit_vector.items()
    }


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the great-circle distance between two points in kilometres."""
    point = to_cartesian_km(lat, lon)
    other_point = to_cartesian_km(other_lat, other_lon)
    diff_norm = sqrt(sum((point[axis] - other_point[axis]) ** 2 for axis in point))
    sum_norm = sqrt(sum((point[axis] + other_point[axis]) ** 2 for axis in point))
    return 2 * EARTH_RADIUS_KM * atan2(diff_norm, sum_norm)
