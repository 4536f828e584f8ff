"""Coordinate and distance calculations on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

BOUND_COLUMNS = ("lat_min", "lat_max", "lon_min", "lon_max")
IS_VALID_BOX = "lat_min <= lat_max AND lon_min <= lon_max"
HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"
IS_IN_BOX = (
    "latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max"
)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two points in km, rounded to the nearest metre."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    return F.round(
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))), 3
    )


def chord_km(arc_km: float) -> float:
    """Convert the great-circle distance ``arc_km`` to a straight-line chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def cartesian_km() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` columns to Earth-centred ``x``, ``y`` and ``z``."""
    return {
        "x": F.expr(
            f"{EARTH_RADIUS_KM}D * cos(radians(latitude)) * cos(radians(longitude))"
        ),
        "y": F.expr(
            f"{EARTH_RADIUS_KM}D * cos(radians(latitude)) * sin(radians(longitude))"
        ),
        "z": F.expr(f"{EARTH_RADIUS_KM}D * sin(radians(latitude))"),
    }
