"""Distances between consecutive fixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in kilometres used by the great-circle features.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in km between two points in decimal degrees.

    NULL when any coordinate is NULL.  The haversine term is clamped to 1 so
    rounding never pushes ``asin`` out of its domain.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """The same distance in metres."""
    return haversine_km(lon1, lat1, lon2, lat2) * 1000.0


def planar_step(dlat: Column, dlon: Column) -> Column:
    """Euclidean length of a step in degrees: sqrt(dlat^2 + dlon^2)."""
    return F.sqrt(dlat * dlat + dlon * dlon)
