"""Geographic functions as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def longitude_difference(lon1, lon2) -> Column:
    """Absolute longitude difference in degrees, taken the short way round the date line."""
    d = F.abs(lon1 - lon2) % 360.0
    return F.least(d, F.lit(360.0) - d)


def grid_cell(degrees, size: float = 10.0) -> Column:
    """Lower edge of the ``size``-degree cell holding a coordinate, as an int."""
    return (F.floor(degrees / size) * size).cast("int")
