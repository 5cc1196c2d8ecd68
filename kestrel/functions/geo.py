"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for all distances, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)``, capped at 1 (rounding can push it
    just above, where ``asin`` would give NaN), and the distance is ``2 R asin(√a)``.
    NULL when any coordinate is NULL.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = F.radians(_c(lat2) - _c(lat1))
    dlng = F.radians(_c(lng2) - _c(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
