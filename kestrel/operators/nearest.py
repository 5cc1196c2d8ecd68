"""Exact nearest neighbour of every point, by great-circle distance, without comparing all pairs.

Points are put into a latitude/longitude grid. Each round looks, for every point not yet
settled, at the 3x3 block of cells around its own cell and keeps the closest other point
found there. That answer is final when it is closer than anything outside the block
could be; points left unsettled go to the next round, where cells are twice as wide.
Longitude cells wrap around the antimeridian, and once a cell spans 180 degrees the
block covers the whole sphere, so every point with any neighbour is settled by then.

The first cell width is picked from the data (about one point per cell over the
bounding box), so a dense city and a sparse continent both settle in a few rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.geo import EARTH_RADIUS_KM, haversine_km
from kestrel.session import cut_lineage

# Cell widths are 360 / 2**level degrees; level 1 is 180 degrees, which covers the sphere.
MAX_LEVEL = 24


def _start_level(points: DataFrame) -> int:
    """Grid level whose cells hold about one point on average over the bounding box."""
    row = points.agg(
        F.count(F.lit(1)).alias("n"),
        (F.max("lat") - F.min("lat")).alias("h"),
        (F.max("lng") - F.min("lng")).alias("w"),
    ).first()
    n, h, w = row["n"], row["h"] or 0.0, row["w"] or 0.0
    if not n:
        return 1
    side = math.sqrt(max(h, 1e-6) * max(w, 1e-6) / n)
    level = int(math.floor(math.log2(360.0 / side))) if side > 0 else MAX_LEVEL
    return max(1, min(MAX_LEVEL, level))


def _cells(df: DataFrame, level: int) -> DataFrame:
    size = 360.0 / (2 ** level)
    nx = 2 ** level
    return df.withColumns({
        "cx": F.pmod(F.floor(F.col("lng") / size), F.lit(nx)).cast("long"),
        "cy": F.floor(F.col("lat") / size).cast("long"),
    })


def _settle_radius_km(level: int) -> Column:
    """Least distance from a point to any point outside the 3x3 block around its cell."""
    size = 360.0 / (2 ** level)
    lat, lng = F.col("lat"), F.col("lng")
    cy = F.floor(lat / size)
    cx = F.floor(lng / size)
    lat_gap = F.least(lat - (cy - 1) * size, (cy + 2) * size - lat)
    lng_gap = F.least(lng - (cx - 1) * size, (cx + 2) * size - lng)
    lat_km = F.lit(EARTH_RADIUS_KM) * F.radians(lat_gap)
    # Cross-track distance to the nearest bounding meridian (a lower bound on reaching it).
    sin_gap = F.when(lng_gap >= 90.0, F.lit(1.0)).otherwise(F.sin(F.radians(lng_gap)))
    lng_km = F.lit(EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.abs(F.cos(F.radians(lat))) * sin_gap))
    return F.least(lat_km, lng_km)


def _search(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Nearest target (other than itself) of every query point, by the widening grid search."""
    pts = targets
    level = _start_level(pts)
    pending = queries
    settled: DataFrame | None = None
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    while True:
        last = level <= 1
        nx = 2 ** level
        cells = _cells(pts, level).select(
            F.col("id").alias("other"), F.col("lat").alias("olat"), F.col("lng").alias("olng"), "cx", "cy")
        probes = (_cells(pending, level)
                  .select("id", "lat", "lng", "cx", "cy", F.explode(offsets).alias("o"))
                  .select("id", "lat", "lng",
                          F.pmod(F.col("cx") + F.col("o.dx"), F.lit(nx)).cast("long").alias("cx"),
                          (F.col("cy") + F.col("o.dy")).alias("cy"))
                  .distinct())
        pairs = probes.join(cells, ["cx", "cy"]).filter(F.col("other") != F.col("id"))
        best = pairs.groupBy("id", "lat", "lng").agg(
            F.min(F.struct(haversine_km("lat", "lng", "olat", "olng").alias("d"), F.col("other"))).alias("b"))
        best = best.select("id", F.col("b.other").alias("nearest_id"), F.col("b.d").alias("distance_km"),
                           _settle_radius_km(level).alias("radius"))
        done = best if last else best.filter(F.col("distance_km") < F.col("radius"))
        done = cut_lineage(done.select("id", "nearest_id", "distance_km"))
        settled = done if settled is None else settled.unionByName(done)
        if last:
            break
        pending = cut_lineage(pending.join(done.select("id"), "id", "left_anti"))
        if pending.isEmpty():
            break
        level -= 1
    return settled


def nearest_neighbours(points: DataFrame) -> DataFrame:
    """``(id, nearest_id, distance_km)`` for every point with another point somewhere.

    ``points`` has ``id``, ``lat`` and ``lng`` (degrees, non-NULL). Ties in distance go
    to the smaller id; identical coordinates are at distance 0. A lone point gives no row.

    Points sharing exact coordinates are answered by grouping, never by pairing them: the
    smallest id of the spot points to the second smallest, all others to the smallest. The
    grid search then runs over one point per distinct spot (its smallest id, which is the
    right answer for anyone whose nearest spot it is).
    """
    pts = cut_lineage(points.select("id", "lat", "lng"))
    spots = pts.groupBy("lat", "lng").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    spots = cut_lineage(spots)
    counts = spots.agg(F.count(F.lit(1)).alias("spots"), F.count(F.when(F.col("n") > 1, 1)).alias("shared")).first()
    if counts["shared"] == 0:
        if counts["spots"] < 2:
            return pts.select("id", F.col("id").alias("nearest_id"), F.lit(0.0).alias("distance_km")).limit(0)
        return _search(pts, pts)
    shared = spots.filter(F.col("n") > 1)
    second = (pts.join(shared, ["lat", "lng"]).filter(F.col("id") != F.col("first"))
              .groupBy("lat", "lng").agg(F.min("id").alias("second")))
    stacked = (pts.join(shared.join(second, ["lat", "lng"]), ["lat", "lng"])
               .select("id", F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
                       .alias("nearest_id"), F.lit(0.0).alias("distance_km")))
    reps = spots.select(F.col("first").alias("id"), "lat", "lng")
    lone = spots.filter(F.col("n") == 1).select(F.col("first").alias("id"), "lat", "lng")
    if counts["spots"] < 2 or counts["spots"] == counts["shared"]:
        return stacked
    return _search(lone, reps).unionByName(stacked)
