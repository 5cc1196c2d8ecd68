"""A place/link transport graph held as a node table and an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.closeness import harmonic_closeness
from kestrel.operators.nearest import nearest_neighbours
from kestrel.operators.paths import shortest_paths


def checked_links(places: DataFrame, links: DataFrame) -> DataFrame:
    """Every link with ``src_known`` and ``dst_known``: whether a place has that exact id."""
    ids = places.select("id").distinct()
    flagged = (links.join(ids.select(F.col("id").alias("src"), F.lit(True).alias("src_known")), "src", "left")
               .join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("dst_known")), "dst", "left"))
    return flagged.select("src", "dst", "relationship", "cost",
                          F.coalesce("src_known", F.lit(False)).alias("src_known"),
                          F.coalesce("dst_known", F.lit(False)).alias("dst_known"))


def place_degrees(links: DataFrame) -> DataFrame:
    """``(id, out_links, in_links)`` for every id at either end of a link, in one grouping."""
    roles = F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                    F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    exploded = links.select(F.explode(roles).alias("r")).select("r.*")
    return exploded.groupBy("id").agg(F.sum("o").cast("long").alias("out_links"),
                                      F.sum("i").cast("long").alias("in_links"))


def place_shortest_paths(links: DataFrame, source: str) -> DataFrame:
    """``(id, total_cost, hops)``: least total cost from ``source``; links with NULL cost are ignored."""
    weighted = links.select("src", "dst", F.col("cost").alias("weight"))
    return shortest_paths(weighted, source).select("id", F.col("total").alias("total_cost"), "hops")


def place_nearest_by_distance(places: DataFrame) -> DataFrame:
    """``(id, nearest_id, distance_km)`` for every located place that has another one."""
    pts = places.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
    return nearest_neighbours(pts)


def graph_nodes(places: DataFrame, links: DataFrame) -> DataFrame:
    """``(id)``: every id of a place or at either end of a link, once."""
    return (places.select("id").unionByName(links.select(F.explode(F.array("src", "dst")).alias("id"))).distinct())


def place_closeness(places: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, closeness)``: how near each node is to all that it can reach, counted in links."""
    return harmonic_closeness(graph_nodes(places, links), links)
