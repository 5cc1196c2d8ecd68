"""Place-graph jobs over the ``places`` node table and the ``links`` edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import places as ops
from kestrel.session import work_dir
from kestrel.sources import read_table

DEFAULT_SOURCE = "Haldor Junction-0"


def place_graph_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the node and edge tables, flag links with an unknown endpoint, and write both tables.

    The written graph is ``<out>/nodes`` and ``<out>/edges`` (the checked links); the
    checked links are returned read back.
    """
    out = out_dir or work_dir(spark, "place_graph")
    places = read_table(spark, tables_dir, "places")
    links = read_table(spark, tables_dir, "links")
    places.write.mode("errorifexists").parquet(f"{out}/nodes")
    ops.checked_links(places, links).write.mode("errorifexists").parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def place_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links into and out of every place."""
    return ops.place_degrees(read_table(spark, tables_dir, "links"))


def place_shortest_paths(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Least total link cost from one place to every place it reaches."""
    return ops.place_shortest_paths(read_table(spark, tables_dir, "links"), source)


def place_nearest_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place's nearest other place in a straight line."""
    return ops.place_nearest_by_distance(read_table(spark, tables_dir, "places"))


def place_closeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How near every place is to all places it can reach."""
    return ops.place_closeness(read_table(spark, tables_dir, "places"), read_table(spark, tables_dir, "links"))


PLACE_GRAPH_LOAD_SQL = """
SELECT l.src, l.dst, l.relationship, l.cost,
       EXISTS (SELECT 1 FROM places p WHERE p.id = l.src) AS src_known,
       EXISTS (SELECT 1 FROM places p WHERE p.id = l.dst) AS dst_known
FROM links l
"""

PLACE_DEGREES_SQL = """
SELECT id, CAST(sum(o) AS BIGINT) AS out_links, CAST(sum(i) AS BIGINT) AS in_links
FROM (SELECT src AS id, 1 AS o, 0 AS i FROM links UNION ALL SELECT dst, 0, 1 FROM links) r GROUP BY id
"""

# All pairs: fine as a check on small tables.
PLACE_NEAREST_BY_DISTANCE_SQL = """
WITH p AS (SELECT * FROM places WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT a.id, b.id AS nearest_id,
             2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
      FROM p a JOIN p b ON a.id <> b.id)
SELECT id, nearest_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_km, nearest_id) AS rn FROM d) r WHERE rn = 1
"""
