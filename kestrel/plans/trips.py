"""Trip-graph jobs over the ``trips`` table.

The station graph is derived from the trip log on every run: vertices from both trip
ends, one edge per trip record. The jobs that persist the graph write its tables
and return them read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import journeys
from kestrel.operators import trips as ops
from kestrel.session import work_dir
from kestrel.operators.frames import cast_columns
from kestrel.sources import read_table
from kestrel.sources.files import scan_csv_header

DEFAULT_STATION = "KT0000"
DEFAULT_START = "05-06-2024"
DEFAULT_END = "25-06-2024"


def load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip log, as the trip CSV carries it (text times)."""
    return read_table(spark, tables_dir, "trips")


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """A trip log CSV with a header, read as text, with the four coordinates cast to doubles."""
    coords = {c: "double" for c in ["start_lat", "start_lng", "end_lat", "end_lng"]}
    return cast_columns(scan_csv_header(spark, path), coords)


def graph(spark: SparkSession, tables_dir: str) -> ops.Graph:
    """The station graph of the trip log."""
    return ops.trip_graph(load(spark, tables_dir))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def station_vertices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the station vertex table and return it."""
    return _written(ops.station_vertices(load(spark, tables_dir)), out_dir or work_dir(spark, "station_vertices"))


def trip_edges(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the trip edge table and return it."""
    return _written(ops.trip_edges(load(spark, tables_dir)), out_dir or work_dir(spark, "trip_edges"))


def dangling_trip_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges whose endpoint has no vertex."""
    return ops.dangling_trip_edges(graph(spark, tables_dir))


def trip_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end of every trip in epoch milliseconds, and the signed duration."""
    return ops.trip_durations(load(spark, tables_dir))


def trip_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance of every trip with four coordinates."""
    return ops.trip_distances(load(spark, tables_dir))


def incident_trips(spark: SparkSession, tables_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Trip edges starting or ending at one station."""
    return ops.incident_edges(graph(spark, tables_dir), station)


def time_subgraph(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> DataFrame:
    """The edges of trips lying wholly inside a time range."""
    return ops.time_subgraph(graph(spark, tables_dir), start, end).edges


def named_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge with both endpoint names."""
    return ops.named_edges(graph(spark, tables_dir))


def undirected_station_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges merged by unordered pair of station names."""
    return ops.undirected_station_edges(graph(spark, tables_dir))


def station_pair_trip_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, median duration and share of members per ordered station pair, for route planning."""
    return ops.station_pair_trip_stats(load(spark, tables_dir))


def station_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips into and out of every station."""
    return ops.station_degrees(graph(spark, tables_dir))


def station_flow_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips in, trips out and net flow per station."""
    return ops.station_flow_balance(graph(spark, tables_dir))


def top_stations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The busiest stations by incoming and by outgoing trips."""
    return ops.top_stations(graph(spark, tables_dir), k)


def subgraph_top_stations(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END, k: int = 10) -> DataFrame:
    """The busiest stations within a time range."""
    return ops.subgraph_top_stations(graph(spark, tables_dir), start, end, k)


def min_duration_by_destination(spark: SparkSession, tables_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Quickest direct trip from one station to each other station."""
    return ops.min_duration_by_destination(graph(spark, tables_dir), station)


def nearest_by_time(spark: SparkSession, tables_dir: str, station: str = DEFAULT_STATION, k: int = 1) -> DataFrame:
    """The destination of the quickest direct outgoing trip."""
    return ops.nearest_by_time(graph(spark, tables_dir), station, k)


def distances_from_station(spark: SparkSession, tables_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Straight-line distance from one station to every other station."""
    return ops.distances_from_station(graph(spark, tables_dir), station)


def nearest_by_distance(spark: SparkSession, tables_dir: str, station: str = DEFAULT_STATION,
                        k: int = 1) -> DataFrame:
    """The station nearest to a given station in a straight line."""
    return ops.nearest_by_distance(graph(spark, tables_dir), station, k)


def all_stations_nearest_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's nearest other station in a straight line."""
    return ops.all_stations_nearest_by_distance(graph(spark, tables_dir))


def all_stations_nearest_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's quickest direct destination."""
    return ops.all_stations_nearest_by_time(graph(spark, tables_dir))


def station_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected parts of the trip network, ignoring direction."""
    return ops.station_components(graph(spark, tables_dir))


def station_shortest_travel_time(spark: SparkSession, tables_dir: str, source: str = DEFAULT_STATION) -> DataFrame:
    """Least riding time from one station to every reachable station."""
    return ops.station_shortest_travel_time(graph(spark, tables_dir), source)


def station_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of stations that trade more trips among themselves than chance would give."""
    return ops.station_communities(graph(spark, tables_dir))


def station_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of stations over the trip multigraph."""
    return ops.station_pagerank(graph(spark, tables_dir))


def approx_trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile trip duration per start station."""
    return ops.approx_trip_duration_quantiles(load(spark, tables_dir))


def station_hourly_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and net change of docked bikes per station and hour."""
    return ops.station_hourly_flow(load(spark, tables_dir))


def peak_bikes_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest number of bikes under way at once in every clock hour."""
    return journeys.peak_bikes_in_use(load(spark, tables_dir))


def station_earliest_arrival(spark: SparkSession, tables_dir: str, source: str = DEFAULT_STATION,
                             start: str = DEFAULT_START) -> DataFrame:
    """When a bike that stands at ``source`` from ``start`` on could have reached every other station."""
    return ops.station_earliest_arrival(graph(spark, tables_dir), source, start)


# --- the same results in SQL ----------------------------------------------------------------------

_TS = "try_strptime({}, '%Y-%m-%d %H:%M:%S')"

VERTICES_SQL = """
SELECT id, name, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY (latitude IS NULL OR longitude IS NULL), name,
                                latitude NULLS LAST, longitude NULLS LAST) AS rn
  FROM (SELECT start_station_id AS id, start_station_name AS name, start_lat AS latitude, start_lng AS longitude
        FROM trips
        UNION ALL
        SELECT end_station_id, end_station_name, end_lat, end_lng FROM trips) c
  WHERE id IS NOT NULL AND name IS NOT NULL) r
WHERE rn = 1
"""

EDGES_SQL = f"""
SELECT ride_id AS id, rideable_type, {_TS.format('started_at')} AS started_at, {_TS.format('ended_at')} AS ended_at,
       start_station_id AS src, end_station_id AS dst
FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
"""

_DUR_EDGES = f"SELECT *, epoch_ms(ended_at) - epoch_ms(started_at) AS duration_ms FROM ({EDGES_SQL}) e"


def _haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    a = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lng2} - {lng1}) / 2), 2))")
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


STATION_VERTICES_SQL = VERTICES_SQL
TRIP_EDGES_SQL = EDGES_SQL

TRIP_DURATIONS_SQL = f"""
SELECT ride_id, epoch_ms({_TS.format('started_at')}) AS started_ms, epoch_ms({_TS.format('ended_at')}) AS ended_ms,
       epoch_ms({_TS.format('ended_at')}) - epoch_ms({_TS.format('started_at')}) AS duration_ms
FROM trips
"""

TRIP_DISTANCES_SQL = f"""
SELECT ride_id, {_haversine_sql('start_lat', 'start_lng', 'end_lat', 'end_lng')} AS distance_km FROM trips
WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
"""

INCIDENT_TRIPS_SQL = f"SELECT * FROM ({EDGES_SQL}) e WHERE src = 'KT0000' OR dst = 'KT0000'"

TIME_SUBGRAPH_SQL = f"""
SELECT * FROM ({EDGES_SQL}) e
WHERE started_at >= TIMESTAMP '2024-06-05 00:00:00' AND ended_at <= TIMESTAMP '2024-06-25 00:00:00'
"""

NAMED_EDGES_SQL = f"""
SELECT e.id, e.src, e.dst, coalesce(s.name, 'unknown') AS src_name, coalesce(d.name, 'unknown') AS dst_name
FROM ({EDGES_SQL}) e LEFT JOIN ({VERTICES_SQL}) s ON e.src = s.id LEFT JOIN ({VERTICES_SQL}) d ON e.dst = d.id
"""

UNDIRECTED_STATION_EDGES_SQL = f"""
SELECT least(src_name, dst_name) AS name_a, greatest(src_name, dst_name) AS name_b, count(*) AS trips,
       max(id) AS label
FROM ({NAMED_EDGES_SQL}) n GROUP BY 1, 2
"""

STATION_DEGREES_SQL = f"""
SELECT id, direction, count(*) AS trips FROM (
  SELECT dst AS id, 'in' AS direction FROM ({EDGES_SQL}) e UNION ALL SELECT src, 'out' FROM ({EDGES_SQL}) e2) r
GROUP BY id, direction
"""

STATION_FLOW_BALANCE_SQL = f"""
SELECT id, count(*) FILTER (WHERE direction = 'in') AS in_trips, count(*) FILTER (WHERE direction = 'out') AS out_trips,
       count(*) FILTER (WHERE direction = 'in') - count(*) FILTER (WHERE direction = 'out') AS net
FROM (SELECT dst AS id, 'in' AS direction FROM ({EDGES_SQL}) e UNION ALL SELECT src, 'out' FROM ({EDGES_SQL}) e2) r
GROUP BY id
"""

_TOP_STATIONS = """
SELECT direction, CAST(rn AS INTEGER) AS rank, id, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY direction ORDER BY trips DESC, id) AS rn FROM ({degrees}) d) r
WHERE rn <= 10
"""

TOP_STATIONS_SQL = _TOP_STATIONS.format(degrees=STATION_DEGREES_SQL)

SUBGRAPH_TOP_STATIONS_SQL = _TOP_STATIONS.format(degrees=f"""
SELECT id, direction, count(*) AS trips FROM (
  SELECT dst AS id, 'in' AS direction FROM ({TIME_SUBGRAPH_SQL}) e UNION ALL SELECT src, 'out' FROM ({TIME_SUBGRAPH_SQL}) e2) r
GROUP BY id, direction
""")

MIN_DURATION_BY_DESTINATION_SQL = f"""
SELECT dst, min(duration_ms) AS min_duration_ms FROM ({_DUR_EDGES}) e
WHERE src = 'KT0000' AND dst <> 'KT0000' AND duration_ms IS NOT NULL GROUP BY dst
"""

NEAREST_BY_TIME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY min_duration_ms, dst) AS INTEGER) AS rank, dst AS id, min_duration_ms
FROM ({MIN_DURATION_BY_DESTINATION_SQL}) m ORDER BY min_duration_ms, dst LIMIT 1
"""

_LOCATED = f"SELECT * FROM ({VERTICES_SQL}) v WHERE latitude IS NOT NULL AND longitude IS NOT NULL"

DISTANCES_FROM_STATION_SQL = f"""
SELECT b.id, {_haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km
FROM ({_LOCATED}) a JOIN ({_LOCATED}) b ON a.id = 'KT0000' AND b.id <> a.id
"""

NEAREST_BY_DISTANCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY distance_km, id) AS INTEGER) AS rank, id, distance_km
FROM ({DISTANCES_FROM_STATION_SQL}) d ORDER BY distance_km, id LIMIT 1
"""

# All pairs: fine as a check on small tables.
ALL_STATIONS_NEAREST_BY_DISTANCE_SQL = f"""
SELECT id, nearest_id, distance_km FROM (
  SELECT a.id, b.id AS nearest_id,
         {_haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km,
         row_number() OVER (PARTITION BY a.id ORDER BY
           {_haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')}, b.id) AS rn
  FROM ({_LOCATED}) a JOIN ({_LOCATED}) b ON a.id <> b.id) r
WHERE rn = 1
"""

ALL_STATIONS_NEAREST_BY_TIME_SQL = f"""
SELECT src AS id, arg_min(dst, (duration_ms, dst)) AS nearest_id, min(duration_ms) AS min_duration_ms
FROM ({_DUR_EDGES}) e WHERE src <> dst AND duration_ms IS NOT NULL GROUP BY src
"""

DANGLING_TRIP_EDGES_SQL = f"""
SELECT e.id, e.src, e.dst,
       CASE WHEN s.id IS NULL AND d.id IS NULL THEN 'both' WHEN s.id IS NULL THEN 'src' ELSE 'dst' END AS missing
FROM ({EDGES_SQL}) e LEFT JOIN ({VERTICES_SQL}) s ON e.src = s.id LEFT JOIN ({VERTICES_SQL}) d ON e.dst = d.id
WHERE s.id IS NULL OR d.id IS NULL
"""

STATION_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT src, dst FROM ({EDGES_SQL}) x UNION SELECT dst, src FROM ({EDGES_SQL}) y),
nodes AS (SELECT id FROM ({VERTICES_SQL}) v UNION SELECT src FROM e UNION SELECT dst FROM e),
reach(id, r) AS (SELECT id, id FROM nodes UNION SELECT reach.id, e.dst FROM reach JOIN e ON reach.r = e.src)
SELECT id, min(r) AS component FROM reach GROUP BY id
"""

STATION_HOURLY_FLOW_SQL = f"""
SELECT station_id, to_timestamp(hour_ms / 1000)::TIMESTAMP AS hour_start, CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) AS BIGINT) AS arrivals, CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM (SELECT station_id, CAST(floor(ms / 3600000) * 3600000 AS BIGINT) AS hour_ms, dep, arr FROM (
        SELECT start_station_id AS station_id, epoch_ms({_TS.format('started_at')}) AS ms, 1 AS dep, 0 AS arr FROM trips
        UNION ALL
        SELECT end_station_id, epoch_ms({_TS.format('ended_at')}), 0, 1 FROM trips) x
      WHERE station_id IS NOT NULL AND ms IS NOT NULL) y
GROUP BY station_id, hour_ms
"""

STATION_PAIR_TRIP_STATS_SQL = """
SELECT start_station_id AS src, end_station_id AS dst, count(*) AS trips,
       median(date_diff('millisecond', try_strptime(started_at, '%Y-%m-%d %H:%M:%S'),
                        try_strptime(ended_at, '%Y-%m-%d %H:%M:%S'))) AS median_duration_ms,
       count(*) FILTER (WHERE member_casual = 'member') / count(*) AS member_share
FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
"""

PEAK_BIKES_IN_USE_SQL = """
WITH rides AS (SELECT DISTINCT ride_id, try_strptime(started_at, '%Y-%m-%d %H:%M:%S') AS s, try_strptime(ended_at, '%Y-%m-%d %H:%M:%S') AS e
               FROM trips WHERE e > s),
hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour_start FROM rides),
moments AS (SELECT hour_start, hour_start AS t FROM hours UNION SELECT date_trunc('hour', s), s FROM rides)
SELECT hour_start, max(n) AS peak_rides
FROM (SELECT hour_start, t, count(*) AS n FROM moments JOIN rides ON s <= t AND t < e GROUP BY ALL) m GROUP BY hour_start
"""
