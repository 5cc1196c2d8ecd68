"""Bike trips as a directed multigraph of stations.

Vertices are stations, derived from both ends of every trip; edges are trips, one per
trip record (repeats and self-loops kept). Trip times are parsed once into zoneless
timestamps; durations are signed milliseconds.

Degree-style counts explode each edge into its two endpoint roles and group once, so a
single shuffle (with map-side partial counts) serves both directions, and the one very
busy station is pre-counted in every task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import (haversine_km, millis_to_ntz, parse_bound, trip_duration_ms, wall_clock_millis,
                               wall_clock_ntz)
from kestrel.operators.communities import communities
from kestrel.operators.components import connected_components
from kestrel.operators.frames import top_k, top_k_per_group
from kestrel.operators.journeys import earliest_arrivals
from kestrel.operators.nearest import nearest_neighbours
from kestrel.operators.pagerank import pagerank
from kestrel.operators.paths import shortest_paths

EDGE_COLUMNS = ["id", "rideable_type", "started_at", "ended_at", "src", "dst"]


@dataclass(frozen=True)
class Graph:
    """A property graph held as two DataFrames: ``vertices`` keyed by ``id`` and ``edges``
    with ``src`` and ``dst``. Parallel edges and self-loops are allowed; an edge may name
    a vertex that is absent (see :func:`dangling_trip_edges`)."""

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        if "id" not in self.vertices.columns:
            raise ValueError("vertices need an 'id' column")
        missing = {"src", "dst"} - set(self.edges.columns)
        if missing:
            raise ValueError(f"edges need columns {sorted(missing)}")


# --- derivation ------------------------------------------------------------------------------

def station_vertices(trips: DataFrame) -> DataFrame:
    """``(id, name, latitude, longitude)``: one row per station id seen with a name.

    Both ends of every trip are candidates. Per id the kept candidate is one with both
    coordinates if any, then the least name, then the least latitude and longitude
    (NULL coordinates last). The choice is a ``min`` over a struct, which Spark
    aggregates partially in every task. The trip log is read once.
    """
    ends = [("start_station_id", "start_station_name", "start_lat", "start_lng"),
            ("end_station_id", "end_station_name", "end_lat", "end_lng")]
    roles = F.array(*[F.struct(F.col(sid).alias("id"), F.col(name).alias("name"),
                               F.col(lat).alias("latitude"), F.col(lng).alias("longitude"))
                      for sid, name, lat, lng in ends])
    cands = trips.select(F.explode(roles).alias("end")).select("end.*")
    cands = cands.filter(F.col("id").isNotNull() & F.col("name").isNotNull())
    key = F.struct(
        (F.col("latitude").isNull() | F.col("longitude").isNull()).alias("incomplete"),
        F.col("name"),
        F.col("latitude").isNull().alias("lat_missing"), F.col("latitude"),
        F.col("longitude").isNull().alias("lng_missing"), F.col("longitude"))
    best = cands.groupBy("id").agg(F.min(key).alias("b"))
    return best.select("id", F.col("b.name").alias("name"), F.col("b.latitude").alias("latitude"),
                       F.col("b.longitude").alias("longitude"))


def trip_edges(trips: DataFrame) -> DataFrame:
    """One edge per trip record with both station ids: ``(id, rideable_type, started_at, ended_at, src, dst)``.

    Times parse only from ``yyyy-M-d H:m:s`` text naming a real instant; anything else
    (milliseconds, impossible dates, other layouts, empty text) gives NULL and the edge stays.
    """
    return trips.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()).select(
        F.col("ride_id").alias("id"), "rideable_type",
        wall_clock_ntz("started_at").alias("started_at"), wall_clock_ntz("ended_at").alias("ended_at"),
        F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))


def station_pair_trip_stats(trips: DataFrame) -> DataFrame:
    """``(src, dst, trips, median_duration_ms, member_share)`` for every ordered station pair.

    Counts every edge; the median is over edges whose times both parse, signed.
    """
    duration = wall_clock_millis("ended_at") - wall_clock_millis("started_at")
    ends = F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    return (trips.filter(ends).groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("trips"), F.median(duration).alias("median_duration_ms"),
                 (F.count_if(F.col("member_casual") == "member") / F.count(F.lit(1))).alias("member_share")))


def trip_graph(trips: DataFrame) -> Graph:
    """The station graph of a trip log."""
    return Graph(station_vertices(trips), trip_edges(trips))


def with_duration(edges: DataFrame) -> DataFrame:
    """Adds ``duration_ms`` (end minus start, signed, NULL if either time is NULL)."""
    return edges.withColumn("duration_ms", trip_duration_ms("started_at", "ended_at"))


def trip_durations(trips: DataFrame) -> DataFrame:
    """``(ride_id, started_ms, ended_ms, duration_ms)`` for every trip row, read as UTC."""
    out = trips.select("ride_id", wall_clock_millis("started_at").alias("started_ms"),
                       wall_clock_millis("ended_at").alias("ended_ms"))
    return out.withColumn("duration_ms", F.col("ended_ms") - F.col("started_ms"))


def trip_distances(trips: DataFrame) -> DataFrame:
    """``(ride_id, distance_km)`` between start and end of every trip with four coordinates."""
    coords = ["start_lat", "start_lng", "end_lat", "end_lng"]
    return trips.dropna(subset=coords).select(
        "ride_id", haversine_km("start_lat", "start_lng", "end_lat", "end_lng").alias("distance_km"))


# --- filters and joins ---------------------------------------------------------------------------

def incident_edges(g: Graph, station: str) -> DataFrame:
    """Edges that start or end at ``station`` (a self-loop once)."""
    return g.edges.filter((F.col("src") == station) | (F.col("dst") == station))


def time_subgraph(g: Graph, start: str, end: str) -> Graph:
    """The trips lying wholly inside ``[start, end]``: ``started_at >= start`` and ``ended_at <= end``.

    A day-first date bound means midnight at the start of that day, so trips during the
    end day are left out. Edges with a NULL time are dropped; the vertices are unchanged.
    """
    lo = F.lit(parse_bound(start).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hi = F.lit(parse_bound(end).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return Graph(g.vertices, g.edges.filter((F.col("started_at") >= lo) & (F.col("ended_at") <= hi)))


def named_edges(g: Graph) -> DataFrame:
    """``(id, src, dst, src_name, dst_name)``; ``'unknown'`` when an endpoint has no vertex."""
    names = g.vertices.select("id", "name")
    out = (g.edges.join(names.select(F.col("id").alias("src"), F.col("name").alias("src_name")), "src", "left")
           .join(names.select(F.col("id").alias("dst"), F.col("name").alias("dst_name")), "dst", "left"))
    return out.select("id", "src", "dst", F.coalesce("src_name", F.lit("unknown")).alias("src_name"),
                      F.coalesce("dst_name", F.lit("unknown")).alias("dst_name"))


def undirected_station_edges(g: Graph) -> DataFrame:
    """``(name_a, name_b, trips, label)``: edges merged by unordered pair of station names.

    Stations sharing a name merge, as do all unknown endpoints. ``label`` is the
    greatest ride id of the pair.
    """
    named = named_edges(g)
    return named.groupBy(F.least("src_name", "dst_name").alias("name_a"),
                         F.greatest("src_name", "dst_name").alias("name_b")).agg(
        F.count(F.lit(1)).alias("trips"), F.max("id").alias("label"))


def dangling_trip_edges(g: Graph) -> DataFrame:
    """``(id, src, dst, missing)`` for edges whose ``src``, ``dst`` or both have no vertex."""
    ids = g.vertices.select("id").distinct()
    flagged = (g.edges.select("id", "src", "dst")
               .join(ids.select(F.col("id").alias("src"), F.lit(True).alias("src_ok")), "src", "left")
               .join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("dst_ok")), "dst", "left"))
    missing = (F.when(F.col("src_ok").isNull() & F.col("dst_ok").isNull(), "both")
               .when(F.col("src_ok").isNull(), "src").when(F.col("dst_ok").isNull(), "dst"))
    return flagged.select("id", "src", "dst", missing.alias("missing")).filter(F.col("missing").isNotNull())


# --- degrees and rankings ------------------------------------------------------------------------

def _endpoint_roles(edges: DataFrame) -> DataFrame:
    """``(id, direction)`` twice per edge: ``'in'`` for its dst and ``'out'`` for its src."""
    roles = F.array(F.struct(F.col("dst").alias("id"), F.lit("in").alias("direction")),
                    F.struct(F.col("src").alias("id"), F.lit("out").alias("direction")))
    return edges.select(F.explode(roles).alias("r")).select("r.id", "r.direction")


def station_degrees(g: Graph) -> DataFrame:
    """``(id, direction, trips)`` for every station with at least one edge in that direction."""
    return _endpoint_roles(g.edges).groupBy("id", "direction").agg(F.count(F.lit(1)).alias("trips"))


def station_flow_balance(g: Graph) -> DataFrame:
    """``(id, in_trips, out_trips, net)`` with ``net = in_trips - out_trips``."""
    roles = _endpoint_roles(g.edges)
    flows = roles.groupBy("id").agg(
        F.count(F.when(F.col("direction") == "in", 1)).alias("in_trips"),
        F.count(F.when(F.col("direction") == "out", 1)).alias("out_trips"))
    return flows.withColumn("net", F.col("in_trips") - F.col("out_trips"))


def top_stations(g: Graph, k: int = 10) -> DataFrame:
    """``(direction, rank, id, trips)``: the ``k`` busiest stations per direction, ties by id."""
    ranked = top_k_per_group(station_degrees(g), ["direction"], [F.col("trips").desc(), F.col("id").asc()], k)
    return ranked.select("direction", "rank", "id", "trips")


def subgraph_top_stations(g: Graph, start: str, end: str, k: int = 10) -> DataFrame:
    """:func:`top_stations` over the trips inside ``[start, end]``."""
    return top_stations(time_subgraph(g, start, end), k)


# --- travel time -------------------------------------------------------------------------------------

def _outgoing_durations(g: Graph) -> DataFrame:
    """Edges to a different station with a known (possibly zero or negative) duration."""
    return with_duration(g.edges).filter(
        (F.col("src") != F.col("dst")) & F.col("duration_ms").isNotNull())


def min_duration_by_destination(g: Graph, station: str) -> DataFrame:
    """``(dst, min_duration_ms)``: the quickest direct trip from ``station`` to each other station."""
    return (_outgoing_durations(g).filter(F.col("src") == station)
            .groupBy("dst").agg(F.min("duration_ms").alias("min_duration_ms")))


def nearest_by_time(g: Graph, station: str, k: int = 1) -> DataFrame:
    """``(rank, id, min_duration_ms)``: destinations of the ``k`` quickest direct outgoing trips."""
    per = min_duration_by_destination(g, station).withColumnRenamed("dst", "id")
    return top_k(per, [F.col("min_duration_ms").asc(), F.col("id").asc()], k).select(
        "rank", "id", "min_duration_ms")


def all_stations_nearest_by_time(g: Graph) -> DataFrame:
    """``(id, nearest_id, min_duration_ms)`` for every station with a direct trip elsewhere."""
    best = _outgoing_durations(g).groupBy("src").agg(F.min(F.struct("duration_ms", "dst")).alias("b"))
    return best.select(F.col("src").alias("id"), F.col("b.dst").alias("nearest_id"),
                       F.col("b.duration_ms").alias("min_duration_ms"))


def station_shortest_travel_time(g: Graph, source: str) -> DataFrame:
    """``(id, total_ms, hops)``: least riding time from ``source`` chaining trips.

    A pair of stations is weighted by its quickest non-negative trip; negative and
    unknown durations are ignored.
    """
    weighted = (with_duration(g.edges)
                .filter((F.col("src") != F.col("dst")) & (F.col("duration_ms") >= 0))
                .select("src", "dst", F.col("duration_ms").alias("weight")))
    return shortest_paths(weighted, source).select("id", F.col("total").alias("total_ms"), "hops")


def station_earliest_arrival(g: Graph, source: str, start: str) -> DataFrame:
    """``(id, arrived_at)``: the first moment a bike at ``source`` from ``start`` on could be at each station.

    It may wait, and go on with any trip that leaves where it stands. ``source`` itself has ``start``;
    one that no trip touches gives no rows.
    """
    found = earliest_arrivals(g.edges, source, F.lit(parse_bound(start).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    return found.limit(0) if incident_edges(g, source).isEmpty() else found


# --- distance ------------------------------------------------------------------------------------------

def _located(g: Graph) -> DataFrame:
    return g.vertices.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def distances_from_station(g: Graph, station: str) -> DataFrame:
    """``(id, distance_km)`` from ``station`` to every other located vertex.

    The origin's coordinates enter the plan as scalar subqueries, so no join with a
    one-row table is needed. An unknown or unlocated station gives no rows.
    """
    origin = _located(g).filter(F.col("id") == station)
    lat0 = origin.select("latitude").scalar()
    lng0 = origin.select("longitude").scalar()
    dist = _located(g).filter(F.col("id") != station).select(
        "id", haversine_km(lat0, lng0, F.col("latitude"), F.col("longitude")).alias("distance_km"))
    return dist.filter(F.col("distance_km").isNotNull())


def nearest_by_distance(g: Graph, station: str, k: int = 1) -> DataFrame:
    """``(rank, id, distance_km)``: the ``k`` located vertices closest to ``station``."""
    return top_k(distances_from_station(g, station), [F.col("distance_km").asc(), F.col("id").asc()], k).select(
        "rank", "id", "distance_km")


def all_stations_nearest_by_distance(g: Graph) -> DataFrame:
    """``(id, nearest_id, distance_km)`` for every located vertex that has another one."""
    pts = _located(g).select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
    return nearest_neighbours(pts)


# --- whole-graph algorithms ------------------------------------------------------------------------------

def station_components(g: Graph) -> DataFrame:
    """``(id, component)`` over vertices and edge endpoints, ignoring direction."""
    nodes = (g.vertices.select("id").unionByName(g.edges.select(F.col("src").alias("id")))
             .unionByName(g.edges.select(F.col("dst").alias("id"))).distinct())
    return connected_components(nodes, g.edges)


def station_communities(g: Graph) -> DataFrame:
    """``(id, community)``: stations that trade more trips among themselves than chance would give."""
    ends = g.edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return communities(ends, g.edges.select("src", "dst", F.lit(1).alias("weight")))


def station_pagerank(g: Graph, damping: float = 0.85) -> DataFrame:
    """``(id, pagerank)`` over edge endpoints, each edge counted with its multiplicity."""
    nodes = g.edges.select(F.col("src").alias("id")).unionByName(g.edges.select(F.col("dst").alias("id")))
    weighted = g.edges.select("src", "dst", F.lit(1).alias("weight"))
    return pagerank(nodes, weighted, damping)


def approx_trip_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(station_id, trips, p50_ms, p90_ms)`` per start station, from mergeable quantile sketches.

    The rank error of each value is at most ``trips / accuracy``.
    """
    rows = trips.select(
        F.col("start_station_id").alias("station_id"),
        (wall_clock_millis("ended_at") - wall_clock_millis("started_at")).alias("duration_ms"))
    rows = rows.filter(F.col("station_id").isNotNull() & F.col("duration_ms").isNotNull())
    q = rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("duration_ms", [0.5, 0.9], accuracy).alias("q"))
    return q.select("station_id", "trips", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"))


def station_hourly_flow(trips: DataFrame) -> DataFrame:
    """``(station_id, hour_start, departures, arrivals, net)`` per station and clock hour.

    A trip record departs from its start station in the hour of ``started_at`` and
    arrives at its end station in the hour of ``ended_at``; records are counted as they
    come (repeats included), and an end with no station or an unparsed time is skipped.
    ``net = arrivals - departures`` is the change in docked bikes over the hour. Each
    record is exploded into its two ends and grouped once.
    """
    hour = 3_600_000
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), wall_clock_millis("started_at").alias("ms"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), wall_clock_millis("ended_at").alias("ms"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")))
    rows = trips.select(F.explode(ends).alias("e")).select("e.*").filter(
        F.col("station_id").isNotNull() & F.col("ms").isNotNull())
    flow = rows.groupBy("station_id", (F.floor(F.col("ms") / hour) * hour).alias("hour_ms")).agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    return flow.select("station_id", millis_to_ntz("hour_ms").alias("hour_start"), "departures", "arrivals",
                       (F.col("arrivals") - F.col("departures")).alias("net"))
