"""Hand-made trip-graph cases: three named stations, a nameless one, a trip with no end station.

Stations as (latitude, longitude): A (0, 0), B (0, 1), C (2, 0); D has no name.
All stations and trips are made up for the test.
"""

from __future__ import annotations

import pytest

from kestrel import schemas
from kestrel.functions import haversine_km, to_epoch_millis
from kestrel.operators import trips as T

STATIONS = {"A": (0.0, 0.0), "B": (0.0, 1.0), "C": (2.0, 0.0), "D": (3.0, 3.0), None: (None, None)}
TRIPS = [("t1", "A", "B", "2021-12-05 00:00:00", "2021-12-05 00:10:00"),
         ("t2", "A", "C", "2021-12-10 08:00:00", "2021-12-10 08:05:00"),
         ("t3", "B", "A", "2021-12-24 23:59:00", "2021-12-25 00:00:00"),
         ("t4", "A", "A", "2021-12-25 09:00:00", "2021-12-25 09:00:30"),
         ("t5", "A", None, "2021-12-11 10:00:00", "2021-12-11 10:00:01"),
         ("t6", "C", "D", "2021-12-04 23:59:59", "2021-12-05 00:20:00")]


def _rows():
    out = []
    for rid, s, e, t0, t1 in TRIPS:
        (slat, slng), (elat, elng) = STATIONS[s], STATIONS[e]
        out.append((rid, "classic_bike", t0, t1, s if s != "D" else None, s, e if e != "D" else None, e,
                    slat, slng, elat, elng, "member"))
    return out


@pytest.fixture()
def g(spark):
    return T.trip_graph(spark.createDataFrame(_rows(), schemas.TRIPS))


def test_vertices_and_edges(g):
    assert sorted(r.id for r in g.vertices.collect()) == ["A", "B", "C"]
    assert sorted(r.id for r in g.edges.collect()) == ["t1", "t2", "t3", "t4", "t6"]


def test_time_subgraph_keeps_whole_trips_and_is_idempotent(g):
    cut = T.time_subgraph(g, "05-12-2021", "25-12-2021")
    assert sorted(r.id for r in cut.edges.collect()) == ["t1", "t2", "t3"]
    again = T.time_subgraph(cut, "05-12-2021", "25-12-2021")
    assert sorted(r.id for r in again.edges.collect()) == ["t1", "t2", "t3"]


def test_degrees_sum_to_edge_count(g):
    deg = {(r.id, r.direction): r.trips for r in T.station_degrees(g).collect()}
    assert deg == {("A", "in"): 2, ("B", "in"): 1, ("C", "in"): 1, ("D", "in"): 1,
                   ("A", "out"): 3, ("B", "out"): 1, ("C", "out"): 1}
    flows = {r.id: r.net for r in T.station_flow_balance(g).collect()}
    assert sum(flows.values()) == 0


def test_nearest_by_distance_and_time(g):
    near = T.nearest_by_distance(g, "A").first()
    assert near.id == "B" and near.distance_km == pytest.approx(111.194927, abs=1e-6)
    quick = T.nearest_by_time(g, "A").first()
    assert (quick.id, quick.min_duration_ms) == ("C", 300_000)
    assert T.nearest_by_time(g, "nowhere").count() == 0
    assert T.nearest_by_distance(g, "nowhere").count() == 0


def test_undirected_edges_by_name(g):
    got = {(r.name_a, r.name_b): (r.trips, r.label) for r in T.undirected_station_edges(g).collect()}
    assert got == {("A", "A"): (1, "t4"), ("A", "B"): (2, "t3"), ("A", "C"): (1, "t2"), ("C", "unknown"): (1, "t6")}


def test_dangling_edges(g):
    assert [(r.id, r.missing) for r in T.dangling_trip_edges(g).collect()] == [("t6", "dst")]


def test_date_text_to_millis(spark):
    df = spark.createDataFrame([("05-12-2021",), ("5-12-2021",), ("2021-12-05 01:02:03",), ("2021-12-05",),
                                ("31-02-2021",)], "s string")
    got = [r[0] for r in df.select(to_epoch_millis("s")).collect()]
    assert got == [1638662400000, 1638662400000, 1638666123000, None, None]


def test_haversine_vectors_and_symmetry(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (0.0, 179.5, 0.0, -179.5), (48.85, 2.35, 40.71, -74.0)],
                               "a double, b double, c double, d double")
    fwd = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    back = [r[0] for r in df.select(haversine_km("c", "d", "a", "b")).collect()]
    assert fwd[0] == pytest.approx(20015.086796, abs=1e-6)
    assert fwd[1] == pytest.approx(111.194927, abs=1e-6)
    assert fwd == back


def test_results_do_not_depend_on_session_time_zone(spark):
    rows = _rows() + [("t7", "classic_bike", "2021-03-14 02:30:00", "2021-03-14 03:10:00", "A", "A", "B", "B",
                       0.0, 0.0, 0.0, 1.0, "member")]
    df = spark.createDataFrame(rows, schemas.TRIPS)
    before = sorted(T.trip_durations(df).collect())
    edges_before = sorted(T.trip_edges(df).collect())
    quickest_before = sorted(T.min_duration_by_destination(T.trip_graph(df), "A").collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert sorted(T.trip_durations(df).collect()) == before
        assert sorted(T.trip_edges(df).collect()) == edges_before
        assert sorted(T.min_duration_by_destination(T.trip_graph(df), "A").collect()) == quickest_before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.duration_ms for r in before if r.ride_id == "t7"] == [2_400_000]


def test_dirty_time_text_gives_null(spark):
    texts = ["2024-06-01 02:07:41.123", "2024-06-31 01:00:00", "2024-06-01 25:00:00", "06/14/2024 07:02", ""]
    rows = [(f"r{i}", "e", t, "2024-06-01 03:00:00", "S", "s", "S", "s", 0.0, 0.0, 0.0, 0.0, "m")
            for i, t in enumerate(texts)]
    got = T.trip_edges(spark.createDataFrame(rows, schemas.TRIPS)).collect()
    assert len(got) == len(texts) and all(r.started_at is None for r in got)
