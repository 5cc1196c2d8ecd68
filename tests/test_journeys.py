"""Trips in time: earliest arrivals against a plain search, and peaks of rides under way on hand-made cases."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest

from kestrel.operators import journeys
from kestrel.operators import trips as ops
from kestrel.plans import trips as plans
from tests.conftest import as_bag, tables_dir

START = dt.datetime(2024, 6, 5)


def searched(edges: list[tuple], source: str, since: dt.datetime) -> dict[str, dt.datetime]:
    """Follow all edges until nothing is reached sooner."""
    at, changed = {source: since}, True
    while changed:
        changed = False
        for src, dst, start, end in edges:
            if None not in (start, end) and start <= end and src in at and start >= at[src] and end < at.get(dst, dt.datetime.max):
                at[dst], changed = end, True
    return at


def arrivals(spark, edges: list[tuple], source: str, start: str = "05-06-2024") -> dict:
    vertices = spark.createDataFrame([], "id string")
    frame = spark.createDataFrame([(str(i), *e) for i, e in enumerate(edges)],
                                  "id string, src string, dst string, started_at timestamp_ntz, ended_at timestamp_ntz")
    return {r.id: r.arrived_at for r in ops.station_earliest_arrival(ops.Graph(vertices, frame), source, start).collect()}


def test_earliest_arrivals_match_a_plain_search(spark):
    rng = random.Random(8)

    def moment():
        return START + dt.timedelta(minutes=rng.randint(-60, 600))

    for n in (30, 150):
        edges = []
        for _ in range(n):
            start = moment()
            end = rng.choice([start, start + dt.timedelta(minutes=rng.randint(1, 90)), moment(), None])
            edges.append((f"s{rng.randint(0, 14)}", f"s{rng.randint(0, 14)}", start, end))
        edges += edges[:5]
        source = edges[0][0]
        assert arrivals(spark, edges, source) == searched(edges, source, START)
    assert arrivals(spark, edges, "nowhere") == {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_earliest_arrival_job(spark, folder):
    trips = duckdb.execute(f"""SELECT start_station_id, end_station_id, try_strptime(started_at, '%Y-%m-%d %H:%M:%S'),
        try_strptime(ended_at, '%Y-%m-%d %H:%M:%S') FROM '{tables_dir(folder)}/trips.parquet'
        WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL""").fetchall()
    got = plans.station_earliest_arrival(spark, tables_dir(folder))
    assert dict(got.dtypes) == {"id": "string", "arrived_at": "timestamp_ntz"}
    assert {r.id: r.arrived_at for r in got.collect()} == searched(trips, plans.DEFAULT_STATION, START)


def test_peaks_of_rides_under_way(spark):
    rows = [
        ("a", "2024-06-01 10:59:00", "2024-06-01 11:00:00"),  # is back as the next hour begins
        ("b", "2024-06-01 10:10:00", "2024-06-01 10:20:00"),
        ("c", "2024-06-01 10:20:00", "2024-06-01 10:30:00"),  # leaves as b is back
        ("d", "2024-06-01 23:30:00", "2024-06-02 02:15:00"),  # over midnight, with quiet hours
        ("d", "2024-06-01 23:30:00", "2024-06-02 02:15:00"),
        ("e", "2024-06-02 02:00:00", "2024-06-02 02:00:00"), ("f", "2024-06-02 02:00:00", "2024-06-02 01:00:00"),
        ("g", "2024-06-02 02:10:00", "2024-06-02 02:20:00"), ("h", None, "2024-06-02 02:20:00"),
        ("i", "2024-06-31 02:10:00", "2024-06-02 02:20:00"),
    ]
    frame = spark.createDataFrame(rows, "ride_id string, started_at string, ended_at string")
    got = {(r.hour_start.day, r.hour_start.hour): r.peak_rides for r in journeys.peak_bikes_in_use(frame).collect()}
    assert got == {(1, 10): 1, (1, 23): 1, (2, 0): 1, (2, 1): 1, (2, 2): 2}
    assert as_bag(journeys.peak_bikes_in_use(frame.limit(0)).collect()) == []
