"""Graph algorithms against plain in-memory versions on small graphs, odd cases included."""

from __future__ import annotations

import heapq
import math
import random

import numpy as np
import pytest

from kestrel.operators.components import connected_components
from kestrel.operators.nearest import nearest_neighbours
from kestrel.operators.pagerank import pagerank
from kestrel.plans import places as place_plans
from kestrel.plans import trips as trip_plans
from tests.conftest import duck, tables_dir


def dijkstra(edges, source):
    adj = {}
    for s, d, w in edges:
        if w is not None:
            adj.setdefault(s, []).append((d, w))
    best = {source: (0, 0)}
    heap = [(0, 0, source)]
    while heap:
        t, h, u = heapq.heappop(heap)
        if best.get(u) != (t, h):
            continue
        for v, w in adj.get(u, []):
            cand = (t + w, h + 1)
            if v not in best or cand < best[v]:
                best[v] = cand
                heapq.heappush(heap, (cand[0], cand[1], v))
    return best


def test_place_shortest_paths_match_dijkstra(spark):
    folder = tables_dir("sf0.01")
    links = duck(folder).execute("SELECT src, dst, cost FROM links").fetchall()
    got = {r.id: (r.total_cost, r.hops) for r in place_plans.place_shortest_paths(spark, folder).collect()}
    assert got == dijkstra(links, place_plans.DEFAULT_SOURCE)


def test_station_travel_time_matches_dijkstra(spark):
    folder = tables_dir("odd")
    sql = ("SELECT src, dst, min(duration_ms) FROM (" + trip_plans._DUR_EDGES + ") e "
           "WHERE src <> dst AND duration_ms >= 0 GROUP BY src, dst")
    weighted = duck(folder).execute(sql).fetchall()
    got = {r.id: (r.total_ms, r.hops) for r in trip_plans.station_shortest_travel_time(spark, folder).collect()}
    assert got == dijkstra(weighted, trip_plans.DEFAULT_STATION)


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_on_a_long_chain_and_stars(spark):
    rnd = random.Random(3)
    names = [f"n{i:03d}" for i in range(120)]
    order = names[:60]
    rnd.shuffle(order)
    edges = list(zip(order, order[1:]))                      # one long path in random id order
    edges += [("n060", f"n{i:03d}") for i in range(61, 90)]  # a star
    edges += [("n095", "n095"), ("n096", "n097"), ("n097", "n096")]
    nodes = names
    got = {r.id: r.component for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == union_find(nodes, edges)


def exact_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, t in edges:
        m[idx[t], idx[s]] += 1
        out[idx[s]] += 1
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] else 1.0 / n
    pr = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {nodes[i]: pr[i] for i in range(n)}


def test_pagerank_matches_exact_solution(spark):
    edges = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "c"), ("d", "a"), ("a", "e")]
    nodes = sorted({x for e in edges for x in e})
    got = {r.id: r.pagerank for r in pagerank(spark.createDataFrame([(x,) for x in nodes], "id string"),
                                               spark.createDataFrame([(s, t, 1) for s, t in edges],
                                                                     "src string, dst string, weight int")).collect()}
    want = exact_pagerank(nodes, edges)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert all(abs(got[k] - want[k]) <= 1e-6 * want[k] for k in want)


def test_station_pagerank_on_trips(spark):
    folder = tables_dir("sf0.001")
    edges = duck(folder).execute("SELECT src, dst FROM (" + trip_plans.EDGES_SQL + ") e").fetchall()
    nodes = sorted({x for e in edges for x in e})
    want = exact_pagerank(nodes, edges)
    got = {r.id: r.pagerank for r in trip_plans.station_pagerank(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 1e-4 * want[k] for k in want)


def haversine(a, b):
    (lat1, lng1), (lat2, lng2) = a, b
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lng2 - lng1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def brute_nearest(points):
    out = {}
    for i, p in points.items():
        cands = [(haversine(p, q), j) for j, q in points.items() if j != i]
        if cands:
            d, j = min(cands)
            out[i] = (j, d)
    return out


def test_nearest_neighbours_odd_layouts(spark):
    rnd = random.Random(11)
    pts = {f"c{i:03d}": (41.3 + rnd.random() * 0.2, -72.9 + rnd.random() * 0.2) for i in range(80)}
    pts.update({"dup1": (41.35, -72.85), "dup2": (41.35, -72.85),          # identical coordinates
                "e1": (10.0, 179.99), "e2": (10.0, -179.98),               # across the antimeridian
                "p1": (89.9, 0.0), "p2": (89.9, 180.0),                    # across the pole
                "lone": (-45.0, 60.0)})                                    # far from everything
    df = spark.createDataFrame([(k, a, b) for k, (a, b) in pts.items()], "id string, lat double, lng double")
    got = {r.id: (r.nearest_id, r.distance_km) for r in nearest_neighbours(df).collect()}
    want = brute_nearest(pts)
    assert set(got) == set(want)
    for k, (j, d) in want.items():
        assert got[k][0] == j and got[k][1] == pytest.approx(d, rel=1e-9, abs=1e-9)


def test_nearest_neighbours_single_point(spark):
    df = spark.createDataFrame([("only", 1.0, 2.0)], "id string, lat double, lng double")
    assert nearest_neighbours(df).count() == 0


def test_nearest_neighbours_crowded_spot(spark):
    # Sixty points on one spot, two other spots, and points equidistant from the crowd.
    pts = {f"s{i:02d}": (48.0, 2.0) for i in range(60)}
    pts.update({"t1": (48.0, 2.01), "t2": (48.0, 1.99), "u1": (48.5, 2.5), "u2": (48.5, 2.5), "v": (47.9, 2.0)})
    df = spark.createDataFrame([(k, a, b) for k, (a, b) in pts.items()], "id string, lat double, lng double")
    got = {r.id: (r.nearest_id, r.distance_km) for r in nearest_neighbours(df).collect()}
    want = brute_nearest(pts)
    assert set(got) == set(want)
    for k, (j, d) in want.items():
        assert got[k][0] == j and got[k][1] == pytest.approx(d, rel=1e-9, abs=1e-9)


def test_components_match_union_find_on_paths_and_sparse_graphs(spark):
    rng = random.Random(11)
    edges = [("a", "e"), ("e", "d"), ("d", "c"), ("c", "b")]
    for g in range(200):
        edges += [(f"{g:03d}-{rng.randrange(20):02d}", f"{g:03d}-{rng.randrange(20):02d}") for _ in range(18)]
    parent = {n: n for e in edges for n in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    got = connected_components(spark.createDataFrame([(n,) for n in parent], "id string"),
                               spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.id: r.component for r in got} == {n: root(n) for n in parent}


def test_pagerank_that_has_not_settled_raises(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 1), ("c", "a", 1)], "src string, dst string, weight int")
    with pytest.raises(RuntimeError, match="still move"):
        pagerank(nodes, edges, max_rounds=2)
