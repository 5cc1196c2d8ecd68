"""Communities keep their promise: no single move or merge raises modularity."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from kestrel.operators.communities import communities
from kestrel.plans import trips as plans
from tests.conftest import tables_dir


def modularity(weights: Counter, community: dict[str, str]) -> float:
    total, inside, degree = sum(weights.values()), Counter(), Counter()
    for (a, b), w in weights.items():
        degree[community[a]] += w
        degree[community[b]] += w
        inside[community[a]] += w * (community[a] == community[b])
    return sum(inside[c] / total - (d / (2 * total)) ** 2 for c, d in degree.items())


def check(weights: Counter, found: dict[str, str]) -> float:
    """No step raises modularity, and each community goes by its least id."""
    names = set(found.values())
    assert all(name == min(i for i, c in found.items() if c == name) for name in names)
    if not weights:
        return 0.0
    best = modularity(weights, found)
    for a in names:
        for b in names:
            if a < b:
                assert modularity(weights, {i: a if c == b else c for i, c in found.items()}) <= best + 1e-9
    for node in {n for pair in weights for n in pair}:
        for c in [*names, "of its own"]:
            assert modularity(weights, {**found, node: c}) <= best + 1e-9
    return best


def added(edges: list[tuple]) -> Counter:
    weights: Counter = Counter()
    for a, b, w in edges:
        if a != b:
            weights[min(a, b), max(a, b)] += w
    return weights


def test_planted_groups_are_found(spark):
    rng = random.Random(12)
    nodes = [f"n{i:02}" for i in range(40)]
    edges = []
    for i, a in enumerate(nodes):
        for j, b in enumerate(nodes):
            if rng.random() < (0.6 if i % 4 == j % 4 else 0.04):
                edges.append((a, b, rng.randint(1, 3)))
    frame = spark.createDataFrame([(n,) for n in [*nodes, "alone"]], "id string")
    found = [{r.id: r.community for r in communities(frame, spark.createDataFrame(e, "src string, dst string, weight int").repartition(3)).collect()}
             for e in (edges, edges[::-1])]
    assert found[0] == found[1] == {**{n: f"n{i % 4:02}" for i, n in enumerate(nodes)}, "alone": "alone"}
    check(added(edges), found[0])


def test_graphs_without_structure(spark):
    rng = random.Random(13)
    nodes = [f"n{i:02}" for i in range(25)]
    edges = [(rng.choice(nodes), rng.choice(nodes), 1) for _ in range(70)]
    for some in (edges, edges[:1], [("a", "a", 1)]):
        ends = [(n,) for e in some for n in e[:2]]
        got = communities(spark.createDataFrame(ends, "id string"), spark.createDataFrame(some, "src string, dst string, weight int"))
        found = {r.id: r.community for r in got.collect()}
        assert found.keys() == {n for n, in ends}
        check(added(some), found)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_stations(spark, folder):
    trips = duckdb.execute(f"""SELECT start_station_id, end_station_id, 1 FROM '{tables_dir(folder)}/trips.parquet'
        WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL""").fetchall()
    found = {r.id: r.community for r in plans.station_communities(spark, tables_dir(folder)).collect()}
    assert found.keys() == {s for t in trips for s in t[:2]}
    check(added(trips), found)
