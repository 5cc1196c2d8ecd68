"""Closeness from sketches against breadth-first searches."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from kestrel.operators import closeness
from kestrel.operators.closeness import harmonic_closeness
from kestrel.plans import places as plans
from tests.conftest import kept_bytes, tables_dir


def searched(nodes: set[str], edges: list[tuple[str, str]]) -> dict[str, float]:
    following: dict = {n: set() for n in nodes}
    for src, dst in edges:
        following[src].add(dst)
    found = {}
    for node in nodes:
        seen, edge, hops, total = {node}, {node}, 0, 0.0
        while edge:
            hops += 1
            edge = {d for s in edge for d in following[s]} - seen
            seen |= edge
            total += len(edge) / hops
        found[node] = total
    return found


def check(got: dict[str, float], expected: dict[str, float]) -> None:
    assert got.keys() == expected.keys()
    for node, value in expected.items():
        assert got[node] == value == 0 or abs(got[node] - value) <= 0.1 * value


def test_random_graphs(spark):
    rng = random.Random(7)
    nodes = [f"n{i}" for i in range(1500)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(2500)] + [("n1", "n1"), ("n1", "n2"), ("n1", "n2")]
    edges += [(f"chain{i}", f"chain{i + 1}") for i in range(12)]
    every = {*nodes, *(f"chain{i}" for i in range(13))}
    got = harmonic_closeness(spark.createDataFrame([(n,) for n in [*every, "n1"]], "id string"),
                             spark.createDataFrame(edges, "src string, dst string"))
    check({r.id: r.closeness for r in got.collect()}, searched(every, edges))


@pytest.mark.parametrize("folder", ["odd"])
def test_places(spark, folder):
    places = pq.read_table(f"{tables_dir(folder)}/places.parquet").column("id").to_pylist()
    links = pq.read_table(f"{tables_dir(folder)}/links.parquet", columns=["src", "dst"]).to_pylist()
    edges = [(r["src"], r["dst"]) for r in links]
    got = plans.place_closeness(spark, tables_dir(folder))
    check({r.id: r.closeness for r in got.collect()}, searched({*places, *(n for e in edges for n in e)}, edges))


def test_parts_tell_each_other_all_that_is_new(spark, monkeypatch):
    monkeypatch.setattr(closeness, "PART", 150)
    monkeypatch.setattr(closeness, "STEP", 500)
    rng = random.Random(8)
    edges = [(f"n{i}", f"n{(i + rng.randint(1, 40)) % 600}") for i in range(600) for _ in range(3)]
    edges += [("hub", f"n{i}") for i in range(400)] + [("to hub", "hub"), ("past hub", "to hub"), ("n5", "end")]
    nodes = {n for e in edges for n in e}
    got = harmonic_closeness(spark.createDataFrame([(n,) for n in nodes], "id string"), spark.createDataFrame(edges, "src string, dst string"))
    check({r.id: r.closeness for r in got.collect()}, searched(nodes, edges))


def test_sketches_are_not_written_in_every_round(spark):
    # Thirty rows of ten nodes, each linked to all of the next row.
    edges = [(f"{row}-{i}", f"{row + 1}-{j}") for row in range(30) for i in range(10) for j in range(10)]
    nodes = {n for e in edges for n in e}
    before = kept_bytes(spark)
    got = harmonic_closeness(spark.createDataFrame([(n,) for n in nodes], "id string"), spark.createDataFrame(edges, "src string, dst string"))
    check({r.id: r.closeness for r in got.collect()}, searched(nodes, edges))
    assert kept_bytes(spark) - before < 2 * len(nodes) * 4096
