"""Shards of near-equal bytes, gapless slots, and cuts that follow the metadata."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from kestrel.llm.shards import shard_rows
from tests.llm.cases import odd_documents, stored

SCHEMA = "doc_id long, text string, source string, n_chars long"


def check(rows: list, got: list, shards: int, slack: float) -> dict:
    sizes, slots = defaultdict(int), defaultdict(list)
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) <= set(range(shards))
    share = sum(sizes.values()) / shards
    assert all(abs(s - share) <= slack * share for s in sizes.values())
    return sizes


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_near_equal_bytes(spark, scratch, shards):
    rng = random.Random(shards)
    rows = [(i, "é" * rng.randint(0, 60), rng.choice("aaaab"), rng.randint(0, 9)) for i in range(3000)]
    got = shard_rows(stored(spark, scratch, rows, SCHEMA), ["source", "n_chars"], shards).collect()
    check(rows, got, shards, 0.05)


def test_copies_and_like_rows_stay_together(spark, scratch):
    rows = [(i, f"text {i % 40}", "ab"[i % 2], 5) for i in range(4000)]
    got = shard_rows(stored(spark, scratch, rows, SCHEMA), ["source"], 2).collect()
    assert {(r.doc_id % 2, r.shard) for r in got} in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})
    places = defaultdict(set)
    for r in shard_rows(stored(spark, scratch, rows, SCHEMA), ["source"], 8).collect():
        places[r.doc_id % 40].add(r.shard)
    assert sum(len(p) > 1 for p in places.values()) <= 7


def test_copies_with_other_metadata_stay_together(spark, scratch):
    rows = [(i, f"text {i % 900}", "abc"[i // 900 % 3], i % 7) for i in range(3600)]
    got = shard_rows(stored(spark, scratch, rows, SCHEMA), ["source", "n_chars"], 6).collect()
    check(rows, got, 6, 0.02)
    places = defaultdict(set)
    for r in got:
        places[r.doc_id % 900].add(r.shard)
    assert all(len(p) == 1 for p in places.values())


def test_one_repeated_row_is_still_spread(spark, scratch):
    rows = [(1, "same", "a", 4)] * 800
    check(rows, shard_rows(stored(spark, scratch, rows, SCHEMA), ["source", "n_chars"], 4).collect(), 4, 0.1)


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark, scratch)
    got = shard_rows(docs, ["source", "n_chars", "lang"], target_bytes=150_000).collect()
    assert len(got) == docs.count() and {r.shard for r in got} == {0, 1}
    assert shard_rows(stored(spark, scratch, [], SCHEMA), ["source"], 4).count() == 0
