"""SimHash groups against fingerprints and components computed pair by pair."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from kestrel.llm import simhash
from tests.llm.cases import odd_documents, stored

SCHEMA = "doc_id long, text string"


def slow_fingerprint(text: str | None, k: int = 3) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    grams = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(ids: list[int], prints: list[int], distance: int = 3) -> dict[int, int]:
    component = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, prints, strict=True):
            for b, y in zip(ids, prints, strict=True):
                if (x ^ y).bit_count() <= distance and component[b] < component[a]:
                    component[a] = component[b]
                    changed = True
    return component


def near_copies(seed: int = 5) -> list[tuple[int, str]]:
    """Invented texts, some with a word changed, in shuffled order."""
    rng = random.Random(seed)
    texts = []
    for _ in range(25):
        words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 400))]
        for _ in range(rng.randint(1, 6)):
            changed = list(words)
            changed[rng.randrange(len(words))] = "Changed"
            texts.append(rng.choice([" ", "\n", " \t"]).join(changed))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_fingerprints_match_the_definition():
    for text in [None, "", " \n", "One", "one TWO", "a b c", "É é x y", *[t for _, t in near_copies()]]:
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_long_text_is_read_in_pieces(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(3000))
    monkeypatch.setattr(simhash, "PIECE", 100)
    assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_groups_match_all_pairs(spark, scratch):
    rows = near_copies()
    got = simhash.near_duplicates(stored(spark, scratch, rows, SCHEMA)).collect()
    want = slow_components([r[0] for r in rows], [slow_fingerprint(r[1]) for r in rows])
    assert {r.doc_id: r.component_id for r in got} == want
    assert any(k != v for k, v in want.items())
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_masks_cover_every_close_pair():
    rng = random.Random(1)
    for held in (0, 0xFFFF, rng.getrandbits(64) | 1 << 63, (1 << 58) - 1):
        masks = simhash.block_masks(held, 3)
        assert all(m & held == held and m != held for m in masks)
        for _ in range(200):
            a = rng.getrandbits(64)
            free = [bit for bit in range(64) if not held >> bit & 1]
            b = a
            for bit in rng.sample(free, min(3, len(free))):
                b ^= 1 << bit
            assert any(a & m == b & m for m in masks)


def test_crowded_drawers_are_filed_again_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "DRAWER", 64)
    rng = random.Random(3)
    values = sorted({-(1 << 50) ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 4))) for _ in range(300)})
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    component = slow_components(values, values)
    joined = {v: v for v in values}
    for _ in range(20):
        for r in found:
            assert ((r.src ^ r.dst) % (1 << 64)).bit_count() <= 3
            joined[r.src] = joined[r.dst] = min(joined[r.src], joined[r.dst])
    assert joined == component


def test_spanning_links_are_fewer_than_values():
    values = np.arange(256, dtype=np.int64)
    assert len(list(simhash.spanning_links(values, 3))) == 255


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark, scratch)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    empty = [r for r in got if r.fp == 0]
    assert len({r.component_id for r in empty}) == 1 and sum(r.kept for r in empty) == 1
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.kept for r in got) == len({r.component_id for r in got})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
