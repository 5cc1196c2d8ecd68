"""String tiling against a plain greedy search, and passages in odd places."""

from __future__ import annotations

import random
import re

from kestrel.llm.tiling import leaks, without_leaks
from tests.llm.cases import odd_documents, stored

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def tiled(item: list[str], doc: list[str], least: int) -> int:
    """Words of the item marked by taking the longest common unmarked run again and again."""
    least = min(least, len(item))
    in_item, in_doc = [False] * len(item), [False] * len(doc)
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while (i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]
                       and not in_item[i + n] and not in_doc[j + n]):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least or not n:
            return sum(in_item)
        for x in range(n):
            in_item[i + x] = in_doc[j + x] = True


def test_coverage_matches_plain_tiling(spark, scratch):
    rng = random.Random(8)
    items = [(i, " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(rng.randint(3, 40)))) for i in range(12)]
    docs = []
    for d in range(80):
        parts = [f"own{d}"] * rng.randint(0, 5)
        for _ in range(rng.randint(0, 3)):
            own = rng.choice(items)[1].upper().split()
            cut = rng.randint(0, len(own))
            parts += rng.choice([own, own[cut:] + own[:cut], own[cut:], own[:cut] + ["-", "new"] + own[cut:]])
        docs.append((d, rng.choice([" ", ", ", "\n** "]).join(parts)))
    got = leaks(stored(spark, scratch, docs, DOCS), stored(spark, scratch, items, ITEMS), coverage=0.4).collect()
    want = {}
    for d, text in docs:
        for i, item in items:
            n = tiled(words(item), words(text), 5)
            if n >= 0.4 * len(words(item)):
                want[d, i] = (len(words(item)), n)
    assert {(r.doc_id, r.item_id): (r.words, r.covered) for r in got} == want and len(want) > 40


def test_items_in_blocks_find_the_same(spark, scratch, monkeypatch):
    items = [(i, f"one two three four five six number{i} seven eight nine") for i in range(20)]
    docs = stored(spark, scratch, [(i, t) for i, t in items[:5]], DOCS)
    held = stored(spark, scratch, items, ITEMS)
    whole = sorted(map(tuple, leaks(docs, held, coverage=0.9).collect()))
    monkeypatch.setattr("kestrel.llm.tiling.ITEM_BYTES", 300)
    assert sorted(map(tuple, leaks(docs, held, coverage=0.9).collect())) == whole
    assert [(d, i) for d, i, *_ in whole] == [(i, i) for i in range(5)]


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark, scratch)
    items = stored(spark, scratch, [(1, "plain WORDS that stand here once"), (2, None), (3, ""), (None, "123 456"), (4, "..")], ITEMS)
    got = leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id or 0) for r in got) == [(-3, 1), (4, 1), (4, 1), (5, 1), (6, 1), (7, 0), (8, 1)]
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 9]
    assert without_leaks(docs, items.limit(0)).count() == docs.count()
    assert leaks(docs.limit(0), items).count() == 0
