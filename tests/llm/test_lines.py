"""The line join against every pair of lines compared in memory."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm import jobs, lines
from kestrel.llm.frames import number_rows
from kestrel.llm.lines import linked_lines, repeated_lines, without_repeated_lines
from tests.llm.cases import odd_documents, stored


def runs(line: str) -> frozenset:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows: list[tuple]) -> dict:
    """(doc_id, line number) -> (match_id, match_number) for every line with an earlier match."""
    lines = [(d, n, runs(line)) for d, t in sorted(rows) for n, line in enumerate((t or "").split("\n"))]
    found = {}
    for i, (d, n, own) in enumerate(lines):
        for e, m, other in lines[:i]:
            if own and other and len(own & other) >= 0.8 * len(own | other) - 1e-9:
                found[d, n] = (e, m)
                break
    return found


def near_lines(seed: int) -> list[tuple[int, str]]:
    """Invented documents that share lines, some with a word changed, added or moved."""
    rng = random.Random(seed)
    base = [[rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(rng.randint(1, 90))]
            for _ in range(30)]
    docs = []
    for i in range(60):
        lines = []
        for _ in range(rng.randint(0, 6)):
            words = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(["CHANGED", f"new{rng.randint(0, 9)}", words[0].upper()])
            lines.append(rng.choice([" ", "  ", "\t"]).join(words))
        docs.append((i, "\n".join(lines)))
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_equal_all_pairs(spark, scratch, seed):
    rows = near_lines(seed)
    docs = stored(spark, scratch, rows, "doc_id long, text string")
    ids = {r.row: r.doc_id for r in number_rows(docs, "row").collect()}
    got = {(ids[r.row], r.number): (r.match_id, r.match_number) for r in repeated_lines(docs).collect()}
    want = expected(rows)
    assert got == want and len(want) > 50
    texts = dict(rows)
    for r in without_repeated_lines(docs).collect():
        kept = [line for n, line in enumerate(texts[r.doc_id].split("\n")) if (r.doc_id, n) not in want]
        assert r.text == "\n".join(kept)


def test_classes_and_links_equal_all_pairs(spark, scratch):
    rows = near_lines(3)
    docs = stored(spark, scratch, rows, "doc_id long, text string")
    ids = {r.row: r.doc_id for r in number_rows(docs, "row").collect()}
    texts = {(d, n): " ".join(line.lower().split()) for d, t in rows for n, line in enumerate(t.split("\n")) if line}
    sets = {line: runs(line) for line in texts.values()}
    links = {a: sum(a != b and len(x & y) >= 0.8 * len(x | y) - 1e-9 for b, y in sets.items()) for a, x in sets.items()}
    copies = Counter(texts.values())
    got = {(ids[r.row], r.number): r for r in linked_lines(docs).collect()}
    assert {at: r.links for at, r in got.items()} == {
        at: links[line] for at, line in texts.items() if links[line] or copies[line] > 1}
    classes = {(texts[at], r.class_id) for at, r in got.items()}
    assert len(classes) == len({line for line, _ in classes}) == len({c for _, c in classes})


def test_kept_lines_show_their_links(spark, scratch):
    words = [f"w{i}" for i in range(25)]
    rows = [(1, " ".join(["new", "start", *words[2:]])), (2, " ".join([*words[:-2], "new", "end"])), (3, " ".join(words)), (4, "alone")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in jobs.repeated_lines(spark, scratch).collect()}
    assert {i: (r.removed_lines, r.links) for i, r in got.items()} == {1: (0, 1), 2: (0, 1), 3: (1, 2), 4: (0, 0)}
    assert len({got[i].lines[0].class_id for i in (1, 2, 3)}) == 3


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark, scratch)
    cleaned = without_repeated_lines(docs)
    assert cleaned.schema == docs.schema
    got = cleaned.collect()
    assert len(got) == docs.count()
    plain = "Plain words that stand here once and say nothing much at all."
    assert [r.text for r in got if r.doc_id == 5] == [""]
    assert sorted(r.text for r in got if r.doc_id == 4) == ["", plain]
    assert [r.text for r in got if r.doc_id == 8] == [""]
    assert [r.text for r in got if r.doc_id == 1] == [None]
    empty = stored(spark, scratch, [], "doc_id long, text string")
    assert without_repeated_lines(empty).count() == 0


def test_run_sets_are_made_only_of_texts_with_pairs(monkeypatch):
    read = []
    monkeypatch.setattr(lines, "Lines", lambda texts, run, make=lines.Lines: read.extend(texts.to_pylist()) or make(texts, run))
    rows = np.arange(0, 1000, 100)
    batch = pa.record_batch([pa.array(rows), pa.array([f"first {r}\nsecond {r}" for r in rows])], names=["row", "text"])
    sieve = np.zeros(1 << (lines.SIEVE - 3), np.uint8)
    for slot in (300 * 31 - 1, 300 * 31 + 1):  # the text in row 300 and its second line
        sieve[slot >> 3] |= 1 << (slot & 7)
    found = [line for part in lines._run_sets(sieve, 5)(iter([batch])) for line in part.to_pylist()]
    assert read == ["first 300\nsecond 300"]
    assert len(found) == 1 and len(found[0]["runs"]) == 1
