"""Scores against a plain recursive backoff model that reads one word at a time."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import lm
from tests.llm.cases import odd_documents, stored


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0


def tokens(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "</end>"]


class SlowModel:
    """Interpolated absolute discounting over the n-grams seen at least ``least`` times."""

    def __init__(self, texts: list, order: int, least: int = 2) -> None:
        self.order = order
        self.count = Counter()
        for text in texts:
            line = ["</end>", *tokens(text)]
            self.count.update((w,) for w in line[1:])
            for k in range(2, order + 1):
                self.count.update(tuple(line[i:i + k]) for i in range(len(line) - k + 1))
        self.total = sum(n for g, n in self.count.items() if len(g) == 1)
        self.distinct = sum(len(g) == 1 for g in self.count)
        self.kept = {g for g, n in self.count.items() if len(g) == 1 and n >= least}
        for k in range(2, order + 1):
            self.kept |= {g for g, n in self.count.items()
                          if len(g) == k and n >= least and g[1:] in self.kept and g[:-1] in self.kept}

    def word(self, w: str) -> float:
        return (self.count[(w,)] + 0.1) / (self.total + 0.1 * (self.distinct + 1))

    def after(self, history: tuple, w: str) -> float:
        if not history:
            return self.word(w)
        if history not in self.kept:
            return self.after(history[1:], w)
        seen = [g for g in self.kept if g[:-1] == history]
        left = 1 - sum(self.count[g] - 0.5 for g in seen) / self.count[history]
        own = (self.count[(*history, w)] - 0.5) / self.count[history] if (*history, w) in self.kept else 0
        return own + left * self.after(history[1:], w)

    def score(self, text: str | None) -> float:
        line = ["</end>", *tokens(text)]
        return sum(math.log10(self.after(tuple(line[max(0, i - self.order + 1):i]), line[i]))
                   for i in range(1, len(line)))


@pytest.mark.parametrize(("order", "least"), [(2, 2), (3, 2), (3, 6), (4, 3)])
def test_scores_match_the_plain_model(spark, scratch, monkeypatch, order, least):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 150)
    monkeypatch.setattr(lm, "PART_BYTES", 300)
    rng = random.Random(order)
    rows = [(i, " ".join(rng.choices(["a", "B", "c c", "d e f", "é", f"x{i}"], k=rng.randint(0, 25)))) for i in range(60)]
    rows.append((60, None))
    got = lm.score_texts(stored(spark, scratch, rows, "doc_id long, text string"), held_out(), order=order, least=least)
    training = [t for i, t in rows if zlib.crc32(str(i).encode()) % 10]
    model = SlowModel(training, order, least)
    assert any(len(g) == order for g in model.kept)
    texts = dict(rows)
    found = got.collect()
    assert len(found) == len(rows)
    for r in found:
        words = tokens(texts[r.doc_id])
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0)
        assert (r.n_tokens, r.train_tokens) == (len(words), model.total)
        assert r.n_known == sum(model.count[(w,)] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(math.log10(model.word(w)) for w in words))
        assert r.score == pytest.approx(model.score(texts[r.doc_id]))


def test_probabilities_after_a_run_add_up_to_one():
    model = SlowModel(["a b a b c", "a b a", "b c a b", "c c"], 3)
    words = {g[0] for g in model.count if len(g) == 1}
    unseen = 0.1 / (model.total + 0.1 * (model.distinct + 1))
    for history in [(), ("a",), ("a", "b"), ("</end>", "a"), ("new",)]:
        known = sum(model.after(history, w) for w in words)
        assert known < 1 and known + model.after(history, "never seen") == pytest.approx(1)
    assert model.after((), "never seen") == pytest.approx(unseen)


def test_a_rare_pair_counts_in_a_large_corpus(spark, scratch):
    rows = [(i, "much the same " * 3000) for i in range(30)] + [(i, "seldom met") for i in range(100, 104)]
    got = lm.score_texts(stored(spark, scratch, rows, "doc_id long, text string"), F.lit(False)).collect()
    model = SlowModel([t for _, t in rows], 3)
    assert model.total > 250_000
    assert [r.score for r in got if r.doc_id >= 100] == pytest.approx([model.score("seldom met")] * 4)


def test_only_runs_that_may_be_known_are_counted(spark, scratch):
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{rng.randrange(300)}" for _ in range(100))) for i in range(60)]
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "kestrel")
    before = set(folder.glob("gram-counts-*"))
    lm.score_texts(stored(spark, scratch, rows, "doc_id long, text string"), F.lit(False)).count()
    tables = [spark.read.parquet(str(p)) for p in set(folder.glob("gram-counts-*")) - before]
    listed = dict.fromkeys((1, 2, 3), 0)
    for r in (r for t in tables for r in t.filter("block IS NOT NULL").collect()):
        listed[r.part >> lm.SIZE_SHIFT] += int.from_bytes(r.seen[:8], "little")
    # Nearly all pairs are there once, so hardly any three words can be there twice.
    assert listed[2] > 5000 and listed[3] < 200


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark, scratch)
    got = lm.score_texts(docs, held_out()).collect()
    assert len(got) == docs.count() and all(math.isfinite(r.score) for r in got)
    empty = stored(spark, scratch, [], "doc_id long, text string")
    assert lm.score_texts(empty, held_out()).count() == 0


def test_distinct_keys_that_differ_only_in_their_last_bits():
    rng = np.random.default_rng(4)
    for keys in (rng.integers(0, 50, 1000), rng.integers(0, 1 << 63, 1000), np.array([5, 4, 5, 4]), np.array([7]), np.zeros(0)):
        keys = keys.astype(np.uint64)
        distinct, at = lm._distinct(keys)
        assert distinct.tolist() == sorted(set(keys.tolist())) and distinct[at].tolist() == keys.tolist()


def test_whole_numbers_take_no_more_bytes_than_they_need():
    for most, width in ((0, 1), (255, 1), (256, 2), (1 << 40, 8)):
        values = np.arange(20, dtype=np.int64) % (most + 1)
        values[-1] = most
        packed = lm._packed(values)
        assert packed[8] == width and lm._unpacked(packed, np.int64).tolist() == values.tolist()
    assert lm._unpacked(lm._packed(np.array([0.5, -2.25])), np.float64).tolist() == [0.5, -2.25]


def test_arcs_are_found_where_they_share_slots():
    arcs = np.random.default_rng(5).choice(5000, 2000, replace=False)
    automaton = lm.Automaton(1, lm._slots(arcs), arcs, *[np.zeros(0)] * 4)
    place = {arc: i for i, arc in enumerate(arcs.tolist())}
    assert automaton.find(np.arange(5000)).tolist() == [place.get(i, -1) for i in range(5000)]
