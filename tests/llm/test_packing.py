"""Packing as an exact round trip, and token ids against the tokenizer library."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from kestrel.llm.packing import OpenSequences, default_tokenizer, encoder, pack
from tests.llm.cases import odd_documents, stored


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


def library_ids(text: str | None) -> list[int]:
    return [*library().encode(text or "", add_special_tokens=False).ids, 0]


def check(docs, got, size: int) -> None:
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    pieces: dict = {}
    for r in got:
        pieces.setdefault((r.doc_id, r.piece), []).append(r)
    for doc_id, text in texts:
        ids, parts = library_ids(text), []
        while (doc_id, len(parts)) in pieces:
            parts.append(pieces[doc_id, len(parts)][0])
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in parts]).tolist() == ids
        assert [p.start for p in parts] == [sum(x.length for x in parts[:i]) for i in range(len(parts))]
        assert all(p.length == size for p in parts[1:]) and (len(parts) == 1) == (len(ids) <= size)
    sequences: dict = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= size


def test_round_trip(spark, scratch):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["one", "Two's", "три", "4567", "\n\n", "five!"], k=rng.randint(0, 300))))
            for i in range(80)]
    rows.append((80, "a<|endoftext|>b"))
    docs = stored(spark, scratch, rows, "doc_id long, text string")
    got = pack(docs, size=64, most_open=10).collect()
    check(docs, got, 64)


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark, scratch)
    got = pack(docs).collect()
    check(docs, got, 2048)
    assert sum(r.piece == 0 for r in got) == docs.count()
    assert pack(docs.limit(0)).count() == 0


def test_ids_equal_the_library(spark):
    rng = random.Random(7)
    parts = [" ", "  ", "\n", "\x1c", "\x85", " ", "'ll", "'S", "a", "Ж", "中", "٣", "1", "\U0001f600", "<|endoftext|>", "_"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=12))
        assert [*encoder(default_tokenizer()).encode(text, allowed_special="all"), 0] == library_ids(text)


def test_the_fullest_fitting_sequence_takes_a_piece():
    open_ = OpenSequences(10, 2)
    assert open_.place(6) == (0, 0)
    assert open_.place(7) == (1, 0)
    assert open_.place(3) == (1, 7)
    assert open_.place(5) == (2, 0)
    assert open_.place(9) == (3, 0)
    assert open_.place(1) == (0, 6)


def test_very_long_white_space_and_few_sequences(spark, scratch):
    rows = [(1, " " * 2_000_000 + "a"), *[(i, "word " * (i * 37 % 900)) for i in range(2, 300)]]
    docs = stored(spark, scratch, rows, "doc_id long, text string").coalesce(1)
    got = pack(docs).collect()
    check(docs, got, 2048)
    assert len({r.sequence_id for r in got}) <= 1.05 * sum(r.length for r in got) / 2048 + 1
