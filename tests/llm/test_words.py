"""Hashed words: what they equal, and what memory they take."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from kestrel.llm import words


def test_memory_stays_small_beside_a_long_text():
    texts = pa.array([" ".join(["x" * 200] * 40_000)])
    data, offsets = words.text_bytes(texts)
    tracemalloc.start()
    words._powers.update(up=np.ones(1, np.uint64), down=np.ones(1, np.uint64))
    found = words.hash_words(data, offsets)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(found.hashes) == 40_000 and len(set(found.hashes.tolist())) == 1
    assert peak < len(data)


def test_words_are_the_same_across_blocks(monkeypatch):
    texts = pa.array(["One two\tthree", None, "", "four  FIVE " * 9, "a" * 50])
    whole = words.hash_words(*words.text_bytes(texts))
    monkeypatch.setattr(words, "BLOCK", 7)
    for one, other in zip(whole, words.hash_words(*words.text_bytes(texts)), strict=True):
        assert np.array_equal(one, other)
