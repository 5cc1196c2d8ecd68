"""Benchmark decontamination by greedy string tiling.

A test item has leaked into a document when most of its words stand there in runs, in any
order. Runs of a few words are hashed as they roll over both texts (Karp-Rabin); hashes that
an item shares with a document are the seeds. Seeds side by side join into matches, and the
longest match is marked again and again, without overlap, until only short ones are left. The
share of the item's words so marked is its coverage.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.frames import fresh_name, number_rows
from kestrel.llm.words import hash_words, runs, text_bytes

LEAST = 5
COVERAGE = 0.5
ITEM_BYTES = 1 << 24
SLICE = 256
SIEVE = 22


def plain_words(text: Column) -> Column:
    """The text's letters and digits in lower case, all else as single spaces."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")


def matches(item_at: np.ndarray, doc_at: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Join seeds into ``(length, item start, document start)`` of the longest common runs."""
    order = np.lexsort((item_at, doc_at - item_at))
    item_at, doc_at = item_at[order], doc_at[order]
    breaks = (np.diff(item_at) != 1) | (np.diff(doc_at) != 1)
    first = np.flatnonzero(np.concatenate([[True], breaks]))
    length = np.diff(np.concatenate([first, [len(item_at)]])) + least - 1
    return list(zip(length.tolist(), item_at[first].tolist(), doc_at[first].tolist(), strict=True))


def covered(found: list[tuple[int, int, int]], least: int) -> int:
    """Words of the item that greedy tiling marks, given its common runs with a document."""
    heap = [(-length, i, j) for length, i, j in found]
    heapq.heapify(heap)
    item_marked: set[int] = set()
    doc_marked: set[int] = set()
    while heap:
        length, i, j = heapq.heappop(heap)
        free = [x for x in range(-length) if i + x not in item_marked and j + x not in doc_marked]
        if len(free) == -length:
            item_marked.update(range(i, i - length))
            doc_marked.update(range(j, j - length))
            continue
        start = 0
        for x in range(1, len(free) + 1):
            if x == len(free) or free[x] != free[x - 1] + 1:
                if x - start >= least:
                    heapq.heappush(heap, (start - x, i + free[start], j + free[start]))
                start = x
    return len(item_marked)


class Items:
    """Test items of one run length as a sorted list of seeds."""

    def __init__(self, ids: list, words: list[np.ndarray], least: int) -> None:
        self.ids, self.least = ids, least
        self.sizes = np.array([len(w) for w in words])
        seeds = [runs(w, least) for w in words]
        item = np.repeat(np.arange(len(words)), [len(s) for s in seeds])
        at = np.concatenate([np.arange(len(s)) for s in seeds])
        hashes = np.concatenate(seeds)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.at = hashes[order], item[order], at[order]
        self.sieve = np.zeros(1 << SIEVE, bool)
        self.sieve[self._slot(hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - SIEVE)).astype(np.int64)

    def search(self, words: np.ndarray, first: np.ndarray, coverage: float) -> Iterator[tuple[int, int, int]]:
        """``(document, item, words covered)`` for consecutive documents and the items they hold."""
        rolled = runs(words, self.least)
        at = np.flatnonzero(self.sieve[self._slot(rolled)])
        doc = np.searchsorted(first, at, "right") - 1
        whole = at + self.least <= first[doc + 1]
        at, doc = at[whole], doc[whole]
        low = np.searchsorted(self.hashes, rolled[at])
        count = np.searchsorted(self.hashes, rolled[at], "right") - low
        seed = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        doc, at, item, item_at = np.repeat(doc, count), np.repeat(at, count), self.item[seed], self.at[seed]
        order = np.lexsort((item, doc))
        doc, at, item, item_at = doc[order], at[order], item[order], item_at[order]
        cuts = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(item) != 0), [True]]))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True) if len(doc) else ():
            size = self.sizes[item[a]]
            if len(np.unique(item_at[a:b])) * self.least < coverage * size:
                continue
            n = covered(matches(item_at[a:b], at[a:b], self.least), self.least)
            if n >= coverage * size:
                yield int(doc[a]), int(item[a]), n


def _items(rows: list, least: int) -> list[Items]:
    """Items by the length of their runs; one shorter than ``least`` words must match whole."""
    words = hash_words(*text_bytes(pa.array([r.text for r in rows], pa.string())))
    by_length: dict[int, list] = {}
    for r, a, b in zip(rows, words.first[:-1], words.first[1:], strict=True):
        if b > a:
            by_length.setdefault(min(least, int(b - a)), []).append((r.item_id, words.hashes[a:b]))
    return [Items([i for i, _ in found], [w for _, w in found], k) for k, found in by_length.items()]


def leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
          coverage: float = COVERAGE, least: int = LEAST) -> DataFrame:
    """``(doc_id, item_id, words, covered, coverage)`` for every test item found in a document.

    ``items`` has ``item_id`` and ``text``. They go to the tasks in blocks of at most about
    ``ITEM_BYTES`` of text, and each block is held against all documents. Texts that are null
    or have no letter or digit match nothing; a document that occurs twice is reported twice.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), plain_words(F.col("text")).alias("text"))
    held = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-held // ITEM_BYTES) or 1
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), plain_words(F.col(text)).alias("text"))
    found = [texts.mapInArrow(_searcher(items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
                                        .collect(), coverage, least),
                              "doc_id long, item_id long, words long, covered long")
             for block in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.withColumn("coverage", F.col("covered") / F.col("words"))


def _searcher(rows: list, coverage: float, least: int):
    """A function that searches a task's documents for one block of items."""
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "item_id", "words", "covered")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _items(rows, least)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                words = hash_words(*text_bytes(part.column("text")))
                found = [(part.column("doc_id")[d].as_py(), items.ids[i], int(items.sizes[i]), n)
                         for items in held for d, i, n in items.search(words.hashes, words.first, coverage)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 4,
                    schema=schema)

    return search


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", coverage: float = COVERAGE,
                  least: int = LEAST) -> DataFrame:
    """The rows of the stored table ``docs`` in which no test item is found."""
    row = fresh_name(docs, "row")
    numbered = number_rows(docs, row)
    leaked = leaks(numbered, items, row, text, coverage, least).select(F.col("doc_id").alias(row)).distinct()
    return numbered.join(leaked, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
