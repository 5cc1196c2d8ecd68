"""Packing of tokenised documents into sequences of fixed length, one pass and no shuffle.

Each task tokenises its documents and places them as they come, the longest of every thousand
first. It keeps a bounded number of unfinished sequences, filed by their free space in the
bits of one integer, so the fullest sequence that still takes a piece is found with a shift.
When too many are open, the fullest is closed.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

OPEN = 8192
ROWS = 1024

#: How byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """A fast encoder for a byte-level BPE file of the ``tokenizers`` library; its ids are the same.

    The file writes each byte as one printable character: itself, or the next free one from
    256 on. Ids rise in the order of the merges. The file's added tokens have
    their own ids where a text holds them, if they are allowed when encoding.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(path: str, text: str) -> list[int]:
    """The ids of a text. The fast encoder gives up on very long white space; the slower one takes over."""
    try:
        return encoder(path).encode(text, allowed_special="all")
    except ValueError:
        return slow_encoder(path).encode(text, add_special_tokens=False).ids


@cache
def slow_encoder(path: str) -> Tokenizer:
    """The file's own tokenizer."""
    return Tokenizer.from_file(path)


class OpenSequences:
    """Unfinished sequences of ``size`` tokens, at most ``most`` of them."""

    def __init__(self, size: int, most: int) -> None:
        self.size, self.most = size, most
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.bits = self.open = self.started = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece: the fullest sequence that takes it, or a new one."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.started
            self.started += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.size - free


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
         size: int = 2048, end: int = 0, most_open: int = OPEN) -> DataFrame:
    """``(doc_id, piece, start, length, ids, sequence_id, offset)``, one row per piece.

    A document is its token ids followed by ``end``; a null or empty text is ``end`` alone.
    Only documents longer than ``size`` are cut, into pieces of ``size`` after a first one
    that may be shorter. ``ids`` holds little-endian unsigned 32-bit ids. ``start`` counts the
    document's ids before the piece, ``offset`` the ids before it in its sequence. Repeated
    rows are packed as often as they occur; columns other than the two named are not read.
    ``tokenizer`` is a path that every executor can open.
    """
    path = tokenizer or default_tokenizer()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary()), ("task", pa.int64()),
                        ("sequence", pa.int64()), ("offset", pa.int64())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(size, most_open)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part, rows = batch.slice(at, ROWS), []
                for name, value, task in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    ids = np.array([*token_ids(path, value or ""), end], "<u4")
                    cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                    rows += [(name, piece, a, b - a, ids[a:b].tobytes(), task)
                             for piece, (a, b) in enumerate(pairwise(cuts))]
                rows.sort(key=lambda row: -row[3])
                rows = [(*row, *sequences.place(row[3])) for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.spark_partition_id().cast("long").alias("task"))
    packed = rows.mapInArrow(place, "doc_id long, piece int, start long, length long, ids binary, "
                                    "task long, sequence long, offset long")
    return packed.select("doc_id", "piece", "start", "length", "ids",
                         (F.shiftleft("task", 40) + F.col("sequence")).alias("sequence_id"), "offset")
