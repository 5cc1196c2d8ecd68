"""Whole Arrow batches of text as arrays of hashed words, without one Python object per word.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``; A-Z count as
a-z. Texts are read in blocks that fit a core's cache, so memory beside the text itself stays at
a few bytes per word however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Hashed words of consecutive texts: ``hashes[first[i]:first[i + 1]]`` belong to text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def blank(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 32) | (data - np.uint8(9) < 5)


def _blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes at text ends or white space into blocks of about ``BLOCK`` bytes."""
    at = 0
    while at < len(data):
        end = at + BLOCK
        if end >= len(data):
            end = len(data)
        else:
            step = 1 << 12
            text_end = int(offsets[np.searchsorted(offsets, end)])
            while end < text_end:
                gaps = np.flatnonzero(blank(data[end: min(end + step, text_end)]))
                if len(gaps):
                    end += int(gaps[0])
                    break
                end = min(end + step, text_end)
        yield at, end
        at = end


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash every word of the texts that ``offsets`` cut out of ``data``."""
    hashes, starts, ends = [], [], []
    for at, end in _blocks(data, offsets):
        part = data[at:end]
        word = ~blank(part)
        edge = np.zeros(len(part) + 1, bool)
        edge[offsets[np.searchsorted(offsets, at): np.searchsorted(offsets, end, "right")] - at] = True
        edge[0] = edge[-1] = True
        begins = word.copy()
        begins[1:] &= ~word[:-1] | edge[1:-1]
        closes = word.copy()
        closes[:-1] &= ~word[1:] | edge[1:-1]
        s, e = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        up, down = _tables(len(part) + 1)
        lower = part + ((part >= 65) & (part <= 90)) * np.uint8(32)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * down[s]))
        starts.append(s + at)
        ends.append(e + at)
    none = np.zeros(0, np.int64)
    starts = np.concatenate(starts or [none])
    return Words(np.concatenate(hashes or [none.astype(np.uint64)]), starts,
                 np.concatenate(ends or [none]), np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """One hash for each run of ``k`` consecutive words, in order (none if there are fewer)."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, k):
        out = out * np.uint64(_BASE) + hashes[j: j + n]
    return mix(out)
