"""Closeness centrality of all nodes of a directed graph at once, from sketches of who can be reached.

Each node holds a HyperLogLog sketch of the nodes within ``h`` hops. A round adds the sketches of
those it links to, which makes it the set within ``h + 1`` hops, so the growth of its estimated
size tells how many nodes lie at that distance. No large set is ever listed: a node costs a few
kilobytes however much it can reach, and there are as many rounds as the longest shortest path
has links.

Nodes are dealt into parts. The sketches of a part stay where they are, and parts only send each
other the registers that the last round changed. A register changes a few times in all, however
many rounds there are.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root, cut_lineage

#: Nodes in a part, on average.
PART = 1 << 11
#: Sets of so many nodes are listed and counted exactly.
LISTED = 256
#: Rounds from one checkpoint of the sketches to the next.
SAVED = 20
#: Entries that are handed on at once inside a task.
STEP = 1 << 22
#: A node's number is its part's number, then its row there in so many bits.
ROW_BITS = 20


class Part(NamedTuple):
    """The nodes of one part, by row, with their links and what is known of their reach."""

    number: int
    #: Links by the number of the node they lead to, and the rows they lead from.
    to: np.ndarray
    start: np.ndarray
    #: Rows and the parts that have links to them.
    read: np.ndarray
    reader: np.ndarray
    registers: np.ndarray
    #: Per row, how many registers are zero, and the sum of ``2 ** -value`` over the others.
    zeros: np.ndarray
    rest: np.ndarray
    #: The listed sets: a row, then a node's number; and which rows have one.
    members: np.ndarray
    listed: np.ndarray
    size: np.ndarray
    closeness: np.ndarray
    #: Places of registers and members that are new since the last round.
    changed: np.ndarray
    fresh: np.ndarray


def _hashed(numbers: np.ndarray) -> np.ndarray:
    """Spread node numbers evenly over 64 bits."""
    h = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _first(lg_registers: int, rows: Iterable[tuple]) -> Iterator[Part]:
    """One part, empty if there are no rows, in which each node knows itself."""
    rows = list(rows)
    table = np.array([r for _, r in rows], np.int64).reshape(-1, 3)
    nodes, links, readers = (table[table[:, 0] == kind, 1:] for kind in range(3))
    links, n = links[np.lexsort(links.T[::-1])], len(nodes)
    number = rows[0][0] if rows else 0
    row = np.arange(n)
    own = (number << ROW_BITS) + row
    h = _hashed(own)
    places = (row << lg_registers) + (h & np.uint64((1 << lg_registers) - 1)).astype(np.int64)
    # The place of the lowest bit that is set among the other bits; one is always set.
    bits = ((h >> np.uint64(lg_registers)) | np.uint64(1 << 50)).astype(np.int64)
    registers = np.zeros(n << lg_registers, np.uint8)
    registers[places] = 1 + np.log2(bits & -bits)
    members = (row << 2 * ROW_BITS) + own
    yield Part(number, links[:, 0], links[:, 1], readers[:, 0], readers[:, 1], registers, np.full(n, (1 << lg_registers) - 1.0),
               0.5 ** registers[places], members, np.ones(n, bool), np.ones(n), np.zeros(n), places, members)


def _news(lg_registers: int, part: Part) -> Iterator[tuple]:
    """What each part that has links to this one must know of the last round."""
    changed_row, fresh_row = part.changed >> lg_registers, part.fresh >> 2 * ROW_BITS
    for reader in np.unique(part.reader).tolist():
        wanted = np.zeros(len(part.size), bool)
        wanted[part.read[part.reader == reader]] = True
        places, fresh = part.changed[wanted[changed_row]], part.fresh[wanted[fresh_row]]
        if len(places) or len(fresh):
            # Steps between places are small numbers, which compress well byte by byte.
            steps = np.diff(places, prepend=0).astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()
            data = pickle.dumps((steps, part.registers[places].tobytes(), fresh))
            yield reader, (part.number, len(data), pa.compress(data, "zstd", asbytes=True))


def _handed(to: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a link and an entry of the row it leads to, some at a time; ``rows`` has the entries' rows in order."""
    begin = np.searchsorted(rows, to)
    count = np.searchsorted(rows, to, "right") - begin
    ends, at = np.cumsum(count), 0
    while at < len(to):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] - count[at] + STEP, "right")))
        n = count[at:end]
        link = np.repeat(np.arange(at, end), n)
        yield link, np.arange(len(link)) + np.repeat(begin[at:end] - (np.cumsum(n) - n), n)
        at = end


def _listed(part: Part, found: list[np.ndarray], members: np.ndarray) -> np.ndarray:
    """``members`` with what was found; sets that grow too large are given up.

    Of these, one member more than can be listed stays, which tells the nodes that link here to give up too.
    """
    members = np.unique(np.concatenate([members, *found]))
    row = members >> 2 * ROW_BITS
    part.listed[np.bincount(row, minlength=len(part.listed)) > LISTED] = False
    return members[np.arange(len(row)) - np.searchsorted(row, row) <= LISTED]


def _estimate(zeros: np.ndarray, rest: np.ndarray, registers: int) -> np.ndarray:
    """The sizes of sets by their sketches (Ertl's estimator, which needs no correction for small or large sets)."""
    x = zeros / registers
    total, weight = x.copy(), 1.0
    while np.any(x > 1e-20):
        x = x * x
        total += x * weight
        weight *= 2
    return registers**2 / (2 * math.log(2)) / (registers * total + rest)


def _round(lg_registers: int, hops: int, both: tuple[Part, list]) -> Part:
    """The part after it has read the news of one round."""
    part, inbox = both
    registers, members, found, held = part.registers.copy(), part.members, [], 0
    part = part._replace(listed=part.listed.copy())
    for _, (sender, size, data) in inbox:
        steps, values, fresh = pickle.loads(pa.decompress(data, size, "zstd", asbytes=True))
        places = np.cumsum(np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(4, -1).T).view(np.uint32).ravel(), dtype=np.int64)
        values = np.frombuffer(values, np.uint8)
        a, b = np.searchsorted(part.to, [sender << ROW_BITS, (sender + 1) << ROW_BITS])
        to, start = part.to[a:b] - (sender << ROW_BITS), part.start[a:b]
        for link, entry in _handed(to, places >> lg_registers):
            np.maximum.at(registers, (start[link] << lg_registers) + (places[entry] & ((1 << lg_registers) - 1)), values[entry])
        open_ = part.listed[start]
        to, start = to[open_], start[open_]
        for link, entry in _handed(to, fresh >> 2 * ROW_BITS):
            found.append((start[link] << 2 * ROW_BITS) + (fresh[entry] & ((1 << 2 * ROW_BITS) - 1)))
            held += len(link)
            if held > STEP:
                members, found, held = _listed(part, found, members), [], 0
    if found:
        members = _listed(part, found, members)
    fresh = np.setdiff1d(members, part.members, assume_unique=True)
    members = members[part.listed[members >> 2 * ROW_BITS]]

    n, changed = len(part.size), np.flatnonzero(registers != part.registers)
    row, old, new = changed >> lg_registers, part.registers[changed], registers[changed]
    zeros = part.zeros - np.bincount(row, old == 0, n)
    rest = part.rest + np.bincount(row, 0.5**new - np.where(old > 0, 0.5**old, 0), n)
    size = np.where(part.listed, np.bincount(members >> 2 * ROW_BITS, minlength=n),
                    np.maximum(part.size, _estimate(zeros, rest, 1 << lg_registers)))
    return part._replace(registers=registers, zeros=zeros, rest=rest, members=members, size=size,
                         closeness=part.closeness + (size - part.size) / hops, changed=changed, fresh=fresh)


def harmonic_closeness(nodes: DataFrame, edges: DataFrame, lg_registers: int = 12) -> DataFrame:
    """``(id, closeness)``: for every node the sum of ``1 / hops`` over all other nodes that it can reach.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst`` and leads from one to the other. Repeated
    edges and self-loops change nothing. The relative error is that of a sketch with ``2 **
    lg_registers`` registers (standard deviation 1.6% for 12); sets of a few hundred nodes are counted
    exactly, so a node that reaches no other has exactly 0.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    ids = cut_lineage(nodes.select("id").distinct())
    parts = ids.count() // PART + 1
    numbered = cut_lineage(ids.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(
        "row", F.row_number().over(Window.partitionBy("part").orderBy("id")) - 1))
    links = cut_lineage(edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
                        .join(numbered.select(F.col("id").alias("src"), F.col("part").alias("a"), F.col("row").alias("a_row")), "src")
                        .join(numbered.select(F.col("id").alias("dst"), F.col("part").alias("b"), F.col("row").alias("b_row")), "dst")
                        .select("a", "a_row", "b", "b_row"))
    rows = (numbered.select("part", F.lit(0), "row", F.lit(0))
            .union(links.select("a", F.lit(1), F.shiftleft("b", ROW_BITS) + F.col("b_row"), "a_row"))
            .union(links.select("b", F.lit(2), "b_row", "a").distinct()))
    state = (rows.rdd.map(lambda r: (r[0], tuple(r[1:]))).partitionBy(parts, int)
             .mapPartitions(partial(_first, lg_registers)).persist(StorageLevel.MEMORY_AND_DISK))
    hops, active = 0, True
    while active:
        hops += 1
        inbox = state.flatMap(partial(_news, lg_registers)).partitionBy(state.getNumPartitions(), int).glom()
        after = state.zip(inbox).map(partial(_round, lg_registers, hops)).persist(StorageLevel.MEMORY_AND_DISK)
        if hops % SAVED == 0:
            after.checkpoint()
        active = after.map(lambda part: len(part.changed) + len(part.fresh)).sum() > 0
        state.unpersist()
        state = after
    found = state.flatMap(lambda part: [(part.number, row, c) for row, c in enumerate(part.closeness.tolist())])
    result = cut_lineage(numbered.join(spark.createDataFrame(found, "part long, row int, closeness double"), ["part", "row"])
                         .select("id", "closeness"))
    state.unpersist()
    return result
