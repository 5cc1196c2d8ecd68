"""The tree of shared openings in many conversations: what is common, and what sharing it saves.

Every distinct sequence of first turns is a node. A running digest names it, so texts are
read once and never shuffled. A count-min sketch over all digests then tells which nodes may
have several conversations. It never counts too low: an estimate of one proves that a node has
a single one, and so has everything below it. Those tails, most of the tree, are written where
they are read. Only what may be shared is grouped exactly.

A node goes by its conversation of smallest id, its owner. The nodes that a conversation owns are
the end of its own path, so what a subtree adds up to is found without climbing the tree: each
conversation adds what it owns to all nodes above, in one grouping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.turns import content_digest, in_batches, joined_digests, rows_of
from kestrel.session import cut_lineage

ROOT = bytes(16)
SKETCH_ROWS = 2
#: Most counters in a row of the sketch: a task then holds 128 MB of them, and 16 MB are broadcast.
#: With more than about 30 million nodes more single ones are grouped than need be; nothing is lost.
MOST_COUNTERS = 1 << 26
PAGE = 1 << 15
IDS_BITS = 12


def _chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's path from the root, from turns in order."""
    def steps() -> Iterator[tuple]:
        for conv_id, turns in groupby(rows_of(batches), key=itemgetter(0)):
            depth, above, node, size = 0, None, ROOT, 0
            for _, position, digest, own_size in turns:
                if position is not None:
                    yield conv_id, depth, above, node, size, False
                    depth, above, size = depth + 1, node, own_size
                    node = hashlib.blake2b(node + digest, digest_size=16).digest()
            yield conv_id, depth, above, node, size, True

    yield from in_batches(steps(), pa.schema([
        ("conv_id", pa.int64()), ("depth", pa.int64()), ("above", pa.binary()), ("node", pa.binary()),
        ("size", pa.int64()), ("last", pa.bool_())]))


def paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, above, node, size, last)``: all nodes on each conversation's path.

    ``turns`` has ``conv_id``, ``position``, ``role`` and ``text``; ``size`` counts the bytes of the
    node's last text.
    """
    narrow = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "position", content_digest(F.col("role"), F.col("text")).alias("digest"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    ordered = narrow.repartition("conv_id").sortWithinPartitions("conv_id", "position", "digest")
    return ordered.mapInArrow(_chain, "conv_id long, depth long, above binary, node binary, size long, last boolean")


def _slots(nodes: Iterable[bytes], width: int) -> np.ndarray:
    """Each node's counter in every row of the sketch."""
    halves = np.frombuffer(b"".join(nodes), "<u8").reshape(-1, SKETCH_ROWS)
    return (halves % np.uint64(width)).astype(np.int64) + width * np.arange(SKETCH_ROWS)


def _count(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """One task's sketch: pages of counters that stop at two."""
    counts = np.zeros(SKETCH_ROWS * width, np.uint8)
    for batch in batches:
        slots, found = np.unique(_slots(batch.column(0).to_pylist(), width), return_counts=True)
        counts[slots] = np.minimum(counts[slots] + np.minimum(found, 2), 2)
    yield from _pages(counts)


def _pages(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    pages = counts.reshape(-1, PAGE)
    rows = ((int(i), np.packbits(pages[i] > 0).tobytes(), np.packbits(pages[i] > 1).tobytes())
            for i in np.flatnonzero(pages.any(1)))
    yield from in_batches(rows, pa.schema([("page", pa.int64()), ("once", pa.binary()), ("often", pa.binary())]))


def _add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the pages of many tasks; a task holds each of its pages once."""
    once, often = {}, {}
    for page, more_once, more_often in rows_of(batches):
        here, seen = np.frombuffer(more_once, np.uint8), once.get(page, np.uint8(0))
        often[page] = often.get(page, np.uint8(0)) | np.frombuffer(more_often, np.uint8) | (seen & here)
        once[page] = seen | here
    rows = ((page, bits.tobytes()) for page, bits in often.items() if bits.any())
    yield from in_batches(rows, pa.schema([("page", pa.int64()), ("often", pa.binary())]))


def maybe_shared(nodes: DataFrame, most: int = MOST_COUNTERS) -> partial:
    """A function of a digest column: whether the node may be on several paths of ``nodes``.

    The sketch grows with the number of nodes, to four counters each in every row, up to ``most``.
    """
    width = min(max(PAGE, 1 << (4 * nodes.count()).bit_length()), most)
    sketches = nodes.select("node").mapInArrow(partial(_count, width=width), "page long, once binary, often binary")
    added = sketches.repartition("page").mapInArrow(_add, "page long, often binary").collect()
    often = np.zeros(SKETCH_ROWS * width // 8, np.uint8)
    for page, bits in added:
        often[page * PAGE // 8: (page + 1) * PAGE // 8] = np.frombuffer(bits, np.uint8)

    @F.pandas_udf("boolean")
    def shared(digests: pd.Series) -> pd.Series:
        slots = _slots((d or ROOT for d in digests), width)
        hit = (often[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1
        return pd.Series(hit.all(1))

    return shared


def _ends(rows: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` of all nodes where conversations end.

    Ids are first joined in short pieces, so the many that end at one node meet as few rows.
    """
    pieces = (rows.filter("last").groupBy("node", F.shiftright("conv_id", IDS_BITS).alias("piece"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))
    return joined_digests(pieces.repartition("node").sortWithinPartitions("node", "piece"), "node", "ids", ",", "ends_sha256")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def prefix_tree(turns: DataFrame, most_counters: int = MOST_COUNTERS) -> DataFrame:
    """All nodes of the tree that the conversations in ``turns`` form, the root without turns included.

    ``turns`` has ``conv_id``, ``position``, ``role`` and ``text``; positions need not be
    gapless. A row without position is no turn, but says that its conversation exists. Null role
    and text count as empty, rows without ``conv_id`` are left out, a repeated row is a further
    turn, and turns at one position follow each other in a fixed order. No rows give no tree.

    Returns per node ``conv_id`` (its owner) and ``depth``, which together name it,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes from here down), ``saved_bytes`` (text that need not be stored or read again when all
    nodes from here down are kept once) and ``ends_sha256`` (digest of the ids of the
    conversations that end here, ascending and joined by commas).
    """
    rows = cut_lineage(paths(turns))
    shared = maybe_shared(rows, most_counters)
    split = rows.withColumn("many", shared("node")).withColumn("below_many", F.col("above").isNotNull() & shared("above"))
    tails = split.filter(~F.col("many") & ~F.col("below_many")).select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_bytes"),
        _digest(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise("")).alias("ends_sha256"))

    # The first node of a tail goes with the shared ones, as its parent is one of them.
    top = cut_lineage(split.filter(F.col("many") | F.col("below_many")).drop("above", "below_many"))
    groups = top.filter("many").groupBy("node").agg(
        F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n"), F.bool_and("last").alias("childless"))
    known = top.filter("many").join(groups, "node").unionByName(top.filter(~F.col("many")).withColumns({
        "owner": F.col("conv_id"), "n": F.lit(1).cast("long"), "childless": F.col("last")}))

    up = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    whole = up.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.col("owner") == F.col("conv_id")
    leaf = own & (~F.col("many") | (F.col("last") & F.col("childless")))
    shares = known.select(
        "node", "conv_id", "depth", F.when(own, F.lead("owner").over(up)).alias("parent"),
        F.when(F.col("many"), F.coalesce(F.lag(own).over(up), F.lit(False))).otherwise(~F.col("last")).cast("long").alias("child"),
        F.max(leaf).over(whole).cast("long").alias("leaf"),
        F.sum(F.when(own, (F.col("n") - 1) * F.col("size")).otherwise(0)).over(up).alias("saved"))
    nodes = shares.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.max("parent").alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_bytes"))
    named = nodes.join(_ends(top), "node", "left").drop("node").withColumn("ends_sha256", F.coalesce("ends_sha256", _digest(F.lit(""))))
    return named.unionByName(tails)
