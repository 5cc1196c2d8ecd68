"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds 64 majority votes over the hashes of a text's word shingles. Two texts
are linked when their fingerprints differ in few bits, and linked texts form groups.

Links are found by the pigeonhole principle: with the 64 bits cut into ``b`` blocks, two
fingerprints that differ in at most ``d`` bits agree on at least ``b - d`` whole blocks. Each
distinct fingerprint is therefore filed under every choice of ``b - d`` blocks, and only
fingerprints filed together are compared. A drawer that gets crowded is filed again in the same
way by the bits that its fingerprints don't yet have in common, so the work stays in proportion
to the number of fingerprints however close together they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.frames import fresh_name, number_rows
from kestrel.operators.components import connected_components
from kestrel.session import cut_lineage

SEED = 42
PIECE = 1 << 20
DRAWER = 4096
#: Fingerprints are filed under so many blocks at once, of three more than may differ. Two of five
#: blocks are 25 bits, so a billion fingerprints are some thirty to a drawer.
SHARED_BLOCKS = 2


def _pieces(data: bytes) -> Iterator[bytes]:
    """Cut a text at white space into pieces of about ``PIECE`` bytes."""
    at = 0
    while at < len(data):
        end = at + PIECE
        while end < len(data) and data[end] not in b" \t\n\v\f\r":
            end += 1
        yield data[at:end]
        at = end


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text as an unsigned integer; 0 if it has no word."""
    votes, total, words = np.zeros(64, np.int64), 0, []
    for piece in _pieces((text or "").encode().lower()):
        words = (words[-(shingle - 1):] if shingle > 1 else []) + piece.split()
        n = len(words) - shingle + 1
        if n > 0:
            grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
            hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), "<u8", n)
            bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
            votes += bits.sum(0, dtype=np.int64)
            total += n
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str, name: str, shingle: int = 3) -> DataFrame:
    """Add the fingerprint of column ``text`` as a signed 64-bit column ``name``."""
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.withColumn(name, signed(F.col(text)))


def block_masks(held: int, distance: int) -> list[int]:
    """Bit masks, each holding more than ``held``, such that any two values that agree on ``held`` and are
    within ``distance`` bits agree under one of them."""
    free = [bit for bit in range(64) if not held >> bit & 1]
    blocks = distance + SHARED_BLOCKS
    parts = [sum(1 << bit for bit in free[len(free) * i // blocks: len(free) * (i + 1) // blocks]) for i in range(blocks)]
    return [held | sum(chosen) for chosen in combinations(parts, SHARED_BLOCKS)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def spanning_links(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect exactly the values joined by chains of steps within ``distance`` bits.

    Every value is met once, so there are fewer links than values however dense they lie.
    """
    rest = values
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            here = queue.pop()
            near = np.bitwise_count((rest ^ here).view(np.uint64)) <= distance
            found, rest = rest[near], rest[~near]
            queue.extend(found)
            yield from ((int(here), int(x)) for x in found)


def links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """``(src, dst)`` links that connect every two of the distinct ``fp`` within ``distance`` bits.

    Drawers of up to ``DRAWER`` values are each compared in one task. The values of a larger one are
    filed again under more bits; with few bits left to differ in, no drawer can be larger.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair for values in batch["values"]
                     for pair in spanning_links(np.asarray(values, np.int64), distance)]
            yield pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    spark, found = fingerprints.sparkSession, []
    rest, held = fingerprints.select("fp", F.lit(0).cast("long").alias("held")), [0]
    while held:
        masks = spark.createDataFrame([(h, _signed(m)) for h in held for m in block_masks(h % (1 << 64), distance)], "held long, mask long")
        filed = (rest.join(F.broadcast(masks), "held")
                 .select("fp", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key")))
        if found:  # several ways may have led to the same drawer
            filed = filed.distinct()
        crowded = cut_lineage(filed.groupBy("mask", "key").count().filter(F.col("count") > DRAWER).select("mask", "key"))
        held = [r.mask for r in crowded.select("mask").distinct().collect()]
        short = filed.join(crowded, ["mask", "key"], "left_anti") if held else filed
        drawers = short.groupBy("mask", "key").agg(F.collect_list("fp").alias("values")).filter(F.size("values") > 1)
        found.append(drawers.select("values").mapInPandas(compare, "src long, dst long"))
        if held:
            rest = cut_lineage(filed.join(crowded, ["mask", "key"], "left_semi").select("fp", F.col("mask").alias("held")))
    return reduce(DataFrame.unionByName, found).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """``(row, doc_id, fp, component_id, kept)`` for every row of the stored table ``docs``.

    ``component_id`` is the smallest doc_id that chains of links reach, the row's own
    included. One row of each group is ``kept``: the first that carries that id. A null or
    empty text has fingerprint 0 and is linked like any other. A null doc_id counts after all
    others, so ``component_id`` is null only where a whole group has none. ``row`` is the
    number that :func:`kestrel.llm.frames.number_rows` gives. Other columns are not read.
    """
    rows = number_rows(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "row")
    signed = cut_lineage(with_fingerprints(rows, "text", "fp", shingle).select("row", "doc_id", "fp"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first")
    classes = cut_lineage(signed.groupBy("fp").agg(first))
    found = cut_lineage(links(classes.select("fp"), distance))
    ends = found.select(F.explode(F.array("src", "dst")).alias("id"))
    groups = connected_components(ends, found).withColumnRenamed("id", "fp")
    grouped = classes.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = grouped.groupBy("component").agg(F.min("first").alias("least"))
    of_class = grouped.join(least, "component").select("fp", "least")
    return signed.join(of_class, "fp").select(
        "row", "doc_id", "fp", F.col("least.doc_id").alias("component_id"),
        (F.col("row") == F.col("least.row")).alias("kept"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                     distance: int = 3) -> DataFrame:
    """The rows of the stored table ``docs`` without near-duplicates: one row of each group."""
    row = fresh_name(docs, "row")
    dropped = near_duplicates(docs, doc_id, text, shingle, distance).filter(~F.col("kept"))
    return (number_rows(docs, row).join(dropped.select(F.col("row").alias(row)), row, "left_anti")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
