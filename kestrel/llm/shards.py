"""Shards of near-equal bytes that keep similar rows together: a k-d tree over metadata.

The tree starts with all rows. Each leaf that is to hold several shards is cut at the weighted
median (by bytes) of the metadata column it spreads over most. Medians come from histograms:
every round sums bytes by slice of the range, for all leaves at once, and looks closer at the
slice that holds the median. Rows with equal metadata are told apart by their text's hash.

Copies of a text share one place, whatever their own metadata, so no cut parts them. Only groups
of copies that hold more than ``WHOLE`` of a shard are spread row by row, to keep sizes equal.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import cut_lineage

SLICES = 1024
NEAR = 5e-4
WHOLE = 0.01
RANGE_BITS = 20
TIE_BITS = 42


def coordinate(name: str, kind: str) -> Column:
    """A column as a number: dates and numbers as they are, anything else by its hash; null is 0."""
    column = F.col(f"`{name}`")
    if kind in ("timestamp", "date"):
        column = F.unix_timestamp(column)
    elif kind not in ("tinyint", "smallint", "int", "bigint", "float", "double") and not kind.startswith("decimal"):
        column = F.crc32(column.cast("string").cast("binary"))
    number = column.cast("double")
    return F.when(F.isnan(number), 0.0).otherwise(F.coalesce(number, F.lit(0.0)))


@dataclass
class Tree:
    """Cuts by node number; a leaf leads to itself."""

    shards: list[int]
    column: list[int] = field(default_factory=lambda: [0])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    right: list[int] = field(default_factory=lambda: [0])

    def split(self, node: int, column: int, cut: int) -> None:
        """Cut a leaf; the left part takes half of its shards, rounded down."""
        self.column[node], self.cut[node] = column, cut
        self.left[node], self.right[node] = len(self.shards), len(self.shards) + 1
        half = self.shards[node] // 2
        for shards in (half, self.shards[node] - half):
            self.left.append(len(self.shards))
            self.right.append(len(self.shards))
            self.shards.append(shards)
            self.column.append(0)
            self.cut.append(0)

    def leaves(self, node: int = 0) -> list[int]:
        """Leaf numbers from left to right."""
        found, rest = [], [node]
        while rest:
            node = rest.pop()
            if self.left[node] == node:
                found.append(node)
            else:
                rest += [self.right[node], self.left[node]]
        return found


def _at(values: list[int], index: Column) -> Column:
    return F.get(F.lit([int(v) for v in values]).cast("array<bigint>"), index.cast("int"))


def _position(column: Column) -> Column:
    """A row's place along one metadata column, ties included, as a single integer."""
    return F.shiftleft(F.get("along", column.cast("int")), TIE_BITS) + F.col("tie")


def _descend(rows: DataFrame, tree: Tree) -> DataFrame:
    """Move every row from the node it is in to that node's left or right part."""
    node = F.col("node")
    beyond = _position(_at(tree.column, node)) >= _at(tree.cut, node)
    return rows.withColumn("node", F.when(beyond, _at(tree.right, node)).otherwise(_at(tree.left, node)))


def _medians(rows: DataFrame, column: dict[int, int], wanted: dict[int, float], near: dict[int, float]) -> dict[int, int]:
    """For every node, the position that leaves about ``wanted`` bytes before it."""
    cuts: dict[int, int] = {}
    low, high = dict.fromkeys(column, 0), dict.fromkeys(column, (1 << (RANGE_BITS + TIE_BITS)) - 1)
    top = max(column) + 1
    while open_ := [n for n in column if n not in cuts]:
        def of(values: dict[int, int], fill: int) -> Column:
            return _at([values.get(n, fill) if n not in cuts else fill for n in range(top)], F.col("node"))

        width = {n: (high[n] - low[n]) // SLICES + 1 for n in open_}
        at = _position(of(column, 0))
        sliced = (rows.filter(F.col("node") < top).withColumn("at", at)
                  .filter((F.col("at") >= of(low, 1)) & (F.col("at") <= of(high, 0)))
                  .withColumn("slice", F.floor((F.col("at") - of(low, 1)) / of(width, 1)))
                  .groupBy("node", "slice")
                  .agg(F.sum("size").alias("size"), F.min("at").alias("least"), F.max("at").alias("most")))
        before = F.sum("size").over(Window.partitionBy("node").orderBy("slice")) - F.col("size")
        found = (sliced.withColumn("before", before)
                 .withColumn("wanted", F.get(F.lit([float(wanted.get(n, 0)) for n in range(top)]), F.col("node").cast("int")))
                 .filter((F.col("before") < F.col("wanted")) & (F.col("before") + F.col("size") >= F.col("wanted")))
                 .collect())
        for r in found:
            if r.size <= near[r.node] or r.least == r.most:
                cuts[r.node] = r.most + 1 if 2 * (r.wanted - r.before) > r.size else r.least
            else:
                low[r.node], high[r.node] = r.least, r.most
                wanted[r.node] -= r.before
    return cuts


def shard_rows(docs: DataFrame, along: list[str], shards: int | None = None, target_bytes: int | None = None,
               doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row, in shards of near-equal bytes.

    ``along`` names the metadata columns to cut along. Give the number of ``shards``, or the
    ``target_bytes`` that none should much exceed. ``size`` is the text's UTF-8 length plus 1
    (a null text has none), and ``slot`` numbers a shard's rows from 0 without gaps. Repeated
    rows are placed one by one.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    kinds = dict(docs.dtypes)
    rows = cut_lineage(docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), F.xxhash64(content).alias("copy"),
        F.array(*[coordinate(c, kinds[c]) for c in along]).alias("along"), F.monotonically_increasing_id().alias("row")))
    ends = rows.agg(F.sum("size").alias("total"), *[
        f(F.get("along", F.lit(i))).alias(f"{name}{i}")
        for i in range(len(along)) for name, f in (("low", F.min), ("high", F.max))]).first()
    total = ends.total or 0
    shards = shards or max(1, -(-total // (target_bytes or 1 << 30)))

    copies = (rows.groupBy("copy").agg(F.min("along").alias("common"), F.sum("size").alias("held"), F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1).drop("n"))
    rows = (rows.join(copies, "copy", "left").withColumn("along", F.coalesce("common", "along"))
            .withColumn("spread", F.coalesce(F.col("held") > WHOLE * total / shards, F.lit(False))))
    scaled = []
    for i in range(len(along)):
        low, high = ends[f"low{i}"] or 0.0, ends[f"high{i}"] or 0.0
        scaled.append(F.floor((F.get("along", F.lit(i)) - low) / ((high - low) or 1.0) * ((1 << RANGE_BITS) - 1)))
    half = TIE_BITS // 2
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "row"), 64 - half)
    whole = F.shiftrightunsigned("copy", 64 - TIE_BITS)
    tie = F.when(F.col("spread"), F.shiftleft(F.shiftrightunsigned("copy", 64 - half), half) + own).otherwise(whole)
    placed = cut_lineage(rows.select("row", "doc_id", "size", "text_crc32", F.array(*scaled).alias("along"), tie.alias("tie"),
                                     F.lit(0).cast("long").alias("node")))

    tree = Tree([int(shards)])
    while total and (open_ := [n for n in tree.leaves() if tree.shards[n] > 1]):
        widths = [F.max(F.get("along", F.lit(i))) - F.min(F.get("along", F.lit(i))) for i in range(len(along))]
        stats = {r.node: r for r in placed.groupBy("node").agg(
            F.sum("size").alias("size"), F.array(*widths).alias("widths")).collect()}
        held = {n: stats[n].size for n in open_ if n in stats}
        column = {n: max(range(len(along)), key=lambda i, n=n: stats[n].widths[i]) for n in held}
        wanted = {n: held[n] * (tree.shards[n] // 2) / tree.shards[n] for n in held}
        cuts = _medians(placed, column, wanted, {n: NEAR * held[n] for n in held}) if held else {}
        for n in open_:
            tree.split(n, column.get(n, 0), cuts.get(n, 0))
        placed = cut_lineage(_descend(placed, tree))

    number = [0] * len(tree.shards)
    for i, leaf in enumerate(tree.leaves()):
        number[leaf] = i
    sharded = (placed.withColumn("shard", _at(number, F.col("node")).cast("int"))
               .withColumn("part", F.shiftright("row", 33)))
    parts = sharded.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return (sharded.withColumn("within", within)
            .join(parts.select("shard", "part", earlier.alias("earlier")), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("within")).alias("slot")))
