"""Connected components of an undirected graph, by alternating large-star and small-star rounds.

The method (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) keeps
an edge set that has the same components as the input and rewires it towards the least
node of each component:

* large-star: every node links its larger neighbours to the least node of its closed
  neighbourhood;
* small-star: every node links itself and its smaller neighbours to the least of them.

When a large-star round followed by a small-star round changes nothing, every component is
a star around its least node. Each round is a grouping and a join (no pair of neighbours is
ever emitted), and its edge set is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smaller = _both_ways(edges).filter(F.col("v") < F.col("u"))
    least = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = smaller.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = least.select("u", F.col("m").alias("v"))
    return linked.unionByName(centre).filter(F.col("u") != F.col("v")).distinct()


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Whether two distinct edge sets are equal, in one job (their symmetric difference is empty)."""
    diff = (a.withColumn("_a", F.lit(True)).join(b.withColumn("_b", F.lit(True)), ["u", "v"], "full_outer")
            .filter(F.col("_a").isNull() | F.col("_b").isNull()))
    return diff.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the least id (in the column's own order) of each node's component.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst`` and is read without direction.
    Self-loops and parallel edges change nothing; a node without edges is its own component.
    The rounds always converge, in O(log² n) of them.
    """
    current = cut_lineage(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("v"), F.greatest("src", "dst").alias("u")).distinct()
        .select("u", "v"))
    while True:
        following = cut_lineage(_small_star(_large_star(current)))
        if _same(following, current):
            break
        current = following
    labels = _both_ways(current).groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("component"))
    return (nodes.select("id").distinct()
            .join(labels.withColumnRenamed("u", "id"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
