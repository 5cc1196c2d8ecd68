"""PageRank over a directed multigraph, with dangling nodes spreading their rank evenly.

``pr(v) = (1 - d) / N + d · (sum over edges u->v of pr(u) · w(u,v) / out(u) + D / N)``
where ``out(u)`` is the total weight leaving ``u`` and ``D`` the rank held by nodes with
no out-edge. This is the power iteration of a column-stochastic matrix, so ranks keep
summing to one and the error shrinks by ``d · |λ2|`` per round (often far below ``d``).

A round is one join of the ranks with the edge shares and one grouping, materialised in
the checkpoint folder. One small aggregate per round returns the two numbers the client
needs: the dangling mass for the next round and how far the ranks moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import cut_lineage


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-6,
             max_rounds: int = 1000) -> DataFrame:
    """``(id, pagerank)`` with ranks summing to 1, each within about ``rel_tol`` (relative) of the fixed point.

    Raises ``RuntimeError`` when ``max_rounds`` do not reach that.

    ``nodes`` has ``id``; ``edges`` has ``src``, ``dst`` and a positive ``weight`` (use the
    edge multiplicity for a multigraph). Edge endpoints missing from ``nodes`` are ignored.
    """
    ids = cut_lineage(nodes.select("id").distinct())
    n = ids.count()
    if n == 0:
        return ids.withColumn("pagerank", F.lit(None).cast("double"))
    pairs = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    pairs = pairs.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    out = pairs.groupBy("src").agg(F.sum("w").alias("out"))
    share = cut_lineage(pairs.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")))
    has_out = cut_lineage(ids.join(out.select(F.col("src").alias("id")), "id", "left_semi")
                          .select("id", F.lit(True).alias("has_out")))
    teleport = (1.0 - damping) / n
    # Moves shrink by d a round, so what is still to come is about d / (1 - d) times the last
    # move. Moves are compared with the ranks themselves, whatever the number of nodes.
    tol = rel_tol * (1.0 - damping) / damping
    rank = cut_lineage(ids.select("id", F.lit(1.0 / n).alias("pr")))
    previous = None
    for _ in range(max_rounds):
        step = rank.join(has_out, "id", "left")
        if previous is not None:
            step = step.join(previous.withColumnRenamed("pr", "old"), "id")
            moved_expr = F.max(F.abs(F.col("pr") - F.col("old")) / F.col("pr"))
        else:
            moved_expr = F.lit(None).cast("double")
        stats = step.agg(F.sum(F.when(F.col("has_out").isNull(), F.col("pr"))).alias("dangling"),
                         moved_expr.alias("moved")).first()
        if stats["moved"] is not None and stats["moved"] <= tol:
            return rank.select("id", F.col("pr").alias("pagerank"))
        spread = teleport + damping * (stats["dangling"] or 0.0) / n
        flow = (rank.join(share, rank["id"] == share["src"])
                .select(F.col("dst").alias("id"), (F.col("pr") * F.col("p")).alias("flow")))
        new = (flow.unionByName(ids.select("id", F.lit(0.0).alias("flow"))).groupBy("id")
               .agg(F.sum("flow").alias("flow"))
               .select("id", (F.lit(spread) + F.lit(damping) * F.col("flow")).alias("pr")))
        previous, rank = rank, cut_lineage(new)
    raise RuntimeError(f"ranks still move after {max_rounds} rounds")
