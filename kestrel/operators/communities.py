"""Communities of an undirected weighted graph, by modularity.

Modularity compares the weight inside communities with what chance would put there. It is raised in two
ways, in turns, until neither helps: two communities merge, or one node moves to another community or
to one of its own. In each round all merges happen at once whose two sides are each other's best, and all
moves that are the best of both communities they touch. Such steps don't disturb each other, so each
raises modularity by exactly what was worked out for it. Ties go by id, so a graph always gives the
same communities.

Each round groups and joins links and labels; the links of a community are added up where they
are read, and nothing is gathered in one place.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import stored

#: Steps that raise modularity by less are not taken.
LEAST_GAIN = 1e-10
#: Links of the nodes that one task moves in turn, and how often it goes through them.
BLOCK, SWEEPS = 200_000, 50
#: The smallest part of all blocks that are tried at once: one in so many.
SMALLEST_PART = 16
#: Begins the name of a community that a node founds. Others are named after a member's id.
NEW = "\0"


def _merge_gain(weight: Column | int, degree: Column | int, other_degree: Column | int, total: int) -> Column | float:
    """What joining two groups adds to modularity, given the weight between them and their degrees."""
    return weight / total - degree * other_degree / (2.0 * total * total)


def _merge(links: DataFrame, labels: DataFrame, total: int) -> tuple[DataFrame, bool]:
    """Merge communities until no merge helps; also tells whether any did. ``links`` go both ways between nodes."""
    merged = False
    start = labels.select(F.col("id").alias("src"), F.col("community").alias("a"))
    end = labels.select(F.col("id").alias("dst"), F.col("community").alias("b"))
    between = links.join(start, "src").join(end, "dst").groupBy("a", "b").agg(F.sum("weight").alias("weight"))
    while True:
        # A community's links to itself stay among the pairs, as they count for its degree.
        between = stored(between)
        degrees = between.groupBy("a").agg(F.sum("weight").alias("degree"))
        gain = _merge_gain(F.col("weight"), F.col("degree"), F.col("other_degree"), total)
        best = (between.filter(F.col("a") != F.col("b")).join(degrees, "a")
                .join(degrees.select(F.col("a").alias("b"), F.col("degree").alias("other_degree")), "b")
                .withColumn("gain", gain).filter(F.col("gain") > LEAST_GAIN)
                .groupBy("a").agg(F.min(F.struct((-F.col("gain")).alias("loss"), F.least("a", "b").alias("to"),
                                                 F.greatest("a", "b").alias("gone"))).alias("best")))
        merges = stored(best.groupBy("best.to", "best.gone").agg(F.count(F.lit(1)).alias("sides"))
                             .filter(F.col("sides") == 2).select("to", "gone"))
        if merges.isEmpty():
            return labels, merged
        merged = True
        labels = stored(_renamed(labels, "community", merges))
        between = _renamed(_renamed(between, "a", merges), "b", merges).groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _renamed(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """``df`` with the merged communities in ``column`` under their new name."""
    names = merges.select(F.col("gone").alias(column), "to")
    return df.join(names, column, "left").withColumn(column, F.coalesce("to", column)).drop("to")


def _by_least_id(labels: DataFrame) -> DataFrame:
    """Name every community after its least id."""
    names = labels.groupBy("community").agg(F.min("id").alias("least"))
    return labels.join(names, "community").select("id", F.col("least").alias("community"), "degree")


def _surroundings(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, community, weight, home, degree)``: how each node is linked to each community near it, its own in any case."""
    near = links.join(labels.select(F.col("id").alias("dst"), "community"), "dst").select(F.col("src").alias("id"), "community", "weight")
    own = labels.select("id", "community", F.lit(0).alias("weight"))
    return stored(near.unionByName(own).groupBy("id", "community").agg(F.sum("weight").alias("weight"))
                       .join(labels.select("id", F.col("community").alias("home"), "degree"), "id"))


def _modularity(near: DataFrame, total: int) -> float:
    """The modularity of the communities that nodes are in now."""
    own = near.filter(F.col("community") == F.col("home")).groupBy("home").agg(
        F.sum("weight").alias("inside"), F.sum("degree").alias("size"))
    return own.agg(F.sum(F.col("inside") / (2.0 * total) - F.pow(F.col("size") / (2.0 * total), 2))).first()[0]


def _best_moves(near: DataFrame, total: int) -> DataFrame:
    """``(id, home, community, loss)``: each node's best move, if any helps; ``community`` is null for one of its own."""
    sizes = near.filter(F.col("community") == F.col("home")).groupBy("home").agg(F.sum("degree").alias("size"))
    home_sizes = sizes.withColumnRenamed("size", "home_size")
    # What a node would lose by leaving: its links to the others at home, less what chance gives.
    rest = F.col("home_size") - F.col("degree")
    held = near.filter(F.col("community") == F.col("home")).join(home_sizes, "home").select(
        "id", "home", _merge_gain(F.col("weight"), F.col("degree"), rest, total).alias("held"), (rest > 0).alias("others"))
    joined = (near.filter(F.col("community") != F.col("home")).drop("home").join(held, "id")
              .join(sizes.withColumnRenamed("home", "community"), "community").select(
                  "id", "home", "community", (F.col("held") - _merge_gain(F.col("weight"), F.col("degree"), F.col("size"), total)).alias("loss")))
    alone = held.filter("others").select("id", "home", F.lit(None).cast("string").alias("community"), F.col("held").alias("loss"))
    return (joined.unionByName(alone).filter(F.col("loss") < -LEAST_GAIN).groupBy("id", "home")
            .agg(F.min(F.struct("loss", "community")).alias("best")).select("id", "home", "best.community", "best.loss"))


def _undisturbed(moves: DataFrame) -> DataFrame:
    """The moves that are the best of every community they touch."""
    touched = moves.select("id", "community", "loss", F.explode(F.array_compact(F.array("home", "community"))).alias("touched"))
    first = touched.groupBy("touched").agg(F.min(F.struct("loss", "id", "community")).alias("first")).select("first.*")
    return (first.groupBy("id", "community").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") == F.when(F.col("community").isNull(), 1).otherwise(2)).select("id", "community"))


def _sweep(rows: pd.DataFrame) -> pd.DataFrame:
    """Move the nodes of one block in turn until none of them gains, as if all others stood still."""
    total = int(rows["total"].iloc[0])
    label = dict(zip(rows["dst"], rows["community"], strict=True)) | dict(zip(rows["src"], rows["home"], strict=True))
    size = dict(zip(rows["community"], rows["size"], strict=True)) | dict(zip(rows["home"], rows["home_size"], strict=True))
    degree = dict(zip(rows["src"], rows["degree"], strict=True))
    links: dict = {node: [] for node in sorted(degree)}
    for src, dst, weight in zip(rows["src"], rows["dst"], rows["weight"], strict=True):
        links[src].append((dst, weight))
    for _ in range(SWEEPS):
        settled = True
        for node, near in links.items():
            own, home = degree[node], label[node]
            size[home] -= own
            weights = {home: 0}
            for other, weight in near:
                weights[label[other]] = weights.get(label[other], 0) + weight
            gains = {c: _merge_gain(w, own, size[c], total) for c, w in weights.items()}
            best = min(gains, key=lambda c: (-gains[c], c))
            if max(gains[best], 0) > gains[home] + LEAST_GAIN:
                home, settled = best if gains[best] >= 0 else NEW + node, False
            label[node], size[home] = home, size.get(home, 0) + own
        if settled:
            break
    return pd.DataFrame({"id": list(links), "to": [label[node] for node in links]})


def _moved(labels: DataFrame, moves: DataFrame) -> DataFrame:
    """``labels`` after ``(id, to)`` moves."""
    return stored(_by_least_id(labels.join(moves, "id", "left").select("id", F.coalesce("to", "community").alias("community"), "degree")))


def _rough_moves(links: DataFrame, labels: DataFrame, total: int) -> DataFrame:
    """Raise modularity as far as blocks of nodes can that are worked on side by side.

    Where blocks get in each other's way and modularity does not rise, all go back and only a part of
    them, another each time, moves at once.
    """
    blocks = -(-links.count() // BLOCK)
    reached, parts, tries = _modularity(_surroundings(links, labels), total), 1, 0
    while True:
        sizes = labels.groupBy("community").agg(F.sum("degree").alias("size"))
        known = labels.join(sizes, "community")
        block = F.pmod(F.xxhash64("src"), F.lit(blocks))
        rows = (links.filter((block + tries) % parts == 0)
                .join(known.select(F.col("id").alias("src"), F.col("community").alias("home"), F.col("size").alias("home_size"), "degree"), "src")
                .join(known.select(F.col("id").alias("dst"), "community", "size"), "dst").withColumns({"total": F.lit(total), "block": block}))
        tried = _moved(labels, rows.groupBy("block").applyInPandas(_sweep, "id string, to string"))
        found = _modularity(_surroundings(links, tried), total)
        tries += 1
        if found > reached + LEAST_GAIN:
            labels, reached = tried, found
        elif 2 * parts > min(blocks, SMALLEST_PART):
            return labels
        else:
            parts *= 2


def _move(links: DataFrame, labels: DataFrame, total: int) -> DataFrame:
    """Move single nodes until no move helps."""
    labels = _rough_moves(links, labels, total)
    while True:
        moves = stored(_best_moves(_surroundings(links, labels), total))
        if moves.isEmpty():
            return labels
        labels = _moved(labels, _undisturbed(moves).select("id", F.coalesce("community", F.concat(F.lit(NEW), "id")).alias("to")))


def communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, community)``: the least id of each node's community.

    ``nodes`` has ``id``, a string; ``edges`` has ``src``, ``dst`` and a positive whole ``weight`` and is read
    without direction, parallel ones adding up. Self-loops don't count. A node without links is alone.
    """
    kept = edges.filter(F.col("src") != F.col("dst"))
    ends = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = stored(kept.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
                        .agg(F.sum("weight").alias("weight")).select("weight", F.inline(ends)))
    degrees = links.groupBy("src").agg(F.sum("weight").alias("degree"))
    labels = stored(degrees.select(F.col("src").alias("id"), F.col("src").alias("community"), "degree"))
    total = (labels.agg(F.sum("degree")).first()[0] or 0) // 2
    changed = total > 0
    while changed:
        labels = _move(links, labels, total)
        labels, changed = _merge(links, labels, total)
    return (nodes.select("id").distinct().join(labels.select("id", "community"), "id", "left")
            .select("id", F.coalesce("community", "id").alias("community")))
