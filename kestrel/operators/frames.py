"""Generic frame operators: casts, ranking and cached reuse."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import cut_lineage


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns in place without failing on bad text.

    Integer targets go through ``double`` first, so ``'12.7'`` becomes 12; text that does
    not parse becomes NULL instead of raising under ANSI mode.
    """
    out = {}
    for name, target in types.items():
        c = F.col(name)
        if target in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
            out[name] = c.try_cast("double").try_cast(target)
        else:
            out[name] = c.try_cast(target)
    return df.withColumns(out)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots when the input has fewer partitions than slots.

    For CPU-heavy per-row work on a table held in few files: a small table read as one
    split would otherwise run in one task. A large table already arrives in more splits
    than slots and is returned untouched, so no shuffle is added at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank`` column.

    ``order`` must be a total order (end it with a unique key) so the result is
    deterministic. With ``k`` set Spark plans a distributed take-ordered; the rank window
    then runs over at most ``k`` rows. ``k=None`` ranks the whole table with
    :func:`global_rank`.
    """
    if k is None:
        return global_rank(df, order, rank)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order``, with a 1-based ``rank``.

    Spark inserts a partial group limit before the shuffle, so a large group sends at most
    ``k`` rows per input partition to its final task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)


def index_rows(df: DataFrame, name: str) -> DataFrame:
    """Number the rows 1..n in their current order: partition by partition, row by row.

    Each row's id holds its partition index in the upper bits and its position in the
    partition in the lower 33 bits; the partition sizes (one row per partition) give each
    partition its offset. The numbered rows are checkpointed first, so offsets and
    positions come from the same partitioning even if a task is retried.
    """
    pid = F.spark_partition_id().cast("long")
    local = cut_lineage(df.withColumns({
        "_part": pid,
        "_local": F.monotonically_increasing_id() - F.shiftleft(pid, 33) + F.lit(1),
    }))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part").withColumn(
        name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
    return numbered.drop("_part", "_local", "_offset")


def global_rank(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Rank every row 1..n under a total ``order`` without moving all rows into one task.

    Rows are range-partitioned on the order and sorted inside each partition, then
    numbered with :func:`index_rows`.
    """
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return index_rows(ranged, rank).withColumn(rank, F.col(rank).cast("int"))


@contextlib.contextmanager
def cached_reuse(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` cached while several queries reuse it, then release it.

    The cache is filled on entry, so the first query does not pay for it. Results are
    the same as without the cache; a lost cached block is recomputed from the plan.
    """
    cached = df.persist(level)
    cached.count()
    try:
        yield cached
    finally:
        cached.unpersist()
