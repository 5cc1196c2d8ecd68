"""Session-level helpers: where jobs write, and lineage cuts.

Jobs never hard-code a scratch folder. Anything a job writes for its own use (a table
it returns, a checkpoint, a saved model) goes below the session's checkpoint folder,
which on a cluster is the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, configured from the session if needed.

    Order: the folder already set on the SparkContext; else ``spark.checkpoint.dir``
    from the session conf; else, on a local master only, a fresh temporary folder.
    A cluster session without ``spark.checkpoint.dir`` is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of job ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/kestrel/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the saved copy.

    Used by iterative jobs so that each round's plan starts from files, not from the
    whole chain of earlier rounds, and so that a lost executor costs one round at most.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table below the checkpoint folder and return it read back.

    For loops whose rounds join what earlier rounds left. A checkpoint keeps Spark's guess at the
    size of the frame it came from; guesses multiply at every join, so after some ten rounds they
    are numbers with millions of digits and planning takes longer than the work. A table has the size
    of its files, which also lets Spark broadcast it when it is small.
    """
    path = work_dir(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def at_least_partitions(spark: SparkSession, n: int) -> Iterator[None]:
    """Shuffle into ``n`` partitions or more inside the block, so that a task's share stays small however large the data.

    Only what runs inside the block is affected.
    """
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(max(n, int(usual))))
    try:
        yield
    finally:
        spark.conf.set(name, usual)
