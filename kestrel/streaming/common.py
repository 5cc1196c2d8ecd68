"""Shared streaming plumbing: output layout, run-to-completion, and tables kept as changes by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kestrel.session import checkpoint_root


def layout(spark, out_dir: str) -> dict[str, str]:
    """Paths used by a streaming job below ``out_dir``."""
    checkpoint_root(spark)
    out = out_dir.rstrip("/")
    return {"table": f"{out}/table", "checkpoint": f"{out}/checkpoint",
            "quarantine": f"{out}/quarantine", "quarantine_checkpoint": f"{out}/quarantine_checkpoint"}


def run_available(writer: DataStreamWriter, timeout_s: float | None = None) -> None:
    """Start the query, process every file available now, and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def keep_changes(path: str):
    """A ``foreachBatch`` function that writes the rows a batch changed to a folder of its own.

    Used with update output mode. Nothing written earlier is touched, so readers always find
    a whole table, and a batch that is repeated after a stop replaces only its own rows.
    """
    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={number}")

    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current table below ``path``: for every key the row of the last batch that changed it."""
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("last"))
            .select(*keys, *[F.col(f"last.{c}").alias(c) for c in values]))
