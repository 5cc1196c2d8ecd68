"""Streaming review repair: records and quarantined lines appended as raw lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.reviews import repair_records
from kestrel.session import work_dir
from kestrel.sources import stream_table
from kestrel.streaming.common import layout, run_available


def review_stream_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Repair review lines as they arrive: records to ``<out>/table``, rejects to ``<out>/quarantine``.

    Repair is a per-line projection, so the two outputs are two stateless queries over
    the same source, each with its own checkpoint and an exactly-once file sink.
    """
    paths = layout(spark, out_dir or work_dir(spark, "review_stream_repair"))
    lines = stream_table(spark, tables_dir, "review_lines", max_files_per_trigger)
    records, rejects = repair_records(lines)
    run_available(records.writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", paths["checkpoint"]).option("path", paths["table"]))
    run_available(rejects.writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", paths["quarantine_checkpoint"]).option("path", paths["quarantine"]))
    return spark.read.schema(records.schema).parquet(paths["table"])
