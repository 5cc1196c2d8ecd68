"""Streaming trip jobs: hourly counts per start station, and a de-duplicated ride table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.functions import millis_to_ntz, wall_clock_millis
from kestrel.session import work_dir
from kestrel.sources import stream_table
from kestrel.streaming.common import keep_changes, latest_rows, layout, run_available

_HOUR_MS = 3_600_000


def trips_stream_station_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """``(station_id, hour_start, trips)`` counted as trip records arrive.

    No watermark: a record arriving late still counts towards its hour, so the counts are
    kept as state. Each micro-batch writes only the hours it changed.
    """
    paths = layout(spark, out_dir or work_dir(spark, "trips_stream_station_hourly"))
    stream = stream_table(spark, tables_dir, "trips", max_files_per_trigger)
    ms = wall_clock_millis("started_at")
    hourly = (stream.select(F.col("start_station_id").alias("station_id"),
                            millis_to_ntz(F.floor(ms / _HOUR_MS) * _HOUR_MS).alias("hour_start"))
              .filter(F.col("station_id").isNotNull() & F.col("hour_start").isNotNull())
              .groupBy("station_id", "hour_start").agg(F.count(F.lit(1)).alias("trips")))
    run_available(hourly.writeStream.outputMode("update")
                  .option("checkpointLocation", paths["checkpoint"])
                  .foreachBatch(keep_changes(paths["table"])))
    return latest_rows(spark, paths["table"], ["station_id", "hour_start"])


def trips_stream_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each ride once to the ride table; a ride id seen again is a repeated delivery.

    The seen ride ids are the query's state (kept in the checkpoint), and the file sink's
    log makes every append exactly-once across restarts.
    """
    paths = layout(spark, out_dir or work_dir(spark, "trips_stream_dedup"))
    stream = stream_table(spark, tables_dir, "trips", max_files_per_trigger)
    run_available(stream.dropDuplicates(["ride_id"]).writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", paths["checkpoint"]).option("path", paths["table"]))
    return spark.read.schema(schemas.TRIPS).parquet(paths["table"])


TRIPS_STREAM_STATION_HOURLY_SQL = """
SELECT start_station_id AS station_id, date_trunc('hour', try_strptime(started_at, '%Y-%m-%d %H:%M:%S')) AS hour_start,
       count(*) AS trips
FROM trips
WHERE start_station_id IS NOT NULL AND try_strptime(started_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2
"""

TRIPS_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM trips"
