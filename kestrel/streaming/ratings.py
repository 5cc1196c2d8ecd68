"""Streaming rating jobs: live per-movie statistics and an incrementally built fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import epoch_seconds_to_timestamp
from kestrel.operators.ratings import FACT_COLUMNS, catalogue
from kestrel.session import work_dir
from kestrel.sources import read_table, stream_table
from kestrel.streaming.common import keep_changes, latest_rows, layout, run_available


def ratings_stream_item_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``(item_id, title, num_reviews, avg_rating)`` current while ratings arrive.

    Ratings stream in; movies and raters are static. Counts and rating sums per movie are
    the streaming state, so late or out-of-order ratings count like any other.
    """
    paths = layout(spark, out_dir or work_dir(spark, "ratings_stream_item_stats"))
    movies = read_table(spark, tables_dir, "movies").select("item_id", "title")
    users = read_table(spark, tables_dir, "raters").select("user_id")
    stream = stream_table(spark, tables_dir, "ratings", max_files_per_trigger)
    resolved = stream.join(users, "user_id", "left_semi").join(movies, "item_id")
    sums = resolved.groupBy("item_id", "title").agg(
        F.count(F.lit(1)).alias("num_reviews"), F.sum("rating").alias("rating_sum"))
    run_available(sums.writeStream.outputMode("update")
                  .option("checkpointLocation", paths["checkpoint"])
                  .foreachBatch(keep_changes(paths["table"])))
    return latest_rows(spark, paths["table"], ["item_id", "title"]).select(
        "item_id", "title", "num_reviews", (F.col("rating_sum") / F.col("num_reviews")).alias("avg_rating"))


def rating_facts_incremental(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly arriving ratings, resolved against movies and raters, to the fact table.

    The Parquet file sink records each committed batch in its log, so after a restart
    every input row is written exactly once.
    """
    paths = layout(spark, out_dir or work_dir(spark, "rating_facts_incremental"))
    items = catalogue(read_table(spark, tables_dir, "movies"))
    users = read_table(spark, tables_dir, "raters").select("user_id", "age", "gender", "occupation")
    stream = stream_table(spark, tables_dir, "ratings", max_files_per_trigger).select(
        "user_id", "item_id", "rating", epoch_seconds_to_timestamp("rated_at").alias("rated_at"))
    facts = stream.join(items, "item_id").join(users, "user_id").select(*FACT_COLUMNS)
    run_available(facts.writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", paths["checkpoint"]).option("path", paths["table"]))
    return spark.read.schema(facts.schema).parquet(paths["table"])
