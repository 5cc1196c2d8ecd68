"""Streaming match jobs: players' total scores and playing sessions, kept current as match rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.matches import row_score
from kestrel.operators.sessions import GAP_MINUTES, plays, sessions
from kestrel.session import work_dir
from kestrel.sources import stream_table
from kestrel.streaming.common import keep_changes, latest_rows, layout, run_available


def match_stream_player_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """``(player_name, total_score, games)`` over all rows seen so far, updated per micro-batch."""
    paths = layout(spark, out_dir or work_dir(spark, "match_stream_player_scores"))
    stream = stream_table(spark, tables_dir, "match_stats", max_files_per_trigger)
    totals = row_score(stream).groupBy("player_name").agg(
        F.sum("score").alias("total_score"), F.count(F.lit(1)).alias("games"))
    run_available(totals.writeStream.outputMode("update")
                  .option("checkpointLocation", paths["checkpoint"])
                  .foreachBatch(keep_changes(paths["table"])))
    return latest_rows(spark, paths["table"], ["player_name"])


def player_sessions_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Every player's sessions over all rows seen so far, see :func:`kestrel.operators.sessions.sessions`.

    No watermark: a late row counts however late, and may join two sessions. Each micro-batch
    stores the sums of its own rows, which add up with those of earlier ones, then replaces all
    sessions of the players it names; nothing else is kept between batches. A batch repeated
    after a stop writes the same rows to the same folders again. Run a continued
    ``out_dir`` with the ``gap_minutes`` it began with.
    """
    paths = layout(spark, out_dir or work_dir(spark, "player_sessions_stream"))
    keep_plays, keep_sessions = keep_changes(f"{paths['table']}/plays"), keep_changes(f"{paths['table']}/sessions")

    def update(batch: DataFrame, number: int) -> None:
        keep_plays(plays(batch, gap_minutes), number)
        played = spark.read.parquet(f"{paths['table']}/plays").drop("batch")
        if number > 0:  # the first batch names every player there is
            named = spark.read.parquet(f"{paths['table']}/plays/batch={number}").select("player_name").distinct()
            played = played.join(named, "player_name", "left_semi")
        keep_sessions(sessions(played, gap_minutes), number)

    run_available(stream_table(spark, tables_dir, "match_stats", max_files_per_trigger).writeStream
                  .option("checkpointLocation", paths["checkpoint"]).foreachBatch(update))
    found = spark.read.parquet(f"{paths['table']}/sessions")
    return found.join(found.groupBy("player_name").agg(F.max("batch").alias("batch")), ["player_name", "batch"]).drop("batch")


PLAYER_SESSIONS_SQL = """
WITH scored AS (
    SELECT player_name, match_id, epoch_ms(try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')) AS ms,
           1000 - 10 * (CAST(team_placement AS BIGINT) - 1) + 50 * CAST(player_assists AS BIGINT)
           + 100 * CAST(player_kills AS BIGINT) + CAST(player_dmg AS BIGINT) AS score
    FROM match_stats WHERE player_name <> ''
),
breaks AS (
    SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY player_name ORDER BY ms) > 3600000, true) AS begins
    FROM scored WHERE ms IS NOT NULL
),
numbered AS (
    SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY player_name ORDER BY ms RANGE UNBOUNDED PRECEDING) AS session
    FROM breaks
)
SELECT player_name, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS last_match_start,
       count(DISTINCT match_id) AS matches, CAST(sum(score) AS BIGINT) AS total_score
FROM numbered GROUP BY player_name, session
"""
