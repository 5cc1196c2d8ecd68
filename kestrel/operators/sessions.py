"""Playing sessions: a player's matches that follow each other without a long break.

Rows are first summed per player, stretch of time and match. A stretch is as long as the longest
break allowed, so all of a player's rows in it belong to one session, and finding the breaks needs
one row per stretch: however often a player is named, no task sorts more rows than the log has
stretches. The sums can be added up in any order, which also serves rows that arrive late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import instant_millis
from kestrel.operators.matches import row_score

GAP_MINUTES = 60


def plays(matches: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``(player_name, stretch, match_id, first_ms, last_ms, score)`` with the sum of the rows' scores.

    Rows without a player's name, or whose ``date`` names no real time, are left out.
    """
    named = row_score(matches).withColumn("ms", instant_millis("date")).filter(
        (F.col("player_name") != "") & F.col("ms").isNotNull())
    stretch = F.floor(F.col("ms") / F.lit(max(1, gap_minutes * 60_000)))
    return named.groupBy("player_name", stretch.alias("stretch"), "match_id").agg(
        F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"), F.sum("score").alias("score"))


def sessions(played: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``(player_name, session_start, last_match_start, matches, total_score)`` from the rows of :func:`plays`.

    The rows may come from several parts of a log, each summed on its own.
    A session goes on while each match starts at most ``gap_minutes`` after the one before.
    ``matches`` counts distinct matches; ``total_score`` is NULL if no row has a score.
    """
    in_order = Window.partitionBy("player_name").orderBy("stretch")
    pause = F.col("first_ms") - F.lag("last_ms").over(in_order)
    begins = F.when(pause.isNull() | (pause > gap_minutes * 60_000), F.col("first_ms"))
    starts = (played.groupBy("player_name", "stretch").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
              .withColumn("begins", begins)
              .select("player_name", "stretch", F.last("begins", ignorenulls=True).over(in_order).alias("start_ms")))
    # A match counts once even where its rows lie in two stretches.
    by_match = (played.join(starts, ["player_name", "stretch"]).groupBy("player_name", "start_ms", "match_id")
                .agg(F.max("last_ms").alias("last_ms"), F.sum("score").alias("score")))
    return (by_match.groupBy("player_name", "start_ms")
            .agg(F.max("last_ms").alias("last_ms"), F.count("match_id").alias("matches"), F.sum("score").alias("total_score"))
            .select("player_name", F.timestamp_millis("start_ms").alias("session_start"),
                    F.timestamp_millis("last_ms").alias("last_match_start"), "matches", "total_score"))
