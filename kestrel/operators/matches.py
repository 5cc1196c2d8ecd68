"""Match logs: per-player kills, activity and composite score.

A player is identified by name only; rows with no name form one NULL group. Every
aggregate is a single grouping that Spark splits into a map-side partial and a final
step, so the player holding a tenth of all rows is pre-aggregated in every task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import instant_millis, match_score
from kestrel.operators.frames import top_k


def row_score(df: DataFrame) -> DataFrame:
    """Adds ``score``: placement points + 50 per assist + 100 per kill + damage (NULL if any is NULL)."""
    return df.withColumn(
        "score", match_score("team_placement", "player_assists", "player_kills", "player_dmg"))


def match_row_scores(matches: DataFrame) -> DataFrame:
    """``(match_id, player_name, team_placement, score)`` for every row, repeats included."""
    return row_score(matches).select("match_id", "player_name", "team_placement", "score")


def valid_player_rows(matches: DataFrame) -> DataFrame:
    """Rows with a non-empty player name, or with some walked distance."""
    named = F.col("player_name").isNotNull() & (F.col("player_name") != "")
    walked = F.col("player_dist_walk") > 0
    return matches.filter(F.coalesce(named, F.lit(False)) | F.coalesce(walked, F.lit(False)))


def player_kill_pairs(matches: DataFrame) -> DataFrame:
    """Distinct ``(player_name, player_kills)``; NULL is a value of its own."""
    return matches.select("player_name", "player_kills").distinct()


def player_mean_kills(matches: DataFrame) -> DataFrame:
    """``(player_name, mean_kills, games)``: games counts rows, the mean skips NULL kills."""
    return matches.groupBy("player_name").agg(
        F.avg("player_kills").alias("mean_kills"), F.count(F.lit(1)).alias("games"))


def frequent_players(matches: DataFrame, min_games: int = 4) -> DataFrame:
    """``(player_name, games)`` of players with at least ``min_games`` rows."""
    return (matches.groupBy("player_name").agg(F.count(F.lit(1)).alias("games"))
            .filter(F.col("games") >= min_games))


def player_total_score(matches: DataFrame) -> DataFrame:
    """``(player_name, total_score, games)``: the sum of non-NULL row scores and the row count."""
    return row_score(matches).groupBy("player_name").agg(
        F.sum("score").alias("total_score"), F.count(F.lit(1)).alias("games"))


def top_players(matches: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` players with the highest mean kills, NULL means last, ties by name (NULL last)."""
    order = [F.col("mean_kills").desc_nulls_last(), F.col("player_name").asc_nulls_last()]
    return top_k(player_mean_kills(matches), order, k).select("rank", "player_name", "mean_kills")


def top_players_min_games(matches: DataFrame, min_games: int = 4, k: int | None = 10) -> DataFrame:
    """As :func:`top_players` among players with at least ``min_games`` rows."""
    order = [F.col("mean_kills").desc_nulls_last(), F.col("player_name").asc_nulls_last()]
    stats = player_mean_kills(matches).filter(F.col("games") >= min_games)
    return top_k(stats, order, k).select("rank", "player_name", "mean_kills", "games")


def top_players_by_score(matches: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` players with the highest total score, NULL totals last, ties by name (NULL last)."""
    order = [F.col("total_score").desc_nulls_last(), F.col("player_name").asc_nulls_last()]
    return top_k(player_total_score(matches), order, k).select("rank", "player_name", "total_score", "games")


def approx_distinct_players_by_mode(matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(match_mode, approx_players)``: a HyperLogLog++ estimate of distinct named players per mode."""
    est = matches.groupBy("match_mode").agg(F.approx_count_distinct("player_name", rsd).alias("approx_players"))
    return est.select("match_mode", F.col("approx_players").cast("double"))


def match_score_ranks(matches: DataFrame) -> DataFrame:
    """``(match_id, player_name, team_placement, score, score_rank)`` for every row.

    ``score_rank`` is the rank of the row's composite score within its match (1 = best,
    equal scores share a rank, NULL scores last). A match holds at most its game's
    players, so each window group is small however large the log is.
    """
    w = Window.partitionBy("match_id").orderBy(F.col("score").desc_nulls_last())
    return match_row_scores(matches).withColumn("score_rank", F.rank().over(w).cast("int"))


def player_form(matches: DataFrame, days: int = 7) -> DataFrame:
    """``(player_name, day, games, day_mean_score, week_mean_score)`` for every day on which a player played.

    Days are those of UTC. The second mean is over all rows of the ``days`` calendar days up to and
    including this one. Rows are summed per player and day first, so a player's window holds one row
    per day however many matches they play. Rows whose ``date`` names no real time are left out.
    """
    day = F.floor(instant_millis("date") / 86_400_000)
    daily = (row_score(matches).withColumn("day", day).filter(F.col("day").isNotNull()).groupBy("player_name", "day")
             .agg(F.count(F.lit(1)).alias("games"), F.sum("score").alias("s"), F.count("score").alias("n")))
    week = Window.partitionBy("player_name").orderBy("day").rangeBetween(1 - days, 0)
    return daily.select(
        "player_name", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "games",
        F.try_divide("s", "n").alias("day_mean_score"),
        F.try_divide(F.sum("s").over(week), F.sum("n").over(week)).alias("week_mean_score"))
