"""Match-log jobs over the ``match_stats`` table."""

from __future__ import annotations

from contextlib import nullcontext
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import matches as ops
from kestrel.operators.frames import cached_reuse, cast_columns
from kestrel.session import cut_lineage
from kestrel.sources import read_table
from kestrel.sources.files import scan_csv_header

# Columns the scores and means read; cast once on load (a no-op on typed Parquet).
NUMERIC_COLUMNS = {"player_assists": "int", "player_dmg": "int", "player_kills": "int", "team_placement": "int"}


def load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match log, read by column name, with the scored columns cast to integers."""
    return cast_columns(read_table(spark, tables_dir, "match_stats"), NUMERIC_COLUMNS)


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """A match-log CSV with a header: every column text, the scored columns and the walked
    distance cast by name (bad text becomes NULL)."""
    return cast_columns(scan_csv_header(spark, path), {**NUMERIC_COLUMNS, "player_dist_walk": "double"})


def player_kill_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct player and kill-count pairs."""
    return ops.player_kill_pairs(load(spark, tables_dir))


def player_mean_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean kills and games of every player."""
    return ops.player_mean_kills(load(spark, tables_dir))


def frequent_players(spark: SparkSession, tables_dir: str, min_games: int = 4) -> DataFrame:
    """Players with at least ``min_games`` rows."""
    return ops.frequent_players(load(spark, tables_dir), min_games)


def player_total_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total composite score and games of every player."""
    return ops.player_total_score(load(spark, tables_dir))


def top_players(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The players with the highest mean kills."""
    return ops.top_players(load(spark, tables_dir), k)


def valid_player_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rows showing an identifiable or active player."""
    return ops.valid_player_rows(read_table(spark, tables_dir, "match_stats"))


def match_row_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite score of every player in every match."""
    return ops.match_row_scores(load(spark, tables_dir))


def top_players_by_score(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The players with the highest total score."""
    return ops.top_players_by_score(load(spark, tables_dir), k)


def top_players_min_games(spark: SparkSession, tables_dir: str, min_games: int = 4, k: int = 10) -> DataFrame:
    """The players with the highest mean kills among those with enough games."""
    return ops.top_players_min_games(load(spark, tables_dir), min_games, k)


def approx_distinct_players_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per game mode (1% standard error)."""
    return ops.approx_distinct_players_by_mode(load(spark, tables_dir))


def match_score_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's composite score and its rank within the match."""
    return ops.match_score_ranks(load(spark, tables_dir))


def player_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's mean score per day beside that of the week up to it."""
    return ops.player_form(load(spark, tables_dir))


def repeated_queries(spark: SparkSession, tables_dir: str, rounds: int = 3, cached: bool = True) -> DataFrame:
    """Ask one loaded log the same questions ``rounds`` times: the best ten, and how many kill pairs.

    With ``cached`` the log's two used columns stay in memory (spilling to disk) for all
    rounds and are released after the last. One row per round and rank; caching never
    changes them.
    """
    log = load(spark, tables_dir).select("player_name", "player_kills")
    with cached_reuse(log, StorageLevel.MEMORY_AND_DISK) if cached else nullcontext(log) as kept:
        answers = []
        for number in range(1, rounds + 1):
            pairs = ops.player_kill_pairs(kept).count()
            answers.append(cut_lineage(ops.top_players(kept).select(
                F.lit(number).alias("round"), "rank", "player_name", "mean_kills", F.lit(pairs).cast("long").alias("kill_pairs"))))
    return reduce(DataFrame.unionByName, answers)


_SCORE = ("(1000 - 10 * (CAST(team_placement AS BIGINT) - 1) + 50 * CAST(player_assists AS BIGINT) "
          "+ 100 * CAST(player_kills AS BIGINT) + CAST(player_dmg AS BIGINT))")

PLAYER_KILL_PAIRS_SQL = "SELECT DISTINCT player_name, player_kills FROM match_stats"

PLAYER_MEAN_KILLS_SQL = """
SELECT player_name, avg(player_kills) AS mean_kills, count(*) AS games FROM match_stats GROUP BY player_name
"""

FREQUENT_PLAYERS_SQL = """
SELECT player_name, count(*) AS games FROM match_stats GROUP BY player_name HAVING count(*) >= 4
"""

PLAYER_TOTAL_SCORE_SQL = f"""
SELECT player_name, CAST(sum({_SCORE}) AS BIGINT) AS total_score, count(*) AS games
FROM match_stats GROUP BY player_name
"""

TOP_PLAYERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mean_kills DESC NULLS LAST, player_name ASC NULLS LAST) AS INTEGER) AS rank,
       player_name, mean_kills
FROM (SELECT player_name, avg(player_kills) AS mean_kills FROM match_stats GROUP BY player_name) s
ORDER BY mean_kills DESC NULLS LAST, player_name ASC NULLS LAST LIMIT 10
"""

VALID_PLAYER_ROWS_SQL = """
SELECT * FROM match_stats
WHERE coalesce(player_name IS NOT NULL AND player_name <> '', false) OR coalesce(player_dist_walk > 0, false)
"""

MATCH_ROW_SCORES_SQL = f"SELECT match_id, player_name, team_placement, {_SCORE} AS score FROM match_stats"

TOP_PLAYERS_BY_SCORE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_score DESC NULLS LAST, player_name ASC NULLS LAST) AS INTEGER) AS rank,
       player_name, total_score, games
FROM ({PLAYER_TOTAL_SCORE_SQL}) s ORDER BY total_score DESC NULLS LAST, player_name ASC NULLS LAST LIMIT 10
"""

TOP_PLAYERS_MIN_GAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mean_kills DESC NULLS LAST, player_name ASC NULLS LAST) AS INTEGER) AS rank,
       player_name, mean_kills, games
FROM (SELECT player_name, avg(player_kills) AS mean_kills, count(*) AS games FROM match_stats GROUP BY player_name) s
WHERE games >= 4 ORDER BY mean_kills DESC NULLS LAST, player_name ASC NULLS LAST LIMIT 10
"""

MATCH_SCORE_RANKS_SQL = f"""
SELECT match_id, player_name, team_placement, score,
       CAST(rank() OVER (PARTITION BY match_id ORDER BY score DESC NULLS LAST) AS INTEGER) AS score_rank
FROM ({MATCH_ROW_SCORES_SQL}) s
"""

PLAYER_FORM_SQL = f"""
WITH scored AS (SELECT player_name, {_SCORE} AS score,
                       CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC' AS DATE) AS day FROM match_stats),
days AS (SELECT player_name, day, count(*) AS games, avg(score) AS day_mean_score FROM scored WHERE day IS NOT NULL GROUP BY ALL)
SELECT d.player_name, d.day, games, day_mean_score, avg(s.score) AS week_mean_score
FROM days d JOIN scored s ON s.player_name IS NOT DISTINCT FROM d.player_name AND s.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
"""
