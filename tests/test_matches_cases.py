"""Hand-made match-log cases, with NULL names, NULL kills and placements past the team count.

All player names and match rows are made up for the test.
"""

from __future__ import annotations

import pytest

from kestrel import schemas
from kestrel.operators import matches as M
from kestrel.operators.frames import cast_columns
from kestrel.plans import matches as plans
from tests.conftest import tables_dir

# name, kills, assists, damage, walked, placement
ROWS = [("a", 2, 1, 150, 10.5, 1), ("a", 2, 0, 90, 0.0, 11), ("a", 0, 0, 0, 3.0, 50), ("a", 4, 2, 300, 800.0, 2),
        ("b", 5, 0, 400, 0.0, 3), (None, 1, 0, 20, 0.5, 101), (None, 0, 0, 0, 0.0, 102)]


@pytest.fixture()
def log(spark):
    full = [("2025-01-01T00:00:00+0000", 10, "m", "tpp", 1, ast, 0, 0.0, walk, dmg, kills, name, 1.0, 1, place)
            for name, kills, ast, dmg, walk, place in ROWS]
    return spark.createDataFrame(full, schemas.MATCH_STATS)


def test_row_scores(log):
    assert [r.score for r in M.match_row_scores(log).collect()] == [1400, 1190, 510, 1790, 1880, 120, -10]


def test_pairs_means_and_frequency(log):
    assert M.player_kill_pairs(log).count() == 6
    means = {r.player_name: (r.mean_kills, r.games) for r in M.player_mean_kills(log).collect()}
    assert means == {"a": (2.0, 4), "b": (5.0, 1), None: (0.5, 2)}
    assert [r.player_name for r in M.frequent_players(log).collect()] == ["a"]


def test_total_scores(log):
    got = {r.player_name: r.total_score for r in M.player_total_score(log).collect()}
    assert got == {"a": 4890, "b": 1880, None: 110}


def test_top_players_order(log):
    assert [r.player_name for r in M.top_players(log).collect()] == ["b", "a", None]


def test_outlier_filter_drops_only_idle_nameless_rows(log):
    assert M.valid_player_rows(log).count() == 6


def test_null_kills_are_skipped_and_null_scores_ignored(spark):
    rows = [("x", None, 0, 10, 1.0, 1), ("x", 3, 0, 10, 1.0, 1), ("y", None, 0, 0, 0.0, 1)]
    full = [("d", 1, "m", "fpp", 1, a, 0, 0.0, w, d, k, n, 1.0, 1, p) for n, k, a, d, w, p in rows]
    log = spark.createDataFrame(full, schemas.MATCH_STATS)
    means = {r.player_name: r.mean_kills for r in M.player_mean_kills(log).collect()}
    assert means == {"x": 3.0, "y": None}
    totals = {r.player_name: (r.total_score, r.games) for r in M.player_total_score(log).collect()}
    assert totals == {"x": (1310, 2), "y": (None, 1)}
    assert [r.player_name for r in M.top_players_by_score(log).collect()] == ["x", "y"]


def test_lenient_casts(spark):
    df = spark.createDataFrame([("12.7",), ("abc",), (None,)], "v string")
    assert [r.v for r in cast_columns(df, {"v": "int"}).collect()] == [12, None, None]


def test_caching_does_not_change_repeated_answers(spark):
    path = tables_dir("odd")
    cached = [tuple(r) for r in plans.repeated_queries(spark, path).collect()]
    assert cached == [tuple(r) for r in plans.repeated_queries(spark, path, cached=False).collect()]
    assert len(cached) == 30 and {r[0] for r in cached} == {1, 2, 3}
    assert cached[:10] == [(1, *r[1:]) for r in cached[20:]]
