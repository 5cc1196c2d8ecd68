"""Plan shape: no Python in any plan, top-k as a distributed take-ordered, filters and pruning in the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from kestrel.plans import matches as match_plans
from kestrel.plans import ratings as rating_plans
from kestrel.plans import reviews as review_plans
from kestrel.plans import trips as trip_plans
from tests.conftest import tables_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


LAZY_JOBS = [rating_plans.top_items, rating_plans.tag_item_rankings, rating_plans.user_tag_affinity,
             rating_plans.recommend_by_tag_affinity, rating_plans.title_ratings_lookup,
             match_plans.player_total_score, match_plans.top_players, trip_plans.undirected_station_edges,
             trip_plans.top_stations, trip_plans.all_stations_nearest_by_time, trip_plans.distances_from_station,
             review_plans.review_rows, review_plans.review_item_stats]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "ExistingRDD" not in plan


def test_top_k_is_take_ordered(spark):
    for job in [rating_plans.top_items, match_plans.top_players_by_score, rating_plans.top_tags]:
        assert "TakeOrderedAndProject" in _plan(job(spark, tables_dir("sf0.001")))


def test_user_filter_reaches_the_ratings_scan(spark):
    plan = _plan(rating_plans.user_ratings_lookup(spark, tables_dir("sf0.001"), user_id=7))
    pushed = [line for line in plan.splitlines()
              if line.startswith("PushedFilters:") and "EqualTo(user_id,7)" in line]
    assert len(pushed) == 2


def test_scans_read_only_needed_columns(spark):
    plan = _plan(match_plans.player_mean_kills(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<player_kills:int,player_name:string>" in plan


def test_per_tag_top_k_limits_before_the_shuffle(spark):
    plan = _plan(rating_plans.tag_item_rankings(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_station_vertices_read_the_trip_log_once(spark):
    plan = _plan(trip_plans.station_vertices(spark, tables_dir("sf0.001")))
    assert plan.count("Location:") == 1
