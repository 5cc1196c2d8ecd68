"""Error bounds of the sketches, and the quality laws of the two learned models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kestrel.plans import matches as match_plans
from kestrel.plans import models
from kestrel.plans import ratings as rating_plans
from kestrel.plans import trips as trip_plans
from tests.conftest import duck, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_raters_within_five_percent(spark, folder):
    path = tables_dir(folder)
    got = {r.tag: r.approx_raters for r in rating_plans.approx_distinct_raters_by_tag(spark, path).collect()}
    sql = ("SELECT tag, count(DISTINCT user_id) FROM (SELECT unnest(tags) AS tag, user_id FROM ("
           + rating_plans.FACTS_SQL + ") f) e GROUP BY tag")
    exact = dict(duck(path).execute(sql).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_players_within_five_percent(spark, folder):
    path = tables_dir(folder)
    got = {r.match_mode: r.approx_players for r in match_plans.approx_distinct_players_by_mode(spark, path).collect()}
    exact = dict(duck(path).execute(
        "SELECT match_mode, count(DISTINCT player_name) FROM match_stats GROUP BY match_mode").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_are_within_rank_bounds(spark, folder):
    path = tables_dir(folder)
    got = trip_plans.approx_trip_duration_quantiles(spark, path).collect()
    rows = duck(path).execute("SELECT station_id, list(d ORDER BY d) FROM (" + trip_plans.TRIP_DURATIONS_SQL.replace(
        "SELECT ride_id,", "SELECT start_station_id AS station_id, ride_id,").replace("AS duration_ms", "AS d")
        + ") x WHERE station_id IS NOT NULL AND d IS NOT NULL GROUP BY station_id").fetchall()
    values = dict(rows)
    assert {r.station_id for r in got} == set(values)
    for r in got:
        ds = values[r.station_id]
        n = len(ds)
        assert r.trips == n
        for q, v in [(0.5, r.p50_ms), (0.9, r.p90_ms)]:
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = 0.0
    neg_sorted = sorted(neg)
    import bisect
    for p in pos:
        lo = bisect.bisect_left(neg_sorted, p)
        hi = bisect.bisect_right(neg_sorted, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_rating_model_beats_item_means(spark, scratch):
    path = tables_dir("sf0.001")
    preds = models.rating_model(spark, path, out_dir=f"{scratch}/m")
    facts = rating_plans.rating_facts(spark, path, out_dir=f"{scratch}/facts").select("user_id", "item_id", "rating")
    assert preds.count() == facts.select("user_id", "item_id").distinct().count()
    item_mean = facts.groupBy("item_id").agg(F.avg("rating").alias("mu"))
    joined = facts.join(preds, ["user_id", "item_id"]).join(item_mean, "item_id")
    model_rmse, base_rmse = joined.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_rating") - F.col("rating"), 2))),
        F.sqrt(F.avg(F.pow(F.col("mu") - F.col("rating"), 2)))).first()
    assert joined.count() == facts.count()
    assert all(math.isfinite(r.predicted_rating) for r in preds.collect())
    assert model_rmse < base_rmse


def test_review_model_separates_recommendations(spark, scratch):
    path = tables_dir("sf0.01")
    scored = models.review_recommend_model(spark, path, out_dir=f"{scratch}/m")
    from kestrel.plans import reviews as review_plans
    labels = review_plans.review_rows(spark, path).select("line_no", "position", "recommend")
    pairs = [(r.probability, r.recommend) for r in scored.join(labels, ["line_no", "position"]).collect()]
    assert len(pairs) == labels.count()
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)
    assert _auc(pairs) >= 0.75


def test_rating_model_handles_ids_beyond_32_bits(spark, scratch):
    import os
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    src = tables_dir("sf0.001")
    folder = f"{scratch}/big_ids"
    os.makedirs(folder)
    shift = 10_000_000_000
    for name, cols in [("movies", ["item_id"]), ("raters", ["user_id"]), ("ratings", ["user_id", "item_id"])]:
        t = pq.read_table(f"{src}/{name}.parquet")
        for c in cols:
            t = t.set_column(t.schema.get_field_index(c), c, pc.add(t[c], pa.scalar(shift, pa.int64())))
        pq.write_table(t, f"{folder}/{name}.parquet")
    preds = models.rating_model(spark, folder, out_dir=f"{scratch}/m").collect()
    assert preds and min(r.user_id for r in preds) > shift and min(r.item_id for r in preds) > shift
    base = {(r.user_id + shift, r.item_id + shift) for r in models.rating_model(
        spark, src, out_dir=f"{scratch}/m2").collect()}
    assert {(r.user_id, r.item_id) for r in preds} == base
