"""Properties that must hold for any input: bounds, symmetry, and independence from partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel import schemas
from kestrel.functions import bayesian_average, haversine_km
from kestrel.operators import matches as M
from kestrel.operators import ratings as R
from kestrel.operators import reviews as V
from kestrel.operators import trips as T
from tests.conftest import as_bag, tables_dir

lat = st.floats(min_value=-90, max_value=90, allow_nan=False)
lng = st.floats(min_value=-180, max_value=180, allow_nan=False)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(lat, lng, lat, lng), min_size=1, max_size=40))
def test_haversine_is_symmetric_and_bounded(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    rows = df.select(haversine_km("a", "b", "c", "d").alias("f"), haversine_km("c", "d", "a", "b").alias("g")).collect()
    for r in rows:
        assert r.f == r.g
        assert 0.0 <= r.f <= 20015.0868


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=1, max_value=10_000), st.floats(min_value=1, max_value=5)),
                min_size=1, max_size=40))
def test_bayesian_average_lies_between_prior_and_mean(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, m double")
    for r in df.select("m", bayesian_average("n", "m").alias("b")).collect():
        assert min(3.0, r.m) - 1e-12 <= r.b <= max(3.0, r.m) + 1e-12


def _tables(spark, folder, parts):
    read = lambda name: spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir(folder)}/{name}.parquet")
    if parts:
        return {n: read(n).repartition(parts) for n in schemas.TABLES}
    return {n: read(n) for n in schemas.TABLES}


def test_repartitioning_changes_no_result(spark):
    results = []
    for parts in (None, 7):
        t = _tables(spark, "odd", parts)
        rt = R.RatingTables(t["movies"], t["raters"], t["ratings"])
        g = T.trip_graph(t["trips"])
        records, rejects = V.repair_records(t["review_lines"])
        results.append([
            as_bag(R.item_bayesian_scores(rt).collect()),
            as_bag(R.tag_item_rankings(rt).collect()),
            as_bag(M.top_players_by_score(t["match_stats"]).collect()),
            as_bag(T.station_vertices(t["trips"]).collect()),
            as_bag(T.top_stations(g).collect()),
            as_bag(records.collect()), as_bag(rejects.collect()),
        ])
    assert results[0] == results[1]
