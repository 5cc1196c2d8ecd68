"""Hand-made rating cases: small tables built here, with orphans, repeats and dirty tags.

All titles, users and ratings are made up for the test.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.functions import bayesian_average, split_tags
from kestrel.operators import ratings as R
from kestrel.operators.prediction import backtest
from tests.conftest import as_bag, kept_bytes


@pytest.fixture()
def tables(spark):
    movies = spark.createDataFrame(
        [(1, "One (2001)", "Comedy|Drama"), (2, "Two (2002)", "Comedy"), (3, "Three (2003)", "War"),
         (4, "Four (2004)", "Drama")], schemas.MOVIES)
    raters = spark.createDataFrame([(u, "M", 25, 1, f"{u:05d}") for u in (1, 2, 3, 4)], schemas.RATERS)
    ratings = spark.createDataFrame(
        [(1, 1, 5, 0), (2, 1, 5, 0), (3, 1, 4, 0), (1, 3, 3, 0), (2, 2, 5, 0), (3, 3, 1, 0), (9, 1, 1, 0)],
        schemas.RATINGS)
    return R.RatingTables(movies, raters, ratings)


def test_facts_drop_orphans(tables):
    assert R.rating_facts(tables).count() == 6


def test_top_items_bayesian(tables):
    rows = R.top_items(tables).collect()
    assert [r.item_id for r in rows] == [1, 2, 3]
    assert [r.bayesian_avg for r in rows] == pytest.approx([44 / 13, 35 / 11, 34 / 12])
    assert [r.rank for r in rows] == [1, 2, 3]


def test_bayesian_average_reproduces_published_vectors(spark):
    # (count, mean, expected smoothed average) with prior 3.0 and weight 10
    cases = [(2227, 4.554557700942973, 4.547608404112651), (628, 4.560509554140127, 4.536050156739812),
             (120, 1.4666666666666666, 1.5846153846153845), (44, 1.3181818181818181, 1.6296296296296295)]
    df = spark.createDataFrame([(n, m) for n, m, _ in cases], "n long, m double")
    got = [r[0] for r in df.select(bayesian_average("n", "m")).collect()]
    assert got == [e for _, _, e in cases]


def test_plain_mean_ranking(tables):
    assert [r.item_id for r in R.top_items_by_mean(tables).collect()] == [2, 1, 3]


def test_top_tags(tables):
    got = {r.tag: r.avg_rating for r in R.top_tags(tables).collect()}
    assert got == pytest.approx({"Comedy": 4.75, "Drama": 14 / 3, "War": 2.0})


def test_threshold_recommender_is_a_multiset(tables):
    got = sorted(r.item_id for r in R.recommend_by_threshold(tables, 1).collect())
    assert got == [1, 1, 1, 2]
    assert [r.item_id for r in R.recommend_by_threshold(tables, 1, exclude_seen=True).collect()] == [2]


def test_user_without_ratings(tables):
    assert R.recommend_by_threshold(tables, 4).count() == 0
    assert R.user_exists(tables.raters, 4).first().known is True
    assert R.user_exists(tables.raters, 9).first().known is False
    row = R.user_mean_rating(tables, 4).first()
    assert (row.num_ratings, row.avg_rating) == (0, None)


def test_tag_affinity_recommender(tables):
    rows = R.recommend_by_tag_affinity(tables, 1).collect()
    assert [(r.item_id, r.matched_tags) for r in rows] == [(2, 1)]
    assert R.recommend_by_tag_affinity(tables, 4).count() == 0


def test_all_users_equal_single_user_recommendations(spark):
    # Many tag sets, repeated tags and heavy users, so that level cut-offs and seen items matter.
    genres = ["A|B", "A", "B|C", "C", "A|B|C", "D", "A|D", "B|B", "C|A", "D|C|B"]
    movies = spark.createDataFrame([(i, f"m{i}", genres[i % len(genres)]) for i in range(1, 61)], schemas.MOVIES)
    raters = spark.createDataFrame([(u, "F", 18, 0, "00001") for u in range(1, 16)], schemas.RATERS)
    rows = [(u, i, 1 + (u * 7 + i * 3) % 5, 0) for u in range(1, 16) for i in range(1, 61) if (u + i) % (u % 4 + 2) == 0]
    rows += [(1, 1, 5, 1), (1, 1, 2, 2)]
    t = R.RatingTables(movies, raters, spark.createDataFrame(rows, schemas.RATINGS))
    batch = as_bag(R.recommendations_all_users(t, k=5).collect())
    single = []
    for u in range(1, 16):
        for r in R.recommend_by_tag_affinity(t, u, k=5).collect():
            single.append((u, r.rank, r.item_id, r.matched_tags, r.bayesian_avg))
    assert batch == as_bag(single)


def _many_tastes(spark, users: int, movies: int, tags: int) -> R.RatingTables:
    rng = random.Random(5)
    return R.RatingTables(
        spark.createDataFrame([(m, f"M{m} (2000)", "|".join(rng.sample([f"T{i}" for i in range(tags)], 4)))
                               for m in range(1, movies + 1)], schemas.MOVIES),
        spark.createDataFrame([(u, "F", 25, 1, f"{u:05d}") for u in range(1, users + 1)], schemas.RATERS),
        spark.createDataFrame([(u, m, rng.randint(1, 5), 0) for u in range(1, users + 1)
                               for m in rng.sample(range(1, movies + 1), 20)], schemas.RATINGS))


def test_recommendations_for_all_keep_no_pairs_of_users_and_movies(spark):
    kept = []
    for size in (1, 4):
        before = kept_bytes(spark)
        assert R.recommendations_all_users(_many_tastes(spark, 100 * size, 60 * size, 14), k=5).count() == 500 * size
        kept.append(kept_bytes(spark) - before)
    assert kept[1] < 4 * kept[0]


def test_recommendations_for_all_with_more_tags_than_bits_in_a_number(spark):
    t = _many_tastes(spark, 6, 80, 150)
    batch = R.recommendations_all_users(t, k=30).select("user_id", "rank", "item_id", "matched_tags", "bayesian_avg")
    single = [(u, r.rank, r.item_id, r.matched_tags, r.bayesian_avg) for u in range(1, 7)
              for r in R.recommend_by_tag_affinity(t, u, k=30).collect()]
    assert as_bag(batch.collect()) == as_bag(single)


def test_split_tags_keeps_every_piece(spark):
    df = spark.createDataFrame([("Drama|Drama",), ("comedy|Comedy ",), ("(no genres listed)",), ("A||B|",)], "g string")
    got = [r[0] for r in df.select(split_tags("g")).collect()]
    assert got == [["Drama", "Drama"], ["comedy", "Comedy "], ["(no genres listed)"], ["A", "", "B", ""]]


def test_repeated_tag_counts_twice_in_tag_means(spark):
    movies = spark.createDataFrame([(1, "x", "Drama|Drama"), (2, "y", "Drama")], schemas.MOVIES)
    raters = spark.createDataFrame([(1, "M", 1, 1, "00001")], schemas.RATERS)
    ratings = spark.createDataFrame([(1, 1, 5, 0), (1, 2, 2, 0)], schemas.RATINGS)
    row = R.tag_mean_rating(R.RatingTables(movies, raters, ratings)).first()
    assert (row.tag, row.num_ratings, row.avg_rating) == ("Drama", 3, 4.0)


def test_unknown_tag_gives_no_rows(tables):
    assert R.top_items_by_tag(tables, "comedy").count() == 0
    assert R.tag_exists(tables.movies, "Comedy ").first().known is False


def test_item_ranks_are_dense_over_many_partitions(spark):
    movies = spark.createDataFrame([(i, f"m{i}", "X") for i in range(1, 501)], schemas.MOVIES)
    raters = spark.createDataFrame([(1, "M", 1, 1, "1")], schemas.RATERS)
    ratings = spark.createDataFrame([(1, i, 1 + i % 5, 0) for i in range(1, 501)], schemas.RATINGS)
    ranked = R.item_bayesian_scores(R.RatingTables(movies, raters, ratings.repartition(7))).collect()
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 501))
    keys = [(-r.bayesian_avg, r.item_id) for r in by_rank]
    assert keys == sorted(keys)
    assert all(min(3.0, r.avg_rating) <= r.bayesian_avg <= max(3.0, r.avg_rating) for r in ranked)


def test_title_lookup_returns_every_movie_with_that_title(spark):
    movies = spark.createDataFrame([(1, "Same", "A"), (2, "Same", "B"), (3, "Other", "A")], schemas.MOVIES)
    raters = spark.createDataFrame([(1, "M", 1, 1, "1")], schemas.RATERS)
    ratings = spark.createDataFrame([(1, 1, 3, 0), (1, 2, 4, 0), (1, 3, 5, 0), (1, 2, 4, 0)], schemas.RATINGS)
    rows = R.title_ratings_lookup(R.RatingTables(movies, raters, ratings)).collect()
    assert sorted(r.item_id for r in rows) == [1, 2, 2]


def test_backtest_beats_movie_means_and_covers_new_users_and_movies(spark):
    rows = [(u, i, float(3 + u % 3 - 1 + i % 2), 10 + (u + i) % 10) for u in range(30) for i in range(20)]
    rows += [(100, 1, 4.0, 19), (1, 100, 4.0, 19), (100, 100, 3.0, 19), (100, 100, 5.0, 19)]
    facts = spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at long")
    predictions, errors = backtest(facts, F.lit(17))
    got = {(r.user_id, r.item_id): r.predicted_rating for r in predictions.collect()}
    assert got.keys() == {(u, i) for u, i, _, at in rows if at >= 17}
    assert all(0 < p < 7 for p in got.values())
    found = {r.method: r for r in errors.collect()}
    assert found["model"].ratings == found["movie means"].ratings == sum(at >= 17 for *_, at in rows)
    assert found["model"].rmse < 0.6 * found["movie means"].rmse
    later = facts.filter("rated_at < 17").unionByName(facts.filter("rated_at >= 17").withColumn("rating", F.lit(1.0)))
    again, _ = backtest(later, F.lit(17))
    assert {(r.user_id, r.item_id): r.predicted_rating for r in again.collect()} == got
    alone, _ = backtest(facts, F.lit(0))
    assert {r.predicted_rating for r in alone.collect()} == {3.0}
