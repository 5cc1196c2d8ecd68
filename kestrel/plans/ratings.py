"""Rating jobs: each reads ``movies``, ``raters`` and ``ratings`` from a table folder.

Every job takes ``(spark, tables_dir)`` plus its parameters and returns a lazy DataFrame,
except the jobs that write a table (the fact table, the batch recommendations), which
write it and return it read back. The SQL constants state the same results in plain SQL
over tables of the same names; the tests run them on DuckDB.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import parse_bound
from kestrel.operators import audiences, prediction
from kestrel.operators import ratings as ops
from kestrel.session import work_dir
from kestrel.sources import read_table
from kestrel.sources.files import scan_movie_files


def load(spark: SparkSession, tables_dir: str) -> ops.RatingTables:
    """The three rating inputs of a table folder, with declared schemas."""
    return ops.RatingTables(read_table(spark, tables_dir, "movies"), read_table(spark, tables_dir, "raters"),
                            read_table(spark, tables_dir, "ratings"))


def load_raw(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1") -> ops.RatingTables:
    """The three rating inputs from ``movies.dat``, ``users.dat`` and ``ratings.dat`` (``::``-separated)."""
    files = scan_movie_files(spark, folder, encoding)
    return ops.RatingTables(files["movies"], files["raters"], files["ratings"])


log = logging.getLogger(__name__)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def rating_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the joined rating fact table (orphans dropped, repeats kept) and return it."""
    path = out_dir or work_dir(spark, "rating_facts")
    return _written(ops.rating_facts(load(spark, tables_dir)), path)


def items_with_tag(spark: SparkSession, tables_dir: str, tag: str = "Comedy") -> DataFrame:
    """Catalogue movies carrying ``tag``, rated or not."""
    return ops.items_with_tag(read_table(spark, tables_dir, "movies"), tag)


def tag_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct genre arrays of the catalogue."""
    return ops.tag_combinations(read_table(spark, tables_dir, "movies"))


def tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct single genres of the catalogue."""
    return ops.tag_vocabulary(read_table(spark, tables_dir, "movies"))


def tag_exists(spark: SparkSession, tables_dir: str, tag: str = "Comedy") -> DataFrame:
    """Whether a genre exists in the catalogue."""
    return ops.tag_exists(read_table(spark, tables_dir, "movies"), tag)


def user_profile(spark: SparkSession, tables_dir: str, user_id: int = 1) -> DataFrame:
    """One user's raters row."""
    return ops.user_profile(read_table(spark, tables_dir, "raters"), user_id)


def user_exists(spark: SparkSession, tables_dir: str, user_id: int = 1) -> DataFrame:
    """Whether a user id is known to the raters table."""
    return ops.user_exists(read_table(spark, tables_dir, "raters"), user_id)


def user_mean_rating(spark: SparkSession, tables_dir: str, user_id: int = 1) -> DataFrame:
    """One user's number of facts and mean rating."""
    return ops.user_mean_rating(load(spark, tables_dir), user_id)


def user_ratings_lookup(spark: SparkSession, tables_dir: str, user_id: int = 1) -> DataFrame:
    """All facts of one user."""
    return ops.user_ratings_lookup(load(spark, tables_dir), user_id)


def title_ratings_lookup(spark: SparkSession, tables_dir: str, title: str | None = None) -> DataFrame:
    """All facts of a title (default: the title of movie 1)."""
    return ops.title_ratings_lookup(load(spark, tables_dir), title)


def item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and mean of every rated movie."""
    return ops.item_rating_stats(load(spark, tables_dir))


def item_bayesian_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated movie with its Bayesian average and rank."""
    return ops.item_bayesian_scores(load(spark, tables_dir))


def top_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The best-liked movies by Bayesian average."""
    return ops.top_items(load(spark, tables_dir), k)


def bottom_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The least-liked movies by Bayesian average."""
    return ops.bottom_items(load(spark, tables_dir), k)


def top_items_by_tag(spark: SparkSession, tables_dir: str, tag: str = "Comedy", k: int = 10) -> DataFrame:
    """The best-liked movies of one genre."""
    return ops.top_items_by_tag(load(spark, tables_dir), tag, k)


def bottom_items_by_tag(spark: SparkSession, tables_dir: str, tag: str = "Comedy", k: int = 10) -> DataFrame:
    """The least-liked movies of one genre."""
    return ops.bottom_items_by_tag(load(spark, tables_dir), tag, k)


def tag_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsmoothed mean and count of every genre over all ratings."""
    return ops.tag_mean_rating(load(spark, tables_dir))


def top_tags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The genres with the highest mean rating."""
    return ops.top_tags(load(spark, tables_dir), k)


def top_items_by_mean(spark: SparkSession, tables_dir: str, min_reviews: int = 1, k: int = 10) -> DataFrame:
    """The movies with the highest plain mean among those with enough ratings."""
    return ops.top_items_by_mean(load(spark, tables_dir), min_reviews, k)


def recommend_by_threshold(spark: SparkSession, tables_dir: str, user_id: int = 1) -> DataFrame:
    """Every fact at or above the user's own mean rating, as a multiset of movies."""
    return ops.recommend_by_threshold(load(spark, tables_dir), user_id)


def recommend_by_tag_affinity(spark: SparkSession, tables_dir: str, user_id: int = 1, k: int = 10) -> DataFrame:
    """Unseen movies matching a user's favourite genres."""
    return ops.recommend_by_tag_affinity(load(spark, tables_dir), user_id, k)


def recommendations_all_users(spark: SparkSession, tables_dir: str, k: int = 10,
                              out_dir: str | None = None) -> DataFrame:
    """Write the genre-affinity recommendations of every user with ratings, and return them."""
    path = out_dir or work_dir(spark, "recommendations")
    return _written(ops.recommendations_all_users(load(spark, tables_dir), k), path)


def user_tag_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's rating count and mean per genre."""
    return ops.user_tag_affinity(load(spark, tables_dir))


def tag_item_rankings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The best-liked movies of every genre at once."""
    return ops.tag_item_rankings(load(spark, tables_dir), k)


def approx_distinct_raters_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per genre (1% standard error)."""
    return ops.approx_distinct_raters_by_tag(load(spark, tables_dir))


def tag_monthly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre's rating count and mean per calendar month."""
    return ops.tag_monthly_ratings(load(spark, tables_dir))


def tag_ratings_by_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each gender, age band and occupation rates every genre."""
    return ops.tag_ratings_by_audience(load(spark, tables_dir))


def similar_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every movie, the movies liked by the most similar audience."""
    return audiences.similar_items(load(spark, tables_dir), k)


def rating_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    cutoff: str = "2023-01-01 00:00:00") -> DataFrame:
    """Learn from the ratings before ``cutoff`` (UTC) and predict every pair rated from then on.

    Writes the tables ``predictions``, which is returned, and ``errors``, which holds the error of the
    model beside that of the movie means; both errors are also logged.
    """
    out = out_dir or work_dir(spark, "rating_backtest")
    since = int(parse_bound(cutoff).replace(tzinfo=dt.timezone.utc).timestamp())
    predictions, errors = prediction.backtest(ops.rating_facts(load(spark, tables_dir)), F.timestamp_seconds(F.lit(since)))
    for r in _written(errors, f"{out}/errors").collect():
        log.info("%s: error %.4f over %d later ratings", r.method, r.rmse or 0.0, r.ratings)
    return _written(predictions, f"{out}/predictions")


# --- the same results in SQL ----------------------------------------------------------------------

FACTS_SQL = """
SELECT m.item_id, m.title, string_split(m.genres, '|') AS tags, r.user_id, u.age, u.gender,
       u.occupation, r.rating, to_timestamp(r.rated_at) AS rated_at
FROM ratings r JOIN movies m ON r.item_id = m.item_id JOIN raters u ON r.user_id = u.user_id
"""

RATING_FACTS_SQL = FACTS_SQL

ITEM_RATING_STATS_SQL = f"""
SELECT item_id, title, count(*) AS num_reviews, avg(rating) AS avg_rating
FROM ({FACTS_SQL}) f GROUP BY item_id, title
"""

_SCORES = f"""
SELECT *, (num_reviews * avg_rating + 30.0::DOUBLE) / (num_reviews + 10) AS bayesian_avg
FROM ({ITEM_RATING_STATS_SQL}) s
"""

ITEM_BAYESIAN_SCORES_SQL = f"""
SELECT item_id, title, num_reviews, avg_rating, bayesian_avg,
       CAST(row_number() OVER (ORDER BY bayesian_avg DESC, item_id) AS INTEGER) AS rank
FROM ({_SCORES}) x
"""

TOP_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bayesian_avg DESC, item_id) AS INTEGER) AS rank,
       item_id, title, num_reviews, avg_rating, bayesian_avg
FROM ({_SCORES}) x ORDER BY bayesian_avg DESC, item_id LIMIT 10
"""

BOTTOM_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bayesian_avg, item_id) AS INTEGER) AS rank,
       item_id, title, num_reviews, avg_rating, bayesian_avg
FROM ({_SCORES}) x ORDER BY bayesian_avg, item_id LIMIT 10
"""

_TAG_SCORES = f"""
SELECT item_id, title, count(*) AS num_reviews, avg(rating) AS avg_rating,
       (count(*) * avg(rating) + 30.0::DOUBLE) / (count(*) + 10) AS bayesian_avg
FROM ({FACTS_SQL}) f WHERE list_contains(tags, 'Comedy') GROUP BY item_id, title
"""

TOP_ITEMS_BY_TAG_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bayesian_avg DESC, item_id) AS INTEGER) AS rank,
       item_id, title, num_reviews, avg_rating, bayesian_avg
FROM ({_TAG_SCORES}) x ORDER BY bayesian_avg DESC, item_id LIMIT 10
"""

BOTTOM_ITEMS_BY_TAG_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bayesian_avg, item_id) AS INTEGER) AS rank,
       item_id, title, num_reviews, avg_rating, bayesian_avg
FROM ({_TAG_SCORES}) x ORDER BY bayesian_avg, item_id LIMIT 10
"""

TAG_MEAN_RATING_SQL = f"""
SELECT tag, count(*) AS num_ratings, avg(rating) AS avg_rating
FROM (SELECT unnest(tags) AS tag, rating FROM ({FACTS_SQL}) f) e GROUP BY tag
"""

TOP_TAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, tag) AS INTEGER) AS rank, tag, avg_rating, num_ratings
FROM ({TAG_MEAN_RATING_SQL}) t ORDER BY avg_rating DESC, tag LIMIT 10
"""

TOP_ITEMS_BY_MEAN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, num_reviews DESC, item_id) AS INTEGER) AS rank,
       item_id, title, num_reviews, avg_rating
FROM ({ITEM_RATING_STATS_SQL}) s WHERE num_reviews >= 1
ORDER BY avg_rating DESC, num_reviews DESC, item_id LIMIT 10
"""

ITEMS_WITH_TAG_SQL = """
SELECT item_id, title, string_split(genres, '|') AS tags FROM movies
WHERE list_contains(string_split(genres, '|'), 'Comedy')
"""

TAG_COMBINATIONS_SQL = "SELECT DISTINCT string_split(genres, '|') AS tags FROM movies"

TAG_VOCABULARY_SQL = "SELECT DISTINCT unnest(string_split(genres, '|')) AS tag FROM movies"

TAG_EXISTS_SQL = """
SELECT 'Comedy' AS tag, count(*) > 0 AS known FROM movies WHERE list_contains(string_split(genres, '|'), 'Comedy')
"""

USER_PROFILE_SQL = "SELECT * FROM raters WHERE user_id = 1"

USER_EXISTS_SQL = "SELECT CAST(1 AS BIGINT) AS user_id, count(*) > 0 AS known FROM raters WHERE user_id = 1"

USER_MEAN_RATING_SQL = f"""
SELECT CAST(1 AS BIGINT) AS user_id, count(*) AS num_ratings, avg(rating) AS avg_rating
FROM ({FACTS_SQL}) f WHERE user_id = 1
"""

USER_RATINGS_LOOKUP_SQL = f"SELECT * FROM ({FACTS_SQL}) f WHERE user_id = 1"

TITLE_RATINGS_LOOKUP_SQL = f"""
SELECT * FROM ({FACTS_SQL}) f WHERE title = (SELECT title FROM movies WHERE item_id = 1)
"""

RECOMMEND_BY_THRESHOLD_SQL = f"""
SELECT item_id, title FROM ({FACTS_SQL}) f
WHERE rating >= (SELECT avg(rating) FROM ({FACTS_SQL}) g WHERE user_id = 1)
"""

USER_TAG_AFFINITY_SQL = f"""
SELECT user_id, tag, count(*) AS num_ratings, avg(rating) AS avg_rating
FROM (SELECT user_id, unnest(tags) AS tag, rating FROM ({FACTS_SQL}) f) e GROUP BY user_id, tag
"""

TAG_ITEM_RANKINGS_SQL = f"""
WITH s AS ({_SCORES}),
     t AS (SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS tag FROM movies),
     r AS (SELECT t.tag, s.*, row_number() OVER (PARTITION BY t.tag ORDER BY s.bayesian_avg DESC, s.item_id) AS rn
           FROM s JOIN t ON s.item_id = t.item_id)
SELECT tag, CAST(rn AS INTEGER) AS rank, item_id, num_reviews, avg_rating, bayesian_avg FROM r WHERE rn <= 10
"""

# Brute force over every (user, candidate movie) pair: fine as a check on small tables.
_AFFINITY = f"""
WITH f AS ({FACTS_SQL}),
     um AS (SELECT user_id, sum(rating)::DOUBLE / count(*) AS m FROM f GROUP BY user_id),
     tm AS (SELECT user_id, tag, sum(rating)::DOUBLE / count(*) AS m
            FROM (SELECT user_id, unnest(tags) AS tag, rating FROM f) e GROUP BY user_id, tag),
     fav AS (SELECT tm.user_id, tm.tag FROM tm JOIN um ON tm.user_id = um.user_id WHERE tm.m >= um.m),
     s AS ({_SCORES}),
     it AS (SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS tag FROM movies),
     seen AS (SELECT DISTINCT user_id, item_id FROM f),
     c AS (SELECT fav.user_id, it.item_id, CAST(count(*) AS INTEGER) AS matched_tags
           FROM fav JOIN it ON fav.tag = it.tag JOIN s ON s.item_id = it.item_id
           WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.user_id = fav.user_id AND seen.item_id = it.item_id)
           GROUP BY fav.user_id, it.item_id),
     r AS (SELECT c.user_id, c.item_id, s.title, c.matched_tags, s.bayesian_avg,
                  row_number() OVER (PARTITION BY c.user_id
                                     ORDER BY c.matched_tags DESC, s.bayesian_avg DESC, c.item_id) AS rn
           FROM c JOIN s ON c.item_id = s.item_id)
"""

RECOMMENDATIONS_ALL_USERS_SQL = _AFFINITY + """
SELECT user_id, CAST(rn AS INTEGER) AS rank, item_id, matched_tags, bayesian_avg FROM r WHERE rn <= 10
"""

RECOMMEND_BY_TAG_AFFINITY_SQL = _AFFINITY + """
SELECT CAST(rn AS INTEGER) AS rank, item_id, title, matched_tags, bayesian_avg FROM r
WHERE user_id = 1 AND rn <= 10
"""

TAG_MONTHLY_RATINGS_SQL = f"""
SELECT tag, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch(rated_at)::DOUBLE / 86400) AS INTEGER))
            AS DATE) AS month,
       count(*) AS num_ratings, avg(rating) AS avg_rating
FROM (SELECT unnest(tags) AS tag, rating, rated_at FROM ({FACTS_SQL}) f) e GROUP BY 1, 2
"""

TAG_RATINGS_BY_AUDIENCE_SQL = f"""
WITH elements AS (SELECT unnest(tags) AS tag, rating, gender, age, occupation FROM ({FACTS_SQL}) f),
parts AS (SELECT 'gender' AS attribute, gender AS value, tag, rating FROM elements
          UNION ALL SELECT 'age', CAST(age AS VARCHAR), tag, rating FROM elements
          UNION ALL SELECT 'occupation', CAST(occupation AS VARCHAR), tag, rating FROM elements)
SELECT attribute, value, tag, count(*) AS num_ratings, avg(rating) AS avg_rating FROM parts GROUP BY ALL
"""

SIMILAR_ITEMS_SQL = f"""
WITH facts AS ({FACTS_SQL}),
likes AS (SELECT DISTINCT user_id, item_id FROM facts
          JOIN (SELECT user_id, avg(rating) AS mean FROM facts GROUP BY user_id) m USING (user_id) WHERE rating >= mean),
fans AS (SELECT item_id, count(*) AS n FROM likes GROUP BY item_id),
pairs AS (SELECT a.item_id, b.item_id AS similar_id, count(*) AS common_users
          FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2),
scored AS (SELECT p.*, common_users / (x.n + y.n - common_users) AS similarity
           FROM pairs p JOIN fans x ON x.item_id = p.item_id JOIN fans y ON y.item_id = p.similar_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_id) AS rank FROM scored)
SELECT item_id, CAST(rank AS INTEGER) AS rank, similar_id, common_users, similarity FROM ranked WHERE rank <= 10
"""
