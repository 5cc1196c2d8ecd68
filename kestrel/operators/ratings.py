"""Movie ratings: the rating fact table, item and genre statistics, rankings and recommenders.

The three inputs form a star: ``ratings`` is the fact, ``movies`` and ``raters`` are
dimensions. A *fact* is a rating whose user and movie both exist; orphans are dropped
and repeated ratings all count.

Item-level statistics do not need the wide fact row: they aggregate the resolved
ratings per item first (partial aggregation absorbs a hot movie) and join the movie
titles afterwards, so the join sees one row per item instead of one per rating.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import bayesian_average, epoch_seconds_to_timestamp, split_tags
from kestrel.operators.frames import global_rank, index_rows, top_k, top_k_per_group
from kestrel.session import stored

FACT_COLUMNS = ["item_id", "title", "tags", "user_id", "age", "gender", "occupation", "rating", "rated_at"]



@dataclass(frozen=True)
class RatingTables:
    """The three rating inputs: ``movies(item_id, title, genres)``,
    ``raters(user_id, gender, age, occupation, zip_code)`` and
    ``ratings(user_id, item_id, rating, rated_at)`` with ``rated_at`` in epoch seconds."""

    movies: DataFrame
    raters: DataFrame
    ratings: DataFrame


def catalogue(movies: DataFrame) -> DataFrame:
    """``(item_id, title, tags)``: the genre field split at every ``|``."""
    return movies.select("item_id", "title", split_tags("genres").alias("tags"))


def rating_facts(t: RatingTables) -> DataFrame:
    """The joined fact table: one row per rating whose user and movie are known."""
    ratings = t.ratings.select(
        "user_id", "item_id", "rating", epoch_seconds_to_timestamp("rated_at").alias("rated_at"))
    users = t.raters.select("user_id", "age", "gender", "occupation")
    return ratings.join(catalogue(t.movies), "item_id").join(users, "user_id").select(*FACT_COLUMNS)


def known_user_ratings(t: RatingTables) -> DataFrame:
    """``(user_id, item_id, rating)`` of ratings whose user is known; the movie may not be.

    For results that join the movie table afterwards anyway (every per-movie or per-tag
    aggregate), this is enough: the later inner join drops unknown movies, and the
    aggregate runs map-side before the shuffle on ``item_id``.
    """
    return t.ratings.select("user_id", "item_id", "rating").join(
        t.raters.select("user_id"), "user_id", "left_semi")


def resolved_ratings(t: RatingTables) -> DataFrame:
    """``(user_id, item_id, rating)`` of every fact, without the dimension columns."""
    return known_user_ratings(t).join(t.movies.select("item_id"), "item_id", "left_semi")


# --- catalogue lookups ---------------------------------------------------------------

def items_with_tag(movies: DataFrame, tag: str) -> DataFrame:
    """Catalogue movies whose tags hold ``tag`` exactly (case and spaces matter), rated or not."""
    return catalogue(movies).filter(F.array_contains("tags", tag))


def tag_combinations(movies: DataFrame) -> DataFrame:
    """Distinct tag arrays; order and repeats inside an array matter."""
    return catalogue(movies).select("tags").distinct()


def tag_vocabulary(movies: DataFrame) -> DataFrame:
    """Distinct single tags of the catalogue."""
    return catalogue(movies).select(F.explode("tags").alias("tag")).distinct()


def tag_exists(movies: DataFrame, tag: str) -> DataFrame:
    """One row ``(tag, known)``: whether any catalogue movie carries ``tag``."""
    hits = items_with_tag(movies, tag).agg(F.count(F.lit(1)).alias("n"))
    return hits.select(F.lit(tag).alias("tag"), (F.col("n") > 0).alias("known"))


def user_profile(raters: DataFrame, user_id: int) -> DataFrame:
    """The raters row of one user, or no row."""
    return raters.filter(F.col("user_id") == F.lit(user_id).cast("long"))


def user_exists(raters: DataFrame, user_id: int) -> DataFrame:
    """One row ``(user_id, known)``; ratings are not consulted."""
    hits = user_profile(raters, user_id).agg(F.count(F.lit(1)).alias("n"))
    return hits.select(F.lit(user_id).cast("long").alias("user_id"), (F.col("n") > 0).alias("known"))


# --- fact lookups ----------------------------------------------------------------------

def user_ratings_lookup(t: RatingTables, user_id: int) -> DataFrame:
    """Every fact of one user. The filter reaches both the ratings and the raters scan."""
    return rating_facts(t).filter(F.col("user_id") == F.lit(user_id).cast("long"))


def title_ratings_lookup(t: RatingTables, title: str | None = None) -> DataFrame:
    """Every fact of the movies titled ``title`` (several movies may share it).

    Without a title, the title of movie 1 is used; it is resolved inside the plan by a
    semi-join, not fetched to the client.
    """
    if title is not None:
        titles = t.movies.filter(F.col("title") == F.lit(title)).select("title")
    else:
        titles = t.movies.filter(F.col("item_id") == 1).select("title")
    return rating_facts(t).join(titles.distinct(), "title", "left_semi").select(*FACT_COLUMNS)


def user_mean_rating(t: RatingTables, user_id: int) -> DataFrame:
    """One row ``(user_id, num_ratings, avg_rating)``; 0 and NULL for a user without facts."""
    mine = resolved_ratings(t).filter(F.col("user_id") == F.lit(user_id).cast("long"))
    return mine.agg(F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating")).select(
        F.lit(user_id).cast("long").alias("user_id"), "num_ratings", "avg_rating")


# --- item statistics and rankings ---------------------------------------------------------

def _item_sums(t: RatingTables) -> DataFrame:
    """Per-movie fact count and rating sum; callers inner-join ``movies`` afterwards."""
    return known_user_ratings(t).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("num_reviews"), F.sum("rating").alias("rating_sum"))


def item_rating_stats(t: RatingTables) -> DataFrame:
    """``(item_id, title, num_reviews, avg_rating)`` for every movie with at least one fact."""
    sums = _item_sums(t)
    return sums.join(t.movies.select("item_id", "title"), "item_id").select(
        "item_id", "title", "num_reviews",
        (F.col("rating_sum") / F.col("num_reviews")).alias("avg_rating"))


def item_scores(t: RatingTables, prior: float = 3.0, weight: int = 10) -> DataFrame:
    """Item statistics plus ``bayesian_avg``."""
    return item_rating_stats(t).withColumn(
        "bayesian_avg", bayesian_average("num_reviews", "avg_rating", prior, weight))


def _best_first() -> list[Column]:
    return [F.col("bayesian_avg").desc(), F.col("item_id").asc()]


def _worst_first() -> list[Column]:
    return [F.col("bayesian_avg").asc(), F.col("item_id").asc()]


_RANKED = ["rank", "item_id", "title", "num_reviews", "avg_rating", "bayesian_avg"]


def item_bayesian_scores(t: RatingTables, prior: float = 3.0, weight: int = 10) -> DataFrame:
    """Every rated movie with its Bayesian average and its rank (1 = best, no gaps)."""
    ranked = global_rank(item_scores(t, prior, weight), _best_first())
    return ranked.select("item_id", "title", "num_reviews", "avg_rating", "bayesian_avg", "rank")


def top_items(t: RatingTables, k: int | None = 10, prior: float = 3.0, weight: int = 10) -> DataFrame:
    """The ``k`` movies with the highest Bayesian average, ties by smaller id."""
    return top_k(item_scores(t, prior, weight), _best_first(), k).select(*_RANKED)


def bottom_items(t: RatingTables, k: int | None = 10, prior: float = 3.0, weight: int = 10) -> DataFrame:
    """The ``k`` movies with the lowest Bayesian average, ties by smaller id."""
    return top_k(item_scores(t, prior, weight), _worst_first(), k).select(*_RANKED)


def _tagged(t: RatingTables, tag: str) -> RatingTables:
    return RatingTables(t.movies.filter(F.array_contains(split_tags("genres"), tag)), t.raters, t.ratings)


def top_items_by_tag(t: RatingTables, tag: str, k: int | None = 10, prior: float = 3.0,
                     weight: int = 10) -> DataFrame:
    """As :func:`top_items` over the movies carrying ``tag``; the prior is the same for every tag."""
    return top_items(_tagged(t, tag), k, prior, weight)


def bottom_items_by_tag(t: RatingTables, tag: str, k: int | None = 10, prior: float = 3.0,
                        weight: int = 10) -> DataFrame:
    """As :func:`bottom_items` over the movies carrying ``tag``."""
    return bottom_items(_tagged(t, tag), k, prior, weight)


def top_items_by_mean(t: RatingTables, min_reviews: int = 1, k: int | None = 10) -> DataFrame:
    """The ``k`` highest plain means among movies with at least ``min_reviews`` facts.

    Ties go to the movie with more ratings, then to the smaller id.
    """
    stats = item_rating_stats(t).filter(F.col("num_reviews") >= min_reviews)
    order = [F.col("avg_rating").desc(), F.col("num_reviews").desc(), F.col("item_id").asc()]
    return top_k(stats, order, k).select("rank", "item_id", "title", "num_reviews", "avg_rating")


# --- genre statistics ------------------------------------------------------------------------

def _item_tag_elements(movies: DataFrame) -> DataFrame:
    """``(item_id, tag)`` once per element of the tag array, repeats included."""
    return catalogue(movies).select("item_id", F.explode("tags").alias("tag"))


def _item_tag_set(movies: DataFrame) -> DataFrame:
    """``(item_id, tag)`` once per distinct tag of each movie."""
    return catalogue(movies).select("item_id", F.explode(F.array_distinct("tags")).alias("tag"))


def tag_mean_rating(t: RatingTables) -> DataFrame:
    """``(tag, num_ratings, avg_rating)``; a fact counts once per element of its tag array."""
    sums = _item_sums(t)
    per_tag = sums.join(_item_tag_elements(t.movies), "item_id").groupBy("tag").agg(
        F.sum("num_reviews").alias("num_ratings"), F.sum("rating_sum").alias("rating_sum"))
    return per_tag.select("tag", "num_ratings", (F.col("rating_sum") / F.col("num_ratings")).alias("avg_rating"))


def tag_ratings_by_audience(t: RatingTables) -> DataFrame:
    """``(attribute, value, tag, num_ratings, avg_rating)``: how each part of the audience rates every tag.

    ``attribute`` is ``gender``, ``age`` or ``occupation`` and ``value`` the raters' value of it as text. A
    fact counts once per element of its tag array, so for every attribute the counts of a tag
    add up to those of :func:`tag_mean_rating`. Ratings are read once and summed per movie and kind
    of rater, then per tag; what the three attributes share out is that small table.
    """
    kind = ["gender", "age", "occupation"]
    per_item = (t.ratings.select("user_id", "item_id", "rating").join(t.raters.select("user_id", *kind), "user_id")
                .groupBy("item_id", *kind).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    per_tag = per_item.join(_item_tag_elements(t.movies), "item_id").groupBy("tag", *kind).agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"))
    parts = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in kind])
    return (per_tag.select("tag", "n", "s", F.inline(parts)).groupBy("attribute", "value", "tag")
            .agg(F.sum("n").alias("num_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating")))


def top_tags(t: RatingTables, k: int | None = 10) -> DataFrame:
    """The ``k`` tags with the highest plain mean over all their ratings, ties by tag."""
    order = [F.col("avg_rating").desc(), F.col("tag").asc()]
    return top_k(tag_mean_rating(t), order, k).select("rank", "tag", "avg_rating", "num_ratings")


def user_tag_affinity(t: RatingTables) -> DataFrame:
    """``(user_id, tag, num_ratings, avg_rating)``: each user's count and mean per tag element."""
    pairs = known_user_ratings(t).groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    per = pairs.join(_item_tag_elements(t.movies), "item_id").groupBy("user_id", "tag").agg(
        F.sum("n").alias("num_ratings"), F.sum("s").alias("rating_sum"))
    return per.select("user_id", "tag", "num_ratings",
                      (F.col("rating_sum") / F.col("num_ratings")).alias("avg_rating"))


def tag_item_rankings(t: RatingTables, k: int = 10, prior: float = 3.0, weight: int = 10) -> DataFrame:
    """The ``k`` best movies of every tag at once; a movie listing a tag twice counts once."""
    scored = item_scores(t, prior, weight).join(_item_tag_set(t.movies), "item_id")
    ranked = top_k_per_group(scored, ["tag"], _best_first(), k)
    return ranked.select("tag", "rank", "item_id", "num_reviews", "avg_rating", "bayesian_avg")


def approx_distinct_raters_by_tag(t: RatingTables, rsd: float = 0.01) -> DataFrame:
    """``(tag, approx_raters)``: a HyperLogLog++ estimate of distinct raters per tag.

    The sketches merge map-side, so a tag holding most of the ratings costs no more
    than any other. ``rsd`` is the relative standard deviation of the estimate.
    """
    pairs = known_user_ratings(t).select("user_id", "item_id").distinct()
    est = pairs.join(_item_tag_set(t.movies), "item_id").groupBy("tag").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_raters"))
    return est.select("tag", F.col("approx_raters").cast("double"))


# --- recommenders -------------------------------------------------------------------------------

def recommend_by_threshold(t: RatingTables, user_id: int, distinct: bool = False,
                           exclude_seen: bool = False) -> DataFrame:
    """Every fact, of any user, rated at or above this user's mean, as ``(item_id, title)``.

    By default the result is a multiset (one row per qualifying rating) that includes
    movies the user has already rated. The user's mean is a scalar subquery, so no join
    with a one-row table is needed. A user without facts gives no rows.
    """
    uid = F.lit(user_id).cast("long")
    facts = rating_facts(t)
    mean = resolved_ratings(t).filter(F.col("user_id") == uid).agg(F.avg("rating"))
    out = facts.filter(F.col("rating") >= mean.scalar())
    if exclude_seen:
        seen = resolved_ratings(t).filter(F.col("user_id") == uid).select("item_id")
        out = out.join(seen, "item_id", "left_anti")
    out = out.select("item_id", "title")
    return out.distinct() if distinct else out


def _favourite_tags(resolved: DataFrame, movies: DataFrame) -> DataFrame:
    """``(user_id, tag)`` whose per-tag mean (a fact counting once per tag element) is at
    least the user's overall mean. Means are compared as ``sum / count`` of whole ratings."""
    pairs = resolved.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    overall = pairs.groupBy("user_id").agg((F.sum("s") / F.sum("n")).alias("user_mean"))
    per_tag = pairs.join(_item_tag_elements(movies), "item_id").groupBy("user_id", "tag").agg(
        (F.sum("s") / F.sum("n")).alias("tag_mean"))
    return per_tag.join(overall, "user_id").filter(F.col("tag_mean") >= F.col("user_mean")).select("user_id", "tag")


def recommend_by_tag_affinity(t: RatingTables, user_id: int, k: int = 10, prior: float = 3.0,
                              weight: int = 10) -> DataFrame:
    """Up to ``k`` unseen movies sharing the user's favourite tags.

    Favourite tags have a per-tag mean at least the user's overall mean. Candidates are
    rated movies the user never rated, carrying a favourite tag; they are ordered by the
    number of distinct favourite tags matched, then Bayesian average, then id.
    """
    uid = F.lit(user_id).cast("long")
    mine = resolved_ratings(t).filter(F.col("user_id") == uid)
    favourites = _favourite_tags(mine, t.movies).select("tag")
    matched = _item_tag_set(t.movies).join(favourites, "tag").groupBy("item_id").agg(
        F.count(F.lit(1)).cast("int").alias("matched_tags"))
    candidates = (item_scores(t, prior, weight).join(matched, "item_id")
                  .join(mine.select("item_id"), "item_id", "left_anti"))
    order = [F.col("matched_tags").desc(), F.col("bayesian_avg").desc(), F.col("item_id").asc()]
    return top_k(candidates, order, k).select("rank", "item_id", "title", "matched_tags", "bayesian_avg")


def _by_user(df: DataFrame) -> DataFrame:
    """``df`` spread over all shuffle partitions by user, however few bytes it has."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id")


def _tag_bits(movies: DataFrame) -> tuple[DataFrame, list[str]]:
    """``(tag, tag_no, bits_0, ...)``: every tag with a bit of its own, and the names of the columns that hold the bits."""
    numbered = stored(index_rows(tag_vocabulary(movies), "tag_no"))
    words = [f"bits_{w}" for w in range(max(1, -(-numbered.count() // 64)))]
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("tag_no", F.lit(64)).cast("int"))
    return numbered.withColumns({
        name: F.when(F.floor((F.col("tag_no") - 1) / 64) == w, bit).otherwise(F.lit(0).cast("long"))
        for w, name in enumerate(words)}), words


def recommendations_all_users(t: RatingTables, k: int = 10, prior: float = 3.0, weight: int = 10) -> DataFrame:
    """:func:`recommend_by_tag_affinity` for every user with facts, without listing pairs of users and movies.

    A user's favourite tags and a movie's tags are sets of bits, so the number of tags they share
    takes no join on tags:

    1. Movies with the same tags form a *class*; inside a class the order is the global one,
       and each movie gets its position in its class.
    2. Each user meets every class once, which only adds up how many movies share how many tags
       with the user. Less those already rated, this tells at which *levels* (numbers of shared
       tags) the user's ``k`` movies lie, and how many of the best of each level must be read.
    3. Of these levels, the classes with the best first movies are read: the ``r``-th class can
       give one movie less than the one before. Rated movies are dropped and ``k`` are kept.

    What is shuffled grows with the ratings and with ``k`` movies a user; the classes, which are
    much fewer than the movies, are sent to every task.
    """
    # 1. Position of every rated movie in its class, without a per-class task. A class is
    #    identified by the global rank of its first movie.
    items = item_scores(t, prior, weight).select("item_id", "bayesian_avg").join(
        catalogue(t.movies).select("item_id", F.array_sort("tags").alias("tags")), "item_id")
    ranked = stored(global_rank(items, [F.col("tags").asc(), *_best_first()], "_g"))
    first = ranked.groupBy("tags").agg(
        F.min("_g").alias("class_id"), F.count(F.lit(1)).alias("class_size"),
        F.min(F.struct((-F.col("bayesian_avg")).alias("loss"), "item_id")).alias("best"))
    class_items = stored(ranked.join(first, "tags").select(
        "class_id", "item_id", "bayesian_avg", (F.col("_g") - F.col("class_id") + 1).alias("pos")))
    tags, words = _tag_bits(t.movies)
    elements = stored(first.select("class_id", "class_size", "best", F.explode("tags").alias("tag")).join(tags, "tag"))
    classes = stored(elements.groupBy("class_id", "class_size", "best").agg(*[F.bit_or(w).alias(w) for w in words]))

    # 2. Favourite tags. Ratings lie together by user, so few rows per user and tag are shuffled.
    pairs = stored(known_user_ratings(t).join(class_items.select("item_id", "class_id"), "item_id").repartition("user_id")
                   .groupBy("user_id", "item_id", "class_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    overall = pairs.groupBy("user_id").agg((F.sum("s") / F.sum("n")).alias("user_mean"))
    per_tag = pairs.join(F.broadcast(elements.select("class_id", "tag_no")), "class_id").groupBy("user_id", "tag_no").agg(
        (F.sum("s") / F.sum("n")).alias("tag_mean"))
    liked = [f"liked_{w}" for w in words]
    users = stored(per_tag.join(overall, "user_id").filter(F.col("tag_mean") >= F.col("user_mean"))
                   .join(F.broadcast(tags.drop("tag")), "tag_no")
                   .groupBy("user_id").agg(*[F.bit_or(w).alias(m) for w, m in zip(words, liked)]))
    shared = sum((F.bit_count(F.col(w).bitwiseAND(F.col(m))) for w, m in zip(words, liked)), F.lit(0))

    #    The levels that hold each user's k best unseen movies, and how many to read of each.
    seen = stored(pairs.select("user_id", "item_id", "class_id").join(users, "user_id")
                  .join(F.broadcast(classes.select("class_id", *words)), "class_id")
                  .select("user_id", "item_id", shared.alias("matched")).filter(F.col("matched") > 0))
    sizes = (_by_user(users).join(F.broadcast(classes.select("class_size", *words)), shared > 0)
             .groupBy("user_id", shared.alias("matched")).agg(F.sum("class_size").alias("movies")))
    above = Window.partitionBy("user_id").orderBy(F.col("matched").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = stored(
        sizes.join(seen.groupBy("user_id", "matched").agg(F.count(F.lit(1)).alias("seen")), ["user_id", "matched"], "left")
        .withColumn("seen", F.coalesce("seen", F.lit(0)))
        .withColumn("above", F.coalesce(F.sum(F.col("movies") - F.col("seen")).over(above), F.lit(0)))
        .filter((F.col("above") < k) & (F.col("movies") > F.col("seen")))
        .select("user_id", "matched", (F.lit(k) - F.col("above") + F.col("seen")).alias("depth")))

    # 3. The best movies of these levels, minus what the user has rated. Positions are bucketed so
    #    that the cut-off is an equi-join that emits little more than the rows it keeps.
    best_class = Window.partitionBy("user_id", "matched").orderBy("best")
    read = (_by_user(levels.join(users, "user_id"))
            .join(F.broadcast(classes), shared == F.col("matched"))
            .select("user_id", "matched", "depth", "class_id", "class_size", F.row_number().over(best_class).alias("r"))
            .filter(F.col("r") <= F.col("depth"))
            .withColumn("upto", F.least(F.col("depth") - F.col("r") + 1, "class_size"))
            .select("user_id", "matched", "class_id", "upto",
                    F.explode(F.sequence(F.lit(0), F.floor((F.col("upto") - 1) / k))).alias("bucket")))
    picked = (read.join(class_items.withColumn("bucket", F.floor((F.col("pos") - 1) / k)), ["class_id", "bucket"])
              .filter(F.col("pos") <= F.col("upto"))
              .join(seen.join(levels, ["user_id", "matched"], "left_semi"), ["user_id", "item_id"], "left_anti"))
    out = top_k_per_group(picked, ["user_id"], [F.col("matched").desc(), *_best_first()], k)
    return out.select("user_id", "rank", "item_id", F.col("matched").alias("matched_tags"), "bayesian_avg")


def tag_monthly_ratings(t: RatingTables) -> DataFrame:
    """``(tag, month, num_ratings, avg_rating)``: each genre's ratings per calendar month (UTC).

    A fact counts once per element of its tag array, as in :func:`tag_mean_rating`.
    Months come from the epoch seconds directly, so the session time zone plays no part.
    Ratings are summed per movie and month first, then spread over the movie's tags.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int")), "month")
    per_item = (t.ratings.select("user_id", "item_id", "rating", month.alias("month"))
                .join(t.raters.select("user_id"), "user_id", "left_semi")
                .groupBy("item_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    per_tag = per_item.join(_item_tag_elements(t.movies), "item_id").groupBy("tag", "month").agg(
        F.sum("n").alias("num_ratings"), F.sum("s").alias("rating_sum"))
    return per_tag.select("tag", "month", "num_ratings",
                          (F.col("rating_sum") / F.col("num_ratings")).alias("avg_rating"))
