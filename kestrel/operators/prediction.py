"""Predict ratings from what is known of the user and of the movie, and test it on later ratings.

The model is the mean rating plus one effect for each movie (how much better it is rated than
others) and one for each user (how much better they rate). An effect is a mean of what
the rest leaves unexplained, drawn towards zero while there are few ratings. So a user or a movie
that is new has effect zero and still gets a prediction. Every step is a grouping of sums.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import cut_lineage

#: Predicted where nothing at all was rated before: the middle of the scale.
MIDDLE = 3.0


@dataclass(frozen=True)
class RatingEffects:
    """A learned model: the ``mean`` and tables ``(item_id, item_effect)`` and ``(user_id, user_effect)``."""

    mean: float
    items: DataFrame
    users: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to rows with ``user_id`` and ``item_id``."""
        effects = [F.coalesce(e, F.lit(0.0)) for e in ("item_effect", "user_effect")]
        return (pairs.join(self.items, "item_id", "left").join(self.users, "user_id", "left")
                .withColumn("predicted_rating", F.lit(self.mean) + effects[0] + effects[1]).drop("item_effect", "user_effect"))


def learn_effects(ratings: DataFrame, sweeps: int = 3, weight: float = 5.0) -> RatingEffects:
    """Learn from ``(user_id, item_id, rating)``, movies and users in turn, ``sweeps`` times.

    ``weight`` is the number of ratings at which an effect counts half. Ratings are
    summed per user and movie first, as repeats change nothing but the counts.
    """
    sums = cut_lineage(ratings.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    mean = sums.agg(F.sum("s") / F.sum("n")).first()[0]
    mean = MIDDLE if mean is None else float(mean)

    def effect(key: str, name: str, known: DataFrame, other: str, explained: str) -> DataFrame:
        left = F.col("s") - F.col("n") * (F.lit(mean) + F.coalesce(explained, F.lit(0.0)))
        found = sums.join(known, other, "left").groupBy(key).agg((F.sum(left) / (F.sum("n") + weight)).alias(name))
        return cut_lineage(found)

    users = sums.select("user_id", F.lit(0.0).alias("user_effect")).limit(0)
    for _ in range(sweeps):
        items = effect("item_id", "item_effect", users, "user_id", "user_effect")
        users = effect("user_id", "user_effect", items, "item_id", "item_effect")
    return RatingEffects(mean, items, users)


def _rms(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def backtest(facts: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
    """Learn from the facts before ``cutoff`` and predict those from then on: ``(predictions, errors)``.

    ``predictions`` has one row ``(user_id, item_id, predicted_rating)`` per pair rated later, users and
    movies without earlier ratings included. ``errors`` has a row ``(method, ratings, rmse)`` for the model
    and one for predicting each movie's earlier mean, over all later facts.
    """
    earlier = facts.filter(F.col("rated_at") < cutoff).select("user_id", "item_id", "rating")
    later = facts.filter(F.col("rated_at") >= cutoff).select("user_id", "item_id", "rating")
    model = learn_effects(earlier)
    means = earlier.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
    tested = cut_lineage(model.predict(later).join(means, "item_id", "left"))
    guesses = {"model": F.col("predicted_rating"), "movie means": F.coalesce("item_mean", F.lit(model.mean))}
    errors = [tested.agg(F.count(F.lit(1)).alias("ratings"), _rms(F.col("rating") - guess).alias("rmse"))
              .select(F.lit(method).alias("method"), "ratings", "rmse") for method, guess in guesses.items()]
    predictions = tested.groupBy("user_id", "item_id").agg(F.first("predicted_rating").alias("predicted_rating"))
    return predictions, reduce(DataFrame.unionByName, errors)
