"""Learned models, trained and applied with Spark ML (distributed fit and scoring)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import ratings as rating_ops
from kestrel.operators import reviews as review_ops
from kestrel.plans import ratings as rating_plans
from kestrel.plans import reviews as review_plans
from kestrel.operators.frames import index_rows
from kestrel.session import checkpoint_root, work_dir


def _dense_ids(facts: DataFrame, col: str, name: str) -> DataFrame:
    """``(col, name)``: every distinct id numbered 0..n-1, for models that need 32-bit ids."""
    ids = facts.select(col).distinct()
    return index_rows(ids, name).select(col, (F.col(name) - 1).cast("int").alias(name))


def rating_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None, rank: int = 12,
                 reg: float = 0.05, iterations: int = 15, seed: int = 7) -> DataFrame:
    """Fit a latent-factor (ALS) model on the rating facts, save it, and predict every rated pair.

    Returns ``(user_id, item_id, predicted_rating)`` once per distinct pair. ALS takes
    32-bit ids, so ids are mapped to dense indices first and back after scoring. ALS checkpoints its factor lineage in the session's checkpoint folder.
    """
    checkpoint_root(spark)
    out = out_dir or work_dir(spark, "rating_model")
    facts = rating_ops.resolved_ratings(rating_plans.load(spark, tables_dir)).select(
        "user_id", "item_id", F.col("rating").cast("float").alias("rating"))
    users = _dense_ids(facts, "user_id", "user")
    items = _dense_ids(facts, "item_id", "item")
    train = facts.join(users, "user_id").join(items, "item_id").select("user", "item", "rating")
    als = ALS(userCol="user", itemCol="item", ratingCol="rating", rank=rank, regParam=reg, maxIter=iterations,
              seed=seed, checkpointInterval=5)
    model = als.fit(train)
    model.save(f"{out}/model")
    scored = model.transform(train.select("user", "item").distinct()).join(users, "user").join(items, "item")
    finite = F.when(F.isnan("prediction"), F.raise_error(F.lit("a rated pair has no prediction"))).otherwise(F.col("prediction"))
    return scored.select("user_id", "item_id", finite.cast("double").alias("predicted_rating"))


def review_recommend_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           features: int = 1 << 16, reg: float = 0.01, max_iter: int = 30) -> DataFrame:
    """Learn from review text whether a review recommends its game; save the model; score every review.

    Features are TF-IDF of the review's word tokens only; the label is ``recommend``.
    Returns ``(line_no, position, probability)``.
    """
    out = out_dir or work_dir(spark, "review_model")
    records, _ = review_ops.repair_records(review_plans.load(spark, tables_dir))
    rows = review_ops.review_rows(records).select(
        "line_no", "position", "review", F.col("recommend").cast("double").alias("label"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="review", outputCol="words", pattern="[^\\p{L}\\p{N}']+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
    ])
    model = pipeline.fit(rows)
    model.save(f"{out}/model")
    scored = model.transform(rows.select("line_no", "position", "review"))
    return scored.select("line_no", "position", vector_to_array("probability")[1].alias("probability"))
