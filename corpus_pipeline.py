"""From raw documents to training sequences, in stages that each build on what the last one kept.

Each stage takes ``(spark, docs, tables_dir)``, where ``docs`` is a stored table with the
columns of ``documents``, and returns a DataFrame. :func:`run` stores every stage's result
before the next one reads it, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import language, lines, packing, simhash, tiling
from kestrel.llm.frames import fresh_name, read_documents
from kestrel.session import work_dir
from kestrel.sources.tables import table_path

LEAST_LIKENESS = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble none of the labelled languages."""
    found = fresh_name(docs, "found")
    named = docs.withColumn(found, language.predict(F.col("text"), language.learn_profiles(docs)))
    return named.filter((F.col(found).lang_pred != language.UNKNOWN) & (F.col(found).score >= LEAST_LIKENESS)).drop(found)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that an earlier document or line already has, also where a few words differ."""
    return lines.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    return tiling.without_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs, folder = read_documents(spark, tables_dir), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
