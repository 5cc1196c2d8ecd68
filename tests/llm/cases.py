"""Small invented tables with odd rows, stored as Parquet for the operators' tests."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def stored(spark: SparkSession, folder: str, rows: list, schema: str) -> DataFrame:
    """Write rows as a Parquet table of three files and read it back."""
    path = os.path.join(folder, uuid.uuid4().hex)
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def odd_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with nulls, repeated rows, a very long text and columns whose names operators use."""
    line = "Plain words that stand here once and say nothing much at all."
    rows = [
        (1, None, "en", None, None, 1, "x"),
        (2, "", None, "a", 0, 2, None),
        (3, " \n\t ", "en", "a", 4, None, "y"),
        (4, line, "en", "a", 60, 4, "y"),
        (4, line, "en", "a", 60, 4, "y"),
        (5, line.upper(), "fr", "b", 60, 5, "z"),
        (6, "word " * 40_000 + line, "en", "b", 200_060, 6, "z"),
        (7, "123 456 !!! \U0001f600", "de", "b", 14, 7, "z"),
        (8, f"{line}\n{line}\n\n{line}", "de", "b", 180, 8, "z"),
        (9, "Žluťoučký kůň\x00  úpěl", "cs", "c", 20, 9, "z"),
        (-3, line + " But one more.", "en", "c", 75, 9, "z"),
    ]
    schema = ("doc_id long, text string, lang string, source string, n_chars long, "
              "row long, `Kept.by` string")
    return stored(spark, folder, rows, schema)
