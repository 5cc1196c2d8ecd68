"""Read the input tables of a table folder, in batch or as a stream.

A table folder holds one Parquet dataset per table, named ``<table>.parquet`` (a single
file or a directory of part files). Reads use the declared schemas in
:mod:`kestrel.schemas`, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def watchable(path: str) -> str:
    """A path the file stream source can watch, on any file system.

    The source watches a directory or a glob. A glob that matches exactly ``path`` (its last
    character as a class) works for a table held as one file and for a directory of them.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one input table: every file that lands in it is processed once."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watchable(table_path(tables_dir, name)))
