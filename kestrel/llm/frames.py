"""Help for operators that read a table twice and join the two readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import table_path

#: A file's rows are numbered from its own number times two to this power.
FILE_BITS = 40


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Add a unique ``name`` to every row, also to repeated ones.

    ``df`` reads a stored table. A row's number comes from its file and its place in it, so two
    readings can be joined on it, however Spark deals out the files and whether or not executors
    come or go in between. Rows of a frame without files get numbers that hold for one reading.
    """
    if not df.inputFiles():
        return df.withColumn(name, F.monotonically_increasing_id())
    files = sorted(r[0] for r in df.select("_metadata.file_path").distinct().collect())
    path, place, first = (fresh_name(df, f"{name}_{part}") for part in ("file", "place", "first"))
    firsts = df.sparkSession.createDataFrame([(file, i << FILE_BITS) for i, file in enumerate(files)], f"`{path}` string, `{first}` long")
    placed = df.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(place))
    return (placed.join(F.broadcast(firsts), path)
            .select(*[F.col(f"`{c}`") for c in df.columns], (F.col(first) + F.col(place)).alias(name)))


def slot_bits(df: DataFrame, slot: Column, bits: int) -> bytes:
    """A map of ``2 ** bits`` bits with those set that ``slot`` names: its size never grows.

    A reading that keeps only rows whose bit is set keeps all that a join will want and few
    others, so little is shuffled.
    """
    parts = (df.groupBy(F.shiftright(slot, 15).alias("part"))
             .agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << 15) - 1)).alias("bits")).collect())
    found = bytearray(1 << (bits - 3))
    for r in parts:
        found[r.part << 12: (r.part + 1) << 12] = r.bits
    return bytes(found)
