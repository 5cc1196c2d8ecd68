"""The workloads' raw file formats: header CSV, ``::``-delimited files, text and JSON lines.

Readers always take a schema or read every column as text, so no pass is spent on type
inference. Writers produce one part file per task; every CSV part carries the header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel import schemas
from kestrel.operators.frames import index_rows


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """A comma CSV with a header line; every column is text and an empty field is NULL."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def scan_delimited(spark: SparkSession, path: str, names: Sequence[str], sep: str = "::",
                   schema: T.StructType | None = None, encoding: str = "UTF-8") -> DataFrame:
    """A headerless file with a (possibly multi-character) separator, columns named by position.

    Quoting is off, so a title that starts with ``"`` stays one field. Without a
    ``schema`` every column is text.
    """
    if schema is None:
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    elif [f.name for f in schema.fields] != list(names):
        schema = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, schema.fields)])
    return (spark.read.schema(schema).option("sep", sep).option("quote", "").option("header", False)
            .option("encoding", encoding).csv(path))


def scan_movie_files(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1") -> dict[str, DataFrame]:
    """The three ``::`` files of a movie-rating folder as ``movies``, ``raters`` and ``ratings``."""
    folder = folder.rstrip("/")
    return {
        "movies": scan_delimited(spark, f"{folder}/movies.dat", ["item_id", "title", "genres"],
                                 schema=schemas.MOVIES, encoding=encoding),
        "raters": scan_delimited(spark, f"{folder}/users.dat",
                                 ["user_id", "gender", "age", "occupation", "zip_code"],
                                 schema=schemas.RATERS, encoding=encoding),
        "ratings": scan_delimited(spark, f"{folder}/ratings.dat", ["user_id", "item_id", "rating", "rated_at"],
                                  schema=schemas.RATINGS, encoding=encoding),
    }


def scan_text_lines(spark: SparkSession, path: str, limit: int | None = None) -> DataFrame:
    """UTF-8 lines as ``(line_no, value)``, numbered from 1 in read order.

    For a single file the read order is the file order. For a folder of files the
    numbers are unique but follow the order in which Spark packs the files into splits.
    No step runs in a single task. ``limit`` keeps only the first lines read (``1`` is a
    peek at the file's form before a full run).
    """
    lines = spark.read.text(path)
    if limit is not None:
        first = lines.limit(limit)
        return first.select(F.row_number().over(Window.orderBy(F.monotonically_increasing_id()))
                            .cast("long").alias("line_no"), "value")
    return index_rows(lines, "line_no").select(F.col("line_no").cast("long"), "value")


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType = schemas.USER_RECORD) -> DataFrame:
    """One JSON object per line, parsed with ``schema``; a line that fails keeps its text in ``_corrupt``."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json("value", with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    return spark.read.text(path).select(parsed.alias("r")).select("r.*")


def scan_graph_tables(spark: SparkSession, nodes_path: str, edges_path: str,
                      node_schema: T.StructType = schemas.PLACES,
                      edge_schema: T.StructType = schemas.LINKS) -> tuple[DataFrame, DataFrame]:
    """A graph held as a node CSV and an edge CSV (both with headers), read with declared schemas."""
    nodes = spark.read.option("header", True).schema(node_schema).csv(nodes_path)
    edges = spark.read.option("header", True).schema(edge_schema).csv(edges_path)
    return nodes, edges


def sink_text_lines(df: DataFrame, col: str, path: str) -> None:
    """Write one column as UTF-8 text lines."""
    df.select(col).write.mode("errorifexists").text(path)


_CSV_WRITE = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}


def sink_csv(df: DataFrame, path: str) -> None:
    """Write flat columns as CSV with a header: quoted where needed, quotes doubled, spaces kept."""
    df.write.mode("errorifexists").options(**_CSV_WRITE).csv(path)


def read_csv_with_header(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read back a CSV written by :func:`sink_csv`.

    The writer puts an empty string as ``""`` and a NULL as an empty field; reading with
    a NULL marker that text never holds keeps the two apart.
    """
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("nullValue", "\u0000")
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))
