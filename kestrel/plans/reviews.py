"""Review-repair jobs over the ``review_lines`` table (line number and raw line text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark import StorageLevel

from kestrel.operators import reviews as ops
from kestrel.operators.frames import spread
from kestrel.session import work_dir
from kestrel.sources import read_table
from kestrel.sources.files import read_csv_with_header, scan_text_lines, sink_csv, sink_text_lines


def load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw review lines, spread over all task slots (repair is CPU work per line)."""
    return spread(read_table(spark, tables_dir, "review_lines"))


def load_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw review lines from a UTF-8 text file, numbered from 1, spread over the task slots."""
    return spread(scan_text_lines(spark, path))


def first_review_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first line of the raw file, to check its form before a full run."""
    return ops.first_line(read_table(spark, tables_dir, "review_lines"))


def repaired_text_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every repaired line as UTF-8 text (in line order) and return ``(line_no, text)``."""
    repaired = ops.repaired_text_lines(load(spark, tables_dir))
    sink_text_lines(repaired.orderBy("line_no"), "text", out_dir or work_dir(spark, "repaired_lines"))
    return repaired


def repair_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the repaired records and the quarantined lines; return the records read back.

    ``<out>/records`` holds the records and ``<out>/rejects`` the ``(line_no, value)`` of
    every line that does not repair.
    """
    out = out_dir or work_dir(spark, "review_records")
    # Both outputs come from one repair pass, kept while the two tables are written.
    parsed = ops.parse_lines(load(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records, rejects = ops.split_parsed(parsed)
        records.write.mode("errorifexists").parquet(f"{out}/records")
        rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/records")


def review_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the records as CSV (header, nested reviews as JSON text) and return the file read back."""
    records, _ = ops.repair_records(load(spark, tables_dir))
    path = out_dir or work_dir(spark, "review_csv")
    sink_csv(ops.records_as_csv_rows(records), path)
    return read_csv_with_header(spark, path, "user_id string, user_url string, reviews string")


def review_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review of every repaired record."""
    records, _ = ops.repair_records(load(spark, tables_dir))
    return ops.review_rows(records)


def review_item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and share recommending, per reviewed game."""
    records, _ = ops.repair_records(load(spark, tables_dir))
    return ops.review_item_stats(ops.review_rows(records))


def review_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count, length and word count per reviewed game."""
    records, _ = ops.repair_records(load(spark, tables_dir))
    return ops.review_text_stats(ops.review_rows(records))


def most_helpful_reviews(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The reviews of every game that most readers found helpful."""
    return ops.most_helpful_reviews(load(spark, tables_dir), k)


FIRST_REVIEW_LINE_SQL = "SELECT line_no, value FROM review_lines ORDER BY line_no LIMIT 1"
