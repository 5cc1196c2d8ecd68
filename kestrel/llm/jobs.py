"""Named jobs over the ``documents``, ``pages`` and ``benchmark`` tables of a table folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import dedup, language, licences, lines, lm, packing, shards, simhash, tiling, warc
from kestrel.llm.frames import number_rows, read_documents
from kestrel.session import work_dir
from kestrel.sources.tables import table_path

#: What :func:`exact_duplicates` returns, as SQL over the ``documents`` table.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY text) AS kept,
       sha256(text) AS text_sha256
FROM texts
"""


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of an id written as text, modulo ``divisor``: a fold that never changes."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def document_shards(spark: SparkSession, tables_dir: str, count: int = 16) -> DataFrame:
    """All documents in shards of near-equal bytes, alike in source, length and language."""
    placed = shards.shard_rows(read_documents(spark, tables_dir), ["source", "n_chars", "lang"], count)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of those with the same text but for white space."""
    return (dedup.exact_duplicates(spark, table_path(tables_dir, "documents"))
            .withColumnRenamed("digest", "text_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near-duplicates."""
    return simhash.near_duplicates(read_documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    profiles = language.learn_profiles(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def page_archive(spark: SparkSession, tables_dir: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write all pages as WARC archives and list the records read back from them.

    The table has no capture times, so all records carry ``date``.
    """
    folder = work_dir(spark, "page-archive")
    warc.write_archive(spark.read.parquet(table_path(tables_dir, "pages")), folder, date)
    return warc.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences for training: where each piece of each document lies."""
    return packing.pack(read_documents(spark, tables_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with those of its lines that another line matches, their classes and links.

    ``links`` adds up the lines' links; ``removed_lines`` counts those that an earlier line matches.
    """
    docs = read_documents(spark, tables_dir)
    found = (lines.linked_lines(docs).groupBy("row")
             .agg(F.count("match_number").alias("removed_lines"), F.sum("links").alias("links"),
                  F.array_sort(F.collect_list(F.struct("number", "class_id", "links", "match_id", "match_number"))).alias("lines")))
    return (number_rows(docs.select("doc_id"), "row").join(found, "row", "left")
            .select("doc_id", F.coalesce("removed_lines", F.lit(0)).alias("removed_lines"),
                    F.coalesce("links", F.lit(0)).alias("links"), "lines"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, in whatever order."""
    return tiling.leaks(read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document under a model learned from nine tenths of them."""
    docs = read_documents(spark, tables_dir)
    return lm.score_texts(docs, id_remainder(F.col("doc_id"), 10) == 0)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences that it names, where their plain names stand, and all labels.

    ``score`` tells how much there is of the notice that is most complete; 0 if there is none.
    """
    names = F.filter("found", lambda n: n.notice < len(licences.NAMES))
    starts = F.transform(names, lambda n: n.start)

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n.label))), ",")

    return licences.find_licences(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(names).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda n: n.share)), F.lit(0.0)).alias("score"))
