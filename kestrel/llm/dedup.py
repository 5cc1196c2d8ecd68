"""Exact duplicates found by a stream that remembers every text it has seen.

The stream keys its state by the text's SHA-256 digest and never forgets a key. For each it
retains the first row (by identifier) and where that row's text lies (file and row), not the
text. State lives on disk (RocksDB) with checkpoints, so a stopped run goes on where it was.

Two texts with one digest are then compared byte by byte: each repeated row with the text
that its digest's locator points to. Rows that differ are grouped anew by their full text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import work_dir
from kestrel.sources.tables import watchable
from kestrel.streaming.common import run_available

SIEVE = 22
#: State in RocksDB. With preallocation, each partition's store would claim some MB of disk however little it holds.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text, 256)


@contextmanager
def _disk_state(spark: SparkSession) -> Iterator[None]:
    """Keep streaming state in RocksDB for the queries started inside."""
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _rows(table: DataFrame, doc_id: str, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Each row's normalised text and digest, and its place: identifier, file and row in the file."""
    return (table.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("text"),
                         F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
            .withColumn("digest", digest(F.col("text")))
            .select("digest", "text", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "file", "row").alias("at")))


def remember(spark: SparkSession, path: str, out_dir: str, doc_id: str = "doc_id", text: str = "text",
             digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None) -> DataFrame:
    """Feed the Parquet files at ``path`` not read so far to the state below ``out_dir``.

    Returns ``(digest, first, copies)`` for every digest ever seen. Each batch writes the
    digests it touched to a folder of its own, so a batch that is repeated after a stop
    replaces what it had written.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    seen = (_rows(reader.parquet(watchable(path)), doc_id, text, digest)
            .groupBy("digest").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("copies")))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/seen/batch={number}")

    with _disk_state(spark):
        run_available(seen.writeStream.outputMode("update").foreachBatch(write)
                      .option("checkpointLocation", f"{out_dir}/state"))
    return (spark.read.parquet(f"{out_dir}/seen").groupBy("digest")
            .agg(F.max_by(F.struct("first", "copies"), "batch").alias("last")).select("digest", "last.*"))


def _likely(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows whose digest is among ``repeated``, and a few others, found without a shuffle.

    The digests are marked in a map of ``2 ** SIEVE`` bits, cut into parts of 4 KB. It has the
    same size for any number of digests, so it can go to every task.
    """
    slot = F.xxhash64("digest").bitwiseAND((1 << SIEVE) - 1)
    place = slot.bitwiseAND((1 << 15) - 1)
    marks = (repeated.groupBy(F.shiftright(slot, 15).alias("part"))
             .agg(F.bitmap_construct_agg(place).alias("marks")))
    byte = F.conv(F.hex(F.substring("marks", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), place.bitwiseAND(7))) % 2 == 1
    return (rows.withColumn("part", F.shiftright(slot, 15)).join(F.broadcast(marks), "part")
            .filter(marked).drop("part", "marks"))


def exact_duplicates(spark: SparkSession, path: str, out_dir: str | None = None, doc_id: str = "doc_id",
                     text: str = "text", digest: Callable[[Column], Column] = sha256,
                     files_per_batch: int | None = None) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for every row of the Parquet table at ``path``.

    Texts are equal when they agree byte for byte after :func:`normalised`; null equals
    empty. The row with the smallest doc_id stays; a null doc_id counts after all others,
    and of rows that repeat the smallest one, the first in file order stays. Run again with
    the same ``out_dir`` after files were added, and only those are fed to the state.
    """
    seen = remember(spark, path, out_dir or work_dir(spark, "seen-texts"), doc_id, text, digest, files_per_batch)
    rows = _rows(spark.read.parquet(path), doc_id, text, digest)
    repeated = seen.filter(F.col("copies") > 1)
    single = seen.filter(F.col("copies") == 1).select("digest", F.col("first").alias("at"), "first", "copies")

    hits = _likely(rows, repeated).join(repeated.select("digest", "first"), "digest")
    originals = hits.filter(F.col("at") == F.col("first")).select("digest", F.col("text").alias("original"))
    checked = (hits.join(originals, "digest")
               .select("digest", "at", F.when(F.col("text") != F.col("original"), F.col("text")).alias("other")))
    groups = (checked.groupBy("digest", "other")
              .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("copies"))
              .withColumnsRenamed({"digest": "d", "other": "o"}))
    same = (F.col("digest") == F.col("d")) & F.col("other").eqNullSafe(F.col("o"))
    several = checked.join(groups, same).select("digest", "at", "first", "copies")
    return single.unionByName(several).select(
        F.col("at.doc_id").alias("doc_id"), F.col("first.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"), (F.col("at") == F.col("first")).alias("kept"), "digest")
