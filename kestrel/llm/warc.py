"""Web pages as WARC archives: written in key order by many tasks, committed by a manifest.

Pages are range-sorted, so each task writes one stretch of keys. It starts a new file when the
compressed size is reached, writes under a temporary name that no other attempt uses, and
renames the finished file. The job then writes a manifest; only the files it names belong to
the archive, so what a lost or repeated task leaves behind is never read. The same pages give
the same files.

A payload that occurs again is stored as a revisit of the first page that has it. Headers,
lengths and digests are made anew from the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 1 << 28
PIECE = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, compressed_bytes long, sha256 string"
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, payload binary")


def record_id(page_id: int | None) -> str:
    """A URN for a page: its id within a version 8 UUID; the variant field tells null from 0."""
    digits = f"{(page_id or 0) & (1 << 64) - 1:016x}"
    return f"<urn:uuid:{digits[:8]}-{digits[8:12]}-8000-{'9' if page_id is None else '8'}000-00000000{digits[12:]}>"


def page_of(urn: str) -> int | None:
    """The page id within a record's URN."""
    parts = urn.strip("<>").removeprefix("urn:uuid:").split("-")
    value = int(parts[0] + parts[1] + parts[4][8:], 16)
    return None if parts[3][0] == "9" else value - (1 << 64) * (value >> 63)


def sha1(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record as a gzip member of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else record_id(page_id).strip("<>")
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{sha1(payload)}", f"WARC-Block-Digest: sha1:{sha1(block)}",
        *([f"WARC-Refers-To: {record_id(first_id)}", f"WARC-Profile: {PROFILE}"] if revisit else []),
        f"Content-Length: {len(block)}"]
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + member.flush()


class RollingFiles:
    """Files of one task, each begun when the last has reached its size."""

    def __init__(self, folder: str, task: int, most: int) -> None:
        self.store, self.folder = pafs.FileSystem.from_uri(folder)
        self.task, self.most, self.number = task, most, 0
        self.stream, self.done = None, []

    def write(self, member: bytes) -> None:
        if self.stream is None:
            self.name = f"pages-{self.task:05d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.stream = self.store.open_output_stream(self.temporary, compression=None)
            self.records = self.size = 0
            self.hash = hashlib.sha256()
        self.stream.write(member)
        self.hash.update(member)
        self.records += 1
        self.size += len(member)
        if self.size >= self.most:
            self.close()

    def close(self) -> None:
        """Finish the open file and give it its name."""
        if self.stream is not None:
            self.stream.close()
            self.store.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append((self.name, self.records, self.size, self.hash.hexdigest()))
            self.stream, self.number = None, self.number + 1


def write_archive(pages: DataFrame, folder: str, date: str, page_id: str = "page_id", url: str = "url",
                  html: str = "html", least_bytes: int = 0, file_bytes: int = FILE_BYTES, files: int | None = None) -> None:
    """Write one record per page below ``folder``, a new folder that all executors share.

    ``date`` is the capture time of all records (``2024-05-01T00:00:00Z``). Of pages with equal
    payloads of at least ``least_bytes``, the one with the smallest id holds the payload; a
    null id counts after all others, and of rows that repeat an id the first by URL holds it.
    A null ``html`` is an empty payload. ``files`` is the number of key ranges written side by side.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        payload.alias("payload")).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    # Payloads cross the network once, towards their files. What repeats is found by digest alone, and
    # a marker row that sorts just before a page tells the writer which page holds its payload.
    large = rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest", "page_id").agg(F.count(F.lit(1)).alias("copies"))
    order = F.struct(F.col("page_id").isNull().alias("none"), "page_id")
    shared = (large.groupBy("digest").agg(F.min(order).alias("first"), F.sum("copies").alias("copies"))
              .filter(F.col("copies") > 1).select("digest", F.col("first.page_id").alias("first_id")))
    marks = large.join(shared, "digest").select("page_id", "digest", "first_id")
    ranges = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.asc_nulls_last("page_id"), F.asc("digest")]
    ranged = (rows.unionByName(marks, allowMissingColumns=True).repartitionByRange(ranges, *keys)
              .sortWithinPartitions(*keys, F.col("payload").isNotNull(), F.asc_nulls_last("url"))
              .select("page_id", "url", "payload", "digest", "first_id", F.spark_partition_id().alias("task")))
    store, path = pafs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, last, mark, holder = None, None, None, None
        for batch in batches:
            for page, link, data, digest, first, task in zip(
                    *(batch[c].astype(object).where(batch[c].notna(), None) for c in batch.columns), strict=True):
                page, first = (None if x is None else int(x) for x in (page, first))
                if data is None:
                    mark, holder = (page, digest), first
                    continue
                out = out or RollingFiles(folder, task, file_bytes)
                revisit = mark == (page, digest) and (page != holder or last == mark)
                last = (page, digest)
                out.write(record(page, link, data, holder if revisit else None, revisit, date))
        if out:
            out.close()
            yield pd.DataFrame(out.done, columns=["file", "records", "compressed_bytes", "sha256"])

    # Null and large ids survive pandas only as text.
    text_ids = ranged.withColumns({c: F.col(c).cast("string") for c in ("page_id", "first_id")})
    text_ids.mapInPandas(write, MANIFEST).write.json(f"{folder}/manifest")


def _line(data: BinaryIO) -> bytes:
    return data.readline().rstrip(b"\r\n")


class Members:
    """A gzip file of many members, read as one stream of bytes in pieces."""

    def __init__(self, source: BinaryIO) -> None:
        self.source, self.unzip, self.buffer = source, zlib.decompressobj(31), bytearray()
        self.rest = b""

    def _more(self) -> bool:
        if self.unzip.eof:
            self.rest, self.unzip = self.unzip.unused_data, zlib.decompressobj(31)
        data = self.unzip.unconsumed_tail or self.rest or self.source.read(PIECE)
        self.rest = b""
        if not data:
            return False
        self.buffer += self.unzip.decompress(data, PIECE)
        return True

    def read(self, size: int) -> bytes:
        """Exactly ``size`` bytes."""
        while len(self.buffer) < size:
            if not self._more():
                raise ValueError("the archive ends within a record")
        data = bytes(self.buffer[:size])
        del self.buffer[:size]
        return data

    def headers(self) -> dict[str, str] | None:
        """The named fields of the next record's header, or None at the end."""
        while (end := self.buffer.find(b"\r\n\r\n")) < 0:
            if not self._more():
                if self.buffer:
                    raise ValueError("the archive ends within a header")
                return None
        lines = self.read(end + 4).decode().split("\r\n")
        return dict(line.split(": ", 1) for line in lines[1:] if line)


def records(source: BinaryIO) -> Iterator[tuple]:
    """The records of one file, each checked against its digests."""
    members = Members(source)
    while (headers := members.headers()) is not None:
        block = members.read(int(headers["Content-Length"]))
        members.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(http.rpartition(b"Content-Length: ")[2])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = headers["WARC-Type"] == "revisit"
        if headers["WARC-Block-Digest"] != f"sha1:{sha1(block)}" or not revisit and digest != sha1(payload):
            raise ValueError(f"record {headers['WARC-Record-ID']} does not match its digest")
        yield (page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], length, digest, headers["WARC-Type"],
               page_of(headers["WARC-Refers-To"]) if revisit else None, None if revisit else payload)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the files that the archive's manifest names, one row each.

    Columns: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload``.
    A revisit has the length and digest of the payload it stands for, and no payload.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"]:
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    held, size = [], 0
                    for found in records(source):
                        held.append(found)
                        size += len(found[-1] or b"") + 200
                        if size > 8 * PIECE:
                            yield _frame(held)
                            held, size = [], 0
                    yield _frame(held)

    files = spark.read.schema(MANIFEST).json(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInPandas(read, RECORD)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")], dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})
