"""Conversations as streams of turns, for operators that read them in order.

A conversation is read turn by turn in one task, never gathered, so its length costs time but
no memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH = 8192


def content_digest(role: Column, text: Column) -> Column:
    """Sixteen bytes that tell turns with another role or text apart; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one after the other."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches."""
    for some in batched(rows, BATCH):
        columns = [pa.array(values, field.type) for values, field in zip(zip(*some, strict=True), schema, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def joined_digests(rows: DataFrame, key: str, piece: str, separator: str, name: str) -> DataFrame:
    """``(key, name)``: the SHA-256 digest of each key's pieces, joined by ``separator``, in hexadecimal.

    The rows of a key must stand together in one partition, in the order of the pieces.
    """
    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for value, pieces in groupby(rows_of(batches), key=itemgetter(0)):
                digest = hashlib.sha256(next(pieces)[1].encode())
                for _, more in pieces:
                    digest.update((separator + more).encode())
                yield value, digest.hexdigest()

        yield from in_batches(found(), schema)

    kind = rows.schema[key].dataType.simpleString()
    schema = pa.schema([(key, pa.binary() if kind == "binary" else pa.int64()), (name, pa.string())])
    return rows.select(key, piece).mapInArrow(digests, f"{key} {kind}, {name} string")
