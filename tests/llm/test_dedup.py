"""The remembering stream against groups built from whole texts in memory."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from kestrel.llm.dedup import exact_duplicates
from tests.llm.cases import odd_documents, stored

SCHEMA = "doc_id long, text string"


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted((d, min(ids), len(ids), d == min(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for d in ids)


def result(df) -> list[tuple]:
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest) for r in df.collect())


ROWS = [(i, t) for i, t in enumerate(
    ["a  b", "a b", "a\n\tb", "a b ", " a b", "A b", None, "", " ", "é", "é", "x" * 5000, "a b", "c d", "c d"])]


def test_groups_and_digests(spark, scratch):
    path = stored(spark, scratch, ROWS, SCHEMA).inputFiles()[0].rsplit("/", 1)[0]
    assert result(exact_duplicates(spark, path)) == expected(ROWS)


def test_equal_digests_of_different_texts_are_told_apart(spark, scratch):
    path = stored(spark, scratch, ROWS, SCHEMA).inputFiles()[0].rsplit("/", 1)[0]
    weak = exact_duplicates(spark, path, digest=lambda text: F.substring(F.sha2(text, 256), 1, 0))
    assert [r[:4] for r in result(weak)] == [r[:4] for r in expected(ROWS)]


def test_new_files_are_fed_to_the_same_state(spark, scratch):
    path = f"{scratch}/table"
    frame = spark.createDataFrame(ROWS[5:], SCHEMA).coalesce(1)
    frame.write.parquet(path)
    assert result(exact_duplicates(spark, path, f"{scratch}/out")) == expected(ROWS[5:])
    spark.createDataFrame(ROWS[:5], SCHEMA).coalesce(1).write.mode("append").parquet(path)
    assert result(exact_duplicates(spark, path, f"{scratch}/out", files_per_batch=1)) == expected(ROWS)


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark, scratch)
    got = exact_duplicates(spark, docs.inputFiles()[0].rsplit("/", 1)[0]).collect()
    assert len(got) == docs.count()
    assert sum(r.kept for r in got) == len({r.digest for r in got})
    empty = spark.createDataFrame([], SCHEMA)
    empty.write.parquet(f"{scratch}/none")
    assert exact_duplicates(spark, f"{scratch}/none").count() == 0
