"""Archives as an exact round trip."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest

from kestrel.llm.warc import page_of, read_archive, record_id, write_archive
from tests.llm.cases import stored

SCHEMA = "page_id long, url string, html string"
DATE = "2024-05-01T00:00:00Z"
ROWS = [(5, "http://a/1", "<p>é</p>"), (2, "http://a/2\r\nX: 1", "<p>é</p>"), (9, None, None), (7, "http://b/ü", ""),
        (2**40, "http://c", "x" * 300_000), (-4, "http://d", "own"), (None, "http://e", "<p>é</p>"),
        (11, "http://f", "\r\n\r\n"), (12, "http://g", "twice"), (12, "http://g", "twice")]


def archive(spark, scratch, name: str, **options) -> str:
    folder = f"file://{scratch}/{name}"
    write_archive(stored(spark, scratch, ROWS, SCHEMA), folder, DATE, **options)
    return folder


def test_round_trip(spark, scratch):
    got = read_archive(spark, archive(spark, scratch, "a", file_bytes=200, files=3)).collect()
    assert len(got) == len(ROWS)
    html = {page: (text or "").encode() for page, _, text in ROWS}
    for r in got:
        payload = html[r.page_id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload == (payload if r.record_type == "response" else None)
    kinds = sorted(((r.page_id or 0, r.record_type, r.refers_to) for r in got), key=str)
    assert kinds == sorted([(-4, "response", None), (0, "revisit", 2), (2, "response", None), (5, "revisit", 2),
                            (7, "response", None), (9, "revisit", 7), (11, "response", None), (12, "response", None),
                            (12, "revisit", 12), (2**40, "response", None)], key=str)


def test_small_payloads_can_be_kept_whole(spark, scratch):
    got = read_archive(spark, archive(spark, scratch, "a", least_bytes=100)).collect()
    assert {r.record_type for r in got} == {"response"}


def test_same_pages_give_the_same_files(spark, scratch):
    contents = []
    for name in "ab":
        archive(spark, scratch, name, file_bytes=200, files=2)
        files = sorted(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".warc.gz"))
        contents.append([(f, open(f"{scratch}/{name}/{f}", "rb").read()) for f in files])
    assert contents[0] == contents[1] and len(contents[0]) > 2
    assert gzip.decompress(contents[0][0][1]).startswith(b"WARC/1.1\r\n")


def test_only_files_in_the_manifest_are_read(spark, scratch):
    folder = archive(spark, scratch, "a", files=1)
    name = next(f for f in os.listdir(f"{scratch}/a") if f.endswith(".warc.gz"))
    data = open(f"{scratch}/a/{name}", "rb").read()
    open(f"{scratch}/a/pages-00099-00000.warc.gz", "wb").write(data)
    assert read_archive(spark, folder).count() == len(ROWS)
    open(f"{scratch}/a/{name}", "wb").write(data[:-40])
    with pytest.raises(Exception, match="ends within"):
        read_archive(spark, folder).count()


def test_ids_and_empty_table(spark, scratch):
    for page in (0, 1, -1, 2**63 - 1, -2**63, None):
        assert page_of(record_id(page)) == page
    folder = f"file://{scratch}/none"
    write_archive(stored(spark, scratch, [], SCHEMA), folder, DATE)
    assert read_archive(spark, folder).count() == 0
