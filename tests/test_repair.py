"""Review repair: the Spark expressions against a plain left-to-right scan, plus hand-made lines.

The hand-made lines are invented for the test; their user ids, URLs and texts are not real.
"""

from __future__ import annotations

import ast
import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel import schemas
from kestrel.operators import reviews as V
from kestrel.plans import reviews as review_plans
from tests.conftest import as_bag, tables_dir

MARKER = '"review": "'


def scan_rewrite(line: str) -> str:
    """The three rewrites done by a direct scan of the text."""
    s = line.replace("'", '"')
    out, i = [], 0
    while True:
        j = s.find(MARKER, i)
        if j < 0:
            out.append(s[i:])
            break
        start = j + len(MARKER)
        k = s.find('"}', start)
        if k < 0:
            out.append(s[i:])
            break
        out.append(s[i:start])
        out.append(s[start:k].replace('"', "'"))
        i = k
    s = "".join(out)
    return re.sub(r'("recommend": )(True|False)(?![A-Za-z0-9_])', r'\1"\2"', s)


FIELDS = ["funny", "posted", "last_edited", "item_id", "helpful", "recommend", "review"]


def scan_record(line: str | None):
    """The record that Python itself reads from a line, or None for a reject."""
    try:
        data = ast.literal_eval(line or "")
    except (SyntaxError, ValueError):
        return None
    if list(data) != ["user_id", "user_url", "reviews"] or any(list(r) != FIELDS for r in data["reviews"]):
        return None
    written = re.findall(r"""'review': (?:'((?:[^'\\\\]|\\\\.)*)'|"((?:[^"\\\\]|\\\\.)*)")\}""".replace("\\\\", "\\"), line)
    texts = [a or b for a, b in written]
    if any('"}' in t for t in texts):
        return None
    reviews = tuple((*(r[k] for k in FIELDS[:5]), str(r["recommend"]), t.replace('"', "'"))
                    for r, t in zip(data["reviews"], texts, strict=True))
    return data["user_id"], data["user_url"], reviews


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rewrites_match_scan(spark, folder):
    lines = spark.read.schema(schemas.REVIEW_LINES).parquet(f"{tables_dir(folder)}/review_lines.parquet")
    got = {r.line_no: r.text for r in V.repaired_text_lines(lines).collect()}
    expected = {r.line_no: scan_rewrite(r.value) for r in lines.collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_match_scan_and_cover_input(spark, folder):
    lines = spark.read.schema(schemas.REVIEW_LINES).parquet(f"{tables_dir(folder)}/review_lines.parquet")
    records, rejects = V.repair_records(lines)
    got = as_bag(records.collect())
    raw = lines.collect()
    expected = as_bag([(r.line_no, *rec) for r in raw if (rec := scan_record(r.value)) is not None])
    assert got == expected
    assert records.count() + rejects.count() == len(raw)
    assert as_bag(rejects.collect()) == as_bag([(r.line_no, r.value) for r in raw if scan_record(r.value) is None])


def _line(recommend: str, review: str) -> str:
    return ("{'user_id': 'u1', 'user_url': 'http://example.invalid/u1', 'reviews': [{'funny': '', 'posted': "
            "'Posted May 3, 2013.', 'last_edited': '', 'item_id': '10', 'helpful': 'No ratings yet', "
            f"'recommend': {recommend}, 'review': {review}}}]}}")


CASES = [
    ("True", "'fine'", ("True", "fine")),
    ("False", '"it\'s ok"', ("False", "it's ok")),
    ("True", "'a \"big\" map'", ("True", "a 'big' map")),
    ("True", "'caf\\xe9\\n'", ("True", "caf\\xe9\\n")),
    ("'True'", "' padded'", ("True", " padded")),
    ("True", "'odd \"} text'", None),
    ("True", "'x\"}]} tail'", None),
]


def test_long_lines_and_odd_literals(spark):
    review = ("{'funny': '', 'posted': \"O'Neil day\", 'last_edited': 'caf\\xe9 \\\\x41', 'item_id': '7', 'helpful': '', "
              "'recommend': True, 'review': \"it's {'a'} here\"}")
    head = "{'user_id': 'u', 'user_url': 'x', 'reviews': ["
    lines = [(1, head + ", ".join([review] * 10_000) + "]}"), (2, head + review + "]}"), (3, head + "]}"), (4, None)]
    records, rejects = V.repair_records(spark.createDataFrame(lines, schemas.REVIEW_LINES))
    got = {r.line_no: r.reviews for r in records.collect()}
    assert len(got[1]) == 10_000 and got[3] == []
    want = ("", "O'Neil day", "caf\u00e9 \\x41", "7", "", "True", "it's {'a'} here")
    assert tuple(got[2][0]) == tuple(got[1][-1]) == want == scan_record(lines[1][1])[2][0]
    assert [r.line_no for r in rejects.collect()] == [4]


def test_hand_made_lines(spark):
    lines = [(i + 1, _line(rec, rev)) for i, (rec, rev, _) in enumerate(CASES)]
    lines += [(len(lines) + 1, _line("True", "'cut")[:-3]), (len(lines) + 2, "")]
    df = spark.createDataFrame(lines, schemas.REVIEW_LINES)
    records, rejects = V.repair_records(df)
    got = {r.line_no: (r.reviews[0].recommend, r.reviews[0].review) for r in records.collect()}
    expected = {i + 1: want for i, (_, _, want) in enumerate(CASES) if want is not None}
    assert got == expected
    assert sorted(r.line_no for r in rejects.collect()) == [6, 7, 8, 9]


def test_review_rows_positions_and_flags(spark):
    line = ("{'user_id': 'u', 'user_url': 'x', 'reviews': [" + ", ".join(
        "{'funny': '', 'posted': '', 'last_edited': '', 'item_id': '%d', 'helpful': '', 'recommend': %s, "
        "'review': 'r%d'}" % (i, flag, i) for i, flag in [(1, "True"), (2, "False"), (3, "True")]) + "]}")
    df = spark.createDataFrame([(5, line), (6, line)], schemas.REVIEW_LINES)
    records, _ = V.repair_records(df)
    rows = V.review_rows(records).collect()
    assert sorted((r.line_no, r.position, r.item_id, r.recommend) for r in rows) == [
        (5, 1, "1", True), (5, 2, "2", False), (5, 3, "3", True), (6, 1, "1", True), (6, 2, "2", False),
        (6, 3, "3", True)]
    stats = {r.item_id: (r.reviews, r.recommended, r.recommend_rate) for r in V.review_item_stats(V.review_rows(records)).collect()}
    assert stats == {"1": (2, 2, 1.0), "2": (2, 0, 0.0), "3": (2, 2, 1.0)}


def test_csv_export_round_trip(spark, scratch):
    folder = tables_dir("odd")
    back = review_plans.review_csv_export(spark, folder, out_dir=f"{scratch}/csv")
    lines = spark.read.schema(schemas.REVIEW_LINES).parquet(f"{folder}/review_lines.parquet")
    records, _ = V.repair_records(lines)
    expected = as_bag((r.user_id, r.user_url, tuple(tuple(x) for x in r.reviews)) for r in records.collect())
    keys = ["funny", "posted", "last_edited", "item_id", "helpful", "recommend", "review"]
    decoded = []
    for r in back.collect():
        items = json.loads(r.reviews)
        assert all(list(x.keys()) == keys for x in items)
        decoded.append((r.user_id, r.user_url, tuple(tuple(x[k] for k in keys) for x in items)))
    assert as_bag(decoded) == expected
    text = "".join(open(p, encoding="utf-8").read() for p in _part_files(f"{scratch}/csv"))
    assert text.startswith("user_id,user_url,reviews\n")


def _part_files(folder):
    import glob
    return sorted(glob.glob(f"{folder}/part-*"))


def test_text_sink_writes_repaired_lines(spark, scratch):
    folder = tables_dir("sf0.001")
    out = review_plans.repaired_text_lines(spark, folder, out_dir=f"{scratch}/text")
    written = [ln for p in _part_files(f"{scratch}/text") for ln in open(p, encoding="utf-8").read().split("\n")[:-1]]
    assert written == [r.text for r in out.orderBy("line_no").collect()]


# Fragments that make the rewrite rules interact: markers inside spans, markers without
# a closing "}, stray closers, both quote kinds, flags bare and quoted, backslashes.
FRAGMENTS = ["'review': '", '"review": "', "'}", '"}', "}", "'", '"', "x", " ", "\\", "\\n", "é",
             "'recommend': True, ", "'recommend': False}", "'recommend': 'True', ", "Truey", ", "]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1, max_size=60))
def test_rewrites_match_scan_on_generated_lines(spark, lines):
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], schemas.REVIEW_LINES)
    got = {r.line_no: r.text for r in V.repaired_text_lines(df).collect()}
    assert got == {i + 1: scan_rewrite(v) for i, v in enumerate(lines)}


def test_review_text_stats_match_scan(spark):
    folder = tables_dir("odd")
    lines = spark.read.schema(schemas.REVIEW_LINES).parquet(f"{folder}/review_lines.parquet")
    records, _ = V.repair_records(lines)
    got = {r.item_id: (r.reviews, round(r.avg_chars, 9), r.max_chars, round(r.avg_words, 9))
           for r in V.review_text_stats(V.review_rows(records)).collect()}
    per = {}
    for r in lines.collect():
        rec = scan_record(r.value)
        for rv in (rec[2] if rec else ()):
            per.setdefault(rv[3], []).append(rv[6])
    want = {k: (len(v), round(sum(len(t) for t in v) / len(v), 9), max(len(t) for t in v),
                round(sum(len([w for w in re.split(r'[ \t\n\x0b\f\r]+', t) if w]) for t in v) / len(v), 9)) for k, v in per.items()}
    assert got == want


def test_every_escape_gives_the_literals_value(spark):
    # Made-up lines: each escape, also malformed, and raw control characters in a field.
    escapes = [r"\a", r"\b", r"\f", r"\n", r"\r", r"\t", r"\v", r"\0", r"\01", r"\101", r"\1011", r"\377", r"\x41", r"\xe9", r"\u20ac",
               r"\U0001f600", r"\\\\", r"\'", r'\"', r"\/", r"\q", r"\8", r"\\n", r"\\x41", "\x01", "\x02", "\x03a", "\x03", "\x7f", "é",
               r"\x4", r"\xzz", r"\u12", r"\U00110000", r"\U0001f60"]
    lines = [(i, "{'user_id': 'u%s', 'user_url': '', 'reviews': [{'funny': '<%s>', 'posted': 'a%sb%s', 'last_edited': '', "
                 "'item_id': '1', 'helpful': '', 'recommend': True, 'review': 'x'}]}" % (e, e, e, e)) for i, e in enumerate(escapes)]
    records, rejects = V.repair_records(spark.createDataFrame(lines, schemas.REVIEW_LINES))
    got = {r.line_no: (r.user_id, r.reviews[0].funny, r.reviews[0].posted) for r in records.collect()}
    expected = {}
    for i, line in lines:
        try:
            value = ast.literal_eval(line)
        except (SyntaxError, ValueError):
            continue
        expected[i] = (value["user_id"], value["reviews"][0]["funny"], value["reviews"][0]["posted"])
    assert got == expected
    assert {r.line_no for r in rejects.collect()} == set(range(len(escapes))) - expected.keys() != set()


def test_most_helpful_reviews(spark):
    def line(user: str, *reviews: tuple) -> str:
        said = [{"funny": "", "posted": "", "last_edited": "", "item_id": item, "helpful": helpful, "recommend": True, "review": "ok"}
                for item, helpful in reviews]
        return repr({"user_id": user, "user_url": "", "reviews": said})

    votes = "{} of {} people (50%) found this review helpful"
    rows = [(1, line("a", ("7", votes.format("1,204", "2,000")), ("7", votes.format(3, 9)))), (2, line("b", ("7", votes.format(3, 4)))),
            (3, line("b", ("7", votes.format(3, 4)))), (4, line("c", ("7", "No ratings yet"), ("8", votes.format(0, 4)), ("9", votes.format(1, 1)))),
            (5, None), (6, "{}")]
    got = V.most_helpful_reviews(spark.createDataFrame(rows, schemas.REVIEW_LINES), 3).collect()
    assert sorted((r.item_id, r.rank, r.line_no, r.position, r.helpful_votes, r.total_votes) for r in got) == [
        ("7", 1, 1, 1, 1204, 2000), ("7", 2, 2, 1, 3, 4), ("7", 3, 1, 2, 3, 9), ("9", 1, 4, 3, 1, 1)]
