"""Rank-order profiles against a plain count, and accuracy on held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from kestrel.llm.language import BITS, grams, learn_profiles, predict
from tests.llm.cases import odd_documents, stored

SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "shi"], "bb": ["sch", "ung", "ein", "ver", "tz"], "cc": ["é", "eau", "oi", "le", "qu"]}


def invented(lang: str, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(8, 60)))


def test_grams_match_a_plain_count():
    for text in ["", "a", "Ab, ab!", "é\n\nÉ1x", "abcd  ab"]:
        want = Counter()
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            points = [0, *map(ord, word), 0]
            for n in (1, 2, 3):
                for i in range(len(points) - n + 1):
                    if n > 1 or points[i]:
                        want[sum(p << BITS * (n - 1 - j) for j, p in enumerate(points[i:i + n]))] += 1
        codes, counts = grams(text)
        assert dict(zip(codes.tolist(), counts.tolist(), strict=True)) == want


def test_held_out_accuracy(spark, scratch):
    rng = random.Random(6)
    rows = [(i, invented(lang, rng), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=400))]
    docs = stored(spark, scratch, rows, "doc_id long, text string, lang string")
    profiles = learn_profiles(docs.filter("doc_id % 2 = 0"))
    found = docs.filter("doc_id % 2 = 1").select("lang", predict(F.col("text"), profiles).alias("found")).collect()
    assert sum(r.lang == r.found.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.found.score <= 1 for r in found)


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark, scratch)
    found = {r.doc_id: r.found for r in docs.select(
        "doc_id", predict(F.col("text"), learn_profiles(docs)).alias("found")).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 7)] == ["und"] * 4 and found[1].score == 0
    assert found[9].lang_pred == "cs"
    nothing = learn_profiles(docs.limit(0))
    assert {r.found.lang_pred for r in docs.select(predict(F.col("text"), nothing).alias("found")).collect()} == {"und"}
