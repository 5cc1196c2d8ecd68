"""Licence notices against a plain search for phrases. All documents are made up for the tests."""

from __future__ import annotations

import random
import re

from kestrel.llm.jobs import document_licences
from kestrel.llm.licences import NAMES, WORDINGS, find_licences, words
from tests.llm.cases import odd_documents, stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text: str | None) -> tuple:
    said = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, n.label) for n in NAMES for i in range(len(said))
             if said[i: i + len(n.text.split())] == n.text.split()]
    starts = [i for i, _ in found]
    return (len(said), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_names_match_a_plain_search(spark, scratch):
    rng = random.Random(4)
    parts = ["gnu", "general", "public", "license", "GNU General Public License", "Apache-License", "cc", "BY", "cc by",
             "MIT", "MIT\nLicense,", "é", "the", "\x00", "4.0", "version 3", "_"]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, "word " * 300_000 + "MIT License " * 3 + "word " * 300_000 + "cc by"), (402, "cc by cc by")]
    stored(spark, scratch, rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
           for r in document_licences(spark, scratch).collect()]
    assert sorted(got, key=repr) == sorted([(i, *plain(text)) for i, text in rows], key=repr)


def test_wordings_are_found_with_a_few_words_changed(spark, scratch):
    rng = random.Random(6)
    filler = [f"w{i}" for i in range(50)]
    rows, expected = [], {}
    for i in range(120):
        wording = rng.choice(WORDINGS)
        text = [w.decode() for w in words(wording.text)]
        keyed = {w for k in wording.keys for w in k.split()}
        free = [j for j, w in enumerate(text) if w not in keyed]
        for j in sorted(rng.sample(free, min(len(free), len(text) // 12)), reverse=True):
            text[j: j + 1] = rng.choice([[], ["other"], [text[j], "more"]])
        before = [rng.choice(filler) for _ in range(rng.randint(0, 300))]
        rows.append((i, " ".join(before + text + filler[:20])))
        expected[i] = (wording.label, len(before))
    broken = words(WORDINGS[0].text)
    random.Random(1).shuffle(broken)
    rows.append((500, b" ".join(broken).decode()))
    got = {r.doc_id: r.found for r in find_licences(stored(spark, scratch, rows, "doc_id long, text string"), notices=WORDINGS).collect()}
    for i, (label, start) in expected.items():
        (one,) = got[i]
        assert one.label == label and one.share >= 0.8 and abs(one.start - start) <= 12
    assert got[500] == []


def test_odd_documents(spark, scratch):
    docs = odd_documents(spark, scratch)
    assert sorted(r.doc_id for r in find_licences(docs).collect()) == sorted(r.doc_id for r in docs.collect())
    assert find_licences(docs.limit(0)).count() == 0
