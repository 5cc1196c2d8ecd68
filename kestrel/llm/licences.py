"""Licence notices in documents, found by their rarest words.

An index holds where each word stands in each known notice. A first reading of all documents
counts in how many of them each of these words occurs. A second looks up, for each notice, the
rarest of its words that a document has. Every occurrence proposes a place where the notice
would start, and places on which enough of these words agree are checked: the notice's key
phrases must stand where they belong, and most of its other words must be near.

A notice that is one phrase is found wherever its words stand side by side. Longer ones may have a
few words changed, added or left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.turns import in_batches

#: How much of a long notice must be there.
LEAST_SHARE = 0.8
#: How many words a part of a long notice may be off its place.
SLACK = 12
#: How many of a notice's rarest words are looked up, and which part of them must agree.
LOOKED_UP, AGREEING = 8, 0.5
PIECE = 1 << 20

#: What makes up words: digits, letters and everything beyond ASCII; A-Z count as a-z.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class Notice(NamedTuple):
    """A notice and its label. Without ``keys`` the whole text is one phrase."""

    label: str
    text: str
    keys: tuple[str, ...] = ()


#: Names of licences as texts mention them, and names with their versions.
NAMES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)
VERSIONS = (
    Notice("gpl-2.0", "gnu general public license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("apache-2.0", "apache license version 2.0"),
    Notice("mpl-2.0", "mozilla public license version 2.0"),
    Notice("cc-by-4.0", "cc by 4.0"),
    Notice("cc-by-sa-4.0", "cc by sa 4.0"),
    Notice("cc-by-nc-4.0", "cc by nc 4.0"),
    Notice("cc-by-nd-4.0", "cc by nd 4.0"),
)
#: The wording that licences ask to be put into files, with the phrases that no copy lacks.
WORDINGS = (
    Notice("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
           ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Notice("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
           ("for any purpose with or without fee",)),
    Notice("bsd", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
           ("redistribution and use in source and binary forms", "must retain the above copyright notice")),
    Notice("apache-2.0", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied.""",
           ("apache license version 2 0", "except in compliance with the license")),
    Notice("gpl", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
           ("under the terms of the gnu general public license", "published by the free software foundation")),
    Notice("mpl-2.0", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
           ("subject to the terms of the mozilla public license",)),
)
NOTICES = NAMES + VERSIONS + WORDINGS


def words(text: str) -> list[bytes]:
    """The words of a short text."""
    return text.encode().translate(_WORDS).split()


class Occurrences(NamedTuple):
    """Which words of the index a document has, and where."""

    places: np.ndarray
    ids: np.ndarray
    n_words: int

    def of(self, word: int) -> np.ndarray:
        return self.places[self.ids == word]

    def at(self, places: np.ndarray, word: int) -> np.ndarray:
        """Which of the places hold the word."""
        found = np.searchsorted(self.places, places)
        found[found == len(self.places)] = 0
        return (self.places[found] == places) & (self.ids[found] == word)


class Index:
    """Where each word stands in each notice, and how rare the words are in a collection of documents."""

    def __init__(self, notices: Iterable[Notice]) -> None:
        self.notices = tuple(notices)
        self.texts = [words(n.text) for n in self.notices]
        self.ids = {w: i for i, w in enumerate(dict.fromkeys(w for text in self.texts for w in text))}
        self.rarity = np.zeros(len(self.ids))

    @cached_property
    def postings(self) -> list[dict[int, np.ndarray]]:
        """For each notice its words, the rarest first, and their places in it."""
        found = []
        for text in self.texts:
            ids = np.array([self.ids[w] for w in text])
            order = sorted(set(ids.tolist()), key=lambda i: (-self.rarity[i], i))
            found.append({i: np.flatnonzero(ids == i) for i in order})
        return found

    @cached_property
    def keys(self) -> list[list[tuple[int, list[int]]]]:
        """For each notice its key phrases as word ids, and where they stand in it."""
        found = []
        for notice, text in zip(self.notices, self.texts, strict=True):
            phrases = [words(k) for k in notice.keys] or [text]
            found.append([(next(i for i in range(len(text)) if text[i: i + len(p)] == p), [self.ids[w] for w in p]) for p in phrases])
        return found

    def read(self, text: str | None) -> Occurrences:
        """Look up all words of a text, reading it in pieces."""
        data, at, n = (text or "").encode(), 0, 0
        places, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while at < len(data):
            end = at + PIECE
            while end < len(data) and _WORDS[data[end]] != 32:
                end += 1
            said = data[at:end].translate(_WORDS).split()
            hits = [(i, self.ids[w]) for i, w in enumerate(said) if w in self.ids]
            if hits:
                pairs = np.array(hits, np.int64)
                places.append(pairs[:, 0] + n)
                ids.append(pairs[:, 1])
            n, at = n + len(said), end
        return Occurrences(np.concatenate(places), np.concatenate(ids), n)

    def phrase(self, doc: Occurrences, phrase: list[int]) -> np.ndarray:
        """All places where a phrase starts: where its rarest word stands, checked for the others."""
        offset = max(range(len(phrase)), key=lambda i: self.rarity[phrase[i]])
        starts = doc.of(phrase[offset]) - offset
        for i, word in enumerate(phrase):
            starts = starts[doc.at(starts + i, word)]
        return starts

    def wording(self, doc: Occurrences, number: int, present: set[int]) -> Iterator[tuple[int, float]]:
        """Where a long notice starts, and how much of it is there."""
        looked_up = [(w, p) for w, p in self.postings[number].items() if w in present][:LOOKED_UP]
        proposed = [np.unique(doc.of(w)[:, None] - places) for w, places in looked_up]
        starts = np.unique(np.concatenate(proposed))
        agreeing = sum(np.searchsorted(p, starts + SLACK, "right") > np.searchsorted(p, starts - SLACK) for p in proposed)
        starts = starts[agreeing >= AGREEING * len(looked_up)]
        for offset, phrase in self.keys[number]:
            found = self.phrase(doc, phrase) - offset
            starts = starts[np.searchsorted(found, starts + SLACK, "right") > np.searchsorted(found, starts - SLACK)]
        length = len(self.texts[number])
        wanted = np.bincount([self.ids[w] for w in self.texts[number]], minlength=len(self.ids))
        free = -length
        # Proposals close together mean one notice: the one that has most of it counts.
        for group in np.split(starts, np.flatnonzero(np.diff(starts) > SLACK) + 1):
            shares = []
            for start in group[group >= free].tolist():
                here = slice(*np.searchsorted(doc.places, [start - SLACK, start + length + SLACK]))
                there = np.bincount(doc.ids[here], minlength=len(self.ids))
                shares.append((float(np.minimum(wanted, there).sum() / length), -start))
            if shares and max(shares)[0] >= LEAST_SHARE:
                share, start = max(shares)
                yield max(-start, 0), share
                free = -start + length // 2

    def search(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words of a text, and ``(notice, start, share)`` of all notices in it."""
        doc, found = self.read(text), []
        present = set(doc.ids.tolist())
        for number, keys in enumerate(self.keys):
            if all(w in present for _, phrase in keys for w in phrase):
                if self.notices[number].keys:
                    found += [(number, start, share) for start, share in self.wording(doc, number, present)]
                else:
                    found += [(number, start, 1.0) for start in self.phrase(doc, keys[0][1]).tolist()]
        return doc.n_words, found


def _texts(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[str | None]:
    for batch in batches:
        for value in batch.column(column):
            yield value.as_py()


def learn_rarity(docs: DataFrame, index: Index, text: str = "text") -> None:
    """Count in how many of all documents each word of the index occurs, and set their rarity."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for value in _texts(batches, 0):
            found.update({-1, *index.read(value).ids.tolist()})
        yield from in_batches(found.items(), pa.schema([("word", pa.int64()), ("docs", pa.int64())]))

    counted = (docs.select(F.col(text).alias("text")).mapInArrow(count, "word long, docs long")
               .groupBy("word").agg(F.sum("docs").alias("docs")).collect())
    seen = {r.word: r.docs for r in counted}
    index.rarity = np.array([math.log((1 + seen.get(-1, 0)) / (1 + seen.get(i, 0))) for i in range(len(index.ids))])


def find_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", notices: Iterable[Notice] = NOTICES) -> DataFrame:
    """``(doc_id, n_words, found)``: every row of ``docs`` with all licence notices in its whole text.

    ``found`` is an array of ``(notice, label, start, share)``: the notice's place in
    ``notices``, its label, the number of the word where it starts (from 0) and how much of it is
    there. A null text counts as empty; repeated rows are each searched; other columns are not read.
    """
    index = Index(notices)
    learn_rarity(docs, index, text)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [index.search(value) for value in _texts([batch], 1)]
            found = [[{"notice": n, "label": index.notices[n].label, "start": start, "share": share} for n, start, share in places]
                     for _, places in results]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in results], pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "found"])

    kind = pa.list_(pa.struct([("notice", pa.int32()), ("label", pa.string()), ("start", pa.int64()), ("share", pa.float64())]))
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        search, f"doc_id {docs.select(doc_id).schema[0].dataType.simpleString()}, n_words long, "
                "found array<struct<notice:int,label:string,start:long,share:double>>")
