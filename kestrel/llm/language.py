"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams (one to three letters, word ends
included) over all labelled texts, most frequent first. A document's own list is compared
with each profile by the out-of-place distance: how many places apart each of its n-grams
stands, or the full list length where the profile lacks it. The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
PROFILE = 300
BITS = 21
PENDING = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Which Unicode code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text and their counts.

    An n-gram is its code points side by side in one integer, with 0 for a word's end.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_letters()[points], points, 0).astype(np.int64)
    points = np.concatenate([[0], points, [0]])
    points = points[(points > 0) | (np.roll(points, 1) > 0)]
    ends = np.concatenate([[0], points])
    pairs = ends[:-1] << BITS | ends[1:]
    triples = pairs[:-1] << BITS | ends[2:]
    found = np.concatenate([points[points > 0], pairs, triples[points[:-1] > 0]])
    found.sort()
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))[: len(found)]
    return found[first], np.diff(np.concatenate([first, [len(found)]]))


def top_grams(text: str, size: int = PROFILE) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first; ties in code order."""
    codes, counts = grams(text)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum n-gram counts by language over a task's texts."""
    parts: dict[str, list] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            parts.setdefault(lang, []).append(grams(text))
            held += len(parts[lang][-1][0])
            if held > PENDING:
                parts = {k: [_merged(v)] for k, v in parts.items()}
                held = sum(len(v[0][0]) for v in parts.values())
                if held > PENDING // 2:
                    yield from _rows(parts)
                    parts, held = {}, 0
    yield from _rows(parts)


def _rows(parts: dict[str, list]) -> Iterator[pd.DataFrame]:
    for lang, found in parts.items():
        codes, counts = _merged(found)
        yield pd.DataFrame({"lang": lang, "gram": codes, "n": counts})


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> DataFrame:
    """``(lang, gram, place)``: the ``size`` most frequent n-grams of every language.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either teach nothing.
    """
    counts = (labelled.select("lang", "text").dropna().mapInPandas(_count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.withColumn("place", F.row_number().over(order) - 1)
            .filter(F.col("place") < size).select("lang", "gram", "place"))


class Profiles:
    """Learned profiles in memory: ``size`` places for each language."""

    def __init__(self, rows: pd.DataFrame, size: int = PROFILE) -> None:
        self.size = size
        self.langs = sorted(rows["lang"].unique())
        self.codes = np.unique(rows["gram"].to_numpy(np.int64))
        self.places = np.full((len(self.langs), len(self.codes) + 1), -1, np.int64)
        self.places[np.searchsorted(self.langs, rows["lang"]) if len(rows) else [],
                    np.searchsorted(self.codes, rows["gram"])] = rows["place"]

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (nothing shared) to 1 (the same list)."""
        own = top_grams(text or "", self.size)
        if not len(own) or not self.langs or not own.any():
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, own)
        at[self.codes[np.minimum(at, len(self.codes) - 1)] != own] = len(self.codes)
        places = self.places[:, at]
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(own)))).sum(1)
        best = int(apart.argmin())
        return self.langs[best], 1.0 - float(apart[best]) / (self.size * len(own))


def predict(text: Column, profiles: DataFrame, size: int = PROFILE) -> Column:
    """A ``(lang_pred, score)`` struct for a text column.

    The profiles go to every task; they hold ``size`` rows for each language, whatever the
    number of documents. A text that is null or has no letter is ``und`` with score 0.
    """
    model = Profiles(profiles.toPandas(), size)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.nearest(t) for t in texts], columns=["lang_pred", "score"])

    return nearest(text)
