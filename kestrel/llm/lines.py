"""Repeated and nearly repeated lines, found by an exact set-similarity join.

A line is the set of its runs of five words (a shorter line is one run), and two lines match
when the sets have a Jaccard similarity of at least 0.8. A line that matches an earlier one is
removed. The join compares few pairs and misses none:

* runs are ordered by rarity, and matching lines share one of their first, rarest runs;
* their lengths, and the place of the first run they share, bound how much they can share;
* so does a parity map of each set: the maps of matching sets differ in few bits;
* the pairs left are compared run by run.

Equal lines are one class from the start and are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.frames import fresh_name, number_rows, slot_bits
from kestrel.llm.words import hash_words, mix, runs, text_bytes
from kestrel.session import cut_lineage, work_dir

RUN = 5
SIMILARITY = 0.8
SLOTS = 18
SHARE = 10
SIEVE = 26
MAP_WORDS = 4
LOOK_BACK = 4
SLICE = 1024
MAPS = [f"map{i}" for i in range(MAP_WORDS)]
NEAR_ZERO = 1e-9


class Lines:
    """The lines with words of consecutive texts, and their runs."""

    def __init__(self, texts: pa.Array, run: int) -> None:
        data, offsets = text_bytes(texts)
        ends = np.flatnonzero(data == 10)
        first_line = np.arange(len(offsets)) + np.searchsorted(ends, offsets)
        begins = np.sort(np.concatenate([offsets[:-1], ends + 1]))
        words = hash_words(data, np.concatenate([begins, [len(data)]]))
        sizes = np.diff(words.first)
        full = np.flatnonzero(sizes)
        first, sizes = words.first[full], sizes[full]
        self.text = np.searchsorted(first_line, full, "right") - 1
        self.number = full - first_line[self.text]
        line = np.repeat(np.arange(len(full)), sizes)
        place = np.arange(len(line)) - first[line] if len(line) else line
        self.hash = (np.add.reduceat(words.hashes * (mix(place.astype(np.uint64)) | np.uint64(1)), first)
                     if len(first) else words.hashes)
        at = np.flatnonzero(place + run <= sizes[line])
        short = np.flatnonzero(sizes < run)
        self.runs = np.concatenate([runs(words.hashes, run)[at], mix(self.hash[short])])
        self.line = np.concatenate([line[at], short])


def _task_counts(run: int):
    """How often each slot of run hashes occurs in a task's texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(1 << SLOTS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                found = Lines(batch.column("text").slice(at, SLICE), run).runs
                slots += np.bincount((found >> np.uint64(64 - SLOTS)).astype(np.int64), minlength=1 << SLOTS)
        parts = slots.reshape(-1, 1 << SHARE)
        yield pa.record_batch([pa.array(np.arange(len(parts))), pa.array([p.tobytes() for p in parts])],
                              names=["part", "counts"])

    return count


def _sum_counts(group: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, np.int64) for c in group["counts"])
    return pd.DataFrame({"part": group["part"][:1], "counts": [total.tobytes()]})


def commonness(texts: DataFrame, run: int = RUN) -> np.ndarray:
    """The size class of every slot of run hashes, over all texts; it orders runs by rarity.

    The table has a fixed number of slots. Runs that share a slot get one class, which only
    decides how many pairs are compared, never which lines match.
    """
    parts = (texts.select("text").mapInArrow(_task_counts(run), "part long, counts binary")
             .groupBy("part").applyInPandas(_sum_counts, "part long, counts binary").collect())
    slots = np.zeros((1 << (SLOTS - SHARE), 1 << SHARE), np.int64)
    for r in parts:
        slots[r.part] = np.frombuffer(r.counts, np.int64)
    return np.log2(slots.reshape(-1) + 1).astype(np.uint64)


def _prefixes(common: np.ndarray, run: int, similarity: float):
    """One row per line: its place, its hash, its rarest runs, its number of runs and their parity map.

    Of equal lines read together only the first tells of its runs.
    """
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                found = Lines(part.column("text"), run)
                size_class = common[(found.runs >> np.uint64(64 - SLOTS)).astype(np.int64)]
                order = np.lexsort((found.runs, size_class << np.uint64(32) | found.runs >> np.uint64(32), found.line)) \
                    if len(found.hash) >> 24 else _by_line_and_rarity(found, size_class)
                line, token = found.line[order], found.runs[order]
                new = np.ones(len(line), bool)
                new[1:] = (line[1:] != line[:-1]) | (token[1:] != token[:-1])
                line, token = line[new], token[new]
                first = np.searchsorted(line, np.arange(len(found.hash) + 1))
                size = np.diff(first)
                _, one_of_each = np.unique(found.hash, return_index=True)
                repeated = np.ones(len(size), bool)
                repeated[one_of_each] = False
                listed = np.zeros(len(size), np.int64)
                listed[one_of_each] = (size - np.ceil(similarity * size - NEAR_ZERO).astype(np.int64) + 1)[one_of_each]
                taken = np.arange(len(token)) - first[line] < listed[line]
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(listed)]), pa.int32()), pa.array(token[taken].view(np.int64)))
                rows = pa.array(found.text)
                yield pa.record_batch(
                    [part.column("row").take(rows), part.column("doc_id").take(rows), pa.array(found.number),
                     pa.array(found.hash.view(np.int64)), tokens, pa.array(size, mask=repeated),
                     *(pa.array(m.view(np.int64), mask=repeated) for m in _parity_maps(token, first[:-1]))],
                    names=["row", "doc_id", "number", "line", "tokens", "size", *MAPS])

    return lines


def _by_line_and_rarity(found: Lines, size_class: np.ndarray) -> np.ndarray:
    """The order of runs by line, rarity and hash, sorted as single integers."""
    key = (found.line.astype(np.uint64) << np.uint64(40)) | (size_class << np.uint64(32)) | (found.runs >> np.uint64(32))
    order = np.argsort(key)
    same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    if (found.runs[order[same]] != found.runs[order[same + 1]]).any():
        return np.lexsort((found.runs, key))
    return order


def _parity_maps(token: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """``MAP_WORDS`` words of 64 bits for each line, whose runs begin at ``first``: every run flips the bit of its hash."""
    if not len(first):
        return [np.zeros(0, np.uint64)] * MAP_WORDS
    bit, word = np.uint64(1) << (token & np.uint64(63)), (token >> np.uint64(6)) % np.uint64(MAP_WORDS)
    return [np.bitwise_xor.reduceat(np.where(word == i, bit, np.uint64(0)), first) for i in range(MAP_WORDS)]


def _slot(row: Column, number: Column) -> Column:
    """A line's slot in the sieve that picks lines to compare; number -1 stands for the text as a whole."""
    spread = (F.shiftright(row, 33) * 7919 + row.bitwiseAND((1 << 33) - 1)) * 31 + number
    return spread.bitwiseAND((1 << SIEVE) - 1)


def _in_sieve(wanted: np.ndarray, row: np.ndarray, number: np.ndarray | int) -> np.ndarray:
    """Whether the slots that :func:`_slot` gives are set in the bits of ``wanted``."""
    slot = (((row >> 33) * 7919 + (row & ((1 << 33) - 1))) * 31 + number) & ((1 << SIEVE) - 1)
    return (wanted[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _run_sets(wanted: np.ndarray, run: int):
    """The hash and all runs of the lines in the sieve ``wanted``. Only texts that are in it too are read."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(_in_sieve(wanted, batch.column("row").to_numpy(), -1)))
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                found = Lines(part.column("text"), run)
                hit = _in_sieve(wanted, part.column("row").to_numpy()[found.text], found.number)
                of_hit = hit[found.line]
                line, token = (np.cumsum(hit) - 1)[found.line[of_hit]], found.runs[of_hit]
                order = np.lexsort((token, line))
                line, token = line[order], token[order]
                new = np.ones(len(line), bool)
                new[1:] = (line[1:] != line[:-1]) | (token[1:] != token[:-1])
                first = np.searchsorted(line[new], np.arange(int(hit.sum()) + 1))
                sets = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(token[new].view(np.int64)))
                yield pa.record_batch([pa.array(found.hash[hit].view(np.int64)), sets], names=["line", "runs"])

    return describe


def _similar_classes(texts: DataFrame, lines: DataFrame, run: int, similarity: float) -> DataFrame:
    """``(a, b)`` pairs of different lines whose run sets are similar enough, each pair once.

    Two lines meet at every rare run they share. Only the first meeting counts, and most others
    are told by a run that both have among the few before; the rest fall to a ``distinct``.
    """
    filed = lines.select("line", F.posexplode("tokens").alias("place", "token"))
    same = Window.partitionBy("token")
    shared = cut_lineage(
        filed.withColumns({"least": F.min("line").over(same), "most": F.max("line").over(same)})
        .filter(F.col("least") < F.col("most")).select("line", "token", "place").distinct())
    met_lines = cut_lineage(
        lines.filter(F.col("size").isNotNull()).select("line", "row", "number", "size", *MAPS)
        .join(shared.select("line").distinct(), "line", "left_semi").dropDuplicates(["line"]))
    before = Window.partitionBy("line").orderBy("place").rowsBetween(-LOOK_BACK, -1)
    met = shared.withColumn("before", F.collect_list("token").over(before)).join(met_lines.drop("row", "number"), "line")
    a, b = met.alias("a"), met.alias("b")
    both = F.col("a.size") + F.col("b.size")
    least = F.ceil(F.lit(similarity / (1 + similarity)) * both - NEAR_ZERO)
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    differing = sum((F.bit_count(F.col(f"a.{m}").bitwiseXOR(F.col(f"b.{m}"))) for m in MAPS), F.lit(0))
    pairs = cut_lineage(
        a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.line") < F.col("b.line"))
               & (rest >= least) & (differing <= both - 2 * least) & ~F.arrays_overlap("a.before", "b.before"))
        .select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).distinct())

    paired = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    places = (met_lines.join(paired, "line", "left_semi")
              .select("row", F.explode(F.array(F.col("number"), F.lit(-1).cast("long"))).alias("number")))
    sieve = np.frombuffer(slot_bits(places, _slot(F.col("row"), F.col("number")), SIEVE), np.uint8)
    sets = (texts.select("row", "text").mapInArrow(_run_sets(sieve, run), "line long, runs array<long>")
            .dropDuplicates(["line"]))
    shared_runs = F.size(F.array_intersect("runs_a", "runs_b"))
    return (pairs.join(sets.select(F.col("line").alias("a"), F.col("runs").alias("runs_a")), "a")
            .join(sets.select(F.col("line").alias("b"), F.col("runs").alias("runs_b")), "b")
            .filter(shared_runs >= similarity * (F.size("runs_a") + F.size("runs_b") - shared_runs) - NEAR_ZERO)
            .select("a", "b"))


def linked_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", run: int = RUN,
                 similarity: float = SIMILARITY) -> DataFrame:
    """``(row, number, class_id, links, match_id, match_number)``: the lines of ``docs`` that another line matches.

    ``docs`` is a stored table. Lines end at ``\\n``; ``number`` counts them from 0. Equal lines
    share a ``class_id``, and ``links`` counts the other classes that theirs is similar to, so a
    line not returned is alone in its class and has no links. The match is the earliest line
    that matches, null where none is earlier. Earlier means a smaller doc_id (null after all
    others), then the table's order, then the line's number. Letter case (A-Z) and the kind and
    amount of white space don't count, and a line without words matches nothing. ``row`` is as
    :func:`kestrel.llm.frames.number_rows` gives it. Other columns are not read.
    """
    texts = number_rows(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), "row")
    path = work_dir(docs.sparkSession, "lines")
    (texts.mapInArrow(_prefixes(commonness(texts, run), run, similarity),
                      "row long, doc_id long, number long, line long, tokens array<long>, size long, "
                      + ", ".join(f"{m} long" for m in MAPS))
     .write.parquet(path))
    lines = docs.sparkSession.read.parquet(path).withColumn(
        "at", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row", "number"))
    one = lines.groupBy("line").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("copies"))
    similar = cut_lineage(_similar_classes(texts, lines, run, similarity))
    both = similar.unionByName(similar.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = (both.join(one.select(F.col("line").alias("b"), "first"), "b")
              .groupBy(F.col("a").alias("line")).agg(F.min("first").alias("other"), F.count(F.lit(1)).alias("links")))
    matched = (one.join(linked, "line", "left")
               .filter((F.col("copies") > 1) | F.col("other").isNotNull())
               .select("line", F.least("first", "other").alias("earliest"),
                       F.coalesce("links", F.lit(0)).alias("links")))
    later = F.col("at") > F.col("earliest")
    return (lines.select("line", "at").join(matched, "line")
            .select("at.row", "at.number", F.col("line").alias("class_id"), "links",
                    F.when(later, F.col("earliest.doc_id")).alias("match_id"),
                    F.when(later, F.col("earliest.number")).alias("match_number")))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", run: int = RUN,
                   similarity: float = SIMILARITY) -> DataFrame:
    """Those of :func:`linked_lines` that an earlier line matches."""
    return linked_lines(docs, doc_id, text, run, similarity).filter(F.col("match_number").isNotNull())


def _without(text: str | None, numbers: np.ndarray | None) -> str | None:
    if numbers is None or text is None:
        return text
    dropped = set(numbers)
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in dropped)


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", run: int = RUN,
                           similarity: float = SIMILARITY) -> DataFrame:
    """The stored table ``docs`` with repeated lines cut out of ``text``; all rows and columns stay.

    A text all of whose lines are repeated becomes empty. A null text stays null.
    """
    row = fresh_name(docs, "row")
    numbers = fresh_name(docs, "numbers")
    dropped = (repeated_lines(docs, doc_id, text, run, similarity)
               .groupBy(F.col("row").alias(row)).agg(F.collect_list("number").alias(numbers)))

    @F.pandas_udf("string")
    def without(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_without(t, n) for t, n in zip(texts, found, strict=True)])

    kept = number_rows(docs, row).join(dropped, row, "left")
    cut = F.when(F.col(numbers).isNotNull(), without(F.col(text), F.col(numbers))).otherwise(F.col(text))
    return kept.select(*[cut.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])
