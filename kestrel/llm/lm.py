"""Log-probabilities of whole texts under a backoff n-gram model learned from the same table.

The model holds every word and every longer n-gram seen at least ``LEAST`` times, so it grows
with the corpus. No machine ever holds all of it: n-grams are counted in parts by their hash,
and each block of documents receives only the counts and backoff weights of the n-grams it has.

A block and the parts exchange lists. The block sorts its distinct n-grams, so an answer is one
number per n-gram in the same order and needs no keys:

* blocks send their words and pairs of words, and parts answer with the counts over the whole
  corpus and with a short number for each one that is known;
* a longer n-gram can only be known if the two that it consists of are, so blocks send just those,
  written as the numbers of the run before the last word and of that word;
* each known n-gram adds its discounted count to the run before its last word, and parts answer
  with the sums, from which the backoff weights of these runs follow;
* each block builds the part of the model's automaton that its texts can reach, and reads them.

The automaton's states are the known runs of words. An arc leads on with the next word and has its
log-probability; where a state has no arc for a word, its failure arc leads to the state of the
run without its first word and costs the backoff weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import Words, hash_words, mix, runs, text_bytes
from kestrel.session import work_dir

ORDER = 3
LEAST = 2
PRIOR = 0.1
DISCOUNT = 0.5
BLOCK_BYTES = 4 << 20
PART_BYTES = 1 << 22
SIZE_SHIFT = 40

END = mix(np.array([5], np.uint64))[0]
# Spreads numbers over all parts; the second undoes the first.
SPREAD = 0x9E3779B97F4A7C15
GATHER = pow(SPREAD, -1, 1 << 64)


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words followed by the end token, and where each text begins."""
    texts = len(words.first) - 1
    first = words.first + np.arange(texts + 1)
    tokens = np.full(first[-1], END)
    inner = np.ones(len(tokens), bool)
    inner[first[1:] - 1] = False
    tokens[inner] = words.hashes
    return tokens, first


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and which of them each key is.

    Numbers are sorted several times faster than their places are, so each key's place stands in its
    last bits meanwhile. Keys that differ in those bits alone may then be out of order, which is
    seldom and shows.
    """
    last = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort((keys & ~last) | np.arange(len(keys), dtype=np.uint64)) & last).astype(np.int64)
    ordered = keys[order]
    if np.any(ordered[1:] < ordered[:-1]):
        order = np.argsort(keys)
        ordered = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(new) - 1
    return ordered[new], at


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, which compresses well."""
    planes, each = np.empty((values.itemsize, len(values)), np.uint8), values.view(np.uint8).reshape(-1, values.itemsize)
    for i, plane in enumerate(planes):
        plane[:] = each[:, i]
    return planes.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    each = np.empty(planes.shape[::-1], np.uint8)
    for i, plane in enumerate(planes):
        each[:, i] = plane
    return each.view(kind).ravel()


def _packed(values: np.ndarray) -> bytes:
    """Values of which most are small or alike: their number, their width, then their compressed bytes.

    Whole numbers must not be negative; they take no more bytes than the greatest needs.
    """
    if values.dtype.kind != "f":
        values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    return len(values).to_bytes(8, "little") + bytes([values.itemsize]) + pa.compress(_planes(values), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), data[8]
    if not size:
        return np.zeros(0, kind)
    stored = kind if np.dtype(kind).kind == "f" else np.dtype(f"u{width}")
    return _from_planes(pa.decompress(data[9:], size * width, "zstd", asbytes=True), stored).astype(kind, copy=False)


def _packed_keys(keys: np.ndarray) -> bytes:
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(data, np.uint64), dtype=np.uint64)


def _before(values: np.ndarray) -> np.ndarray:
    """For each token the value of the one before it; before the first stands an end, as at the last."""
    return np.roll(values, 1)


class Grams(NamedTuple):
    """The n-grams of one length in a block: distinct ``keys`` in order, and which one ends at each token.

    ``whole`` tells where the n-gram lies within one text and the end before it, and may be known.
    """

    keys: np.ndarray
    at: np.ndarray
    whole: np.ndarray


def _grams(texts: pa.Array) -> tuple[list[Grams], np.ndarray]:
    """The words and the pairs of words, and where each text's tokens begin."""
    tokens, first = _with_ends(hash_words(*text_bytes(texts)))
    pairs = runs(np.concatenate([[END], tokens]), 2)
    return [Grams(*_distinct(keys), np.ones(len(tokens), bool)) for keys in (tokens, pairs)], first


def _slices(size: int, keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The parts that sorted keys fall into, each with its stretch of them."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield (size << SIZE_SHIFT) + int(part[a]), slice(a, b)


def _packer(most: int):
    """Gather a task's texts into blocks of about ``most`` bytes, each one row with a compressed table."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, read, packed = TaskContext.get().partitionId() << 32, [], 0, 0

        def block() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            texts = pa.Table.from_batches(held).combine_chunks()
            with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(texts)
            return pa.record_batch([pa.array([number]), pa.array([sink.getvalue().to_pybytes()])], ["block", "texts"])

        for batch in batches:
            ends = read + np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False) + 1)
            at = 0
            while at < len(batch):
                end = int(np.searchsorted(ends, packed + most)) + 1
                held.append(batch.slice(at, end - at))
                if end <= len(batch):
                    yield block()
                    number, held, packed = number + 1, [], int(ends[end - 1])
                at = end
            read = int(ends[-1]) if len(ends) else read
        if held:
            yield block()

    return pack


def _texts(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(block).read_all()


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


COUNTED = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("n", pa.binary()),
                     ("ranks", pa.binary()), ("given", pa.binary())])
SEEN = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("seen", pa.binary()), ("own", pa.binary()),
                  ("ranks", pa.binary()), ("given", pa.binary()), ("tokens", pa.int64()), ("words", pa.int64()), ("known", pa.int64())])
FOLLOWED = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("followed", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'long'}" for f in schema)


def _listed(size: int, found: Grams, train: np.ndarray, block: int, bits: int) -> list[tuple]:
    """A block's n-grams of one length for each part, with their number in its training texts."""
    n = np.bincount(found.at, train & found.whole, len(found.keys)).astype(np.int64)
    return [(part, block, _packed_keys(found.keys[s]), _packed(n[s]), None, None) for part, s in _slices(size, found.keys, bits)]


def _count(order: int, bits: int):
    """Each block's distinct words and pairs of words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, packed in (row for batch in batches for row in zip(batch["block"].to_pylist(), batch["texts"], strict=True)):
            table = _texts(packed.as_py())
            grams, first = _grams(table["text"].combine_chunks())
            train = np.repeat(table["train"].to_numpy(), np.diff(first))
            for size, found in enumerate(grams[:order], 1):
                yield from _rows(_listed(size, found, train, block, bits), COUNTED).to_batches()

    return count


def _given(size: int, numbers: np.ndarray, counts: np.ndarray, bits: int) -> list[tuple[int, bytes, bytes]]:
    """What known n-grams add to the runs before their last words, as ``(part, ranks, sums)``.

    ``numbers`` names the runs, which are ``size`` words long.
    """
    runs_, at = _distinct((numbers - 1).astype(np.uint64))
    runs_ = runs_.astype(np.int64)
    sums = np.bincount(at, counts - DISCOUNT, len(runs_))
    part, rank = runs_ & ((1 << bits) - 1), runs_ >> bits
    order = np.argsort(part, kind="stable")
    part, rank, sums = part[order], rank[order], sums[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
    return [((size << SIZE_SHIFT) + int(part[a]), _packed(np.diff(rank[a:b], prepend=0)), _packed(sums[a:b]))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _added(to: pa.ChunkedArray, given: pa.ChunkedArray) -> np.ndarray:
    """The sums that a part's runs were given, by rank."""
    ranks = [np.cumsum(_unpacked(r, np.int64)) for r in to.to_pylist()]
    sums = np.zeros(1 + max((int(r[-1]) for r in ranks), default=-1))
    for rank, more in zip(ranks, given.to_pylist(), strict=True):
        sums[rank] += _unpacked(more, np.float64)
    return sums


def _sum_part(least: int, bits: int, word_bits: int = 0, shift: int = 0):
    """Answer each block's list with counts over all blocks; 0 for a longer n-gram that is too rare.

    ``own`` marks every n-gram in one of the lists that have it; ``ranks`` numbers the known ones.
    N-grams of three and more words also give their discounted counts to the runs before their last words.
    """
    def total(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        if group["given"].null_count == 0:
            sums = _added(group["ranks"], group["given"])
            return _rows([(part, None, None, None, _packed(np.minimum(np.arange(len(sums)), 1)), _packed(sums), 0, 0, 0)], SEEN)
        lists = [_unpacked_keys(k) for k in group["keys"].to_pylist()]
        keys, at = _distinct(np.concatenate(lists))
        cuts = np.cumsum([0, *map(len, lists)])
        one = np.zeros(len(keys), np.int64)
        one[at] = np.arange(len(at))
        n = np.concatenate([_unpacked(x, np.int64) for x in group["n"].to_pylist()])
        sums = np.bincount(at, n, len(keys)).astype(np.int64)
        size, known = part >> SIZE_SHIFT, sums >= least
        if size > 1:
            sums[~known] = 0
        seen, own, rank = sums[at], np.zeros(len(at), bool), (np.cumsum(known) - 1)[at]
        own[one] = sums > 0
        rows = []
        for block, a, b in zip(group["block"].to_pylist(), cuts[:-1], cuts[1:], strict=True):
            mine, ranks = own[a:b], rank[a:b][seen[a:b] >= least]
            rows.append((part, block, _packed(seen[a:b]), np.packbits(mine).tobytes(), _packed(np.diff(ranks, prepend=0)), None,
                         int(seen[a:b][mine].sum()) if size == 1 else 0, int(mine.sum()) if size == 1 else 0, int(known.sum())))
        if size > 2:
            before = (keys[known] * np.uint64(GATHER)) >> np.uint64(shift + word_bits)
            rows += [(p, None, None, None, ranks, given, 0, 0, 0)
                     for p, ranks, given in _given(size - 1, before.astype(np.int64), sums[known], bits)]
        return _rows(rows, SEEN)

    return total


def _follow_part(asked: pa.Table, given: pa.Table) -> pa.Table:
    """Answer each block's list of runs with the discounted counts of all that is known to follow them."""
    sums, rows = _added(given["to"], given["given"]), []
    for part, block, ranks in zip(asked["part"].to_pylist(), asked["block"].to_pylist(), asked["ranks"].to_pylist(), strict=True):
        rank = np.cumsum(_unpacked(ranks, np.int64))
        followed = np.zeros(len(rank))
        has = rank < len(sums)
        followed[has] = sums[rank[has]]
        rows.append((part, block, _packed(followed)))
    return _rows(rows, FOLLOWED)


def _answers(rows: pa.Table, column: str, kind: type, size: int) -> np.ndarray:
    """The answers to a block's lists of n-grams of one length; ``rows`` are in the order of parts."""
    rows = rows.filter(pc.and_(rows[column].is_valid(), pc.equal(pc.shift_right(rows["part"], SIZE_SHIFT), size)))
    return np.concatenate([np.zeros(0, kind), *(_unpacked(x, kind) for x in rows[column].to_pylist())])


def _slot(arcs: np.ndarray, slots: int) -> np.ndarray:
    """Where to look first for arcs in a table of so many slots, a power of two."""
    return ((arcs.astype(np.uint64) * np.uint64(SPREAD)) >> np.uint64(65 - slots.bit_length())).astype(np.int64)


def _slots(arcs: np.ndarray) -> np.ndarray:
    """A table of the arcs' places: each stands in its own slot or, if that is taken, in the next free one; -1 is free."""
    slots = np.full(1 << (2 * len(arcs) + 1).bit_length(), -1, np.int32)
    rest, at = np.arange(len(arcs)), _slot(arcs, len(slots))
    while len(rest):
        free = slots[at] < 0
        slots[at[free]] = rest[free]
        left = slots[at] != rest
        rest, at = rest[left], (at[left] + 1) & (len(slots) - 1)
    return slots


class Automaton(NamedTuple):
    """States and arcs as arrays; state 0 is the root, which has an arc for every word.

    Arc i leaves state ``arcs[i] // words`` with word ``arcs[i] % words``; ``slots`` tells where an arc is.
    """

    words: int
    slots: np.ndarray
    arcs: np.ndarray
    gain: np.ndarray
    target: np.ndarray
    failure: np.ndarray
    cost: np.ndarray

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted arc; -1 where there is none."""
        at = _slot(wanted, len(self.slots))
        arc = self.slots[at]
        open_ = np.flatnonzero((self.arcs[arc] != wanted) & (arc >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.slots) - 1)
            arc[open_] = near = self.slots[at[open_]]
            open_ = open_[(self.arcs[near] != wanted[open_]) & (near >= 0)]
        return arc

    def read(self, words: np.ndarray, first: np.ndarray, start: int, order: int) -> np.ndarray:
        """The log-probability of every word, read from left to right; texts begin in state ``start``.

        The words are cut into equal stretches that are read side by side. A state depends on no
        more than the last ``order - 1`` words, so each stretch starts that much earlier.
        """
        lead, stretches = order - 1, max(1, min(1 << 14, len(words) // 64))
        length = -(-len(words) // stretches)
        padded = np.zeros(stretches * length + lead, np.int64)
        padded[lead: lead + len(words)] = words
        begins = np.zeros(len(padded), bool)
        begins[first + lead] = True
        scores, state, at = np.zeros(len(padded)), np.zeros(stretches, np.int64), np.arange(stretches) * length
        for step in range(length + lead):
            place = at + step
            state[begins[place]] = start
            word, gained, open_ = padded[place], np.zeros(stretches), np.arange(stretches)
            while len(open_):
                arc = self.find(state[open_] * self.words + word[open_])
                has = arc >= 0
                there, arc = open_[has], arc[has]
                gained[there] += self.gain[arc]
                state[there] = self.target[arc]
                open_ = open_[~has]
                gained[open_] += self.cost[state[open_]]
                state[open_] = self.failure[state[open_]]
            if step >= lead:
                scores[place] = gained
        return scores[lead: lead + len(words)]


class Model(NamedTuple):
    """What all blocks need to know of the training texts."""

    total: int
    distinct: int
    order: int
    least: int
    bits: int
    #: How many bits the numbers of known n-grams take, for each length that has been counted.
    widths: tuple[int, ...]

    def shift(self) -> int:
        """The free bits beside the numbers of a run of the greatest counted length and a word."""
        return 64 - self.widths[-1] - self.widths[0]

    def word_probability(self, count: np.ndarray) -> np.ndarray:
        """The smoothed probability of words seen ``count`` times in training."""
        return (count + PRIOR) / (self.total + PRIOR * (self.distinct + 1))

    def numbers(self, answers: pa.Table, seen: np.ndarray, size: int) -> np.ndarray:
        """A number from 1 for each known n-gram of a block, the same in all blocks; 0 for others."""
        rows = answers.filter(pc.and_(answers["seen"].is_valid(), pc.equal(pc.shift_right(answers["part"], SIZE_SHIFT), size)))
        found = np.zeros(len(seen), np.int64)
        found[seen >= self.least] = np.concatenate([np.zeros(0, np.int64), *(
            (np.cumsum(_unpacked(ranks, np.int64)) << self.bits) + (part & ((1 << self.bits) - 1)) + 1
            for part, ranks in zip(rows["part"].to_pylist(), rows["ranks"].to_pylist(), strict=True))])
        return found

    def known(self, texts: pa.Array, answers: pa.Table, longest: int) -> tuple[list[Grams], list[np.ndarray], np.ndarray, np.ndarray]:
        """A block's n-grams up to a length, the counts of all that have been counted, the words' numbers and the texts' begins."""
        grams, first = _grams(texts)
        grams = grams[:longest]
        place = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
        seen = [_answers(answers, "seen", np.int64, size) for size in range(1, min(len(self.widths), longest) + 1)]
        words = self.numbers(answers, seen[0], 1)[grams[0].at]
        for size in range(3, longest + 1):
            run = self.numbers(answers, seen[size - 2], size - 1)[grams[size - 2].at]
            before = _before(run)
            whole = (place >= size - 2) & (run > 0) & (before > 0)
            shift = 64 - self.widths[size - 2] - self.widths[0]
            keys = (((before << self.widths[0]) + words).astype(np.uint64) << np.uint64(shift)) * np.uint64(SPREAD)
            grams.append(Grams(*_distinct(np.where(whole, keys, np.uint64(0))), whole))
        return grams, seen, words, first

    def lengthen(self, part: pa.Table, answers: pa.Table) -> pa.Table:
        """A block's n-grams that are one word longer than those counted, if the model has such.

        After the pairs were counted, each also gives its discounted count to its first word, in the one
        block that owns it.
        """
        answers, size, block = answers.sort_by("part"), len(self.widths) + 1, part["block"][0].as_py()
        table = _texts(part["texts"][0].as_py())
        grams, seen, words, first = self.known(table["text"].combine_chunks(), answers, min(size, self.order))
        rows = []
        if size <= self.order:
            rows += _listed(size, grams[-1], np.repeat(table["train"].to_numpy(), np.diff(first)), block, self.bits)
        if size == 3:
            pairs = answers.filter(pc.equal(pc.shift_right(answers["part"], SIZE_SHIFT), 2))
            own = np.concatenate([np.zeros(0, bool), *(
                np.unpackbits(np.frombuffer(mine, np.uint8), count=int.from_bytes(data[:8], "little")).astype(bool)
                for mine, data in zip(pairs["own"].to_pylist(), pairs["seen"].to_pylist(), strict=True))])
            last = np.zeros(len(own), np.int64)
            last[grams[1].at] = np.arange(len(words))
            rows += [(p, block, None, None, ranks, given)
                     for p, ranks, given in _given(1, _before(words)[last[own]], seen[1][own], self.bits)]
        return _rows(rows, COUNTED)

    def automaton(self, grams: list[Grams], seen: list[np.ndarray], followed: list[np.ndarray]) -> tuple[Automaton, np.ndarray]:
        """The states and arcs that a block's n-grams reach, and the state of each of its words.

        ``seen`` has the n-grams' counts and ``followed`` what follows the known ones. A word's
        probability after a run is its discounted count there, plus the run's backoff weight
        times its probability after the run without its first word.
        """
        words = len(grams[0].keys)
        chance = self.word_probability(seen[0][grams[0].at])
        arcs, gain, target = [np.arange(words)], [np.log10(self.word_probability(seen[0]))], []
        failure, cost, states = [np.zeros(1, np.int64)], [np.zeros(1)], 1
        shorter = np.zeros(len(chance), np.int64)
        for size in range(1, self.order + 1):
            found, last = grams[size - 1], np.zeros(len(grams[size - 1].keys), np.int64)
            last[found.at] = np.arange(len(found.at))
            known = seen[size - 1] >= self.least if size == 1 else seen[size - 1] > 0
            if size > 1:
                # `state` and `weight` still belong to the runs one word shorter.
                count, before = seen[size - 1][found.at], _before(seen[size - 2][grams[size - 2].at])
                has = count > 0
                chance[has] = (count[has] - DISCOUNT) / before[has] + _before(weight)[has] * chance[has]
                arcs.append(_before(state)[last[known]] * words + grams[0].at[last[known]])
                gain.append(np.log10(chance[last[known]]))
            if size == self.order:
                target.append(state[last[known]])
                break
            own = np.zeros(len(known), np.int64)
            own[known] = np.arange(states, states + known.sum())
            states += int(known.sum())
            target.append(own if size == 1 else own[known])
            left = np.ones(len(known))
            left[known] = 1 - followed[size - 1] / seen[size - 1][known]
            failure.append(shorter[last[known]])
            cost.append(np.log10(left[known]))
            state, weight = own[found.at], left[found.at]
            shorter = state
            if size == 1:
                of_word = own
        arcs = np.concatenate(arcs)
        return Automaton(words, _slots(arcs), arcs, np.concatenate(gain), np.concatenate(target),
                         np.concatenate(failure), np.concatenate(cost)), of_word

    def score(self, part: pa.Table, answers: pa.Table) -> pa.Table:
        """Score a block's texts."""
        part = _texts(part["texts"][0].as_py())
        answers = answers.sort_by("part")
        grams, seen, _, first = self.known(part["text"].combine_chunks(), answers, self.order)
        followed = [_answers(answers, "followed", np.float64, size) for size in range(1, self.order)]
        automaton, states = self.automaton(grams, seen, followed)
        words = grams[0].at
        scores = automaton.read(words, first[:-1], states[words[-1]], self.order)
        known, base = seen[0][words] > 0, np.log10(self.word_probability(seen[0]))[words]
        return pa.Table.from_arrays([
            part["doc_id"], pa.array(~part["train"].to_numpy()), pa.array(np.diff(first)),
            pa.array(np.add.reduceat(known, first[:-1], dtype=np.int64)),
            pa.array(np.full(len(first) - 1, self.total)), pa.array(np.add.reduceat(base, first[:-1])),
            pa.array(np.add.reduceat(scores, first[:-1]))],
            names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text",
                order: int = ORDER, least: int = LEAST) -> DataFrame:
    """Score every text of ``docs``; learn from the rows that are not ``held_out``.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``. Tokens
    are the words and one end. ``base_score`` adds up the words' own smoothed log10
    probabilities, ``score`` is the model's, which knows n-grams of up to ``order`` words seen
    ``least`` times or more. A null text is empty: its end is its only token. A row whose
    ``held_out`` is null is learned from. Repeated rows count and are scored each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                        F.coalesce(~held_out, F.lit(True)).alias("train"))
    bits = ((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES).bit_length()
    # The blocks are stored: lists and answers fit only the very texts that they were made from.
    path = work_dir(spark, "text-blocks")
    texts.mapInArrow(_packer(BLOCK_BYTES), "block long, texts binary").write.parquet(path)
    blocks = spark.read.parquet(path)

    def counted(lists: DataFrame, *numbers: int) -> DataFrame:
        path = work_dir(spark, "gram-counts")
        lists.groupBy("part").applyInArrow(_sum_part(least, bits, *numbers), _ddl(SEEN)).write.parquet(path)
        return spark.read.parquet(path)

    def widths(found: DataFrame) -> dict[int, int]:
        most = found.groupBy(F.shiftright("part", SIZE_SHIFT).alias("size")).agg(F.max("known").alias("known")).collect()
        return {r["size"]: (r["known"] << bits).bit_length() for r in most}

    found = counted(blocks.mapInArrow(_count(order, bits), _ddl(COUNTED)))
    size, width = found.agg(F.sum("tokens"), F.sum("words")).first(), widths(found)
    model = Model(size[0] or 0, size[1] or 0, order, least, bits, (width.get(1, 0), width.get(2, 0)))
    for length in range(3, max(order, 3) + 1):
        lists = (blocks.groupBy("block").cogroup(found.filter("block IS NOT NULL").groupBy("block"))
                 .applyInArrow(partial(Model.lengthen, model), _ddl(COUNTED)))
        longer = counted(lists, model.widths[0], model.shift())
        found = found.unionByName(longer)
        model = model._replace(widths=(*model.widths, widths(longer).get(length, 0)))

    answers = found.filter("block IS NOT NULL").select("part", "block", "seen", "ranks")
    sums = (answers.filter(F.shiftright("part", SIZE_SHIFT) < order).select("part", "block", "ranks").groupBy("part")
            .cogroup(found.filter("given IS NOT NULL").select("part", F.col("ranks").alias("to"), "given").groupBy("part"))
            .applyInArrow(_follow_part, _ddl(FOLLOWED)))
    return (blocks.groupBy("block").cogroup(answers.unionByName(sums, allowMissingColumns=True).groupBy("block"))
            .applyInArrow(partial(Model.score, model), "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                       "train_tokens long, base_score double, score double"))
