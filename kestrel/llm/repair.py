"""Repair of conversations whose turns are missing, empty, repeated or out of order.

A sound conversation is empty, or may open with the system and then alternates between user and
assistant, who has the last word. The cheapest edits that lead there come from dynamic
programming over the turns. Costs are worked out from the last turn to the first, but kept
only at about every square root of the number of turns. Walking forward, each block between
two kept places is worked out again, and of all edits that keep the total at its least, the
first in the alphabet is taken. So memory beside one byte per turn grows with the square root.

Texts are not needed to find the edits: the planning step reads a digest and a few marks per turn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.turns import content_digest, in_batches, rows_of

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

#: Where a conversation may stand: nothing said, after the system, after the user, after the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Who speaks next where a turn is inserted or gets another role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60

#: What planning needs to know of a turn, in one byte: who speaks, and two marks.
SPEAKER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
CUT, USELESS = 4, 8


def _stays(place: int, turn: int) -> int | None:
    """Where a conversation at ``place`` stands after the turn as it is; None if it can't follow."""
    speaker = turn & 3
    if turn & USELESS or speaker == START:
        return None
    return speaker if speaker == NEXT[place] or (place == START and speaker == SYSTEM) else None


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """The least costs when up to two turns may be put in first; more never help."""
    return tuple(min(costs[p], INSERT_COST + costs[NEXT[p]], 2 * INSERT_COST + costs[NEXT[NEXT[p]]]) for p in range(4))


END = _with_inserts([0, NEVER, NEVER, 0])


def _before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least costs of all places before a turn, from those after it."""
    costs = [DELETE_COST + after[place] for place in range(4)]
    if not turn & USELESS:
        cut = TRUNCATED_COST if turn & CUT else 0
        for place in range(4):
            kept = _stays(place, turn)
            costs[place] = min(costs[place], REROLE_COST + cut + after[NEXT[place]],
                               NEVER if kept is None else cut + after[kept])
    return _with_inserts(costs)


def _block(turns: bytes, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The costs before each turn of a block, and after its last."""
    found = [after]
    for turn in reversed(turns):
        found.append(_before(turn, found[-1]))
    return found[::-1]


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the edits: the first in the alphabet that cost no more."""
    step = isqrt(len(turns)) + 1
    starts = range(0, len(turns), step)
    kept = [END]
    for start in reversed(starts):
        after = kept[-1]
        for turn in reversed(turns[start: start + step]):
            after = _before(turn, after)
        kept.append(after)
    total, place, edits = kept.pop()[START], START, []
    for start in starts:
        block = turns[start: start + step]
        costs = _block(block, kept.pop())
        for i, turn in enumerate(block):
            while True:
                left, cut = costs[i][place], TRUNCATED_COST if turn & CUT else 0
                if left == DELETE_COST + costs[i + 1][place]:
                    edits.append(DELETE)
                    break
                if left == INSERT_COST + costs[i][NEXT[place]]:
                    edits.append(INSERT)
                    place = NEXT[place]
                    continue
                stays = _stays(place, turn)
                if stays is not None and left == cut + costs[i + 1][stays]:
                    edits.append(KEEP)
                    place = stays
                else:
                    edits.append(REROLE)
                    place = NEXT[place]
                break
    while place not in (START, ASSISTANT):
        edits.append(INSERT)
        place = NEXT[place]
    return total, "".join(edits)


def _plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from marks of its turns in order."""
    def plans() -> Iterator[tuple]:
        for conv_id, turns in groupby(rows_of(batches), key=itemgetter(0)):
            codes, before, first, last = bytearray(), None, None, None
            numbers = blank = duplicate = truncated = illegal = 0
            for _, turn, initial, empty, repeated, cut in turns:
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
                blank += empty
                duplicate += repeated and not empty
                cut = cut and not (empty or repeated)
                truncated += cut
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                codes.append(SPEAKER.get(initial, START) | (CUT if cut else 0) | (USELESS if empty or repeated else 0))
            gaps = last - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, blank, duplicate, truncated, illegal, *cheapest_edits(bytes(codes))

    counts = [(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    yield from in_batches(plans(), pa.schema([*counts, ("audit", pa.string())]))


def _ordered(turns: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of all turns, each conversation in one partition and in order."""
    return (turns.filter(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce(F.left("text", F.lit(HEAD)), F.lit("")).alias("head"),
                    content_digest(F.col("role"), F.col("text")).alias("digest"), *columns)
            .repartition("conv_id"))


#: Sorts turns of one number by their texts without shipping these whole.
ORDER = ["turn", "role", "head", "digest"]
HEAD = 32


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and how to repair it.

    Turns are taken in the order of ``turn`` (null first), those with the same number by role and by
    the start of their texts, then in a fixed order. Null role and text count as empty; rows without
    ``conv_id`` are left out; other columns are not read. No rows give no plans.

    Returns ``conv_id``; ``gaps``, how many numbers are missing between the first and the last
    turn; how many turns are ``blank``, ``duplicate`` (an earlier one has the same role and text)
    and ``truncated`` (the text ends without ``.``, ``!`` or ``?``), each turn counting for the first
    of these only; ``illegal``, how many neighbours may not follow each other; ``cost`` of the
    repair; and ``audit``, the edits in order: D deletes a turn, K keeps it, R gives it to the user
    or the assistant, whoever is next, and I puts in an empty turn of theirs. Blank and duplicate
    turns are always deleted. A role counts by its first letter; one without can't be kept.
    """
    text = F.coalesce("text", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1))
    marks = _ordered(turns, (end == "").alias("empty"), (~end.isin(".", "!", "?")).alias("cut"))
    # The partitioning by conversation serves the window and the planning alike.
    copies = Window.partitionBy("conv_id", "digest").orderBy("turn")
    return (marks.withColumn("repeated", F.row_number().over(copies) > 1)
            .sortWithinPartitions("conv_id", *ORDER)
            .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "empty", "repeated", "cut")
            .mapInArrow(_plan, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                               "cost long, audit string"))


def _edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come before its turns."""
    def edited() -> Iterator[tuple]:
        for conv_id, rows in groupby(rows_of(batches), key=itemgetter(0)):
            audit, place, position = next(rows)[1], START, 0
            edits = iter(audit)
            for _, _, role, text in rows:
                while (edit := next(edits)) == INSERT:
                    place = NEXT[place]
                    yield conv_id, position, ROLE[place], "", edit
                    position += 1
                if edit != DELETE:
                    place = SPEAKER[role[0]] if edit == KEEP else NEXT[place]
                    yield conv_id, position, role if edit == KEEP else ROLE[place], text, edit
                    position += 1
            for edit in edits:
                place = NEXT[place]
                yield conv_id, position, ROLE[place], "", edit
                position += 1

    yield from in_batches(edited(), pa.schema([
        ("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text, edit)``: the turns of all conversations after the edits of :func:`plan_repairs`.

    Each conversation's turns stand together and in order, numbered from 0. One with nothing
    left has no rows.
    """
    rows = _ordered(turns, F.coalesce("text", F.lit("")).alias("text")).select(
        "conv_id", F.lit(1).alias("kind"), *ORDER, F.lit(None).cast("string").alias("audit"), "text")
    heads = plans.select("conv_id", F.lit(0).alias("kind"), *[F.lit(None).cast(t).alias(c) for c, t in zip(ORDER, ["long", "string", "string", "binary"], strict=True)],
                         "audit", F.lit(None).cast("string").alias("text"))
    return (heads.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER)
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(_edit, "conv_id long, position long, role string, text string, edit string"))
