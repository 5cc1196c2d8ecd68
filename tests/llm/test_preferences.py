"""Rendered preference pairs against a plain rendering. All turns are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kestrel.llm.preferences import conversations, format_preferences

TURNS = "array<struct<role:string,text:string>>"


def plain(turns: list[tuple]) -> tuple[str, list[tuple[int, int]]]:
    text, spans = "", []
    for role, said in turns:
        text += f"<|{role or ''}|>\n"
        start = len(text)
        text += f"{said or ''}<|end|>"
        if role == "assistant":
            spans.append((start, len(text)))
        text += "\n"
    return text, spans


def expected(chosen: list | None, rejected: list | None) -> tuple:
    chosen, rejected = chosen or [], rejected or []
    n = 0
    while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
        n += 1
    return (n, plain(chosen[:n])[0], *plain(chosen[n:]), *plain(rejected[n:]))


def test_pairs_match_a_plain_rendering(spark):
    rng = random.Random(2)

    def turns() -> list | None:
        return rng.choice([None, [], *[[(rng.choice(["user", "assistant", "system", None]), rng.choice(["hé", "", None, "b\nc"]))
                                        for _ in range(rng.randint(1, 5))] for _ in range(5)]])

    rows = [(i, turns(), turns(), "x") for i in range(150)]
    rows += [(i + 150, c, (c or [])[:2] + [("assistant", "other")], "x") for i, c, _, _ in rows[:50]]
    pairs = spark.createDataFrame(rows, f"conv_id long, chosen {TURNS}, rejected {TURNS}, prompt string")
    got = format_preferences(pairs).collect()
    assert len(got) == len(rows)
    for r in got:
        want = expected(*rows[r.conv_id][1:3])
        spans = [[tuple(s) for s in x] for x in (r.chosen_spans, r.rejected_spans)]
        assert (r.prompt_turns, r.prompt, r.chosen, spans[0], r.rejected, spans[1]) == want


def test_turns_are_put_in_order(spark):
    rows = [(1, 1, "assistant", "two"), (1, 0, "user", "one"), (1, 0, "user", "one"), (2, None, None, None),
            (None, 0, "user", "lost"), (1, 1, "assistant", "also two")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in conversations(frame).collect()}
    assert got == {1: [("user", "one"), ("assistant", "also two"), ("assistant", "two")], 2: [(None, None)]}
    assert format_preferences(conversations(frame.limit(0), name="chosen").withColumn("rejected", F.lit(None).cast(TURNS))).count() == 0
