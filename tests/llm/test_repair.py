"""Repairs against a search over all edits. All turns and faults are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

from kestrel.llm.repair import CUT, SPEAKER, USELESS, cheapest_edits, plan_repairs, repaired_turns

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn int, role string, text string, edit string"


def searched(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The cheapest edits of ``(initial, cut, useless)`` turns, least text first, by trying edits in order of cost."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, said = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(said):
            return cost, edits
        state = (at, said[-1:], cost, edits)
        if state in seen or not SOUND.fullmatch(said + "a") and not SOUND.fullmatch(said + "ua"):
            continue
        seen.add(state)
        for role in "ua":
            heapq.heappush(queue, (cost + 2, edits + "I", at, said + role))
        if at < len(turns):
            initial, cut, useless = turns[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, said))
            if not useless:
                heapq.heappush(queue, (cost + cut, edits + "K", at + 1, said + (initial or "?")))
                for role in "ua":
                    heapq.heappush(queue, (cost + 2 + cut, edits + "R", at + 1, said + role))


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(3)
    for _ in range(300):
        turns = [(rng.choice("suat"), rng.random() < 0.3, rng.random() < 0.2) for _ in range(rng.randint(0, 6))]
        codes = bytes(SPEAKER.get(i, 0) | (CUT if c and not u else 0) | (USELESS if u else 0) for i, c, u in turns)
        assert cheapest_edits(codes) == searched(turns)


def test_a_long_conversation_is_repaired_in_blocks():
    sound = [SPEAKER["u"], SPEAKER["a"]] * 50_000
    assert cheapest_edits(bytes(sound)) == (0, "K" * 100_000)
    assert cheapest_edits(bytes([SPEAKER["u"]] + sound)) == (2, "KI" + "K" * 100_000)


def test_faults_edits_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Why?", "x"), (1, 4, "assistant", "Because", "x"),
        (2, None, "user", "Hi.", "x"), (2, 0, "user", "Hi.", "x"), (2, 2, "user", " \n\t", "x"), (2, 3, "assistant", None, "x"),
        (3, 0, "tool", "Result.", "x"), (4, 0, None, None, "x"), (None, 0, "user", "Lost.", "x"),
        (5, 0, "system", "Only this.", "x"), (6, 7, "", "No role.", "x"), (6, 7, "assistant", "Yes.\n", "x"),
    ]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    plans = plan_repairs(frame)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (2, 0, 0, 1, 0, 1, "KKK"),
        2: (1, 2, 1, 0, 2, 11, "KDDDI"),
        3: (0, 0, 0, 0, 0, 3, "D"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        5: (0, 0, 0, 0, 0, 3, "D"),
        6: (0, 0, 0, 0, 1, 2, "RK"),
    }
    turns: dict = {}
    for r in sorted(repaired_turns(frame, plans).collect()):
        turns.setdefault(r.conv_id, []).append((r.position, r.role, r.text, r.edit))
    assert turns == {
        1: [(0, "system", "Be kind.", "K"), (1, "user", "Why?", "K"), (2, "assistant", "Because", "K")],
        2: [(0, "user", "Hi.", "K"), (1, "assistant", "", "I")],
        6: [(0, "user", "No role.", "R"), (1, "assistant", "Yes.\n", "K")],
    }


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert plan_repairs(none).count() == 0
    assert repaired_turns(none, plan_repairs(none)).count() == 0


def test_many_conversations_stay_sound(spark):
    rng = random.Random(5)
    said = ["Yes.", "No", "", "Why?", "So be it!", "  ", None]
    rows = [(c, rng.choice([None, *range(5)]), rng.choice(["user", "assistant", "system", None, "tool"]), rng.choice(said), "x")
            for c in range(300) for _ in range(rng.randint(1, 8))]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    plans = plan_repairs(frame)
    audits = {r.conv_id: r.audit for r in plans.collect()}
    roles: dict = {}
    for r in sorted(repaired_turns(frame, plans).collect()):
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert len(audits) == 300
    for conv_id, audit in audits.items():
        assert len(audit.replace("I", "")) == sum(r[0] == conv_id for r in rows)
        assert SOUND.fullmatch(roles.get(conv_id, ""))
        assert len(roles.get(conv_id, "")) == len(audit.replace("D", ""))
