"""The tree of shared openings against one built from plain dictionaries. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from kestrel.llm.trie import PAGE, prefix_tree

SCHEMA = "conv_id long, position long, role string, text string, node string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def plain_tree(rows: list[tuple]) -> set[tuple]:
    convs: dict = {}
    for conv_id, position, role, text, _ in rows:
        if conv_id is not None:
            turns = convs.setdefault(conv_id, [])
            if position is not None:
                turns.append((position, role or "", text or ""))
    convs = {c: tuple(t[1:] for t in sorted(turns)) for c, turns in convs.items()}
    members: dict = {}
    for c, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
    found = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(ids) if convs[c] == node)
        found.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(o) == len(n) + 1 and o[:len(n)] == n for o in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest()))
    return found


def tree(spark, rows: list[tuple], **options) -> list[tuple]:
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return [tuple(r) for r in prefix_tree(frame, **options).select(COLUMNS).collect()]


def random_rows(seed: int, convs: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for c in range(convs):
        rows.append((c - 5, None, None, None, "x"))
        turns = [(c - 5, p, rng.choice(["user", "assistant", None]), rng.choice(["hé", "", None, "b\nc", "long " * 50]), "x")
                 for p in range(rng.randint(0, 5))]
        rows += turns
    return rows


@pytest.mark.parametrize("options", [{}, {"most_counters": PAGE}])
def test_tree_matches_plain_dictionaries(spark, options):
    rows = random_rows(1, 250)
    rows += [(c, p, "user", f"same {p}", "y") for c in range(9000, 9400) for p in range(3)]
    rows += [(None, 1, "user", "of no conversation", "y")]
    got = tree(spark, rows, **options)
    assert len(got) == len(set(got))
    assert set(got) == plain_tree(rows)


def test_single_and_missing_conversations(spark):
    assert tree(spark, []) == []
    for rows in ([(7, None, None, None, "")], [(7, 1, "a", "b", ""), (7, 1, "a", "b", ""), (7, 2, None, None, "")]):
        assert set(tree(spark, rows)) == plain_tree(rows)


def test_a_role_and_its_text_are_kept_apart(spark):
    rows = [(1, 0, "ab", "c", ""), (2, 0, "a", "bc", ""), (3, 0, "", "abc", ""), (4, 0, None, "abc", "")]
    assert set(tree(spark, rows)) == plain_tree(rows)
