"""The prefix trie against one built turn by turn in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from merchant_analytics.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, x string"


def expected(rows, more=()):
    convs = defaultdict(list, {c: [] for c in more if c is not None})
    for c, turn, role, text in rows:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    members = defaultdict(list)
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[paths[c][:d]].append(c)
    result = []
    for node, ids in members.items():
        under = [q for q in members if q[: len(node)] == node]
        leaves = [q for q in under if not any(p[:-1] == q for p in members if p)]
        ends = ",".join(str(c) for c in ids if paths[c] == node)
        result.append(
            (
                ids[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(ids),
                sum(1 for q in under if len(q) == len(node) + 1),
                len(leaves),
                sum((len(members[q]) - 1) * len(q[-1][1]) for q in under if q),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(result, key=str)


def built(spark, rows, more=None, **options):
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    named = None if more is None else spark.createDataFrame([(c,) for c in more], "conv_id long")
    return sorted(map(tuple, prefix_trie(turns, named, **options).collect()), key=str)


@pytest.mark.parametrize("block", [1, 3, 4])
def test_equals_a_trie_in_memory(spark, block):
    rng = random.Random(block)
    # Made-up turns: few different ones, so that conversations share beginnings, copies and prefixes.
    rows = []
    for c in rng.sample(range(-50, 200_000), 80):
        for turn in range(rng.choice([1, 2, 4, 5, 9, 13])):
            rows.append((c, turn, rng.choice(["user", None]) if turn == 3 else "user", "é" if rng.random() < 0.8 else rng.choice(["", None, "a b"])))
    rows += [(1_000_000 + c, t, "user", "é") for c in range(30) for t in range(8)]
    rows += [(7_000_000, None, "b", "x"), (7_000_000, None, "a", "y"), (7_000_000, 0, "a", "y"), (7_000_000, 0, "a", "y"), (None, 0, "user", "é")]
    more = [5_000_000, 5_000_001, rows[0][0], None]
    assert built(spark, rows, more, block=block) == expected(rows, more)


def test_small_tables(spark):
    assert built(spark, []) == []
    assert built(spark, [], [3, 2]) == expected([], [3, 2])
    assert built(spark, [(1, 0, "user", "a")]) == expected([(1, 0, "user", "a")])


def test_a_long_conversation(spark):
    rows = [(1, t, "user", str(t)) for t in range(3000)] + [(2, t, "user", str(t)) for t in range(1500)]
    found = {(r[0], r[1]): r for r in built(spark, rows)}
    assert len(found) == 3001
    assert found[1, 1500][2:6] == (1, 2, 1, 1) and found[1, 1501][2:6] == (1, 1, 1, 1) and found[1, 3000][2:6] == (1, 1, 0, 1)
