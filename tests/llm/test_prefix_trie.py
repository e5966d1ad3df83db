"""The prefix tree of conversations against plain sets of beginnings."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from squadcraft.llm.prefix_trie import prefix_trie

ROWS = "conv_id long, turn long, role string, text string, depth int, node string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]):
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        out.append((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), len(children[path]),
                    sum(not children[p] for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def table(spark, conversations):
    """Made-up conversations as rows in no order, with other columns that clash with the operator's own names."""
    rows = [(conv, i * 3 if i else None, role or None, text or None, 7, "x") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame([rows[i] for i in np.random.default_rng(0).permutation(len(rows))], ROWS)


@pytest.fixture(scope="module")
def conversations():
    rng = np.random.default_rng(6)
    made = {}
    for conv in range(300):
        # A small choice of turns makes many conversations share beginnings, whole ones included.
        size = int(rng.integers(0, 7))
        made[conv * 5 - 100] = [("user" if i % 2 else "", "äb"[: rng.integers(0, 3)] * int(rng.integers(1, 3))) for i in range(size)]
    made[9000] = made[9001] = [("user", "same")] * 90
    made[9002] = [("user", "same")] * 70 + [("user", "else")] * 3
    return made


@pytest.mark.parametrize("options", [{}, {"band": 4, "most_convs": 7}, {"band": 1, "most_turns": 5}])
def test_equals_sets_of_beginnings(spark, conversations, options):
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(table(spark, conversations), every, **options).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force(conversations)


def test_repeated_and_keyless_turns(spark):
    turns = spark.createDataFrame([(1, 0, "u", "a"), (1, 0, "u", "a"), (None, 0, "u", "a"), (2, None, "u", "a")], "conv_id long, turn int, role string, text string")
    found = sorted((tuple(r) for r in prefix_trie(turns).collect()), key=str)
    assert found == brute_force({1: [("u", "a")] * 2, 2: [("u", "a")]})
    assert prefix_trie(turns.limit(0)).count() == 0
    assert [tuple(r)[:5] for r in prefix_trie(turns.limit(0), spark.range(3).withColumnRenamed("id", "conv_id")).collect()] == [(0, 0, None, 3, 0)]
