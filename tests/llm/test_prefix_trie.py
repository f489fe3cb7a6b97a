"""The prefix trie against one built in memory."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from loanbook.llm import prefix_trie


def expected(paths: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Nodes as prefix_trie returns them, from the turns of every conversation."""
    members = collections.defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:depth])].append(conv)
    rows = []
    for top, convs in members.items():
        below = [node for node in members if node[: len(top)] == top]
        children = sum(len(node) == len(top) + 1 for node in below)
        leaves = sum(not any(other[: len(node)] == node and len(other) > len(node) for other in below) for node in below)
        spared = sum((len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) for node in below if node)
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(top))
        rows.append((convs[0], len(top), members[top[:-1]][0] if top else None, len(convs), children, leaves, spared, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("trunk", [10_000, 12])
def test_equals_a_trie_in_memory(spark, monkeypatch, trunk):
    monkeypatch.setattr(prefix_trie, "TRUNK", trunk)
    monkeypatch.setattr(prefix_trie, "QUEUE_LENGTH", 2)  # spills
    monkeypatch.setattr(prefix_trie, "CHUNK_IDS", 3)
    rng = random.Random(5)
    said = ["", "a b", "a b", "a\tb  c", "no", "long " * 3000]  # made-up turns
    paths = {conv: [(rng.choice(["user", ""]), rng.choice(said)) for _ in range(rng.choice([1, 2, 3, 6]))] for conv in range(60)}
    paths |= {conv: paths[3] for conv in range(60, 90)} | {90: paths[3] + paths[4], 91: [("user", "no")] * 40}
    rows = [(conv, turn or None, role or None, text or None, "x") for conv, path in paths.items() for turn, (role, text) in enumerate(path)]
    rows += [(None, 1, "user", "lost", "x")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, hash string")
    silent = spark.createDataFrame([(95,), (96,), (3,), (None,)], "conv_id long")
    got = prefix_trie.prefix_trie(table, members=silent).collect()
    assert sorted(map(tuple, got), key=repr) == expected(paths | {95: [], 96: []})


def test_ties_and_no_conversations(spark):
    rows = [(1, 1, "u", "b"), (1, 1, "u", "a"), (2, 1, "u", "a"), (2, 1, "u", "b"), (2, 1, "u", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie.prefix_trie(table).collect()}
    assert got[1, 0] == 2 and got[2, 3] == 1 and max(depth for _, depth in got) == 3
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
