"""The prefix tree against one built in plain Python.  The turns are made up for the test."""

from __future__ import annotations

import collections
import hashlib
import random

from rentlens.llm.prefix_trie import conversation_trie


def plain_trie(conversations):
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        inside = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(inside) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        rows.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children[node]),
                  leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie(spark):
    rng = random.Random(3)
    talk = [("user", "hi"), ("assistant", "hello 😀"), ("user", ""), ("", "x"), ("assistant", "y" * 50)]
    conversations = {c: [rng.choice(talk) for _ in range(rng.randrange(5))] for c in range(-3, 200)}
    conversations |= {c: talk[:3] for c in range(500, 800)}  # many equal ones
    conversations[900] = [("user", str(i % 7)) for i in range(3000)]
    # Null counts as empty, as a role, a text and the first turn.
    rows = [(c, None if i == 0 else i, role or None, text or None, 0)
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert set(map(tuple, conversation_trie(turns, ids).collect())) == plain_trie(conversations)


def test_repeated_turns_and_empty_table(spark):
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")], schema)
    expected = plain_trie({1: [("user", "a")] * 2, 2: [("user", "a")]})
    assert set(map(tuple, conversation_trie(turns).collect())) == expected
    assert conversation_trie(spark.createDataFrame([], schema)).count() == 0
