"""The trie of conversations against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from cdnpulse.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, size int"  # the last two clash with inner names


def plain(conversations):
    members, children, leaves, saved = (defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int))
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, m in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children.get(node)
            saved[node[:d]] += (len(m) - 1) * len(node[-1][1].encode()) if node else 0
    rows = []
    for node, m in members.items():
        ends = ",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(m), len(node), parent, len(m), children.get(node, 0), leaves[node], saved[node], digest))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("columns", [1, 3, 4])
def test_nodes_match_a_trie_built_turn_by_turn(spark, columns):
    # Made-up chat turns; a very common conversation, one of 60 turns, and null, empty and repeated turns.
    rng = random.Random(5)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hi", "é", "", "ok then"]))
    made = {i: tuple(say() for _ in range(rng.randint(0, 6))) for i in range(0, 200, 2)}
    made |= {100_000 + i: (("user", "hi"), ("user", "hi"), ("user", "hi")) for i in range(90_000, 90_150)}
    made |= {-3: tuple(say() for _ in range(60)), 7: ()}
    rows = [
        (c, t or None, role or None, text or None, "p", 1) for c, turns in made.items() for t, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "p", 1)], SCHEMA).repartition(3)
    every = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = sorted(map(tuple, prefix_trie(turns, every, columns).collect()), key=lambda r: r[:2])
    assert got == plain(made)


def test_no_conversations_and_one_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).count() == 0
    one = prefix_trie(nothing, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r) for r in one] == [(5, 0, None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())]
