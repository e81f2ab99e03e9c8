"""The prefix tree of conversations against one built from whole texts, turn by turn."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tallyframe.llm import prefixtrie, queries
from tallyframe.llm.parentheses import Parentheses, subtree_minima


def plain_nodes(conversations):
    """Nodes by brute force from a dict of conversation ids and their (role, text) turns."""
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
        ends[tuple(turns)].append(i)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1]) if path else 0
    return sorted((min(own), len(path), min(members[path[:-1]]) if path else -1, len(own), children.get(path, 0), leaves[path], saved[path],
                   hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()) for path, own in members.items())


def found_nodes(frame):
    return sorted(tuple(-1 if v is None else v for v in r) for r in frame.collect())


def rows_of(conversations):
    return [(i, n, role, text) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]


SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_matching_parentheses():
    rng = random.Random(5)
    for _ in range(50):
        text, depth = [1], 1
        while depth:
            text.append(int(rng.random() < (0.6 if len(text) < 60 else 0.2)))
            depth += 1 if text[-1] else -1
        stack, expected = [], {}
        for i, bit in enumerate(text):
            if bit:
                stack.append(i)
            else:
                expected[stack.pop()] = i
        tree = Parentheses(np.array(text))
        assert tree.closes().tolist() == [expected[i] for i in sorted(expected)]
        sizes = (tree.closes() - tree.opens + 1) // 2
        values = np.array([rng.randrange(99) for _ in sizes])
        assert subtree_minima(values, sizes).tolist() == [values[i:i + s].min() for i, s in enumerate(sizes)]


@pytest.mark.parametrize("block_turns", [12, 60, 250_000])
def test_nodes_match_a_plain_tree(spark, block_turns):
    rng = random.Random(block_turns)
    words = ["", "é", "hello", "a b", "longer text"]
    made = {i: [(rng.choice(["user", "bot"]), rng.choice(words)) for _ in range(rng.randrange(1, 7))] for i in range(-20, 200)}
    made |= {i: [("user", "hello"), ("bot", "é")] for i in range(300, 420)}  # a large group of equal ones
    made |= {500: [("user", str(i)) for i in range(90)], 501: [("user", str(i)) for i in range(80)]}
    turns = prefixtrie.conversation_turns(spark.createDataFrame(rows_of(made), SCHEMA).repartition(7))
    assert found_nodes(prefixtrie.prefix_nodes(turns, block_turns)) == plain_nodes(made)


def test_odd_turns(spark):
    rows = [(1, None, None, "x"), (1, 2, "user", None), (1, 0, "b", "q"), (1, 0, "a", "z"), (1, 0, "a", "z"), (None, 0, "user", "lost"), (2, 5, "", "x")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA + ", digest string")
    expected = {1: [("", "x"), ("a", "z"), ("a", "z"), ("b", "q"), ("user", "")], 2: [("", "x")]}
    assert found_nodes(prefixtrie.prefix_nodes(prefixtrie.conversation_turns(frame))) == plain_nodes(expected)


def test_conversations_without_turns(spark):
    schema = "conv_id bigint, turns array<struct<digest: string, chars: bigint>>"
    assert prefixtrie.prefix_nodes(spark.createDataFrame([], schema)).count() == 0
    assert found_nodes(prefixtrie.prefix_nodes(spark.createDataFrame([(7, []), (3, None)], schema))) == plain_nodes({3: [], 7: []})


def test_branches_of_a_family(spark):
    def turns(*names):
        return [(n, 1) for n in names]

    schema = "conv_id bigint, turns array<struct<digest: string, chars: bigint>>"
    made = {100: turns(*"abcdefg"), 101: turns(*"tuvwxyz"), 102: turns("t"), 207: turns(*"tuvwxyz")}
    found = {r.conv_id: [t.digest for t in r.turns] for r in queries.branched_conversations(spark.createDataFrame(list(made.items()), schema)).collect()}
    for i, own in made.items():
        h = zlib.crc32(str(i).encode()) % 6
        opening = made.get(i - i % 100, [])[:h]
        assert found[i] == [d for d, _ in opening + own[h:]]
