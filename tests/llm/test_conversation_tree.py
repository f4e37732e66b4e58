"""The tree of shared beginnings against a count over every list of first turns."""

import hashlib
import random
from collections import defaultdict

from wordloom.llm.conversation_tree import shared_beginnings

TURNS = "conv_id long, turn long, role string, text string, key string, depth int"


def slow_nodes(conversations):
    """The nodes of ``{conv_id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node])
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations():
    """Made-up chat turns: shared beginnings, copies, one long conversation and one without turns."""
    rng = random.Random(11)
    found = {i: [("user", rng.choice("ab")) for _ in range(rng.randrange(1, 6))] for i in range(60)}
    found[60] = [("user", "a")] * 12
    found[61] = [("user", "a")] * 11 + [("user", "é" * 5000)]
    found[62] = []
    return found | {i: [("", "hello"), ("user", "")] for i in range(70, 80)}


def test_nodes_equal_those_of_all_beginnings(spark):
    conversations = made_up_conversations()
    rows = [(c, i or None, role or None, text or None, "x", 1)
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "a", "x", 1)], TURNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, shared_beginnings(ids, turns).collect()), key=str) == slow_nodes(conversations)


def test_repeated_and_tied_rows(spark):
    """Repeated rows are turns; the order of tied turns does not depend on the order of the rows."""
    tied = [(0, "user", "b"), (0, "user", "a"), (0, "user", "a")]
    turns = spark.createDataFrame([(1, *row) for row in tied] + [(2, *row) for row in tied[::-1]],
                                  "conv_id long, turn long, role string, text string")
    nodes = shared_beginnings(turns.select("conv_id"), turns).where("depth = 3").collect()
    assert [(n.conv_id, n.n_convs) for n in nodes] == [(1, 2)]


def test_no_conversations(spark):
    assert shared_beginnings(spark.createDataFrame([], "conv_id long"), spark.createDataFrame([], TURNS)).count() == 0
