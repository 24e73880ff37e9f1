"""The trie against one built node by node; all turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from barcast.llm import prefix_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain(conversations):
    """Rows of the trie from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    return sorted(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
            sum(not children[x] for x in below(node)),
            sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(node) if x),
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def got(frame):
    return sorted(map(tuple, frame.collect()), key=lambda r: tuple(-1 if x is None else x for x in r[:-1]))


def order(rows):
    return sorted(rows, key=lambda r: tuple(-1 if x is None else x for x in r[:-1]))


@pytest.mark.parametrize(("seed", "columns", "ends"), [(1, 16, 1 << 16), (2, 1, 3), (3, 2, 1)])
def test_equals_a_trie_built_node_by_node(spark, monkeypatch, seed, columns, ends):
    monkeypatch.setattr(trie, "SORT_COLUMNS", columns)
    monkeypatch.setattr(trie, "ENDS_PER_ROW", ends)
    monkeypatch.setattr(trie, "NODES_PER_BATCH", 7)
    pick = random.Random(seed)
    turn = lambda: (pick.choice(["user", "assistant"]), pick.choice(["a", "é" * 5, "", "long text"]))
    conversations = {i: [turn() for _ in range(pick.randrange(6))] for i in range(150)}
    conversations |= {1000 + i: [("user", "hello")] * 3 for i in range(60)}  # one conversation, many times
    conversations |= {2000 + i: [("user", "hello")] * (35 + i) for i in range(3)}
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as shard", "2 as node")
    assert got(trie.prefix_trie(frame, ids)) == order(plain(conversations))


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, None, "x"), (1, 0, "user", None), (2, 0, "", "x"), (2, 1, "user", ""), (2, 1, "user", ""), (None, 0, "user", "y")]
    want = plain({1: [("", "x"), ("user", "")], 2: [("", "x"), ("user", ""), ("user", "")]})
    assert got(trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == order(want)


def test_only_empty_conversations(spark):
    turns, ids = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (9,)], "conv_id bigint")
    assert got(trie.prefix_trie(turns, ids)) == plain({4: [], 9: []})
    assert trie.prefix_trie(turns).count() == 0
