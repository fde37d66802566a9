"""The conversation trie against a plain one built node by node."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from candela.llm.prefix_trie import leaf_sequences, prefix_nodes, sequence_members, weighted_paths

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def plain_nodes(conversations):
    members = defaultdict(list)
    ends = defaultdict(list)
    for conv_id, turns in conversations:
        sequence = tuple((role or "", text or "") for role, text in turns or [])
        ends[sequence].append(conv_id)
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    smallest = lambda ids: min(ids, key=lambda i: (i is not None, i or 0))
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
        listed = ",".join(str(i) for i in sorted(i for i in ends[node] if i is not None))
        out.append((
            smallest(members[node]), len(node), smallest(members[node[:-1]]) if node else None, len(members[node]),
            len(below), leaves[node], saved[node], hashlib.sha256(listed.encode()).hexdigest(),
        ))
    return out


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda row: [(x is not None, x) for x in row])


def table(spark, conversations):
    # The third column has a name that the trie uses itself.
    return spark.createDataFrame([(i, turns, "other") for i, turns in conversations], SCHEMA)


# Invented chats of a few short turns, so that many begin alike.
def invented(seed, count):
    draw = random.Random(seed)
    turn = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["", "a", "é𝄞", None]))
    return [(i, [turn() for _ in range(draw.randrange(5))]) for i in draw.sample(range(-50, 500), count)]


@pytest.mark.parametrize("seed", range(3))
def test_nodes_equal_a_plain_trie(spark, seed):
    conversations = invented(seed, 150)
    assert in_order(prefix_nodes(table(spark, conversations)).collect()) == in_order(plain_nodes(conversations))


def test_odd_conversations(spark):
    say = lambda *texts: [("user", text) for text in texts]
    conversations = [
        (5, None), (4, []), (None, say("a")), (None, say("b", "c")), (7, say("a")), (7, say("a")), (9, say("a", "b")),
        (12, [("us", "era")]), (10, say("a" * 100_000, *map(str, range(300)))), (100, say("b", "c")),
    ] + [(1000 + i, say("same", "words")) for i in range(12_000)]
    nodes = prefix_nodes(table(spark, conversations)).collect()
    assert in_order(nodes) == in_order(plain_nodes(conversations))


def test_no_conversations_no_nodes(spark):
    assert prefix_nodes(table(spark, [])).count() == 0


def test_proper_prefixes_are_no_leaves(spark):
    say = lambda *texts: [("user", text) for text in texts]
    paths = weighted_paths(sequence_members(table(spark, [(1, say("a")), (2, say("a", "b")), (3, say("a", "b")), (4, say("c"))])))
    firsts = paths.join(leaf_sequences(paths), ["sequence_a", "sequence_b"]).select("first", "weight").distinct()
    assert in_order(firsts.collect()) == [(2, 2), (4, 1)]
