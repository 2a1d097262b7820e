"""Conversation tries against a plain-Python trie, on made-up chats."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from labelflow.llm.trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _expected(chats):
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv)
        ends[turns].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) if children[node] else 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("component_nodes", [200_000, 40])
def test_shared_beginnings_equal_brute_force(spark, component_nodes):
    rng = random.Random(7)
    chats = {c: tuple((rng.choice(["user", "assistant"]), rng.choice(["", "hi", "a b", "one two three"]))
                      for _ in range(rng.randint(1, 6))) for c in range(150)}
    deep = tuple(("user", f"turn {i}") for i in range(300))  # A chain far longer than a component may be.
    chats |= {1000: deep, 1001: deep[:200] + (("user", "other end"),), -5: deep[:10]} | {c: deep[:3] for c in range(20_000, 20_100)}
    rows = [(c, i, r or None, t or None, "x") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    silent = spark.createDataFrame([(7777,), (3,), (None,)], "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), silent, component_nodes)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=repr) == _expected(chats | {7777: ()})


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, 1, "user", "b", None), (1, None, "user", "a", None), (2, 0, "user", "a", None), (2, 1, "user", "b", None),
            (2, 1, "user", "b", None), (None, 0, "user", "lost", None)]
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    chats = {1: (("user", "a"), ("user", "b")), 2: (("user", "a"), ("user", "b"), ("user", "b"))}
    assert sorted(map(tuple, found), key=repr) == _expected(chats)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
