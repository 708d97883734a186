"""The prefix trie against one built from every prefix of every conversation."""

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from feedloom.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, path string"


def nodes_of(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for key, turns, _ in conversations:
        if key is None:
            continue
        turns = tuple((t and t[0] or "", t and t[1] or "") for t in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
        ends[turns].append(key)
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] = leaves[prefix] or 1
        saved[prefix] += (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        if prefix:
            children[prefix[:-1]] += 1
            leaves[prefix[:-1]] += leaves[prefix]
            saved[prefix[:-1]] += saved[prefix]
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], digest(ends[p]))
        for p, m in members.items()
    )


def found(df):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_random_conversations_with_odd_rows(spark):
    # Made up for the test: few distinct turns, so that prefixes, copies and whole conversations repeat.
    rng = np.random.default_rng(5)
    said = [("user", "a"), ("user", "é b"), ("assistant", ""), (None, "a"), ("user", None), None]
    rows = [(i, [said[k] for k in rng.integers(0, len(said), rng.integers(0, 6))], "x") for i in range(300)]
    rows += [(1000 + i, [("user", "one that many share")] * 3, "y") for i in range(200)]
    rows += [(5000, [("user", str(i)) for i in range(400)], "z"), (5001, [("user", str(i)) for i in range(390)], "z")]
    rows += [(-7, None, "n"), (None, [("user", "a")], "n")]
    assert found(prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(7))) == nodes_of(rows)


def test_copies_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_TASK", 20)
    rows = [(i, [("user", "same"), ("assistant", "same"), ("user", str(i % 3))], None) for i in range(500)]
    assert found(prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == nodes_of(rows)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(empty).count() == 0
    turnless = empty.union(spark.range(3).select("id", F.lit(None), F.lit(None)))
    assert found(prefix_trie.prefix_trie(turnless)) == nodes_of([(0, None, None), (1, None, None), (2, None, None)])
