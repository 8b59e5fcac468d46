"""All conversations are made up for the tests."""

import random
from hashlib import sha256

import numpy as np
import pytest

from tidewatch.llm import conversation_trie
from tidewatch.llm.conversation_trie import SlotTable, prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def plain_trie(conversations):
    """Nodes by (smallest member, depth), from lists of turns by conversation."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found[min(convs), len(node)] = (parent, len(convs), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest())
    return found


def nodes(df):
    rows = df.collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def rows_of(conversations):
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def made_up(seed, n):
    """Conversations that often begin alike."""
    draw = random.Random(seed)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["", "yes", "no é", "why?"]))
    return {draw.randrange(10**6): [turn() for _ in range(draw.choice([1, 1, 2, 3, 5, 9]))] for _ in range(n)}


@pytest.mark.parametrize("shard", [1, 7, 1 << 18])
def test_trie_equals_all_prefixes(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard)
    conversations = made_up(shard, 150)
    conversations |= {5: [("user", f"turn {i}") for i in range(60)], 3: [("user", f"turn {i}") for i in range(40)], 10**7: [], 4: []}
    rows = rows_of(conversations)
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([r + ("x", 1) for r in rows], f"{TURNS}, one string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    # small batches, so that shards end within conversations
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", min(shard, 10000))
    try:
        assert nodes(prefix_trie(turns, ids)) == plain_trie(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_turns(spark):
    rows = [(1, 2, "b", "x"), (1, 2, "a", "x"), (1, None, None, None), (2, 0, "", ""), (2, 0, "", ""), (None, 0, "user", "lost")]
    found = nodes(prefix_trie(spark.createDataFrame(rows, TURNS)))
    assert found == plain_trie({1: [("", ""), ("a", "x"), ("b", "x")], 2: [("", ""), ("", "")]})
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_slots_are_minimal_and_verified():
    draw = np.random.default_rng(3)
    distinct = draw.integers(-(2**63), 2**63 - 1, (5000, 2))
    keys = distinct[draw.integers(0, 5000, 20000)]
    table = SlotTable(keys)
    assert sorted(set(table.slots)) == list(range(len({tuple(k) for k in keys.tolist()})))
    assert (table.keys[table.slots] == keys).all()
    assert (table.find(keys) == table.slots).all()
    assert (table.find(distinct + 1) == -1).all()
