"""The tree equals one that lists every beginning of every conversation."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from tillwise.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string"


def rebuilt(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    out = {}
    for c, ts in turns.items():
        h = zlib.crc32(str(c).encode()) % 9
        out[c] = tuple(turns.get(c - c % 5, [])[:h] + ts[h:])
    return out


def listed(conversations):
    members = defaultdict(list)
    for c, ts in sorted(conversations.items()):
        for d in range(len(ts) + 1):
            members[ts[:d]].append(c)
    out = []
    for node, cs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in cs if len(conversations[c]) == len(node))
        out.append((
            cs[0], len(node), members[node[:-1]][0] if node else None, len(cs), sum(len(n) == len(node) + 1 for n in below),
            len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def made_up_turns(seed):
    """Conversations from a few made-up phrases, many of them copies, with null and equal turn numbers."""
    chance = random.Random(seed)
    rows = []
    for c in chance.sample(range(400), 160):
        if chance.random() < 0.3:
            phrases = ["hi", "yes", "thanks"]
        else:
            phrases = [chance.choice(["hi", "yes", "é", "", None, f"x{c}"]) for _ in range(chance.choice([1, 2, 3, 6, 14]))]
        rows += [(c, i if i or c % 7 else None, chance.choice(["user", "user", None]), p) for i, p in enumerate(phrases)]
    return rows + rows[:1]


@pytest.mark.parametrize("tree, listed_ids", [(7, 3), (60, 50_000), (100_000, 50_000)])
def test_equals_a_list_of_all_beginnings(spark, monkeypatch, tree, listed_ids):
    monkeypatch.setattr(trie, "TREE", tree)
    monkeypatch.setattr(trie, "LISTED", listed_ids)
    rows = made_up_turns(tree)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = trie.prefix_trie(trie.with_shared_openings(table)).collect()
    assert sorted(map(tuple, got), key=str) == listed(rebuilt(rows))


def test_conversations_without_turns_and_one_long_one(spark):
    """Ids 3 and 8 lose all their turns, as their groups' first conversations are missing."""
    rows = [(3, 0, "user", "a"), (8, 0, "user", "b"), *((11, i, "user", "again") for i in range(3000))]
    got = trie.prefix_trie(trie.pack_conversations(spark.createDataFrame(rows, SCHEMA)))
    assert got.count() == 3003
    rebuilt_rows = rebuilt(rows[:2])
    assert set(rebuilt_rows.values()) == {()}
    got = trie.prefix_trie(trie.with_shared_openings(spark.createDataFrame(rows[:2], SCHEMA)))
    assert [tuple(r) for r in got.collect()] == listed(rebuilt_rows)


def test_empty_table_and_null_ids(spark):
    for rows in ([], [(None, 0, "user", "a")]):
        assert trie.prefix_trie(trie.with_shared_openings(spark.createDataFrame(rows, SCHEMA))).count() == 0
