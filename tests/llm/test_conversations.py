"""The conversation tree against dictionaries of all beginnings. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from rollcall.llm import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(rows: list[tuple]) -> list[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append(((turn is not None, turn or 0), (role or "", text or "")))
    own = {c: [t for _, t in sorted(turns)] for c, turns in own.items()}
    members, length = defaultdict(list), {}
    for c in own:
        h = zlib.crc32(str(c).encode()) % 9
        turns = own.get(c - c % 5, [])[:h] + own[c][h:]
        length[c] = len(turns)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {k: ",".join(str(c) for c in sorted(m) if length[c] == len(k)) for k, m in members.items()}
    return sorted((min(m), len(k), min(members[k[:-1]]) if k else -1, len(m), children[k], leaves[k], saved[k], hashlib.sha256(ends[k].encode()).hexdigest())
                  for k, m in members.items())


def made_up_conversations() -> list[tuple]:
    r = random.Random(8)
    rows = [(c, t, r.choice(["user", None]), r.choice(["hi", "hello é", "", None, "bye"])) for c in range(0, 400, r.choice([1, 2])) for t in range(r.randint(1, 12))]
    rows += [(1000 + c, t, "user", "the same") for c in range(200) for t in range(3)]
    rows += [(5000, t, "user", str(t)) for t in range(90)] + [(5001, t, "user", str(t)) for t in range(60)]
    return rows + [(7001, None, "user", "first"), (7001, 0, "user", "second"), (7002, 3, "user", "twice"), (7002, 3, "user", "twice"), (None, 1, "user", "lost")]


def found_tree(spark, rows, **sizes):
    docs = spark.createDataFrame([(*r, "clashing name") for r in rows], SCHEMA)
    tree = conversation_tree.prefix_tree(*conversation_tree.with_shared_beginnings(docs), **sizes)
    return sorted(tuple(-1 if v is None else v for v in r) for r in tree.collect())


def test_tree_matches_dictionaries(spark, monkeypatch):
    rows = made_up_conversations()
    expected = plain_tree(rows)
    assert found_tree(spark, rows) == expected
    monkeypatch.setattr(conversation_tree, "ID_BLOCK", 7)
    assert found_tree(spark, rows, segment=4, shard=100) == expected


def test_no_conversations(spark):
    assert found_tree(spark, []) == []


def test_slots_are_minimal_and_verified():
    r = np.random.default_rng(1)
    d1, d2 = r.integers(-2**62, 2**62, (2, 20_000))
    d1[:50] = d1[0]  # digests that agree in one half
    table = conversation_tree.Slots(d1, d2)
    assert sorted(table.find(d1, d2)) == list(range(20_000))
    assert (table.find(d1, d2 + 1) == -1).all()
