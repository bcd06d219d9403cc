"""The prefix trie against one built in plain Python. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from rechargeflow.llm import conversations as C


def plain(convs):
    """Nodes of {conversation: [(role, text), ...]}."""
    members, ends, children = defaultdict(set), defaultdict(set), defaultdict(set)
    for c, turns in convs.items():
        path = tuple(turns)
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
            if d:
                children[path[: d - 1]].add(path[:d])
        ends[path].add(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in children[node])
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    )


def _rows(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens, r.ends_sha256) for r in df.collect())


def test_trie(spark, monkeypatch):
    monkeypatch.setattr(C, "SHARD_IDS", 7)
    rng = random.Random(5)
    convs = {}
    for c in range(150):
        convs[c * rng.choice([1, 1, 1000])] = [
            (rng.choice(["user", "assistant"]), rng.choice(["", "hello", "a  b\tc", "ü"])) for _ in range(rng.randrange(1, 6))
        ]
    convs |= {2_000_000 + n: [("user", "same"), ("assistant", "same words")] for n in range(60)}
    convs[2**62] = [("user", f"turn {n}") for n in range(300)]
    rows = [(c, t, role or None, text or None, 0) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
    empty = spark.createDataFrame([(-5,), (0,)], "conv_id long")
    assert _rows(C.prefix_trie(C.hash_turns(df.repartition(6)), empty)) == plain({0: []} | convs | {-5: []})


def test_order_of_turns(spark):
    rows = [(1, 2, "b"), (1, None, "a"), (1, 5, "c"), (2, 1, "a"), (2, 2, "b")]
    df = spark.createDataFrame([(c, t, None, x) for c, t, x in rows], "conv_id long, turn int, role string, text string")
    want = plain({1: [("", "a"), ("", "b"), ("", "c")], 2: [("", "a"), ("", "b")]})
    assert _rows(C.prefix_trie(C.hash_turns(df))) == want
    assert C.prefix_trie(C.hash_turns(df.limit(0))).collect() == []
