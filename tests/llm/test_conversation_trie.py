import hashlib
import random
from collections import defaultdict

import pytest

from motionlake.llm import conversation_trie
from motionlake.llm.group_digests import ordered_digests

CHATS = "conv_id long, turns array<struct<role:string,text:string>>"


def brute_force(chats):
    """Nodes as (depth, conv_id) -> sums, from every prefix of every conversation."""
    members = defaultdict(list)
    for conv_id, turns in chats:
        said = [(r or "", t or "") for r, t in turns or ()]
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted((len(n), min(m), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n]) for n, m in members.items())


def found(spark, chats):
    nodes, ends = conversation_trie.conversation_trie(spark.createDataFrame(chats, CHATS))
    rows = nodes.collect()
    at = {r.node: (r.depth, r.conv_id) for r in rows}
    assert len(at) == len(rows) and sorted(r.conv_id for r in ends.collect()) == sorted(c for c, _ in chats)
    lengths = {c: len(t or ()) for c, t in chats}
    assert all(at[r.node][0] == lengths[r.conv_id] for r in ends.collect())
    return sorted((r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in rows)


def invented(n, seed=3):
    """Chats made up for the test: few different turns, so that many begin alike; one in three is the same."""
    rng, chats = random.Random(seed), []
    for i in range(n):
        turns = [("user", "a"), ("assistant", "é" * 3)] if i % 3 == 0 else [(rng.choice(["user", "assistant", None]), rng.choice(["a", "bb", "", None])) for _ in range(rng.randrange(6))]
        chats.append((i * 7 % n, turns))
    return chats + [(n, None), (n + 1, []), (n + 2, [("user", "long" * i) for i in range(300)]), (n + 3, [("user", "long" * i) for i in range(299)])]


@pytest.mark.parametrize("paths_a_task", [5, 60, 100_000])
def test_nodes_equal_brute_force(spark, monkeypatch, paths_a_task):
    monkeypatch.setattr(conversation_trie, "TASK_PATHS", paths_a_task)
    chats = invented(400)
    assert found(spark, chats) == brute_force(chats)


def test_empty_table_and_rows_without_id(spark):
    nodes, ends = conversation_trie.conversation_trie(spark.createDataFrame([], CHATS))
    assert nodes.count() == ends.count() == 0
    nodes, _ = conversation_trie.conversation_trie(spark.createDataFrame([(None, [("user", "x")]), (4, None)], CHATS))
    assert [(r.depth, r.conv_id, r.n_convs, r.n_leaves) for r in nodes.collect()] == [(0, 4, 1, 1)]


def test_digests_of_ordered_groups(spark):
    rng = random.Random(1)
    values = {bytes([g]) * (g % 4): rng.sample(range(10**6), 30_000 if g == 1 else g + 1) for g in range(4)}
    rows = [(g, v) for g, own in values.items() for v in own] + [(b"none", None)]
    out = ordered_digests(spark.createDataFrame(rows, "g binary, v long").repartition(8), "g", "v").collect()
    assert {bytes(r.group): r.digest for r in out} == {g: hashlib.sha256(",".join(map(str, sorted(own))).encode()).hexdigest() for g, own in values.items()}
