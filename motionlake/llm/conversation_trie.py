"""Merge conversations into a trie of the turns that they begin with.

A node stands for a sequence of turns that at least one conversation starts with.
Nodes are found by truncation: from the greatest depth on, conversations that end at
a depth join the nodes that are left from below, equal ones become one node, and
all of them lose their last turn and are grouped again.  What a node's subtree
holds is summed up on the way, so nodes are complete as soon as they are found.

Conversations are dealt to tasks in the order of their paths.  A task can then
finish every node but those on its first and last path, which neighbouring tasks
may share; these few are peeled again in a next round, with the sums they have so
far.  A task thus holds a bounded number of conversations, however many of them
begin or are alike, and the number of rounds doesn't depend on their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.llm.store import map_arrow, written

# A path has for each turn the name of all turns so far and the size of the turn's text.
_NAME, _STEP = 16, 24
TASK_BYTES = 32 << 20
# Conversations and unfinished paths that a task takes, on average.
TASK_PATHS = 100_000
_ROWS = 10_000

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_LEFT = "array<struct<depth:int,conv_id:long,n_convs:long,n_children:long,n_leaves:long,saved_bytes:long>>"
_PATHS = f"path binary, conv_id long, sums {_LEFT}"
_NODES = "node binary, parent binary, depth int, conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
_FOUND = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()), ("conv_id", pa.int64()), *((n, pa.int64()) for n in _SUMS)]
    + [("path", pa.binary()), ("sums", pa.list_(pa.struct([("depth", pa.int32()), ("conv_id", pa.int64()), *((n, pa.int64()) for n in _SUMS)])))]
)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = []
        for turns in batch.column("turns").to_pylist():
            name, steps = b"", []
            for turn in turns or ():
                role, text = ((turn or {}).get(k) or "" for k in ("role", "text"))
                role, text = role.encode(), text.encode()
                name = blake2b(b"%b%d:%b%b" % (name, len(role), role, text), digest_size=_NAME).digest()
                steps.append(name + len(text).to_bytes(_STEP - _NAME))
            paths.append(b"".join(steps))
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.binary()), batch.column("conv_id")], names=["path", "conv_id"])


def _step(path: bytes, depth: int) -> bytes:
    return path[max(depth - 1, 0) * _STEP : depth * _STEP]


def _merge(level: dict[bytes, list], key: bytes, path: bytes, conv_id: int, sums: tuple[int, ...]) -> None:
    node = level.get(key)
    if node is None:
        level[key] = [path, conv_id, *sums]
    else:
        node[1] = min(node[1], conv_id)
        for i, x in enumerate(sums, 2):
            node[i] += x


def _peel(batches: Iterator[pa.RecordBatch], last_round: bool) -> Iterator[pa.RecordBatch]:
    """Nodes that are finished, and a path with the sums of those that aren't."""
    levels: dict[int, dict[bytes, list]] = {}
    first = last = None
    for batch in batches:
        for path, conv_id, sums in zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", "sums")), strict=True):
            first, last = path if first is None else min(first, path), path if last is None else max(last, path)
            given = [(len(path) // _STEP, conv_id, (1, 0, 0, 0))] if sums is None else [(s["depth"], s["conv_id"], tuple(s[n] for n in _SUMS)) for s in sums]
            for depth, least, own in given:
                _merge(levels.setdefault(depth, {}), _step(path, depth), path, least, own)
    if first is None:
        return
    unfinished: dict[bytes, list[dict]] = {}
    rows: list[tuple] = []
    for depth in range(max(levels), -1, -1):
        here, above = levels.pop(depth, {}), levels.setdefault(depth - 1, {})
        shared = {} if last_round else {_step(p, depth): p for p in (first, last) if len(p) >= depth * _STEP}
        for key, (path, conv_id, n_convs, n_children, n_leaves, saved) in here.items():
            if key in shared:
                sums = dict(zip(("depth", "conv_id", *_SUMS), (depth, conv_id, n_convs, n_children, n_leaves, saved), strict=True))
                unfinished.setdefault(shared[key], []).append(sums)
                continue
            n_leaves = n_leaves or 1
            saved += (n_convs - 1) * int.from_bytes(key[_NAME:])
            parent = _step(path, depth - 1) if depth else b""
            rows.append((key[:_NAME], parent[:_NAME] if depth else None, depth, conv_id, n_convs, n_children, n_leaves, saved, None, None))
            if depth:
                _merge(above, parent, path, conv_id, (n_convs, 1, n_leaves, saved))
            if len(rows) == _ROWS:
                yield _batch(rows)
                rows = []
    yield _batch(rows + [(*[None] * 8, path, sums) for path, sums in unfinished.items()])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_FOUND)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND, strict=True)], schema=_FOUND)


def conversation_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of all conversations' beginnings, and the node at which each conversation ends.

    Takes one row per conversation: conv_id and turns, an array of structs with role
    and text.  Null roles and texts are empty; null or empty turns are a conversation
    that belongs to the root alone.  Rows without an id are left out; repeated rows count
    as conversations of their own.  An empty table has no nodes.

    Nodes: node (a name; the root's is empty), parent, depth, conv_id (smallest member; with
    the depth it tells where to read the node's turns), parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes of the subtree, itself included) and saved_bytes: text that
    storing each node of the subtree once saves.  Ends: conv_id, node.
    """
    plain = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turns")
    paths = written(map_arrow(plain, _paths, "path binary, conv_id long"), "trie-paths")
    left, found, tasks = paths.withColumn("sums", F.lit(None).cast(_LEFT)), [], 1 << 40
    while True:
        size = left.agg(F.count("*").alias("n"), F.sum(F.length("path")).alias("bytes")).first()
        # Each round has half as many tasks at most, so the rounds come to an end.
        tasks = min(tasks // 2, 1 + max(size["n"] // TASK_PATHS, (size["bytes"] or 0) // TASK_BYTES))
        # Of equal paths, the ids decide, so that many copies of a conversation are dealt to several tasks.
        dealt = left.coalesce(1) if tasks == 1 else left.repartitionByRange(tasks, "path", "conv_id")
        peeled = written(map_arrow(dealt, partial(_peel, last_round=tasks == 1), f"{_NODES}, path binary, sums {_LEFT}"), "trie-nodes")
        found.append(peeled.where("node is not null").drop("path", "sums"))
        if tasks == 1:
            break
        left = peeled.where("node is null").select("path", F.lit(None).cast("long").alias("conv_id"), "sums")
    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.union(more)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = paths.select("conv_id", F.substring("path", -_STEP, _NAME).alias("node"))
    return nodes.join(above, "parent", "left"), ends
