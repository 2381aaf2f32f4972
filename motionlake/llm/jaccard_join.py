"""Groups of similar documents: an exact Jaccard join on word shingles.

Two sets can only be similar if few of their shingles differ, so they must share
one of their first shingles in any common order: the prefix.  The join goes from
rare shingles to frequent ones:

1. Every chunk of documents asks which of its shingles other chunks have.  A
   document with more shingles of its own than a similar pair may differ in is
   similar to none, and most documents end here.
2. The rest index their prefixes.  A rare shingle is a key by itself.  Frequent
   ones are keys in combinations of two: the prefix is extended until similar sets
   share more shingles in it than there are classes of hashes, so that two of the
   shared ones fall into one class, and only pairs within a class are indexed.
3. Documents that a chain of keys connects form a block.  All similar pairs lie
   within blocks, where sets are compared in full, starting from one document and
   going on from those found similar; a document that is reached is not compared
   again.  A block too large for one task is compared in parts, and then what its
   largest component lacks is compared with every part.

Documents with equal sets are one document until the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.llm.arrays import bucket_parts, distinct, mixed, sequences, slices, text_bytes, words
from motionlake.llm.components import connected_components
from motionlake.llm.store import ship_code, written

CHUNK_BYTES = 16 << 20
# Shingles that fewer chunks have are keys by themselves.
FREQUENT = 4
# Shingles compared in one task; larger blocks are dealt over several.
TASK_SHINGLES = 1 << 21

ASKED = "to long, chunk long, names binary"
_ASKED = pa.schema([("to", pa.int64()), ("chunk", pa.int64()), ("names", pa.binary())])
SETS = "doc_id long, size long, hash long, keys array<long>, shingles binary"
_SETS = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("hash", pa.int64()), ("keys", pa.list_(pa.int64())), ("shingles", pa.binary())])


@dataclass(frozen=True)
class Similar:
    """Sets of ``shingle`` consecutive words with 100 * intersection >= percent * union."""

    shingle: int = 5
    percent: int = 80

    def spare(self, size: int) -> int:
        """How many shingles of a set of this size a similar set may lack."""
        return size + -(self.percent * size) // 100

    def classes(self, level: int) -> int:
        """Number of hash classes for pairs whose smaller set has 2**level to 2**(level+1) - 1 shingles."""
        return max(1, min(self.spare(1 << level), self.percent * (1 << level) // 100 - 1))


def shingle_sets(text: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct shingles of each text in order, A-Z lower-cased; a text with fewer words has one."""
    out = []
    for i, j in slices(text):
        found = words(*text_bytes(text.slice(i, j - i)), fold_case=True)
        for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
            own = found.name[a:b]
            out.append(distinct(sequences(own, min(n, len(own)))) if b > a else own)
    return out


def _short(name: np.ndarray) -> np.ndarray:
    """Four bytes of a name; within a bucket few names agree in them, and those that
    do merely count as shared."""
    return (mixed(name) & np.uint64(0xFFFFFFFF)).astype("<u4")


def _ask(chunk: pa.Table, how: Similar, buckets: int) -> pa.Table:
    name = distinct(np.concatenate([*shingle_sets(chunk.column("text").combine_chunks(), how.shingle), np.zeros(0, np.uint64)]))
    own, cuts = bucket_parts(name, buckets)
    number = chunk.column("chunk")[0].as_py()
    rows = [{"to": k, "chunk": number, "names": _short(p).tobytes()} for k, p in zip(own, np.split(name, cuts), strict=False)]
    return pa.Table.from_pylist(rows, _ASKED)


def _count(asked: pa.Table) -> pa.Table:
    """For each name of each chunk, in the order asked, how many chunks have it (255 at most)."""
    blobs = asked.column("names").to_pylist()
    name = np.frombuffer(b"".join(blobs), "<u4")
    order = np.argsort(name)
    first = np.flatnonzero(np.concatenate([[True], np.diff(name[order]) != 0]))
    size = np.diff(np.append(first, len(name)))
    count = np.empty(len(name), np.uint8)
    count[order] = np.repeat(np.minimum(size, 255), size)
    cuts = np.cumsum([len(b) // 4 for b in blobs])[:-1]
    rows = [{"to": c, "chunk": b, "names": p.tobytes()} for c, b, p in zip(asked.column("chunk").to_pylist(), asked.column("to").to_pylist(), np.split(count, cuts), strict=True)]
    return pa.Table.from_pylist(rows, _ASKED)


def prefix_keys(shingles: np.ndarray, chunks: np.ndarray, own: np.ndarray, how: Similar) -> list[int] | None:
    """Index keys of a set, or None if no other set can be similar.

    chunks: how common each shingle is.  own: which shingles no other document has.
    """
    size, spare = len(shingles), how.spare(len(shingles))
    if not size or own.sum() > spare:
        return None
    order = np.lexsort((shingles, chunks))
    shingles, frequent, own = shingles[order], chunks[order] >= FREQUENT, own[order]
    prefix = slice(0, spare + 1)
    keys = [shingles[prefix][~frequent[prefix] & ~own[prefix]]]
    if frequent[prefix].any():
        least = max(1, -(-how.percent * size // 100))
        for level in {size.bit_length() - 1, least.bit_length() - 1}:
            n = how.classes(level)
            part = shingles[: spare + n + 1][frequent[: spare + n + 1]]
            group = mixed(part + np.uint64(level)) % np.uint64(n)
            by = np.lexsort((part, group))
            part, group = part[by], group[by]
            for step in range(1, len(part)):
                same = group[step:] == group[:-step]
                if not same.any():
                    break
                keys.append(mixed(part[:-step][same] * np.uint64(31) + mixed(part[step:][same]) + np.uint64(level)))
    return distinct(np.concatenate(keys)).astype(np.int64).tolist()


def _index(chunk: pa.Table, told: pa.Table, how: Similar) -> pa.Table:
    """Size of every document's set; keys and shingles of those that may have a similar one."""
    sets = shingle_sets(chunk.column("text").combine_chunks(), how.shingle)
    every = np.sort(np.concatenate([*sets, np.zeros(0, np.uint64)]))
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.zeros(0, np.int64)
    name, here = every[first], np.diff(np.append(first, len(every)))
    answers = sorted(zip(told.column("chunk").to_pylist(), told.column("names").to_pylist(), strict=True))
    count = np.frombuffer(b"".join(a for _, a in answers), np.uint8)
    rows = []
    for doc, own in zip(chunk.column("doc_id").to_pylist(), sets, strict=True):
        at = np.searchsorted(name, own)
        keys = prefix_keys(own, count[at], (count[at] == 1) & (here[at] == 1), how)
        some = keys is not None
        total = int(np.bitwise_xor.reduce(mixed(own)).astype(np.int64)) if some else None
        rows.append({"doc_id": doc, "size": len(own), "hash": total, "keys": keys, "shingles": own.tobytes() if some else None})
    return pa.Table.from_pylist(rows, _SETS)


def _linked(block: pa.Table, how: Similar) -> pa.Table:
    """Components of the similar pairs of a block, each named by its least document."""
    ids = block.column("doc_id").to_numpy()
    sets = [np.frombuffer(b, np.uint64) for b in block.column("shingles").to_pylist()]
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    ids, sets, size = ids[order], [sets[k] for k in order], size[order]
    start = np.concatenate([[0], np.cumsum(size)])
    name, local = np.unique(np.concatenate(sets), return_inverse=True)
    mark, component, waiting = np.zeros(len(name), bool), np.full(len(ids), -1), np.ones(len(ids), bool)
    for root in range(len(ids)):
        queue = [root] if waiting[root] else []
        waiting[root] = False
        while queue:
            k = queue.pop()
            component[k] = root
            low, high = np.searchsorted(size * 100, [how.percent * size[k], size[k] * 10000 // how.percent + 1])
            rest = low + np.flatnonzero(waiting[low:high])
            if not len(rest):
                continue
            mark[local[start[k] : start[k + 1]]] = True
            if 2 * len(rest) > high - low:
                common = np.add.reduceat(mark[local[start[low] : start[high]]], start[low:high] - start[low], dtype=np.int64)[rest - low]
            else:
                common = np.array([np.count_nonzero(mark[local[start[r] : start[r + 1]]]) for r in rest])
            mark[local[start[k] : start[k + 1]]] = False
            new = rest[100 * common >= how.percent * (size[rest] + size[k] - common)]
            waiting[new] = False
            queue += new.tolist()
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, component, ids)
    return pa.table({"rep": ids, "component": least[component]})


def _compared(shingles: DataFrame, places: DataFrame, how: Similar) -> DataFrame:
    """(rep, component) of the documents that ``places`` brings together."""
    tasks = shingles.join(places, "doc_id").groupBy("block", "part", "chunk")
    return tasks.applyInArrow(lambda block: _linked(block, how), "rep long, component long")


def linked_documents(first: DataFrame, blocks: DataFrame, how: Similar) -> DataFrame:
    """(rep, component) of the documents that are similar to others of their block.

    first: doc_id, size and shingles.  blocks: doc_id and block, the least doc_id of it.

    A large block is dealt into parts by hash, its least document into all of them, so
    that the copies of one text are linked across parts.  Documents outside the
    largest component then form chunks, and every chunk meets every part: all pairs
    but those within the largest component are compared, each in a task of bounded size.
    """
    sized = first.select("doc_id", "size").join(blocks, "doc_id")
    tasks = F.ceil(F.sum("size") / TASK_SHINGLES)
    placed = written(sized.join(sized.groupBy("block").agg(tasks.alias("parts")), "block"), "blocks")
    part, every_part = F.pmod(F.xxhash64("doc_id"), "parts"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    to = F.when(F.col("doc_id") == F.col("block"), every_part).otherwise(F.array(part))
    places = placed.select("doc_id", "block", F.explode(to).alias("part"), F.lit(0).alias("chunk"))
    near = written(_compared(first.select("doc_id", "shingles"), places, how), "linked")

    split = placed.where("parts > 1")
    dealt = split.select(F.col("doc_id").alias("rep"))
    links = near.join(dealt, "rep", "left_semi").select(F.col("rep").alias("u"), F.col("component").alias("v"))
    found = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    found = split.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    largest = found.groupBy("block", "component").count().groupBy("block").agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    rest = found.join(largest, "block").where("component <> largest")
    chunks = rest.groupBy("block").agg(tasks.alias("chunks"))
    every_chunk = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    whole = split.join(chunks, "block").select("doc_id", "block", part.alias("part"), F.explode(every_chunk).alias("chunk"))
    chunk = F.pmod(F.xxhash64("doc_id", F.lit("chunk")), "chunks").alias("chunk")
    others = rest.join(chunks, "block").select("doc_id", "block", F.explode(every_part).alias("part"), chunk)
    met = _compared(first.select("doc_id", "shingles"), written(whole.union(others).distinct(), "meetings"), how)
    joined = connected_components(links.union(met)).select(F.col("node").alias("rep"), "component")
    return near.join(dealt, "rep", "left_anti").union(joined)


def similar_groups(documents: DataFrame, how: Similar = Similar()) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id`` of every document.

    Documents whose shingle sets are similar are linked; the component is the least
    doc_id that links lead to.  Null and blank texts have no shingles and are
    linked with nothing; repeated rows stay, in one component.
    """
    ship_code(documents.sparkSession.sparkContext)
    plain = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chunks = 1 + (plain.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0) // CHUNK_BYTES
    dealt = plain.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks))).groupBy("chunk")
    asked = dealt.applyInArrow(lambda chunk: _ask(chunk, how, chunks), ASKED).groupBy("to")
    told = asked.applyInArrow(lambda rows: _count(rows), ASKED).groupBy("to")
    sets = written(dealt.cogroup(told).applyInArrow(lambda chunk, rows: _index(chunk, rows, how), SETS), "shingle-sets")

    equal = sets.where("hash is not null").groupBy("hash", "size").agg(F.min("doc_id").alias("rep"))
    first = sets.where("hash is not null").join(equal.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    keys = written(first.select("doc_id", F.explode("keys").alias("key")), "shingle-keys")
    pivots = keys.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    edges = keys.join(pivots, "key").where("doc_id > pivot").select(F.col("doc_id").alias("u"), F.col("pivot").alias("v"))
    blocks = connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))
    linked = linked_documents(first, blocks, how)

    out = sets.select("doc_id", "size", "hash").join(equal, ["hash", "size"], "left")
    # Most documents have no rep; their own ids spread them over the join's tasks, and match nothing.
    out = out.withColumn("at", F.coalesce("rep", "doc_id")).withColumn("alone", F.col("rep").isNull())
    out = out.join(linked.select(F.col("rep").alias("at"), F.lit(False).alias("alone"), "component"), ["at", "alone"], "left")
    return out.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "rep", "doc_id").alias("component_id"))
