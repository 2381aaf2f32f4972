"""Pack tokenized documents into as few fixed-length sequences as possible.

Items above a third of the capacity fit at most twice into one sequence, so they
are matched first: each takes the longest partner that still fits.  The shorter
items then go, longest first, into the tightest gap that holds them.  Both steps
depend on item lengths alone, so they are planned on the histogram of lengths,
which has no more entries than the capacity however large the corpus is; Spark
numbers the items of each length and looks their places up in the plan.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from motionlake.llm.arrays import SPACE, Words, slices, text_bytes, words
from motionlake.llm.store import map_arrow, written

CAPACITY = 2048
END_OF_DOCUMENT = 0
# A character that is a token of its own wherever spaces surround it.
_MARK = "\x01"
_CACHE_WORDS = 500_000
_SLOTS = 1 << 21
_LETTER = np.zeros(256, bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long"


def _closing_points(data: np.ndarray) -> np.ndarray:
    """Full stops and commas between an ASCII letter and white space, tokens of
    their own; cut off, they leave fewer distinct words."""
    point = np.flatnonzero((data[1:-1] == 44) | (data[1:-1] == 46)) + 1
    return point[_LETTER[data[point - 1]] & SPACE[data[point + 1]]]


class WordIds:
    """Token ids of words, each word tokenized once.

    Only for tokenizers that never join characters across white space: a text's
    ids are then those of its words in order.  Known words are found by the low
    bits of their names in an array; the few that share these bits with an
    earlier word are kept in a dictionary.  Added tokens such as end-of-text marks
    match in exact case only, so words that hold one are never named regardless of case.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.mark = self._ids(_MARK)
        self.folds_case = all(self._ids(c) == self._ids(c.upper()) for c in "abcdefghijklmnopqrstuvwxyz")
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added)) if added else None
        self._clear()

    def _clear(self) -> None:
        self.name, self.word = np.zeros(_SLOTS, np.uint64), np.full(_SLOTS, -1, np.int32)
        self.others: dict[int, int] = {}
        self.ids, self.start, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _tokenized(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and each word's number of ids; one call
        for all words where the mark tells them apart."""
        if len(self.mark) == 1 and not any(_MARK in w for w in new):
            ids = np.array(self._ids(f" {_MARK} ".join([*new, ""])), np.int64)
            marks = np.flatnonzero(ids == self.mark[0])
            if len(marks) == len(new):
                return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        parts = [self._ids(w) for w in new]
        return np.array([x for p in parts for x in p], np.int64), np.array([len(p) for p in parts], np.int64)

    def _words(self, found: Words, data: np.ndarray) -> np.ndarray:
        """The number of each word in this store, new words added."""
        slot = (found.name & np.uint64(_SLOTS - 1)).astype(np.int64)
        known = np.where(self.name[slot] == found.name, self.word[slot], -1).astype(np.int64)
        rest = np.flatnonzero(known < 0)
        if not len(rest):
            return known
        name, first, which = np.unique(found.name[rest], return_index=True, return_inverse=True)
        number = np.array([self.others.get(x, -1) for x in name.tolist()], np.int64)
        new = np.flatnonzero(number < 0)
        if len(new):
            at, whole = rest[first[new]], data.tobytes()
            texts = [whole[a:b].decode() for a, b in zip(found.start[at].tolist(), found.end[at].tolist(), strict=True)]
            parts = [self._tokenized(texts[i : i + 20_000]) for i in range(0, len(texts), 20_000)]
            ids, size = (np.concatenate(x) for x in zip(*parts, strict=True))
            number[new] = len(self.size) + np.arange(len(new))
            self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
            self.size = np.concatenate([self.size, size])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            slot = (name[new] & np.uint64(_SLOTS - 1)).astype(np.int64)
            free = np.flatnonzero(self.word[slot] < 0)
            free = free[np.unique(slot[free], return_index=True)[1]]
            self.name[slot[free]], self.word[slot[free]] = name[new[free]], number[new[free]]
            taken = np.setdiff1d(np.arange(len(new)), free, assume_unique=True)
            self.others.update(zip(name[new[taken]].tolist(), number[new[taken]].tolist(), strict=True))
        known[rest] = number[which]
        return known

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's offsets."""
        if len(self.size) > _CACHE_WORDS:
            self._clear()
        data, at = text_bytes(column)
        cuts = _closing_points(data)
        found = words(data, at, self.folds_case, cuts=cuts)
        if self.folds_case and self.added:
            marks = [m.start() for m in self.added.finditer(data)]
            if marks:
                own = np.searchsorted(found.start, marks, "right") - 1
                # Inverted, these names differ from those that ignore case.
                found.name[own] = ~words(data, at, cuts=cuts).name[own]
        number = self._words(found, data)
        size, start = self.size[number], self.start[number]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        return ids.astype("<u4"), total[found.first]


@lru_cache(1)
def _encoder(tokenizer_json: str) -> WordIds:
    """One for each Python worker, whose later tasks find the words of earlier ones."""
    return WordIds(tokenizer_json)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_json: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, task = _encoder(tokenizer_json), TaskContext.get().partitionId()
    seen = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        for i, j in slices(batch.column("text"), 1 << 20):
            ids, at = encoder.encode(batch.column("text").slice(i, j - i))
            rows = []
            for doc, a, b in zip(batch.column("doc_id").slice(i, j - i).to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                own = np.append(ids[a:b], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.tobytes()), task, int(seen[len(part)])))
                    seen[len(part)] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` items of each length.

    Returns (length, first rank, number, first sequence, offset): the items of a
    length with ranks from ``first rank`` on lie at ``offset`` in the sequences
    numbered from ``first sequence`` on.  Equal sequences are planned together.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    rank, places, sequences = dict.fromkeys(left, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, number) of such sequences
    sizes: list[int] = []  # the gaps' sizes in order

    def put(length: int, first: int, number: int, free: int) -> None:
        places.append((length, rank[length], number, first, capacity - free))
        rank[length] += number
        left[length] -= number
        if free > length:
            if free - length not in gaps:
                gaps[free - length] = []
                insort(sizes, free - length)
            gaps[free - length].append((first, number))

    def take(free: int, most: int) -> tuple[int, int]:
        first, number = gaps[free].pop()
        if number > most:
            gaps[free].append((first + most, number - most))
        elif not gaps[free]:
            del gaps[free]
            sizes.pop(bisect_left(sizes, free))
        return first, min(number, most)

    large = sorted(n for n in left if 3 * n > capacity)
    for a in reversed(large):
        while left[a]:
            partner = next((b for b in reversed(large) if b <= min(a, capacity - a) and left[b] > (a == b)), None)
            number = left[a] if partner is None else left[a] // 2 if partner == a else min(left[a], left[partner])
            put(a, sequences, number, capacity)
            if partner is not None:
                first, own = take(capacity - a, number)
                put(partner, first, own, capacity - a)
            sequences += number
    for a in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[a]:
            at = bisect_left(sizes, a)
            if at < len(sizes):
                free = sizes[at]
                put(a, *take(free, left[a]), free)
            else:
                # New sequences, each filled with as many of these items as it holds.
                number = -(-left[a] // (capacity // a))
                put(a, sequences, number, capacity)
                sequences += number
    return places


def _place(batches: Iterator[pa.RecordBatch], places: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rank, length = batch.column("rank").to_numpy() + batch.column("before").to_numpy(), batch.column("length").to_numpy()
        sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
        for n in np.unique(length):
            own = np.flatnonzero(length == n)
            table = places[int(n)]
            row = table[np.searchsorted(table[:, 0], rank[own], "right") - 1]
            sequence[own], offset[own] = row[:, 1] + rank[own] - row[:, 0], row[:, 2]
        keep = ["doc_id", "piece", "start", "length", "ids_crc32"]
        yield pa.RecordBatch.from_pydict({k: batch.column(k) for k in keep} | {"sequence_id": pa.array(sequence), "offset": pa.array(offset)})


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document, with its sequence and its place there.

    A document is the ids of its whole text and a closing id 0, so a null or
    empty text is that id alone; documents longer than ``capacity`` are cut.
    ``tokenizer_json`` is the content of a tokenizer file.  Returns doc_id,
    piece, start, length, ids_crc32, sequence_id, offset.
    """
    plain = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = written(map_arrow(plain, partial(_pieces, tokenizer_json=tokenizer_json, capacity=capacity), PIECES), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places: dict[int, list] = {}
    for length, first, _, sequence, offset in plan(counts, capacity):
        places.setdefault(length, []).append((first, sequence, offset))
    tables = {n: np.array(rows, np.int64) for n, rows in places.items()}
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_arrow(pieces.join(before, ["task", "length"]), partial(_place, places=tables), schema)
