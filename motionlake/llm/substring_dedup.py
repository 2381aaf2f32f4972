"""Remove passages that an earlier document already has, by recompression.

Each text is parsed bottom-up: runs of one word become a symbol, then rounds of
pairing join neighbours whose names fall into a left and a right class.  Names are
hashes of what they stand for, so they are global without any exchange, and equal
passages are parsed alike except near their ends: a symbol also records the words
that its parse depended on, its support.

A window of n words holds the supports of several symbols; of those from the highest
round the one with the least name stands for it.  A window of one or two runs holds no
whole support and is named by its runs as it cuts them.  Windows with equal words choose
equal symbols, so only windows whose symbol occurs in two documents can repeat: those of
one chunk are found by its own symbols, others by one exchange of symbols.  The windows
left are then compared in full, which only verifies what the symbols found.

Texts are dealt into chunks of documents, and names into buckets.  A chunk sends
each name once however often it has it, and gets answers for its own names, so a
passage in a third of all documents costs one entry a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.llm.arrays import bucket_parts, distinct, mixed, powers_to, sequences, slices, text_bytes, words
from motionlake.llm.store import ship_code

WINDOW = 13
ROUNDS = 2
CHUNK_BYTES = 16 << 20

MAIL = "to long, chunk long, names binary, docs binary"
_MAIL = pa.schema([("to", pa.int64()), ("chunk", pa.int64()), ("names", pa.binary()), ("docs", pa.binary())])


@dataclass
class Symbols:
    """Symbols in text order: name, and support as first word and word after the last."""

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray


def parse(name: np.ndarray, wall: np.ndarray, rounds: int = ROUNDS) -> list[Symbols]:
    """The symbols of a row of words, first its runs, then those of each round; ``wall``
    marks places between texts, which join with nothing."""
    first = np.flatnonzero(np.concatenate([[True], (name[1:] != name[:-1]) | wall[1:] | wall[:-1]]))
    end = np.append(first[1:], len(name))
    symbols, walls = mixed(name[first] * np.uint64(31) + (end - first).astype(np.uint64)), wall[first]
    low, high = np.maximum(first - 1, 0), np.minimum(end + 1, len(name))
    found = [Symbols(symbols[~walls], low[~walls], high[~walls])]
    for k in range(rounds):
        left = ((symbols >> np.uint64(k)) & np.uint64(1)).astype(bool) & ~walls
        right = ~left & ~walls
        joined = np.append(left[:-1] & right[1:], False)
        second = np.concatenate([[False], joined[:-1]])
        # A left symbol that stays single depends on its successor, a right one on its predecessor.
        before, after = np.concatenate([low[:1], low[:-1]]), np.append(high[1:], high[-1:])
        new_low = np.where(right & ~second, before, low)
        new_high = np.where(left, after, high)
        follower = np.append(symbols[1:], symbols[-1:])
        symbols = np.where(joined, mixed(symbols * np.uint64(0x9E3779B97F4A7C15) + follower + np.uint64(k + 1)), symbols)
        symbols, walls, low, high = (x[~second] for x in (symbols, walls, new_low, new_high))
        found.append(Symbols(symbols[~walls], low[~walls], high[~walls]))
    return found


@dataclass
class Windows:
    """The windows of some texts: text, first word in the text, name of the whole
    window, and name of the support that stands for it."""

    text: np.ndarray
    place: np.ndarray
    name: np.ndarray
    anchor: np.ndarray


def windows(name: np.ndarray, first: np.ndarray, size: int = WINDOW) -> Windows:
    """The windows of texts given by their words and each text's first word."""
    count = np.diff(first)
    # A wall before each text and after the last.
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(name)) + text + 1
    row, wall = np.zeros(len(name) + len(count) + 1, np.uint64), np.ones(len(name) + len(count) + 1, bool)
    row[at], wall[at] = name, False
    inside = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :]) if len(text) >= size else np.zeros(0, np.int64)
    start, whole = at[inside], sequences(name, size)[inside]
    changes = np.concatenate([[0], np.cumsum(row[1:] != row[:-1])])
    few_runs = changes[start + size - 1] - changes[start] < 2
    anchor, left = np.where(few_runs, whole, np.uint64(0)), np.flatnonzero(~few_runs)
    power, inverse = powers_to(len(row))
    total = np.zeros(len(row) + 1, np.uint64)
    np.cumsum(row * power[: len(row)], out=total[1:])
    for s in reversed(parse(row, wall)):
        a, b = np.searchsorted(s.low, start[left], "left"), np.searchsorted(s.high, start[left] + size, "right")
        holds = b > a
        if holds.any():
            order = (mixed(s.name) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(s.name), dtype=np.uint64)
            bounds = np.stack([a[holds], b[holds]], 1).ravel()
            least = np.minimum.reduceat(np.append(order, np.uint64(2**64 - 1)), bounds)[::2]
            chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
            low, high = s.low[chosen], s.high[chosen]
            anchor[left[holds]] = mixed((total[high] - total[low]) * inverse[low] + (high - low).astype(np.uint64))
        left = left[~holds]
    # Only what a symbol stands for can be found.
    if len(left):
        inside, whole, anchor = (np.delete(x, left) for x in (inside, whole, anchor))
    return Windows(text[inside], inside - first[text[inside]], whole, anchor)


def _by_slice(chunk: pa.Table) -> Iterator[tuple[pa.Array, np.ndarray, Windows]]:
    """(texts, document ids, windows) of a chunk, part by part."""
    text, ids = chunk.column("text").combine_chunks(), chunk.column("doc_id").to_numpy()
    for i, j in slices(text):
        found = words(*text_bytes(text.slice(i, j - i)))
        yield text.slice(i, j - i), ids[i:j], windows(found.name, found.first)


def _firsts(name: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array starts."""
    return np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]])) if len(name) else np.zeros(0, np.int64)


def _least(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct name in order, with its least and its greatest document."""
    name, doc = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(name)
    name, doc = name[order], doc[order]
    first = _firsts(name)
    return (name[first], np.minimum.reduceat(doc, first), np.maximum.reduceat(doc, first)) if len(first) else (name, doc, doc)


def _mail(rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.Table:
    return pa.Table.from_pylist([{"to": t, "chunk": c, "names": n.tobytes(), "docs": d.tobytes()} for t, c, n, d in rows if len(n)], _MAIL)


def _to_buckets(chunk: pa.Table, name: np.ndarray, doc: np.ndarray, buckets: int) -> pa.Table:
    """Names in order, and their documents if any, a row for each bucket."""
    own, cuts = bucket_parts(name, buckets)
    docs = np.split(doc, cuts) if len(doc) else [doc] * len(own)
    number = chunk.column("chunk")[0].as_py()
    return _mail([(k, number, n, d) for k, n, d in zip(own, np.split(name, cuts), docs, strict=False)])


def _read(mail: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The names and documents of all rows."""
    return tuple(np.frombuffer(b"".join(mail.column(k).to_pylist()), t) for k, t in (("names", np.uint64), ("docs", np.int64)))


def _send_anchors(chunk: pa.Table, buckets: int) -> pa.Table:
    """Every anchor of a chunk once."""
    # Neighbouring windows mostly share theirs.
    names = [w.anchor[_firsts(w.anchor)] for _, _, w in _by_slice(chunk)]
    return _to_buckets(chunk, distinct(np.concatenate(names)), np.zeros(0, np.int64), buckets)


def _answers(mail: pa.Table) -> pa.Table:
    """Tell each chunk which of its names another chunk has as well.

    Where documents were sent, only chunks that lack the least one are told, and
    they are told this document.
    """
    name, doc = _read(mail)
    chunk = np.repeat(mail.column("chunk").to_numpy(), [len(x) // 8 for x in mail.column("names").to_pylist()])
    order = np.argsort(name)
    name, chunk = name[order], chunk[order]
    first = _firsts(name)
    size = np.diff(np.append(first, len(name)))
    told = np.repeat(size > 1, size)
    if len(doc):
        doc = doc[order]
        least = np.repeat(np.minimum.reduceat(doc, first), size)
        told, doc = told & (least < doc), least
    told = np.flatnonzero(told)
    told = told[np.argsort(chunk[told], kind="stable")]
    parts = np.split(told, np.flatnonzero(np.diff(chunk[told])) + 1)
    return _mail([(int(chunk[k[0]]), -1, name[k], doc[k] if len(doc) else doc) for k in parts if len(k)])


def _repeated(found: list[tuple[np.ndarray, Windows]], elsewhere: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Names and documents of the windows whose symbol occurs in two documents of a chunk
    or ``elsewhere``."""
    name, least, most = _least([(w.anchor, doc) for doc, w in found])
    shared = np.union1d(name[least < most], elsewhere)
    kept = [np.isin(w.anchor, shared) for _, w in found]
    return [(w.name[k], doc[k]) for (doc, w), k in zip(found, kept, strict=True)]


def _send_windows(chunk: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    """Every window whose anchor occurs in two documents, once with its least document."""
    found = [(ids[w.text], w) for _, ids, w in _by_slice(chunk)]
    name, least, _ = _least(_repeated(found, _read(answers)[0]))
    return _to_buckets(chunk, name, least, buckets)


def _removed(chunk: pa.Table, answers: pa.Table, size: int = WINDOW) -> pa.Table:
    """Each document of a chunk without the words of windows that an earlier document has."""
    found = list(_by_slice(chunk))
    within = _repeated([(ids[w.text], w) for _, ids, w in found], np.zeros(0, np.uint64))
    name, least, _ = _least([*within, _read(answers)])
    rows = []
    for text, ids, w in found:
        at = np.minimum(np.searchsorted(name, w.name), max(len(name) - 1, 0))
        gone = np.flatnonzero((name[at] == w.name) & (least[at] < ids[w.text])) if len(name) else at[:0]
        cuts = np.searchsorted(w.text[gone], np.arange(len(ids) + 1))
        for k, (doc, t) in enumerate(zip(ids.tolist(), text.to_pylist(), strict=True)):
            own = (t or "").encode().split()
            places = w.place[gone[cuts[k] : cuts[k + 1]]]
            kept = own
            if len(places):
                covered = np.zeros(len(own) + 1, np.int64)
                np.add.at(covered, places, 1)
                np.add.at(covered, places + size, -1)
                kept = [x for x, c in zip(own, np.cumsum(covered).tolist(), strict=False) if not c]
            rows.append((doc, len(own), len(own) - len(kept), b" ".join(kept).decode()))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document without the passages that a document with a smaller id has.

    Takes doc_id and text.  Each word in a window of 13 words whose sequence also
    starts in a document with a smaller id goes; windows are judged on the texts as
    they came.  Returns doc_id, n_words, n_removed and ``kept_text``, the words left
    joined by one space.  Null and blank texts have no words; rows that repeat a
    doc_id do not count as earlier than one another.
    """
    ship_code(documents.sparkSession.sparkContext)
    plain = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = plain.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    chunks = 1 + size // CHUNK_BYTES
    # All three passes over the texts read one shuffle.
    dealt = plain.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks))).groupBy("chunk")
    anchors = dealt.applyInArrow(lambda chunk: _send_anchors(chunk, chunks), MAIL)
    shared = anchors.groupBy("to").applyInArrow(lambda mail: _answers(mail), MAIL).groupBy("to")
    repeated = dealt.cogroup(shared).applyInArrow(lambda chunk, told: _send_windows(chunk, told, chunks), MAIL)
    earlier = repeated.groupBy("to").applyInArrow(lambda mail: _answers(mail), MAIL).groupBy("to")
    return dealt.cogroup(earlier).applyInArrow(lambda chunk, told: _removed(chunk, told), "doc_id long, n_words long, n_removed long, kept_text string")
