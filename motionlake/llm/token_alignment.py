"""Align the tokens of two tokenizers, and count which ids mean the same text.

Both tokenizers cut a text at byte offsets; offsets that they share cut it into
groups, and every token of one tokenizer in a group is linked with every token of
the other.  For each pair of ids an inverted index holds the documents that link it,
as a compressed bitmap, and how often they do, as further bitmaps: the k-th of these
planes has the documents whose number of links beyond the first has bit k.  Bitmaps of
the words that hold a pair are OR-merged, and their population counts, summed over all
slices of the corpus, tell how many documents link a pair.  The same postings then
carry these counts back to the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from motionlake.llm.arrays import slices, text_bytes
from motionlake.llm.store import map_arrow, ship_code, written

# White space as tokenizers see it; Python counts four more control characters.
_GAP, _INK = "[^\\S\\x1c-\\x1f]", "[\\S\\x1c-\\x1f]"
_CACHE_WORDS = 400_000
# Text and documents whose postings share one slice.
SLICE_BYTES, SLICE_DOCUMENTS = 6 << 20, 1 << 16
# Larger groups are linked by their distinct ids, as their pairs may be too many to list.
_LISTED_LINKS = 4096
_ID_BITS = 24

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_FOUND = pa.schema(
    [("slice", pa.int64()), ("position", pa.int32()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("groups", pa.string())]
    + [("pair", pa.int64()), ("plane", pa.int8()), ("dense", pa.bool_()), ("n_docs", pa.int64()), ("docs", pa.binary())]
)
_SCHEMA = "slice long, position int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pair long, plane byte, dense boolean, n_docs long, docs binary"


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    ones for themselves, the others for characters from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(size.sum())


class Aligner:
    """Groups and links of words, each word looked at once."""

    def __init__(self, a_json: str, b_model: bytes):
        self.a, self.b = Tokenizer.from_str(a_json), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True
        byte = _byte_of()
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in tokens]
        pieces = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        # White space and the word after it.  White space that a piece joins to the word before it, as
        # some do with a carriage return, doesn't end the word.
        joined = {c for i in pieces for c in re.findall(f"(?<={_INK}){_GAP}", self.b.id_to_piece(i).replace("▁", " "))}
        more = f"(?:[{re.escape(''.join(sorted(joined)))}]{_GAP}*{_INK}*)*" if joined else ""
        self.word = re.compile(f"{_GAP}*{_INK}+{more}|{_GAP}+")
        self.a_size, self.b_size = (np.array([len(x) for x in own], np.int64) for own in (self.a_bytes, self.b_bytes))
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, len(_COUNTS)), np.int64)
        self.pair, self.times, self.first = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a text that begins with white space; null if the tokens don't spell it."""
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        # The second tokenizer puts a space in front; behind a letter, white space stays as it is.
        b = self.b.encode(f"a{text}", num_threads=1)
        plain = text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != plain or b"".join(map(self.b_bytes.__getitem__, b)) != b" a" + plain or self.b_size[b[0]] != 2:
            return None
        return np.array(a, np.int64), np.array(b[1:], np.int64)

    def _add(self, texts: list[str], tokens: tuple[np.ndarray, np.ndarray] | None) -> None:
        """Store the groups of texts from the tokens of all of them in a row."""
        a, b = tokens or (np.zeros(0, np.int64), np.zeros(0, np.int64))
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        text_end = np.cumsum([len(t.encode()) for t in texts]) if tokens else np.zeros(len(texts), np.int64)
        cut = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(cut, a_end), np.searchsorted(cut, b_end)
        n_a, n_b = np.bincount(a_group, minlength=len(cut)), np.bincount(b_group, minlength=len(cut))
        last = np.searchsorted(cut, text_end, "right")
        a_last, b_last = np.searchsorted(a_end, text_end, "right"), np.searchsorted(b_end, text_end, "right")
        total = np.concatenate([[0], np.cumsum(n_a * n_b)])
        counts = np.stack([a_last, b_last, last, total[last]], 1)
        self.counts = np.concatenate([self.counts, np.diff(counts, axis=0, prepend=0)])

        # Links: each first token with all second ones of its group.
        group = np.flatnonzero(n_a * n_b <= _LISTED_LINKS)
        own = np.flatnonzero(np.isin(a_group, group)) if len(group) < len(cut) else np.arange(len(a))
        b_first = np.cumsum(n_b) - n_b
        size = n_b[a_group[own]]
        pair = (np.repeat(a[own], size) << _ID_BITS) | b[_ranges(b_first[a_group[own]], size)]
        times, where = np.ones(len(pair), np.int64), np.repeat(a_group[own], size)
        for g in np.flatnonzero(n_a * n_b > _LISTED_LINKS):
            (x, nx), (y, ny) = (np.unique(ids[of == g], return_counts=True) for ids, of in ((a, a_group), (b, b_group)))
            pair = np.concatenate([pair, ((x[:, None] << _ID_BITS) | y).ravel()])
            times = np.concatenate([times, (nx[:, None] * ny).ravel()])
            where = np.concatenate([where, np.full(len(x) * len(y), g)])
        order = np.argsort(where, kind="stable")
        self.first = np.concatenate([self.first, len(self.pair) + np.searchsorted(where[order], last)])
        self.pair, self.times = np.concatenate([self.pair, pair[order]]), np.concatenate([self.times, times[order]])

        # a1,a2|b1;a3|b2,b3: what follows each id depends on whether it closes its side of the group.
        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        closes = np.append(side[1:] != side[:-1], True) if len(side) else np.zeros(0, bool)
        mark = np.where(closes, np.where(side % 2 == 0, "|", ";"), ",")
        said = [f"{i}{m}" for i, m in zip(np.concatenate([a, b])[order].tolist(), mark.tolist(), strict=True)]
        ends = (a_last + b_last).tolist()
        self.groups += ["".join(said[i:j]) for i, j in zip([0, *ends], ends, strict=False)]

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The stored numbers of all texts' words in a row, and each text's number of words."""
        if len(self.groups) > _CACHE_WORDS:
            self.clear()
        split = [self.word.findall(f" {t}") if t else [] for t in texts]
        new = list(set().union(*split).difference(self.number))
        for i in range(0, len(new), 20_000):
            part = new[i : i + 20_000]
            inked = [w for w in part if not w[-1].isspace() or w[-1] in "\x1c\x1d\x1e\x1f"]
            tokens = self._tokens("".join(inked)) if inked else None
            together = inked if tokens else []
            self.number.update(zip(together, range(len(self.groups), len(self.groups) + len(together)), strict=True))
            if together:
                self._add(together, tokens)
            for w in part if not together else [w for w in part if w not in self.number]:
                # They end in white space, which the next word would change, or one of them is not spelled by its tokens.
                tokens = self._tokens(w)
                self.number[w] = len(self.groups) if tokens else -1
                if tokens:
                    self._add([w], tokens)
        size = np.array([len(own) for own in split], np.int64)
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64, size.sum())
        if -1 not in numbers:
            return numbers, size
        parts = np.split(numbers, np.cumsum(size)[:-1])
        for k in [k for k, own in enumerate(parts) if -1 in own]:  # a text has tokens only if they spell all of it
            parts[k] = np.array([len(self.groups)])
            self._add([f" {texts[k]}"], self._tokens(f" {texts[k]}"))
        return np.concatenate(parts), np.array([len(own) for own in parts], np.int64)


@lru_cache(1)
def _aligner(a_json: str, b_model: bytes) -> Aligner:
    """One for each Python worker, whose later tasks find the words of earlier ones."""
    return Aligner(a_json, b_model)


def _bitmaps(pair: np.ndarray, doc: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """(pair, dense, population count, bitmap) from postings in order of pair and document.

    A sparse bitmap lists its documents in two bytes each, a dense one has a bit for every document.
    """
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(pair) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(pair)))
    dense = count * 16 > n_docs
    offset = np.concatenate([[0], np.cumsum(np.where(dense, -(-n_docs // 8), 2 * count))])
    out = np.zeros(offset[-1], np.uint8)
    listed = ~np.repeat(dense, count)
    at = (np.repeat(offset[:-1] - 2 * first, count) + 2 * np.arange(len(pair)))[listed]
    out[at], out[at + 1] = doc[listed] & 255, doc[listed] >> 8
    bits = doc[~listed]
    np.bitwise_or.at(out, np.repeat(offset[:-1], count)[~listed] + (bits >> 3), (1 << (bits & 7)).astype(np.uint8))
    return pair[first], dense, count, pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offset.astype(np.int32)), pa.py_buffer(out)])


def _postings(found: list[tuple[np.ndarray, ...]], n_docs: int, number: int) -> Iterator[pa.RecordBatch]:
    pair, doc, times = (np.concatenate(x) for x in zip(*found, strict=True))
    key = (pair.astype(np.uint64) << np.uint64(16)) | doc.astype(np.uint64)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    more = np.add.reduceat(times[order], first) - 1 if len(first) else np.zeros(0, np.int64)
    pair, doc = (key[first] >> np.uint64(16)).astype(np.int64), (key[first] & np.uint64(0xFFFF)).astype(np.int64)
    for plane in range(1 + int(more.max(initial=0)).bit_length()):
        own = slice(None) if not plane else (more >> (plane - 1)) & 1 == 1
        pairs, dense, count, docs = _bitmaps(pair[own], doc[own], n_docs)
        n = len(pairs)
        columns = {"slice": np.full(n, number), "pair": pairs, "plane": np.full(n, plane, np.int8), "dense": dense, "n_docs": count, "docs": docs}
        yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _FOUND], schema=_FOUND)


def _align(batches: Iterator[pa.RecordBatch], a_json: str, b_model: bytes, digest: bool, most: int) -> Iterator[pa.RecordBatch]:
    aligner, number = _aligner(a_json, b_model), TaskContext.get().partitionId() << 32
    found, n_docs, n_bytes = [], 0, 0
    for batch in batches:
        parts = (batch.slice(k, most) for k in range(0, batch.num_rows, most))
        for part, i, j in ((p, *ij) for p in parts for ij in slices(p.column("text"), 1 << 20)):
            part = part.slice(i, j - i)
            texts = [t or "" for t in part.column("text").to_pylist()]
            if found and (n_bytes > SLICE_BYTES or n_docs + len(texts) > most):
                yield from _postings(found, n_docs, number)
                found, n_docs, n_bytes, number = [], 0, 0, number + 1
            words, size = aligner.words(texts)
            doc = np.repeat(np.arange(len(texts)), size)
            total = np.concatenate([np.zeros((1, len(_COUNTS)), np.int64), np.cumsum(aligner.counts[words], 0)])
            end = np.cumsum(size)
            counts = total[end] - total[end - size]
            said = ["".join(map(aligner.groups.__getitem__, words[b - n : b].tolist()))[:-1] for b, n in zip(end.tolist(), size.tolist(), strict=True)]
            if digest:
                said = [sha256(s.encode()).hexdigest() if s else "" for s in said]
            columns = {"slice": np.full(len(texts), number), "position": n_docs + np.arange(len(texts)), "doc_id": part.column("doc_id"), "groups": said}
            columns |= dict(zip(_COUNTS, counts.T, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(texts), f.type) for f in _FOUND], schema=_FOUND)

            key, times = np.unique((doc << 32) | words, return_counts=True)
            doc, words = key >> 32, key & 0xFFFFFFFF
            own = aligner.first[words + 1] - aligner.first[words]
            links = _ranges(aligner.first[words], own)
            found.append((aligner.pair[links], np.repeat(n_docs + doc, own), aligner.times[links] * np.repeat(times, own)))
            n_docs, n_bytes = n_docs + len(texts), n_bytes + len(text_bytes(part.column("text"))[0])
    if found:
        yield from _postings(found, n_docs, number)


def _scored(docs: pa.Table, postings: pa.Table) -> pa.Table:
    """What the postings of a slice return to its documents: the counts of their links."""
    n = docs.num_rows
    sums = np.zeros((2, n), np.int64)
    for part in postings.to_batches():
        weight = 1 << np.maximum(part.column("plane").to_numpy().astype(np.int64) - 1, 0)
        weights = np.stack([weight * part.column("count").to_numpy(), weight * part.column("best").to_numpy(zero_copy_only=False)])
        dense = part.column("dense").to_numpy(zero_copy_only=False)
        data, at = text_bytes(part.column("docs").filter(pa.array(~dense)))
        listed = data.view("<u2") if len(data) else np.zeros(0, np.uint16)
        for k in range(2):
            np.add.at(sums[k], listed, np.repeat(weights[k][~dense], np.diff(at) // 2))
        for row, bits in zip(np.flatnonzero(dense), part.column("docs").filter(pa.array(dense)).to_pylist(), strict=True):
            own = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")[:n])
            sums[:, own] += weights[:, row, None]
    position = docs.column("position").to_numpy()
    return docs.drop_columns(["slice", "position"]).append_column("n_best", pa.array(sums[1][position])).append_column("count_sum", pa.array(sums[0][position]))


def align_tokens(documents: DataFrame, a_json: str, b_model: bytes, digest: bool = False) -> tuple[DataFrame, DataFrame]:
    """Alignments of every whole text, and the pairs of ids that they link.

    ``a_json`` is the file of a byte-level tokenizer, which gets each text behind a space,
    ``b_model`` a sentencepiece model, which adds the space itself.

    Documents: doc_id, n_a and n_b (tokens), n_groups, n_links, groups, n_best (links whose
    count is the highest of their first id, ties included) and count_sum (over all links).
    ``groups`` reads ``a1,a2|b1;a3|b2,b3``; it is about three times as long as the text, so
    ``digest`` keeps its SHA-256 instead.  Texts that are null, empty or not spelled by both
    tokenizers' tokens have no tokens: zeros and an empty string.  Repeated rows count as
    documents of their own, and an empty table gives empty results.

    Pairs: a_id, b_id, n_docs (documents that link them), n_links and best.
    """
    plain = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = written(map_arrow(plain, partial(_align, a_json=a_json, b_model=b_model, digest=digest, most=SLICE_DOCUMENTS), _SCHEMA), "alignments")
    postings = found.where("pair is not null").select(F.col("slice").alias("of"), "pair", "plane", "dense", "n_docs", "docs")
    weight = F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    counted = postings.groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, F.col("n_docs"))).alias("count"), F.sum(F.col("n_docs") * weight).alias("n_links"))
    a_id = F.shiftright("pair", _ID_BITS)
    best = F.col("count") == F.max("count").over(Window.partitionBy("a_id"))
    pairs = written(counted.withColumn("a_id", a_id).withColumn("best", best), "alignment-pairs")

    returned = postings.drop("n_docs").join(pairs.select("pair", "count", "best"), "pair").drop("pair")
    docs = found.where("position is not null").select("slice", "position", "doc_id", *_COUNTS, "groups")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    ship_code(documents.sparkSession.sparkContext)
    scored = docs.groupBy("slice").cogroup(returned.groupBy("of")).applyInArrow(_scored, schema)
    b_id = F.col("pair").bitwiseAND((1 << _ID_BITS) - 1)
    return scored, pairs.select("a_id", b_id.alias("b_id"), F.col("count").alias("n_docs"), "n_links", "best")
