"""Words of Arrow text columns as numpy arrays.

A word is a run of bytes without ASCII white space (space, tab to carriage
return).  Words are named by 64-bit hashes that depend on their bytes alone, so
equal words have equal names in every task, and word sequences are compared as
integer arrays instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Bytes that begin a code point in UTF-8.
LEADING = (np.arange(256) & 0xC0) != 0x80

_BYTE = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 18
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to exponent n."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of several texts, text after text."""

    name: np.ndarray  #: uint64, the words' hashes
    first: np.ndarray  #: int64, position of each text's first word, and the number of words
    start: np.ndarray  #: int64, byte at which each word starts
    end: np.ndarray  #: int64, byte after each word
    beginning: np.ndarray  #: uint64, a row for each requested length: hashes of the words' first bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(at) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(column: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text each, one row at least."""
    n = len(column)
    if not n:
        return
    _, at = text_bytes(column)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def words(data: np.ndarray, at: np.ndarray, fold_case: bool = False, space: np.ndarray = SPACE, cuts: np.ndarray | None = None, beginnings: tuple[int, ...] = ()) -> Words:
    """The words of texts given by their bytes and offsets.

    fold_case: A-Z count as a-z.  space: which bytes separate words.  cuts: bytes
    at which a new word starts although no separator stands before them.
    beginnings: numbers of first bytes of the words to hash as well.
    Long inputs are hashed in segments cut at separators, so memory beyond the
    result stays the same however long a text is.
    """
    values = _BYTE_FOLDED if fold_case else _BYTE
    names, starts, ends = [], [], []
    begun: list[list[np.ndarray]] = [[] for _ in beginnings]
    breaks = at[:-1] if cuts is None else np.union1d(at[:-1], cuts)
    a = 0
    while a < len(data):
        b = min(a + _SEGMENT, len(data))
        while b < len(data) and not space[data[b]]:
            more = np.flatnonzero(space[data[b : b + _SEGMENT]])
            b = b + int(more[0]) if len(more) else min(b + _SEGMENT, len(data))
        part = data[a:b]
        gap = space[part]
        begin, stop = ~gap, ~gap
        begin[1:] &= gap[:-1]
        stop[:-1] &= gap[1:]
        own = breaks[np.searchsorted(breaks, a) : np.searchsorted(breaks, b)] - a
        begin[own] = ~gap[own]
        own = own[own > 0]
        stop[own - 1] = ~gap[own - 1]
        i, j = np.flatnonzero(begin), np.flatnonzero(stop) + 1
        if len(i):
            power, inverse = powers_to(max(_SEGMENT, len(part)))
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * power[: len(part)], out=total[1:])
            names.append(mixed((total[j] - total[i]) * inverse[i] + (j - i).astype(np.uint64)))
            for rows, n in zip(begun, beginnings, strict=True):
                rows.append(mixed((total[np.minimum(i + n, j)] - total[i]) * inverse[i] + np.uint64(n << 32)))
            starts.append(i + a)
            ends.append(j + a)
        a = b
    empty = np.zeros(0, np.int64)
    start = np.concatenate(starts) if starts else empty
    return Words(
        np.concatenate(names) if names else np.zeros(0, np.uint64),
        np.searchsorted(start, at).astype(np.int64),
        start,
        np.concatenate(ends) if ends else empty,
        np.array([np.concatenate(rows) for rows in begun]) if ends and begun else np.zeros((len(beginnings), 0), np.uint64),
    )


def sequences(name: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive names, in order; empty if there are fewer."""
    m = len(name) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    out = name[:m].copy()
    for k in range(1, n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += name[k : m + k]
    return mixed(out)


def within_text(text: np.ndarray, n: int) -> np.ndarray:
    """Which of the ``n``-word sequences lie in one text; ``text``: each word's text."""
    m = len(text) - n + 1
    return text[:m] == text[n - 1 :] if m > 0 else np.zeros(0, bool)


def bucket_parts(name: np.ndarray, buckets: int) -> tuple[list[int], np.ndarray]:
    """The buckets that sorted names fall into, and where each but the first starts."""
    bucket = ((name >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.flatnonzero(bucket[1:] != bucket[:-1]) + 1
    return bucket[np.concatenate([[0], cuts])].tolist() if len(name) else [], cuts


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting, which suits many distinct integers."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x
