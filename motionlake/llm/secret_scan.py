"""Find credentials in text: by known forms, and by the entropy of long strings.

Known forms are assignments to password-like names, cloud access keys and long
hexadecimal runs.  What has no known form is found by sliding a window over
every long run of key characters and taking the Shannon entropy of the window's
characters; random keys stay high where words and identifiers drop.  Each
character class has its own limit, since sixteen hexadecimal digits can never
reach the entropy of base64.  One random window is enough to report the whole
key around it.  An allow-list suppresses strings that are random by nature but
no secrets.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motionlake.llm.arrays import LEADING, slices, text_bytes
from motionlake.llm.store import map_arrow

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 12, 18, 16

WINDOW = 20
# Character classes, smallest first, and the entropy in bits from which a window counts as random.
CLASSES = (
    (re.compile(rb"[0-9]+"), None),
    (re.compile(rb"[0-9a-fA-F]+"), 3.0),
    (re.compile(rb"[a-z]*[0-9][a-z0-9]*|[A-Z]*[0-9][A-Z0-9]*"), 3.5),
    (re.compile(rb"[A-Za-z0-9+/_=-]+"), 3.9),
)
# What separators enclose may be of a smaller class than the string around it.
STRETCH = re.compile(rb"[A-Za-z0-9]{%d,}" % WINDOW)
# Words between separators, at which a key beside them ends.
WORD = re.compile(rb"[+/_=-]?(?<![A-Za-z0-9])[A-Z]?[a-z]{3,}(?:[A-Z][a-z]{2,})*(?![A-Za-z0-9])[+/_=-]?")
# Long strings that are no secrets: words and paths (no digit), UUIDs, documented sample keys.
# Each is matched in one pass, as a string may be as long as a text.
ALLOWED = tuple(
    re.compile(p)
    for p in (
        rb"(?=[A-Za-z/_=+-]*\Z).*?[a-z]{4}.*",
        rb"(?i)[+/_=-]?[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}[+/_=-]?",
        rb"[A-Za-z0-9+/]{30}EXAMPLEKEY",
    )
)
# Parts that are no secrets whatever stands beside them: a date in front, and what is called an example.
ALLOWED_PART = re.compile(rb"^[+/_=-]?\d{4}-\d\d-\d\d[+/_=-]?|[+/_=-]?(?<![A-Za-z0-9])[A-Za-z0-9]*?(?i:example)[A-Za-z0-9]*[+/_=-]?")


def _bytes_in(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_HEX = _bytes_in(b"0123456789abcdef")
_KEY = _bytes_in(b"0123456789+/_=-" + _LETTERS + _LETTERS.upper())

SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def runs(inside: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true bytes within one text, from ``least`` bytes on."""
    padded = np.concatenate([[False], inside, [False]])
    start = np.flatnonzero(padded[1:-1] & ~padded[:-2])
    end = np.flatnonzero(padded[1:-1] & ~padded[2:]) + 1
    cuts = np.unique(at[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    long = end - start >= least
    return start[long], end[long]


def random_parts(candidate: bytes, window: int = WINDOW) -> list[tuple[int, int]]:
    """Where windows of a candidate string reach the entropy limit of its character class.

    The window's character counts and the sum of c*log2(c) change by the one
    character that enters and the one that leaves.
    """
    if any(p.fullmatch(candidate) for p in ALLOWED):
        return []
    limit = next(least for form, least in CLASSES if form.fullmatch(candidate))
    if limit is None or len(candidate) < window:
        return []
    counts, total, found = [0] * 256, 0.0, []
    weight = [0.0, *(c * log2(c) for c in range(1, window + 1))]
    for i, byte in enumerate(candidate):
        counts[byte] += 1
        total += weight[counts[byte]] - weight[counts[byte] - 1]
        if i >= window - 1:
            start = i - window + 1
            if log2(window) - total / window >= limit:
                if found and start <= found[-1][1]:
                    found[-1] = (found[-1][0], i + 1)
                else:
                    found.append((start, i + 1))
            counts[candidate[start]] -= 1
            total += weight[counts[candidate[start]]] - weight[counts[candidate[start]] + 1]
    return found


def scanned_parts(run: bytes) -> list[tuple[int, int]]:
    """What allowed parts leave of a run of key characters."""
    if any(p.fullmatch(run) for p in ALLOWED):
        return []
    allowed = [m.span() for m in ALLOWED_PART.finditer(run)]
    parts = zip([0, *(b for _, b in allowed)], [*(a for a, _ in allowed), len(run)], strict=True)
    return [(a, b) for a, b in parts if b - a >= WINDOW]


def random_keys(candidate: bytes) -> list[tuple[int, int]]:
    """Where a candidate string holds whole random keys.

    A key reaches from its random windows to the next words, or to the ends.
    """
    if any(p.fullmatch(candidate) for p in ALLOWED):
        return []
    parts = random_parts(candidate)
    for m in STRETCH.finditer(candidate):
        if len(m[0]) < len(candidate):
            parts += [(m.start() + a, m.start() + b) for a, b in random_parts(m[0])]
    if not parts:
        return []
    words = [m.span() for m in WORD.finditer(candidate)]
    starts, ends = [a for a, _ in words] + [len(candidate)], [0] + [b for _, b in words]
    keys: list[tuple[int, int]] = []
    for a, b in sorted(parts):
        a, b = ends[bisect_right(ends, a) - 1], starts[bisect_left(starts, b)]
        if keys and a < keys[-1][1]:
            keys[-1] = (keys[-1][0], max(b, keys[-1][1]))
        else:
            keys.append((a, b))
    return keys


def _found(data: np.ndarray, at: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, kind, end) in bytes of every secret of the texts, in order."""
    whole = data.tobytes()
    found = [(a, 2, b) for a, b in zip(*(x.tolist() for x in runs(_HEX[data], at, MIN_HEX)), strict=True)]
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(whole, a, b) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(whole, a, b) if m.end() - m.start() >= MIN_ACCESS]
    rest = _KEY[data]
    for a, _, b in found:
        rest[a:b] = False
    for a, b in zip(*(x.tolist() for x in runs(rest, at, WINDOW)), strict=True):
        found += [(a + i + x, 3, a + i + y) for i, j in scanned_parts(whole[a:b]) for x, y in random_keys(whole[a + i : a + j])]
    return sorted(found)


def _replaced(text: bytes, spans: list[tuple[int, int]], mark: bytes) -> str:
    out, done = [], 0
    for a, b in spans:
        if a >= done:
            out += [text[done:a], mark]
        done = max(done, b)
    return b"".join([*out, text[done:]]).decode()


def _scan(batches: Iterator[pa.RecordBatch], keep: tuple[str, ...], mark: str | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j in slices(batch.column("text")):
            part = batch.slice(i, j - i)
            data, at = text_bytes(part.column("text"))
            found = _found(data, at)
            points = np.zeros(len(data) + 1, np.int64)
            np.cumsum(LEADING[data], out=points[1:])
            spans: list[list[dict]] = [[] for _ in range(j - i)]
            cuts: dict[int, list[tuple[int, int]]] = {}
            texts = np.searchsorted(at, [x[0] for x in found], "right") - 1
            for t, (a, kind, b) in zip(texts.tolist(), found, strict=True):
                spans[t].append({"kind": KINDS[kind], "start": int(points[a] - points[at[t]]), "end": int(points[b] - points[at[t]])})
                cuts.setdefault(t, []).append((a - int(at[t]), b - int(at[t])))
            columns = {k: part.column(k) for k in keep}
            if mark is not None and cuts:
                text = columns["text"].to_pylist()
                for t, own in cuts.items():
                    text[t] = _replaced(data[at[t] : at[t + 1]].tobytes(), own, mark.encode())
                columns["text"] = pa.array(text, pa.string())
            yield pa.RecordBatch.from_pydict(columns | {"secrets": pa.array(spans, _SPANS)})


def secret_spans(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``secrets``, the spans found in every whole text.

    Spans have a kind and code-point offsets (end exclusive), ordered by start,
    then kind.  Entropy spans are sought in what known forms leave of a string.  A
    null or empty text has no spans; repeated rows are scanned one by one.
    """
    return _scanned(documents, keep, None)


def redact_secrets(documents: DataFrame, keep: tuple[str, ...], mark: str = "[SECRET]") -> DataFrame:
    """The columns ``keep``, which include text, with every secret in it replaced
    by ``mark``, and ``secrets`` as found before.  Overlapping secrets get one mark."""
    return _scanned(documents, keep, mark)


def _scanned(documents: DataFrame, keep: tuple[str, ...], mark: str | None) -> DataFrame:
    plain = documents.select(*dict.fromkeys([*keep, "text"]))
    kinds = ", ".join(f"`{k}` {t}" for k, t in plain.select(*keep).dtypes)
    return map_arrow(plain, partial(_scan, keep=keep, mark=mark), f"{kinds}, secrets {SPANS}")
