"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and of each ``window`` consecutive
hashes the smallest is kept with its position, the rightmost one where several
are smallest.  Two texts that share a passage of ``gram + window - 1``
characters therefore share a fingerprint entry, and a passage shorter than
``gram`` characters never causes one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motionlake.llm.arrays import mixed, slices
from motionlake.llm.store import map_arrow

GRAM, WINDOW = 16, 32
# Text whose fingerprints are made at once.
SLICE_BYTES = 1 << 20


def fingerprint(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(positions, 32-bit hashes) kept of a text, in order of position.

    A text shorter than ``gram`` characters has one entry for all of it, an
    empty one none.
    """
    code = mixed(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))
    if not len(code):
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    rolled = _rolled(code, min(gram, len(code)), lambda a, b, n: a * np.uint64(pow(0x9E3779B97F4A7C15, n, 2**64)) + b)
    place = np.arange(len(rolled), dtype=np.uint64)
    # Smallest hash first, then the largest position.
    keys = (mixed(rolled) & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - place)
    least = _rolled(keys, min(window, len(keys)), lambda a, b, n: np.minimum(a, b))
    least = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64), (least >> np.uint64(32)).astype(np.uint32)


def _rolled(x: np.ndarray, n: int, join) -> np.ndarray:
    """``join`` over every ``n`` consecutive values, by doubling spans.

    join(a, b, m) combines a left span with a right one of length m.
    """
    out, have, span, width = None, 0, x, 1
    while True:
        if n & width:
            out = span if out is None else join(out[: len(out) - width], span[have:], width)
            have += width
        if have == n:
            return out
        span = join(span[: len(span) - width], span[width:], width)
        width *= 2


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common hashes among all of two fingerprints; 1 for two empty ones."""
    a, b = set(a.tolist()), set(b.tolist())
    return len(a & b) / len(a | b) if a or b else 1.0


def as_text(positions: np.ndarray, hashes: np.ndarray) -> str:
    """A fingerprint as one string: position:hash in hexadecimal, comma-joined."""
    return ",".join(f"{p:x}:{h:x}" for p, h in zip(positions.tolist(), hashes.tolist(), strict=True))


def _compare(batches: Iterator[pa.RecordBatch], keep: tuple[str, ...], text: str, others: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j in slices(batch.column(text), SLICE_BYTES):
            part = batch.slice(i, j - i)
            kept = [fingerprint(x or "") for x in part.column(text).to_pylist()]
            out = {k: part.column(k) for k in keep} | {"fingerprint": pa.array([as_text(*f) for f in kept], pa.string())}
            for name in others:
                other = [fingerprint(x or "") for x in part.column(name).to_pylist()]
                out[f"{name}_fingerprint"] = pa.array([as_text(*f) for f in other], pa.string())
                out[f"{name}_likeness"] = pa.array([likeness(a[1], b[1]) for a, b in zip(kept, other, strict=True)], pa.float64())
            yield pa.RecordBatch.from_pydict(out)


def compare_fingerprints(texts: DataFrame, keep: tuple[str, ...], text: str = "text", others: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint the whole text column ``text`` and compare it with other text columns.

    Returns the columns ``keep``, ``fingerprint``, and for each column of
    ``others`` its ``<name>_fingerprint`` and ``<name>_likeness`` (0 to 1).  A
    null text counts as empty; equal texts have equal fingerprints.
    """
    plain = texts.select(*dict.fromkeys([*keep, text, *others]))
    kinds = ", ".join(f"`{k}` {t}" for k, t in plain.select(*keep).dtypes)
    more = "".join(f", `{n}_fingerprint` string, `{n}_likeness` double" for n in others)
    return map_arrow(plain, partial(_compare, keep=keep, text=text, others=others), f"{kinds}, fingerprint string{more}")
