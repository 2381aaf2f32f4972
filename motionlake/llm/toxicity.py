"""Toxicity scores from a linear model over hashed word n-grams and skip-grams.

The model is a logistic regression trained with FTRL-proximal: every coordinate
has its own learning rate, and the L1 term keeps the weight of uninformative
features at exactly zero.  What is left is a few thousand (bucket, weight)
pairs, small enough to send to every task whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.llm.arrays import SPACE, distinct, mixed, sequences, slices, text_bytes, words
from motionlake.llm.sampling import first_by_hash
from motionlake.llm.store import map_arrow

# Words end at white space and at ASCII punctuation, so "idiot." is "idiot".
BREAKS = SPACE | np.isin(np.arange(256), list(b"""!"#$%&()*+,./:;<=>?@[]^_`{|}~-"""))
# Words also count by their first bytes: inflected languages have many forms of one insult.
STEMS = (4, 5, 6)
# Text handled at once; its features take many times as much memory.
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class Settings:
    """Training settings.

    buckets: size of the hashed feature space, and bound on the model's size.
    max_toxic, max_clean: documents of each label used for training at most; those
    with the smallest hashes of their ids are taken.
    max_bytes: size of these documents' features at most, in the order of training.
    """

    buckets: int = 1 << 20
    max_toxic: int = 5000
    max_clean: int = 15000
    max_bytes: int = 256 << 20
    epochs: int = 4
    alpha: float = 0.8
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 1.0


def features(data: np.ndarray, at: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every word, its stems, word pair and pair that skips one word."""
    found = words(data, at, fold_case=True, space=BREAKS, beginnings=STEMS)
    name, text = found.name, found.text
    pair, skip = sequences(name, 2), mixed(name[:-2] * np.uint64(3) + name[2:])
    same2, same3 = text[:-1] == text[1:], text[:-2] == text[2:]
    longer = [found.end - found.start > n for n in STEMS]
    owner = np.concatenate([text, text[:-1][same2], text[:-2][same3], *(text[x] for x in longer)])
    stems = [h[x] for h, x in zip(found.beginning, longer, strict=True)]
    return owner, (np.concatenate([name, pair[same2], skip[same3], *stems]) & np.uint64(buckets - 1)).astype(np.int64)


def _features(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j in slices(batch.column("text"), SLICE_BYTES):
            part = batch.slice(i, j - i)
            owner, bucket = features(*text_bytes(part.column("text")), buckets)
            both = distinct(owner * buckets + bucket)
            cuts = np.searchsorted(both, np.arange(j - i + 1) * buckets)
            own = (both % buckets).astype(np.int32)
            blobs = [own[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            order = (mixed(part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64).astype(np.uint64)) >> np.uint64(1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(order), part.column("label"), pa.array(blobs, pa.binary())], names=["place", "label", "features"])


def ftrl(examples: list[tuple[np.ndarray, int]], s: Settings) -> np.ndarray:
    """Weights after training on (distinct buckets, label) examples in order; the last weight is the bias."""
    z, n = np.zeros(s.buckets + 1), np.zeros(s.buckets + 1)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return -np.sign(zi) * np.maximum(np.abs(zi) - s.l1, 0) / ((s.beta + np.sqrt(ni)) / s.alpha + s.l2)

    for _ in range(s.epochs):
        for own, label in examples:
            i = np.append(own, s.buckets)
            zi, ni = z[i], n[i]
            w = weights(zi, ni)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            more = ni + error * error
            z[i] = zi + error - (np.sqrt(more) - np.sqrt(ni)) / s.alpha * w
            n[i] = more
    return weights(z, n)


def _first_rows(rows: list[tuple[int, int, bytes]], most: int) -> tuple[list[tuple[int, int, bytes]], int]:
    """Rows in order of their places, as many as fit into ``most`` bytes of features, and their size."""
    rows = sorted(rows, key=lambda r: r[0])
    total = np.cumsum([len(r[2]) for r in rows])
    n = int(np.searchsorted(total, most, "right"))
    return rows[:n], int(total[n - 1]) if n else 0


def _train(batches: Iterator[pa.RecordBatch], s: Settings) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        new = list(zip(*(batch.column(k).to_pylist() for k in ("place", "label", "features")), strict=True))
        rows, size = rows + new, size + sum(len(own) for _, _, own in new)
        if size > 2 * s.max_bytes:
            rows, size = _first_rows(rows, s.max_bytes)
    examples = [(np.frombuffer(own, np.int32), label) for _, label, own in _first_rows(rows, s.max_bytes)[0]]
    weights = ftrl(examples, s)
    own = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(weights[own])], names=["bucket", "weight"])


def train(labelled: DataFrame, settings: Settings = Settings()) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on rows of doc_id, text, label (0 or 1) and return (buckets, weights).

    The sample is bounded by ``settings``, in rows and in bytes of features, so
    it fits one task; rows without a label are ignored.  Without any labelled row the model is empty.
    """
    s = settings
    chosen = first_by_hash(labelled.where(F.col("label").isin(0, 1)), "label", {1: s.max_toxic, 0: s.max_clean})
    sample = labelled.where(F.col("label").isin(0, 1)).join(F.broadcast(chosen), "doc_id", "left_semi")
    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("label").cast("int")]
    found = map_arrow(sample.select(*columns), partial(_features, buckets=s.buckets), "place long, label int, features binary")
    model = map_arrow(found.repartition(1), partial(_train, s=s), "bucket long, weight double").toPandas()
    return model["bucket"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)


def _score(batches: Iterator[pa.RecordBatch], keep: tuple[str, ...], model, buckets: int) -> Iterator[pa.RecordBatch]:
    own, weight = model.value
    table = np.zeros(buckets + 1, np.float32)
    table[own] = weight
    for batch in batches:
        for i, j in slices(batch.column("text"), SLICE_BYTES):
            part = batch.slice(i, j - i)
            owner, bucket = features(*text_bytes(part.column("text")), buckets)
            counts = np.flatnonzero(table[bucket])
            both = distinct(owner[counts] * buckets + bucket[counts])
            total = np.bincount(both // buckets, table[both % buckets], minlength=j - i) + table[buckets]
            score = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_pydict({k: part.column(k) for k in keep} | {"toxicity": pa.array(score, pa.float64())})


def toxicity_scores(documents: DataFrame, model: tuple[np.ndarray, np.ndarray], keep: tuple[str, ...] = ("doc_id",), buckets: int = Settings.buckets) -> DataFrame:
    """The columns ``keep`` and ``toxicity``, the chance that a whole text is toxic.

    Every feature counts once however often it occurs.  A null or empty text gets
    the score of a text without known features; repeated rows are scored alike.
    """
    plain = documents.select(*dict.fromkeys([*keep, "text"]))
    kinds = ", ".join(f"`{k}` {t}" for k, t in plain.select(*keep).dtypes)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_arrow(plain, partial(_score, keep=keep, model=shared, buckets=buckets), f"{kinds}, toxicity double")
