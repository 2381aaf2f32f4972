"""Language identification by rank-order profiles.

A profile is a list of the commonest letter n-grams (one to three characters,
word edges included) in order of frequency.  A document's own list is compared
with each language's: every n-gram costs the distance between its two ranks, or
the full list length where the language does not have it.  The language with
the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlake.llm.arrays import mixed, slices
from motionlake.llm.sampling import first_by_hash
from motionlake.llm.store import map_arrow

PROFILE_SIZE = 400
UNKNOWN = "und"
_GRAM_BITS = 32
# Texts handled at once, so that text, count and n-gram fit one 64-bit integer.
_MAX_TEXTS = 4096


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram, count) of every distinct n-gram, by text and n-gram.

    N-grams are named by 32-bit hashes.  Text is lower-cased; whatever is no
    letter ends a word.
    """
    lowered = [t.lower() for t in texts]
    code = np.frombuffer(" ".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(t) + 1 for t in lowered])
    code = np.where(_letters()[code], code, 0).astype(np.uint64)
    used = (code > 0) | np.concatenate([[False], code[:-1] > 0])
    code, owner = np.concatenate([[0], code[used]]).astype(np.uint64), np.concatenate([[0], owner[used]]).astype(np.uint64)
    pair = (code[:-1] << np.uint64(21)) | code[1:]
    triple = (pair[:-1] << np.uint64(21)) | code[2:]
    whole = code[1:-1] > 0
    letter = code > 0
    # The summands keep n-grams of different lengths apart.
    grams = np.concatenate([code[letter], pair + np.uint64(0x9E3779B97F4A7C15), triple[whole] + np.uint64(0xC2B2AE3D27D4EB4F)])
    # A word's closing edge belongs to its text, and so does the edge before its first letter.
    owners = np.concatenate([owner[letter], np.where(letter[1:], owner[1:], owner[:-1]), owner[1:-1][whole]])
    key = np.sort((owners << np.uint64(_GRAM_BITS)) | (mixed(grams) >> np.uint64(64 - _GRAM_BITS)))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(key)))
    key = key[first]
    return (key >> np.uint64(_GRAM_BITS)).astype(np.int64), (key & np.uint64((1 << _GRAM_BITS) - 1)).astype(np.int64), count


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for lang in sorted(set(langs)):
            own = batch.filter(pa.array([x == lang for x in langs]))
            for i, j in slices(own.column("text")):
                _, gram, count = gram_counts(["\n".join(x or "" for x in own.column("text").slice(i, j - i).to_pylist())])
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(count)], names=["lang", "gram", "n"])


def language_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, max_documents: int = 3000) -> list[tuple[str, list[int]]]:
    """Each language's commonest n-grams in order, from rows of doc_id, text, lang.

    At most ``max_documents`` a language are read, those with the smallest hashes
    of their ids; rows without a language are ignored.  The result has ``size``
    numbers a language.
    """
    known = labelled.where(F.col("lang").isNotNull())
    chosen = first_by_hash(known, "lang", max_documents)
    sample = known.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = map_arrow(sample, _count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("place", place).where(F.col("place") <= size).collect()
    profiles: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return list(profiles.items())


def out_of_place(texts: list[str], profiles: list[tuple[str, list[int]]], size: int = PROFILE_SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Distance of each text to each profile, 0 to 1, and each text's number of ranked n-grams."""
    text, gram, count = gram_counts(texts)
    # By text, then commonest first, then by name.
    ordered = np.lexsort((gram, -count, text))
    text, gram = text[ordered], gram[ordered]
    rank = np.arange(len(text)) - np.searchsorted(text, np.arange(len(texts)))[text]
    top = rank < size
    text, gram, rank = text[top], gram[top], rank[top]
    ranked = np.bincount(text, minlength=len(texts))
    out = np.empty((len(texts), len(profiles)))
    for k, (_, profile) in enumerate(profiles):
        by_gram = np.argsort(profile)
        sorted_grams = np.array(profile, np.int64)[by_gram]
        at = np.minimum(np.searchsorted(sorted_grams, gram), len(sorted_grams) - 1)
        cost = np.where(sorted_grams[at] == gram, np.abs(by_gram[at] - rank), size)
        out[:, k] = np.bincount(text, cost, minlength=len(texts)) / np.maximum(ranked * size, 1)
    return out, ranked


def _identify(batches: Iterator[pa.RecordBatch], profiles: list[tuple[str, list[int]]], size: int) -> Iterator[pa.RecordBatch]:
    names = np.array([lang for lang, _ in profiles] + [UNKNOWN], object)
    for batch in batches:
        parts = (batch.slice(k, _MAX_TEXTS // 2) for k in range(0, batch.num_rows, _MAX_TEXTS // 2))
        for part, i, j in ((p, *ij) for p in parts for ij in slices(p.column("text"), 1 << 20)):
            part = part.slice(i, j - i)
            best, score = np.full(j - i, len(profiles)), np.zeros(j - i)
            if profiles:
                distance, ranked = out_of_place([x or "" for x in part.column("text").to_pylist()], profiles, size)
                best = np.where(ranked > 0, distance.argmin(1), len(profiles))
                score = np.where(ranked > 0, 1 - distance.min(1), 0.0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])


def identify_languages(documents: DataFrame, profiles: list[tuple[str, list[int]]], size: int = PROFILE_SIZE) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` (one less the distance to the best profile) of every whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is no profile.  Ties go to the first language by name.
    """
    plain = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_arrow(plain, partial(_identify, profiles=profiles, size=size), "doc_id long, lang_pred string, score double")
