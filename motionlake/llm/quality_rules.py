"""Quality rules whose limits follow each language and source.

Fixed cut-offs that suit one language or site reject good text of another.
Here every document is measured, the measures of each (language, source) group
are summed up in mergeable quantile sketches, and the limits are read from the
sketches: a document fails if it lies far outside the middle half of its group.
Groups with few documents use the merged sketches of their language, and
languages with few documents those of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlake.llm.arrays import LEADING, SPACE, mixed, sequences, slices, text_bytes, within_text, words
from motionlake.llm.store import map_arrow, written

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 5

MEASURES = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Rule:
    """A measure and how far beyond its group's quartiles it may lie.

    The limits are the quartiles plus and minus ``reach`` times the distance of
    the quartiles, which counts as ``least`` at least, so that a group of nearly
    equal documents rejects none of them for a trifle.
    """

    name: str
    value: Column
    least: float
    low: bool = False


def rules() -> tuple[Rule, ...]:
    words_ = F.col("n_words")
    return (
        Rule("word_length", F.try_divide("word_chars", words_), 1.0, low=True),
        Rule("symbols_per_word", F.try_divide("n_symbols", words_), 0.05),
        Rule("dup_line_share", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.1),
        Rule("repeat_word_share", F.try_divide("n_repeat_words", words_), 0.05),
    )


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[at])


def repeated_words(name: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text the words that lie in a five-word window found twice or more in it."""
    inside = np.flatnonzero(within_text(text, WINDOW))
    keys = mixed(sequences(name, WINDOW)[inside] + mixed(text[inside].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    covered = np.zeros(len(name), bool)
    for part in (order[1:][same], order[:-1][same]):
        for k in range(WINDOW):
            covered[inside[part] + k] = True
    return np.bincount(text[covered], minlength=n_texts)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j in slices(batch.column("text")):
            part = batch.slice(i, j - i)
            data, at = text_bytes(part.column("text"))
            found = words(data, at)
            lines, repeats = [], []
            whole = data.tobytes()
            for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                own = [x for x in whole[a:b].split(b"\n") if x and not x.isspace()]
                lines.append(len(own))
                repeats.append(len(own) - len(set(own)))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("lang"),
                    part.column("source"),
                    pa.array(found.counts),
                    pa.array(_per_text(LEADING[data] & ~SPACE[data], at)),
                    pa.array(_per_text(SYMBOLS[data], at)),
                    pa.array(lines, pa.int64()),
                    pa.array(repeats, pa.int64()),
                    pa.array(repeated_words(found.name, found.text, j - i)),
                ],
                names=["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"],
            )


def measures(documents: DataFrame) -> DataFrame:
    """Counts of every whole text: words, their characters, symbols, lines with a
    word, lines equal to an earlier one, words in repeated five-word windows.
    A null or empty text has zero of each."""
    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"), F.col("source").cast("string")]
    return map_arrow(documents.select(*columns), _measure, MEASURES)


def base_failed(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def group_sketches(measured: DataFrame, accuracy: int = 200) -> DataFrame:
    """One quantile sketch of each rule's measure per (lang, source), and the number of documents.

    Sketches are merged within tasks before the shuffle, so a source with a
    third of all documents costs one row a task like any other.
    """
    sketches = [F.kll_sketch_agg_double(r.value.cast("double"), F.lit(accuracy)).alias(r.name) for r in rules()]
    return measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches)


def level_sketches(sketches: DataFrame) -> DataFrame:
    """The groups' sketches merged for each level: 0 the group, 1 its language, 2 the corpus."""
    null = F.lit(None).cast("string")
    keys = [("lang", "source"), ("lang", null), (null, null)]
    levels = F.array(*(F.struct(F.lit(k).alias("level"), F.col(a).alias("lang") if isinstance(a, str) else a.alias("lang"), F.col(b).alias("source") if isinstance(b, str) else b.alias("source")) for k, (a, b) in enumerate(keys)))
    names = [r.name for r in rules()]
    rows = sketches.select(F.explode(levels).alias("key"), "n", *names)
    return rows.groupBy("key").agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(n).alias(n) for n in names)).select("key.*", "n", *names)


def thresholds(levels: DataFrame, reach: float = 3.0, min_documents: int = 100) -> DataFrame:
    """Limits per (lang, source) group, from the smallest level with enough documents."""
    g, l, c = (levels.where(F.col("level") == k).alias(name) for k, name in enumerate("glc"))
    # A corpus has one row at its level, which every group matches: it is sent to the groups.
    both = g.join(l, F.col("g.lang").eqNullSafe(F.col("l.lang"))).join(F.broadcast(c), F.col("g.level") + 2 == F.col("c.level"))
    out = [F.col("g.lang").alias("lang"), F.col("g.source").alias("source")]
    for r in rules():
        sketch = F.when(F.col("g.n") >= min_documents, F.col(f"g.{r.name}")).when(F.col("l.n") >= min_documents, F.col(f"l.{r.name}")).otherwise(F.col(f"c.{r.name}"))
        q1, q3 = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = reach * F.greatest(q3 - q1, F.lit(r.least))
        out += [(q3 + spread).alias(f"{r.name}_most")] + [(q1 - spread).alias(f"{r.name}_least")] * r.low
    return both.select(*out)


def quality_verdicts(documents: DataFrame, reach: float = 3.0, min_documents: int = 100) -> DataFrame:
    """Measure every document and judge it by its group's limits.

    Takes doc_id, text, lang, source.  Returns doc_id, the counts of
    ``measures``, ``base_failed`` and ``kept``.  Repeated rows are judged one by
    one; null languages and sources form groups of their own; an empty table
    gives an empty result.
    """
    measured = written(measures(documents).withColumn("base_failed", base_failed()), "quality-measures")
    levels = written(level_sketches(group_sketches(measured.where(~F.col("base_failed")))), "quality-sketches")
    limits = thresholds(levels, reach, min_documents)
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    good = F.lit(True)
    for r in rules():
        good &= F.coalesce(r.value <= F.col(f"{r.name}_most"), F.lit(True))
        if r.low:
            good &= F.coalesce(r.value >= F.col(f"{r.name}_least"), F.lit(True))
    return measured.join(limits, same_group, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & good).alias("kept")
    )
