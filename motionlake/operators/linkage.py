"""Find people who are registered under two IDs, from their personal details.

Pairs are compared only if a name differs by one letter at most and no known birth
year by more than one.  How much each further detail counts is learned without known
pairs: an expectation-maximisation over the patterns of agreement tells how often details
agree for one person, and their frequencies tell how often they agree by chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DETAILS = ("illness_start_year", "diagnosis", "gender", "dominant_hand")
ROUNDS = 100


def people(records: DataFrame, key: str) -> DataFrame:
    """One row per ID with the distinct values of each detail; names without case and outer spaces."""
    name = F.nullif(F.lower(F.trim("name")), F.lit("")).alias("name")
    text = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in DETAILS]
    plain = records.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), name, "birth_year", *text)
    return plain.groupBy("id").agg(*[F.collect_set(c).alias(c) for c in ("name", "birth_year", *DETAILS)])


def _shortened(name: Column) -> Column:
    """A name and what is left of it without any one letter; names one letter apart share one of these."""
    cut = lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
    return F.array_distinct(F.concat(F.array(name), F.transform(F.sequence(F.lit(1), F.length(name)), cut)))


def _candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs with like names and birth years: a struct of each side."""
    unknown = F.size("birth_year") == 0
    near = F.array_distinct(F.flatten(F.transform("birth_year", lambda y: F.array(y - 1, y, y + 1))))
    text = lambda years: F.transform(years, lambda y: y.cast("string"))
    # IDs without a known year meet those with any year under keys of their own.
    sides = {
        "l": (left, F.when(unknown, F.array(F.lit("left unknown"), F.lit("any"))).otherwise(F.concat(text(F.col("birth_year")), F.array(F.lit("any"))))),
        "r": (right, F.when(unknown, F.array(F.lit("any"), F.lit("left unknown"))).otherwise(F.concat(text(near), F.array(F.lit("left unknown"))))),
    }
    keyed = [
        df.select(F.struct("*").alias(side), F.explode(F.array_distinct(F.flatten(F.transform("name", _shortened)))).alias("like"), years.alias("years"))
        .select(side, "like", F.explode("years").alias("year")).distinct()
        for side, (df, years) in sides.items()
    ]
    return keyed[0].join(keyed[1], ["like", "year"]).select("l", "r").distinct()


def _agreement(detail: str) -> Column:
    """1 if both sides share a value, 0 if not, null if one has none."""
    a, b = F.col("l")[detail], F.col("r")[detail]
    return F.when((F.size(a) > 0) & (F.size(b) > 0), F.arrays_overlap(a, b).cast("int"))


def _by_chance(left: DataFrame, right: DataFrame, detail: str) -> float:
    """How often a detail agrees between people of both sides taken at random."""
    share = lambda df, n: df.select(F.explode(detail).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias(n))
    both = share(left, "a").join(share(right, "b"), "v", "full").agg(F.sum(F.col("a").cast("double") * F.col("b")), F.sum("a"), F.sum("b")).first()
    return (both[0] or 0.0) / max((both[1] or 0) * (both[2] or 0), 1)


def learned_weights(patterns: np.ndarray, counts: np.ndarray, chance: list[float | None]) -> np.ndarray:
    """The probability of each pattern of agreement to belong to one person.

    ``patterns`` has a row of 1 (agrees), 0 and NaN (unknown) for each pattern and
    ``counts`` its number of pairs; ``chance`` the agreement of different people, null where
    it is learned as well because pairs were chosen by it."""
    known = ~np.isnan(patterns)
    agree = np.where(known, patterns, 0)
    same, other = np.full(patterns.shape[1], 0.9), np.array([0.5 if c is None else min(max(c, 1e-6), 0.99) for c in chance])
    learned, share = np.array([c is None for c in chance]), 0.5
    for _ in range(ROUNDS):
        likely = lambda p: np.prod(np.where(known, np.where(agree == 1, p, 1 - p), 1), axis=1)
        one, two = share * likely(same), (1 - share) * likely(other)
        p = one / np.maximum(one + two, 1e-300)
        # A few imagined pairs keep every share between 0 and 1.
        rate = lambda w, start: (w @ agree + 10 * start) / (w @ known + 10)
        same, other = rate(counts * p, 0.9), np.where(learned, rate(counts * (1 - p), 0.5), other)
        share = (counts @ p + 1) / (counts.sum() + 2)
    return p


def linked_people(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of IDs judged to be one person: left_id, right_id and probability.

    Both inputs are made by ``people``.  An ID is linked only with the partner likeliest for
    it, and only if that is mutual (equal ones go to the smaller ID), so it occurs once at
    most.  IDs without a name stay alone.

    The patterns of agreement are collected; there are at most a few hundred."""
    spark = left.sparkSession
    exact = F.arrays_overlap(F.col("l")["name"], F.col("r")["name"]).cast("int")
    codes = [exact, _agreement("birth_year"), *[_agreement(d) for d in DETAILS]]
    names = [f"c{i}" for i in range(len(codes))]
    pairs = _candidates(left, right).select(F.col("l.id").alias("left_id"), F.col("r.id").alias("right_id"), *[c.alias(n) for c, n in zip(codes, names)])
    rows = pairs.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect()
    if not rows:
        return spark.createDataFrame([], left.select(F.col("id").alias("left_id"), F.col("id").alias("right_id"), F.lit(0.0).alias("probability")).schema)
    patterns = np.array([[np.nan if r[n] is None else r[n] for n in names] for r in rows], np.float64)
    chance = [None, None, *[_by_chance(left, right, d) for d in DETAILS]]
    p = learned_weights(patterns, np.array([r["n"] for r in rows], np.float64), chance)
    table = spark.createDataFrame([(*[r[n] for n in names], float(x)) for r, x in zip(rows, p)], ", ".join(f"p{i} int" for i in range(len(names))) + ", probability double")
    same = [pairs[n].eqNullSafe(table[f"p{i}"]) for i, n in enumerate(names)]
    scored = pairs.join(F.broadcast(table), same).select("left_id", "right_id", "probability").where("probability >= 0.5")
    first = lambda own, other: F.row_number().over(Window.partitionBy(own).orderBy(F.col("probability").desc(), other))
    best = scored.withColumns({"_l": first("left_id", "right_id"), "_r": first("right_id", "left_id")})
    return best.where("_l = 1 AND _r = 1").drop("_l", "_r")
