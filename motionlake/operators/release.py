"""Data about people made fit for sharing: pseudonyms, and nobody who stands out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = 64


def pseudonym(secret: bytes, *values: Column) -> Column:
    """A name for ``values`` that only the holder of the secret can compute: their keyed
    hash (HMAC with SHA-256)."""
    if not 16 <= len(secret) <= _BLOCK:
        raise ValueError("a secret has 16 to 64 bytes")
    key = secret.ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    text = F.encode(F.to_json(F.array(*[v.cast("string") for v in values])), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def blend_in(people: DataFrame, traits: list[str], least: int = 5) -> DataFrame:
    """Only people who share all ``traits`` with at least ``least`` in total.

    Those left over lose the first trait (null) and are compared among themselves, then the
    second, and so on; who is still left is dropped.  Null equals null.  People with equal
    traits share their fate, so everything after the first count works on one row for each
    combination of traits."""
    groups = people.groupBy(*traits).agg(F.count(F.lit(1)).alias("_n")).withColumn("_level", F.lit(None).cast("int"))
    for level in range(len(traits) + 1):
        alike = Window.partitionBy(*(traits[level:] or [F.lit(0)]))
        left = F.sum(F.when(F.col("_level").isNull(), F.col("_n"))).over(alike)
        groups = groups.withColumn("_left", left).withColumn("_level", F.when(F.col("_level").isNull() & (F.col("_left") >= least), level).otherwise(F.col("_level")))
    fate = groups.where("_level IS NOT NULL").select(*[F.col(t).alias(f"_{t}") for t in traits], "_level")
    same = reduce(lambda a, b: a & b, [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in traits])
    shown = {t: F.when(F.col("_level") <= k, F.col(t)) for k, t in enumerate(traits)}
    return people.join(fate, same).withColumns(shown).select(*people.columns)
