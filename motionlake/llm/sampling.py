"""Bounded samples for training, the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, group: str, most: dict | int) -> DataFrame:
    """Distinct doc_id of each group's ``most`` rows with the smallest hashes of their ids.

    ``most`` is one number for all groups or a number for each.  Only rows whose hash lies
    below a limit are ranked, about twice as many as wanted however large a group is; the
    limit rises until enough rows lie below it.  There must be few groups, such as labels or
    languages; their sizes are collected.
    """
    hashed = rows.select("doc_id", group, F.xxhash64("doc_id").alias("hash"))
    sizes = {r[0]: r["n"] for r in hashed.groupBy(group).agg(F.count("*").alias("n")).collect()}
    wanted = {g: min(n, most.get(g, 0) if isinstance(most, dict) else most) for g, n in sizes.items()}
    share = {g: min(1.0, (2 * wanted[g] + 100) / n) for g, n in sizes.items()}
    while sizes:
        limits = [F.when(F.col(group) == g, int(-(2**63) + s * (2**64 - 1)) if s < 1 else 2**63 - 1) for g, s in share.items()]
        low = hashed.where(F.col("hash") <= F.coalesce(*limits))
        found = {r[0]: r["n"] for r in low.groupBy(group).agg(F.count("*").alias("n")).collect()}
        short = [g for g in sizes if found.get(g, 0) < wanted[g]]
        if not short:
            break
        share |= {g: min(1.0, 2 * share[g]) for g in short}
    else:
        return rows.select("doc_id").limit(0)
    rank = F.row_number().over(Window.partitionBy(group).orderBy("hash", "doc_id"))
    bound = F.coalesce(*[F.when(F.col(group) == g, n) for g, n in wanted.items()])
    return low.withColumn("rank", rank).where(F.col("rank") <= bound).select("doc_id").distinct()
