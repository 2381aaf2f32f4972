"""Largest gap between neighbouring values per group, without a window over
a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlake.functions.text import floor_div


def largest_gap(df: DataFrame, keys: list[str], ts: str, bucket: int) -> DataFrame:
    """Per group of ``keys``: the largest difference between neighbouring
    values of the integer column ``ts`` in sorted order (0 when values only
    repeat, null with fewer than two of them), and their number ``n``.  Null
    values count for nothing, but a group with only such values is kept.

    No window holds all rows of a group.  Repeated values collapse first (a
    partial aggregate), then the distinct values are cut into buckets of
    width ``bucket``: a window per (group, bucket) sees at most ``bucket``
    distinct values and yields the gaps inside the bucket, and a second window
    over the per-bucket minimum and maximum (one row per bucket) yields the
    gaps between buckets.  A group with a huge share of all rows is therefore
    spread over many small window groups; only values so sparse that most buckets
    hold a single one leave the second window about as many rows as there are values."""
    distinct = df.groupBy(*keys, ts).agg(F.count(ts).alias("_c"))
    bucketed = distinct.withColumn("_b", floor_div(F.col(ts), bucket))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(ts)
    gaps = bucketed.select(*keys, "_b", ts, "_c", F.try_subtract(F.col(ts), F.lag(ts).over(in_bucket)).alias("_g"))
    buckets = gaps.groupBy(*keys, "_b").agg(
        F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), F.max("_g").alias("_g"), F.sum("_c").alias("_n")
    )
    across = Window.partitionBy(*keys).orderBy("_b")
    edges = buckets.select(*keys, "_g", "_n", F.try_subtract(F.col("_lo"), F.lag("_hi").over(across)).alias("_x"))
    per_group = edges.groupBy(*keys).agg(F.sum("_n").alias("n"), F.max(F.greatest(F.col("_g"), F.col("_x"))).alias("_gap"))
    return per_group.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        F.when(F.col("n") >= 2, F.coalesce(F.col("_gap"), F.lit(0).cast("bigint"))).alias("gap"),
    )
