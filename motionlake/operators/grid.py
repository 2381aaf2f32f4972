"""Samples put on an even time grid by straight lines between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlake.functions.text import floor_div

# Values this close to 0 are 0.
NEAR_ZERO = 1e-9


def evenly_spaced(trace: DataFrame, keys: list[str], spacing_ms: int = 30, longest_gap_ms: int = 300, slice_ms: int = 60_000) -> DataFrame:
    """One row per series (``keys``) and multiple of ``spacing_ms`` between samples that
    are at most ``longest_gap_ms`` apart: keys, timestamp, value.

    Values of one timestamp count as their mean; null values are skipped.  A sample on
    the grid keeps its value, and longer gaps stay empty.

    Windows hold one time slice of a series.  A sample early in a slice also closes the
    slice before, so no line between neighbours is lost, and the slice length doesn't matter."""
    samples = trace.where("value IS NOT NULL").groupBy(*keys, "timestamp").agg(F.avg("value").alias("value"))
    own = floor_div(F.col("timestamp"), slice_ms)
    closes = F.pmod("timestamp", F.lit(slice_ms)) <= longest_gap_ms
    place = lambda number, closing: F.struct(number.alias("slice"), F.lit(closing).alias("closing"))
    places = F.when(closes, F.array(place(own, False), place(own - 1, True))).otherwise(F.array(place(own, False)))
    dealt = samples.select(*keys, "timestamp", "value", F.inline(places))
    order = Window.partitionBy(*keys, "slice").orderBy("timestamp")
    ahead = dealt.withColumns({"_next": F.lead("timestamp").over(order), "_to": F.lead("value").over(order)}).where("NOT closing")
    near = F.try_subtract("_next", "timestamp") <= longest_gap_ms
    past = F.pmod("timestamp", F.lit(spacing_ms))
    first = F.try_add("timestamp", F.when(past == 0, 0).otherwise(spacing_ms - past))
    last = F.when(near, F.col("_next") - 1).otherwise(F.col("timestamp"))
    times = F.when(first <= last, F.sequence(first, last, F.lit(spacing_ms).cast("bigint")))
    points = ahead.select(*keys, F.col("timestamp").alias("_from"), "value", "_next", "_to", F.explode(times).alias("timestamp"))
    share = (F.col("timestamp") - F.col("_from")) / (F.col("_next") - F.col("_from"))
    between = F.col("value") * (1 - share) + F.col("_to") * share
    inside = F.least(F.greatest(between, F.least("value", "_to")), F.greatest("value", "_to"))
    value = F.when(F.col("timestamp") == F.col("_from"), F.col("value")).otherwise(inside)
    return points.select(*keys, "timestamp", value.alias("value")).withColumn("value", F.when(F.abs("value") <= NEAR_ZERO, 0.0).otherwise(F.col("value")))
