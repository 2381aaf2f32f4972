"""Search for movements of like shape, whatever their speed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlake.session import new_work_dir


def nearest_shapes(series: DataFrame, key: str, wanted: list, most: int = 10) -> DataFrame:
    """The ``most`` series with the least time-warping distance to ``wanted``: rank, ``key``,
    distance (ties by key) and ``n_aligned``, the number of series that had to be aligned for it.

    ``series`` has one row per series: its key and ``points``, an array of x, y and z in order
    of time; ``wanted`` is such an array, collected.  The distance is the least sum of squared
    distances over all alignments.

    Every point of one series is aligned with at least one point of the other, so the
    sums of the distances to the nearest points are lower bounds.  The series with the
    least bounds are aligned first; others only if their bound is within the distances found."""
    goal = [(p["x"], p["y"], p["z"]) for p in wanted]

    @F.pandas_udf("double")
    def bound(column: pd.Series) -> pd.Series:
        own, out = np.array(goal, np.float64), []
        for value in column:
            points, total = np.array([(p["x"], p["y"], p["z"]) for p in value], np.float64), 0.0
            nearest = np.full(len(own), np.inf)
            for i in range(0, len(points), 1000):
                cost = ((points[i : i + 1000, None] - own) ** 2).sum(2)
                total += cost.min(1).sum()
                nearest = np.minimum(nearest, cost.min(0))
            out.append(max(total, nearest.sum()))
        return pd.Series(out, dtype="float64")

    @F.pandas_udf("double")
    def warped(column: pd.Series) -> pd.Series:
        a, out = np.array(goal, np.float64), []
        for value in column:
            b = np.array([(p["x"], p["y"], p["z"]) for p in value], np.float64)
            # Cells (i, d - i) of one diagonal depend on the two before it only.
            before, last = np.full(len(a) + 1, np.inf), np.full(len(a) + 1, np.inf)
            before[0] = 0.0
            for d in range(len(a) + len(b) - 1):
                i, j = max(0, d - len(b) + 1), min(len(a), d + 1)
                cost = ((a[i:j] - b[d - j + 1 : d - i + 1][::-1]) ** 2).sum(1)
                now = np.full(len(a) + 1, np.inf)
                now[i + 1 : j + 1] = cost + np.minimum(np.minimum(last[i:j], last[i + 1 : j + 1]), before[i:j])
                before, last = last, now
            out.append(last[len(a)])
        return pd.Series(out, dtype="float64")

    spark = series.sparkSession
    path = new_work_dir(spark, "shape-bounds")
    series.select(key, "points", bound("points").alias("bound")).write.parquet(path)
    bounded = spark.read.parquet(path)
    first = bounded.orderBy("bound", key).limit(most).select(warped("points").alias("distance")).collect()
    # Bounds and distances are summed in different orders, so there is room for rounding.
    limit = max(r["distance"] for r in first) * (1 + 1e-9) if len(first) == most else float("inf")
    near = bounded.where(F.col("bound") <= limit)
    nearest = near.select(key, warped("points").alias("distance")).orderBy("distance", key).limit(most)
    rank = F.row_number().over(Window.orderBy("distance", key)).alias("rank")
    return nearest.select(rank, key, "distance", F.lit(near.count()).cast("bigint").alias("n_aligned"))
