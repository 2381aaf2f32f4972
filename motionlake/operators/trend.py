"""How a value changes over time, by the median of all slopes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Slopes of a series that are held at one time.
SLOPES_HELD = 1 << 20


def median_slope(points: DataFrame, keys: list[str], x: str, y: str, unit: int = 1, held: int = SLOPES_HELD) -> DataFrame:
    """Per series (``keys``) its points ``n`` and ``slope``, the median slope of all pairs
    of points with different ``x``, as change of ``y`` per ``unit`` of x.

    ``x`` and ``y`` are integers without nulls.  Repeated points each count; series without
    a slope are left out.  A single odd point hardly moves the result.

    Not every pair is looked at: points sorted by their height over a line change places
    exactly if their slope is below that of the line, so a merge sort counts the slopes
    below any given one.  Sampled slopes bracket the median this way, and only the few pairs
    within the bracket are listed.  A series is held as two integers a point."""

    @F.pandas_udf("double")
    def slope(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([median(np.asarray(a, np.int64), np.asarray(b, np.int64)) for a, b in zip(xs, ys)], dtype="float64")

    def median(a: np.ndarray, b: np.ndarray) -> float | None:
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        n, place = len(a), np.arange(len(a))
        step = np.concatenate([[0], np.cumsum(a[1:] != a[:-1])])
        same = np.bincount(step)
        total = n * (n - 1) // 2 - int((same * (same - 1) // 2).sum())
        if not total:
            return None
        # Differences of sorted integers fit into 64 bits without a sign.
        far = lambda i, j: (a[j].view(np.uint64) - a[i].view(np.uint64)).astype(np.float64) / unit
        across = far(np.zeros(n, np.int64), place)

        def slopes(i, j):
            i, j = np.minimum(i, j), np.maximum(i, j)
            return (b[j].astype(np.float64) - b[i]) / far(i, j)

        def by_height(line):
            """Points by height over the line; of equally high ones the later first."""
            height = np.zeros(n) if line is None else b - line * across
            return np.lexsort((place, -step, height))

        def swapped(before, after):
            """Pairs that stand in another order after than before, level by level of a merge:
            left points, right points, and each left one's range of right ones."""
            rank = np.empty(n, np.int64)
            rank[after] = place
            rank = rank[before]
            for level in range((n - 1).bit_length()):
                half = place >> level
                key = (half >> 1) * n + rank
                left, right = np.flatnonzero(half & 1 == 0), np.flatnonzero(half & 1)
                right = right[np.argsort(key[right])]
                first, last = np.searchsorted(key[right], (half[left] >> 1) * n), np.searchsorted(key[right], key[left])
                yield before[left], before[right], first, last - first

        def up_to(line):
            return sum(int(count.sum()) for *_, count in swapped(place, by_height(line)))

        middle = ((total - 1) // 2, total // 2)
        low, high, below = place, by_height(None), 0
        if total > held:
            rng = np.random.default_rng(0)
            i, j = rng.integers(0, n, (2, held))
            lines = np.unique(slopes(i[step[i] != step[j]], j[step[i] != step[j]]))
            # The last line with at most the lower middle one's rank below it, and the first beyond the upper one's.
            ends = []
            for rank in middle:
                start, stop = 0, len(lines)
                while start < stop:
                    at = (start + stop) // 2
                    start, stop = (at + 1, stop) if up_to(lines[at]) <= rank else (start, at)
                ends.append(start)
            if ends[0] > 0:
                low = by_height(lines[ends[0] - 1])
                below = up_to(lines[ends[0] - 1])
            if ends[1] < len(lines):
                high = by_height(lines[ends[1]])
        values, counts = np.zeros(0), np.zeros(0, np.int64)
        for left, right, first, count in swapped(low, high):
            done = np.cumsum(count)
            cuts = np.searchsorted(done, np.arange(held, int(done[-1]) + held, held)) + 1
            for i, j in zip([0, *cuts], cuts):
                own = count[i:j]
                at = np.arange(int(own.sum())) - np.repeat(np.cumsum(own) - own, own) + np.repeat(first[i:j], own)
                found, times = np.unique(slopes(np.repeat(left[i:j], own), right[at]), return_counts=True)
                values, back = np.unique(np.concatenate([values, found]), return_inverse=True)
                counts = np.bincount(back, np.concatenate([counts, times]), len(values)).astype(np.int64)
        return float(np.mean(values[np.searchsorted(np.cumsum(counts), np.array(middle) - below, "right")]))

    series = points.groupBy(*keys).agg(F.collect_list(F.struct(F.col(x).alias("x"), F.col(y).alias("y"))).alias("_points"))
    found = series.select(*keys, F.size("_points").cast("bigint").alias("n"), slope("_points.x", "_points.y").alias("slope"))
    return found.where("slope IS NOT NULL")
