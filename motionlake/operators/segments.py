"""Stretches of steady movement in long recordings."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlake.functions.text import floor_div


def movement_steps(samples: DataFrame, keys: list[str], longest_gap_ms: int = 300, slice_ms: int = 60_000) -> DataFrame:
    """Keys, timestamp and ``step``, the distance of each sample from the one before, if at
    most ``longest_gap_ms`` lie between them.

    Samples with a null are left out and repeated ones count once.  ``place`` orders the
    steps of one timestamp.

    Windows hold one time slice of a series.  A sample late in a slice also opens the next
    one, so no step between neighbours is lost, and the slice length doesn't matter."""
    point = ["timestamp", "x", "y", "z"]
    own = floor_div(F.col("timestamp"), slice_ms)
    opens = F.pmod("timestamp", F.lit(slice_ms)) >= slice_ms - longest_gap_ms
    place = lambda number, opening: F.struct(number.alias("slice"), F.lit(opening).alias("opening"))
    places = F.when(opens, F.array(place(own, False), place(own + 1, True))).otherwise(F.array(place(own, False)))
    dealt = samples.dropna(subset=point).select(*keys, *point, F.inline(places))
    order = Window.partitionBy(*keys, "slice").orderBy(*point)
    before = {f"_{c}": F.lag(c).over(order) for c in point}
    placed = dealt.withColumns(before | {"place": F.row_number().over(order)}).where("NOT opening")
    repeated = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_{c}") for c in point])
    near = placed.where((F.try_subtract("timestamp", "_timestamp") <= longest_gap_ms) & ~repeated)
    distance = F.hypot(F.hypot(F.col("x") - F.col("_x"), F.col("y") - F.col("_y")), F.col("z") - F.col("_z"))
    return near.select(*keys, "timestamp", "place", distance.alias("step"))


def _series_cut() -> type:
    """The class that cuts one series; made here, it travels to the executors with the job."""

    def still_open(places: np.ndarray, same: float) -> np.ndarray:
        """Which places may still begin the last segment of a best cut, whatever steps follow.

        Up to now, a segment from place i with the mean m costs a parabola in m.  Of two places,
        the earlier one is cheaper only for means in one interval, the later one only outside of it.
        A place stays unless its interval is empty or lies within one where an earlier place is cheaper."""
        cost, _, n, total, squares = places
        later = np.triu(np.ones((len(n), len(n)), bool), 1)
        steps = np.where(later, n[None] - n[:, None], 1)
        middle = (total[None] - total[:, None]) / steps
        rest = cost - squares
        width = middle**2 - (rest[:, None] - rest[None]) / steps
        reach = np.sqrt(np.maximum(width + 2 * same / steps, 0))
        never = later & (width + 2 * same / steps < 0)
        low = np.where(later, middle - reach, -np.inf).max(1)
        high = np.where(later, middle + reach, np.inf).min(1)
        surely = np.sqrt(np.maximum(width - 2 * same / steps, 0))
        covered = later & (middle - surely < low[None]) & (high[None] < middle + surely)
        stay = ~(never.any(1) | (low > high) | covered.any(0))
        stay[-1] = True
        return np.flatnonzero(stay)

    class Cut:
        """The best cut of one series, whose steps arrive in slices from its end to its start."""

        def __init__(self, n: int, mean: float, spread: float):
            self.left, self.mean, self.penalty = n, mean, 2 * spread * math.log(n) / n
            # Costs this close are equal but for rounding.
            self.same = 1e-10 * spread + 1e-24 * n * mean * mean
            # Steps that are all equal, or too large to be squared, are not cut.
            self.whole = not math.isfinite(self.same) or spread <= self.same
            # Per open place: cost, segments, steps, their sum and squares up to it; the time of the next step; the cut so far.
            self.places, self.next_ms, self.chains = np.zeros((5, 1)), [None], [None]
            self.block, self.most = 32, 64

        def add(self, ms: np.ndarray, steps: np.ndarray) -> None:
            self.left -= len(steps)
            values = steps - self.mean
            while len(values):
                if self.next_ms[-1] is None:
                    self.next_ms[-1] = int(ms[0])
                size = len(values) if self.whole else min(self.block, len(values))
                taken = self._advance(ms[:size], values[:size])
                self.block = min(128, max(32, 2 * taken))
                ms, values = ms[taken:], values[taken:]

        def _advance(self, ms: np.ndarray, values: np.ndarray) -> int:
            """Take as many steps as the places before them decide alone, one at least."""
            cost, segments, n, total, squares = self.places[:, :, None]
            done = self.places[2, -1] + np.arange(1, len(values) + 1)
            sums = np.cumsum(np.append(self.places[3, -1], values))[1:]
            square_sums = np.cumsum(np.append(self.places[4, -1], values * values))[1:]
            if self.whole:
                self.places = np.array([[0, 0], [0, 1], [0, done[-1]], [0, sums[-1]], [0, square_sums[-1]]], float)
                self.next_ms = [self.next_ms[0], None]
                self.chains = [None, (int(ms[-1]), self.next_ms[0], int(done[-1]), sums[-1] / done[-1] + self.mean, None)]
                return len(values)
            costs = cost + np.maximum(square_sums - squares - (sums - total) ** 2 / (done - n), 0)
            at, best = costs.argmin(0), costs.min(0)
            equal = costs <= best + self.same
            ties = np.flatnonzero(equal.sum(0) > 1)
            if len(ties):
                # The fewest segments, then the place nearest to the start of the segment.
                at[ties] = len(costs) - 1 - np.where(equal[:, ties], segments, np.inf)[::-1].argmin(0)
            new = np.array([costs[at, np.arange(len(at))] + self.penalty, segments[at, 0] + 1, done, sums, square_sums])
            # From the first step for which a new place is as good, those places must be open.
            between = np.triu(np.ones((len(done), len(done)), bool), 1)
            own = new[0][:, None] + np.maximum(square_sums - square_sums[:, None] - (sums - sums[:, None]) ** 2 / np.where(between, done - done[:, None], 1), 0)
            wanted = np.flatnonzero((between & (own <= best + self.same)).any(0))
            taken = int(wanted[0]) if len(wanted) else len(values)
            old, self.places = self.places.shape[1], np.concatenate([self.places, new[:, :taken]], axis=1)
            stay = np.arange(old + taken)
            if len(stay) > self.most:
                stay = still_open(self.places, self.same)
                self.most = 2 * len(stay) + 64
            next_ms, chains = [], []
            for k in stay.tolist():
                if k < old:
                    next_ms.append(self.next_ms[k])
                    chains.append(self.chains[k])
                    continue
                k -= old
                last, length = at[k], done[k] - self.places[2, at[k]]
                mean = (sums[k] - self.places[3, last]) / length + self.mean
                next_ms.append(int(ms[k + 1]) if k + 1 < len(ms) else None)
                chains.append((int(ms[k]), self.next_ms[last], int(length), mean, self.chains[last]))
            self.places, self.next_ms, self.chains = self.places[:, stay], next_ms, chains
            return taken

        def segments(self) -> Iterator[tuple]:
            number, chain = 0, self.chains[-1]
            while chain:
                *segment, chain = chain
                yield number, *segment
                number += 1

    return Cut


def steady_segments(steps: DataFrame, keys: list[str]) -> DataFrame:
    """Cut each series of steps where their mean changes: ``segment`` (from 0), ``from_ms``,
    ``to_ms``, ``n_steps``, ``mean_step``.

    The cut has the least sum of squared differences from the segments' means plus, for each
    segment, 2 S ln(n) / n, S being that sum for all n steps uncut.  Of equally good cuts
    the one with the fewest segments wins, then the one whose first segment is shortest.

    A series streams through its task from its end to its start, slice by slice.  What is
    kept are only the places at which the best cut may still continue, which stay few however
    long the recording and its segments are, and slices change nothing."""
    spread = F.var_pop("step") * F.count("step")
    steps = steps.dropna(subset=keys)
    whole = steps.groupBy(*keys).agg(F.count("step").alias("_n"), F.avg("step").alias("_mean"), spread.alias("_spread"))
    # What holds for a whole series is a row ahead of its steps, so they are sorted once and not joined.
    ahead = whole.withColumns({f.name: F.lit(0).cast(f.dataType) for f in steps.schema if f.name not in keys})
    series = steps.unionByName(ahead, allowMissingColumns=True).repartition(*keys)
    backwards = series.sortWithinPartitions(*keys, F.desc("_n"), F.desc("timestamp"), F.desc("place"))
    names = [*keys, "segment", "from_ms", "to_ms", "n_steps", "mean_step"]

    Cut = _series_cut()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        series = None
        for batch in batches:
            rows, start = [], 0
            ms, steps = batch["timestamp"].to_numpy(), batch["step"].to_numpy()
            while start < len(batch):
                if series is None:
                    first = batch.iloc[start]
                    key, series = [first[k] for k in keys], Cut(int(first["_n"]), first["_mean"], first["_spread"])
                    start += 1
                end = min(start + series.left, len(batch))
                series.add(ms[start:end], steps[start:end])
                start = end
                if not series.left:
                    rows += [(*key, *segment) for segment in series.segments()]
                    series = None
            yield pd.DataFrame(rows, columns=names)

    kinds = {f.name: f.dataType.simpleString() for f in steps.schema}
    schema = ", ".join(f"{k} {kinds[k]}" for k in keys) + ", segment int, from_ms bigint, to_ms bigint, n_steps bigint, mean_step double"
    return backwards.mapInPandas(cut, schema)
