"""Frequencies of a movement, from its evenly spaced samples."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Powers this close to the greatest, in proportion, count as equal to it.
SAME_POWER = 1e-9


def dominant_frequency(trace: DataFrame, keys: list[str], spacing_ms: int = 30) -> DataFrame:
    """Per series (``keys``) the frequency with the greatest power: ``n`` values,
    ``dominant_hz`` and ``dominant_share``, its part of the power at all frequencies.

    ``trace`` has a timestamp, which orders the values, and a value; null values
    are skipped, repeated ones count.  The mean is taken out first.  Of several equal
    powers the lowest frequency wins; a series of equal values has none.

    A series' values are gathered where they lie before the shuffle; the transform
    itself runs on whole arrays."""

    @F.pandas_udf("dominant_hz double, dominant_share double")
    def dominant(series: pd.Series) -> pd.DataFrame:
        rows = []
        for values in series:
            # Scaled by a power of two, which changes no ratio and keeps squares finite.
            v = np.ldexp(np.asarray(values, np.float64), -int(np.frexp(np.abs(values).max())[1]))
            power = np.abs(np.fft.rfft(v - v.mean())[1:]) ** 2
            total = power.sum()
            if v.min() == v.max() or not total > 0:
                rows.append((None, None))
            else:
                k = int(np.argmax(power >= power.max() * (1 - SAME_POWER)))
                rows.append(((k + 1) * 1000 / (spacing_ms * len(v)), power[k] / total))
        return pd.DataFrame(rows, columns=["dominant_hz", "dominant_share"], dtype="float64")

    samples = F.array_sort(F.collect_list(F.struct("timestamp", "value")))
    series = trace.where("value IS NOT NULL").groupBy(*keys).agg(samples.alias("_samples"))
    found = series.select(*keys, F.size("_samples").cast("bigint").alias("n"), dominant(F.transform("_samples", lambda s: s["value"])).alias("_found"))
    return found.select(*keys, "n", "_found.*")
