"""Recognise activities from sensor signals, for people the model has not seen.

A task's features are the level and the spread of each sensor axis.  An activity is
described by the number, sum and sum of squares of its tasks' features.  Such sums can
be added up and taken away again: the model for one person is the sums of all people less
their own, so one pass over the data trains a model for everybody.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

AXES = ("x", "y", "z")
# Readings beyond this are cut to it, so that squares stay finite.
MOST = 1e9


def task_features(samples: DataFrame, keys: list[str], sensors: tuple[str, ...] = ("accelerometer", "gyroscope")) -> DataFrame:
    """Per task (``keys``) with a complete sample: ``features``, the mean and the standard
    deviation of each sensor's x, y and z; null for a sensor without complete samples.

    A task's samples come from one input row, so partial aggregation leaves one row of it
    before the shuffle."""
    complete = samples.where(" AND ".join(f"{a} IS NOT NULL" for a in AXES))
    value = lambda sensor, axis: F.when(F.col("sensor") == sensor, F.greatest(F.least(F.col(axis), F.lit(MOST)), F.lit(-MOST)))
    measures = [measure(value(s, a)) for s in sensors for a in AXES for measure in (F.avg, F.stddev_pop)]
    return complete.groupBy(*keys).agg(F.array(*measures).alias("features"))


def recognise(tasks: DataFrame, person: str, label: str, n_features: int = 12) -> DataFrame:
    """``tasks`` with ``predicted``: the activity that a model of all other people's tasks gives.

    ``tasks`` has a person, a label and ``features``.  The predicted activity is the one
    under which the features are likeliest, given its mean, how far tasks usually are from
    the mean of their activity, and how often it occurs; ties go to the first activity by
    name.  It is null where nobody else has a task.

    The sums of all people, one row per activity, are collected; everything that grows
    with the people or their tasks stays distributed."""
    feature = lambda i: F.col("features")[i]
    sums = [F.count(F.lit(1)).cast("double")]
    sums += [F.count(feature(i)).cast("double") for i in range(n_features)]
    sums += [F.coalesce(F.sum(x), F.lit(0.0)) for i in range(n_features) for x in (feature(i),)]
    sums += [F.coalesce(F.sum(x * x), F.lit(0.0)) for i in range(n_features) for x in (feature(i),)]
    by_person = tasks.groupBy(person, label).agg(F.array(*sums).alias("sums"))
    total = F.array(*[F.sum(F.col("sums")[i]) for i in range(len(sums))]).alias("sums")
    activities = sorted((r[0], r[1]) for r in by_person.groupBy(label).agg(total).collect())
    names = [name for name, _ in activities]
    everybody = [own for _, own in activities]

    given = tasks.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, whole = {name: k for k, name in enumerate(names)}, np.array(everybody, np.float64).reshape(len(names), -1)
        for batch in batches:
            out = np.full(batch.num_rows, None, object)
            values = batch.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, 1, n_features)
            people = batch.column(person).to_pandas()
            # One model serves all tasks of a person in the batch.
            for rows in people.groupby(people).indices.values():
                left = whole.copy()
                for part in batch.column("_own")[int(rows[0])].as_py():
                    left[place[part["label"]]] -= part["sums"]
                left = np.maximum(left, [0.0] * (1 + n_features) + [-np.inf] * n_features + [0.0] * n_features)
                kept = np.flatnonzero(left[:, 0] > 0.5)
                if not len(kept):
                    continue
                number, n, s, q = np.split(left[kept], [1, 1 + n_features, 1 + 2 * n_features], axis=1)
                mean = s / np.maximum(n, 1)
                # How far tasks are from their activity's mean; a trace of the distance between activities keeps it above 0.
                within = np.maximum(q - s * mean, 0).sum(0) / np.maximum(n.sum(0) - len(kept), 1)
                overall = np.maximum(q.sum(0) / np.maximum(n.sum(0), 1) - (s.sum(0) / np.maximum(n.sum(0), 1)) ** 2, 0)
                often, spread = np.log(number[:, 0] / max(number.sum(), 1)), within + 1e-6 * overall + 1e-12
                # The mean of few tasks is uncertain itself.
                unsure = (n + 1) / np.maximum(n, 1)
                x = values[rows]
                cost = np.where(n > 0, (x - mean) ** 2 / (spread * unsure) + np.log(unsure), 1.0)
                likeliest = np.argmax(often - np.where(np.isnan(x), 0, cost).sum(2) / 2, axis=1)
                out[rows] = np.array(names, object)[kept[likeliest]]
            columns = [batch.column(c) for c in given]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(out, pa.string())], [*given, "predicted"])

    mine = by_person.groupBy(person).agg(F.collect_list(F.struct(F.col(label).alias("label"), "sums")).alias("_own"))
    schema = T.StructType([*tasks.schema.fields, T.StructField("predicted", T.StringType())])
    return tasks.join(mine, person).select(*tasks.columns, "_own").mapInArrow(predict, schema)
