"""Named queries about how people move: frequencies, shapes and activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.functions.text import finite_number, integer_text
from motionlake.operators import archive as arc
from motionlake.operators import records as rec
from motionlake.operators.grid import evenly_spaced
from motionlake.operators.recognition import recognise, task_features
from motionlake.operators.samples import TASK_KEYS, inline_samples
from motionlake.operators.segments import movement_steps, steady_segments
from motionlake.operators.similarity import nearest_shapes
from motionlake.operators.spectrum import dominant_frequency
from motionlake.plans import archive, inputs
from motionlake.plans.sql_parts import ARCHIVE_CTES, integer_of, number_of
from motionlake.schemas import CONTINUOUS, CONTINUOUS_FEED, RECORD_TYPE_OF_FEED
from motionlake.session import new_work_dir
from motionlake.sources.archive import read_archive_table


def movement_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dominant movement frequency of every archived trial and axis, which tells how
    fast a hand shakes."""
    trace = arc.sensor_trace(archive.archive_csv_rows(spark, tables_dir), ["source_key"])
    return dominant_frequency(trace, ["source_key", "axis"])


def evenly_spaced_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived trial on one grid of 30 ms, so that sensors and trials can be
    compared sample by sample."""
    return evenly_spaced(archive.sensor_trace(spark, tables_dir), ["source_key", "axis"])


def movement_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient's continuous monitoring cut into stretches of steady movement, to see
    when it became stronger, weaker or stopped."""
    # Repeated samples count once, so repeated records need no deduplication.
    tasks = rec.explode_tasks(inputs.valid(spark, tables_dir, CONTINUOUS_FEED, keep=()), CONTINUOUS)
    recording = ["subject_id", "sensor"]
    return steady_segments(movement_steps(inline_samples(tasks, ["subject_id"]), recording), recording)


def activity_recognition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity of every labelled task as recognised from its sensor signals, by a
    model that has never seen the subject."""
    frames = []
    for feed in inputs.FEEDS:
        valid = inputs.valid(spark, tables_dir, feed, keep=("feed_offset",))
        valid = valid.withColumn("_record", rec.record_digest(valid))
        frames.append(rec.explode_tasks(valid, RECORD_TYPE_OF_FEED[feed], carry=("_record", "feed_offset")))
    tasks = rec.union_records(*frames).where("task_id IS NOT NULL")
    task = [*TASK_KEYS, "task_id", "_record"]
    # Redelivered records are told apart here, so that their few features are deduplicated instead of their samples.
    features = task_features(inline_samples(tasks, [*task, "feed_offset"]), [*task, "feed_offset"]).dropDuplicates(task)
    # Training and recognition both read the features, which are few next to the samples: they are stored in between.
    path = f"{new_work_dir(spark, 'task-features')}/features"
    features.write.parquet(path)
    return recognise(spark.read.parquet(path), "subject_id", "task_id").select(*TASK_KEYS, "task_id", "predicted")


def similar_trials(spark: SparkSession, tables_dir: str, source_key: str = "lab_sequences/lab1/sn/lab1-sn-accelerometer-3", most: int = 10) -> DataFrame:
    """The archived trials whose movement is most like a given one, even if done faster or
    slower, among all other trials of the same sensor."""
    keyed = arc.keyed_only(arc.with_path_keys(arc.csv_files(read_archive_table(spark, tables_dir))))
    given = keyed.where(F.col("source_key") == source_key).select(F.col("sensor"))
    rows = arc.csv_rows(keyed.join(F.broadcast(given.limit(1)), "sensor", "left_semi"), ["source_key"])
    point = F.struct(integer_text(F.col("timestamp")).alias("timestamp"), *[finite_number(F.col(a)).alias(a) for a in ("x", "y", "z")])
    points = rows.select("source_key", point.alias("p")).where(" AND ".join(f"p.{f} IS NOT NULL" for f in ("timestamp", "x", "y", "z")))
    series = points.groupBy("source_key").agg(F.array_sort(F.collect_list("p")).alias("points"))
    wanted = series.where(F.col("source_key") == source_key).first()
    others = series.where(F.col("source_key") != source_key)
    if wanted is None:
        return spark.createDataFrame([], "rank int, source_key string, distance double")
    return nearest_shapes(others, "source_key", wanted["points"], most).select("rank", "source_key", "distance")


# Independent SQL (DuckDB, raw tables as views) that tests compare these
# queries with.
_VALUES = ARCHIVE_CTES + """,
axes AS (
  SELECT source_key, collection, timestamp, unnest(['x', 'y', 'z']) AS axis, unnest([x, y, z]) AS text FROM csv_rows
),""" + f"""
vals AS (
  SELECT source_key, collection, axis, {integer_of('timestamp')} AS t, {number_of('text')} AS v FROM axes
  WHERE {integer_of('timestamp')} IS NOT NULL AND {number_of('text')} IS NOT NULL
)"""

# The Fourier sums, written out for every frequency.
MOVEMENT_SPECTRUM_SQL = _VALUES + """,
series AS (
  SELECT source_key, axis, v - avg(v) OVER s AS v, row_number() OVER (PARTITION BY source_key, axis ORDER BY t, v) - 1 AS j,
         count(*) OVER s AS n, min(v) OVER s = max(v) OVER s AS flat
  FROM vals WINDOW s AS (PARTITION BY source_key, axis)
),
turns AS (SELECT *, unnest(range(1, n // 2 + 1)) AS k FROM series WHERE NOT flat),
powers AS (
  SELECT source_key, axis, n, k, pow(sum(v * cos(2 * pi() * j * k / n)), 2) + pow(sum(v * sin(2 * pi() * j * k / n)), 2) AS p
  FROM turns GROUP BY ALL
),
tops AS (SELECT *, max(p) OVER s AS top, sum(p) OVER s AS total FROM powers WINDOW s AS (PARTITION BY source_key, axis)),
found AS (
  SELECT source_key, axis, min(k) / (0.03 * any_value(n)) AS dominant_hz, arg_min(p, k) / any_value(total) AS dominant_share
  FROM tops WHERE p >= top * (1 - 1e-9) GROUP BY ALL
),
counted AS (SELECT source_key, axis, count(*) AS n FROM vals GROUP BY ALL)
SELECT source_key, axis, n, dominant_hz, dominant_share FROM counted LEFT JOIN found USING (source_key, axis)
"""

EVENLY_SPACED_TRACES_SQL = _VALUES + """,
samples AS (SELECT source_key, axis, t, avg(v) AS v FROM vals WHERE collection IS NOT NULL GROUP BY ALL),
ends AS (SELECT source_key, axis, min(t) AS a, max(t) AS b FROM samples GROUP BY ALL),
grid AS (SELECT source_key, axis, 30 * unnest(range((a + 29) // 30, b // 30 + 1)) AS timestamp FROM ends),
before AS (
  SELECT g.*, s.t AS t0, s.v AS v0 FROM grid g ASOF JOIN samples s
    ON g.source_key = s.source_key AND g.axis = s.axis AND g.timestamp >= s.t
),
both_sides AS (
  SELECT g.*, s.t AS t1, s.v AS v1 FROM before g ASOF JOIN samples s
    ON g.source_key = s.source_key AND g.axis = s.axis AND g.timestamp <= s.t
)
SELECT source_key, axis, timestamp, CASE WHEN t0 = t1 THEN v0 ELSE v0 + (v1 - v0) * (timestamp - t0) / (t1 - t0) END AS value
FROM both_sides WHERE t1 - t0 <= 300
"""
