"""Named analysis queries: activity frequencies, profiles, durations,
per-day and per-subject summaries, approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.functions.text import epoch_millis_of_timestamp, integer_text, utc_day_of_millis
from motionlake.operators import profile
from motionlake.operators.gaps import largest_gap
from motionlake.operators.history import DAY_MS
from motionlake.operators import records as rec
from motionlake.operators.trend import median_slope
from motionlake.plans import inputs
from motionlake.plans.sql_parts import FEED_CTES, SILVER_CTES, durations_cte, integer_of
from motionlake.schemas import AMBULATORY, CONTINUOUS, CONTINUOUS_FEED, CONTINUOUS_TASK_COLUMNS, COMMON_TASK_FIELDS, KEY_FIELDS


def _continuous_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.tasks(spark, tables_dir, CONTINUOUS_FEED).select(*CONTINUOUS_TASK_COLUMNS)


def continuous_task_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each activity occurs in continuous recordings: parse, drop
    key-less records, tag, deduplicate, explode, count."""
    tasks = inputs.slim_tasks(spark, tables_dir, CONTINUOUS_FEED, ["task_id"])
    return profile.value_counts(tasks, "task_id")


def birth_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth-year frequencies over subject-table rows, largest first."""
    subjects = rec.subjects_table(inputs.all_valid(spark, tables_dir))
    return profile.value_counts(subjects, "birth_year")


def diagnosis_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis frequencies over subject-table rows, largest first."""
    subjects = rec.subjects_table(inputs.all_valid(spark, tables_dir))
    return profile.value_counts(subjects, "diagnosis")


CONTINUOUS_TASK_FIELDS = COMMON_TASK_FIELDS + ["starts_at", "ends_at"]


def describe_continuous_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical profile of the eight continuous task fields."""
    values = lambda t: F.array(*[t[f] for f in CONTINUOUS_TASK_FIELDS])
    briefs = F.transform("recorded_tasks", lambda t: profile.brief_values(values(t))).alias("tasks")
    tasks = inputs.slim_records(spark, tables_dir, CONTINUOUS_FEED, briefs).select(F.explode("tasks").alias("values"))
    texts = inputs.valid(spark, tables_dir, CONTINUOUS_FEED, keep=()).select(F.explode("recorded_tasks").alias("t"))
    return profile.describe_long_values(tasks, texts.select(values(F.col("t")).alias("values")), CONTINUOUS_TASK_FIELDS)


def continuous_task_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every continuous task row with ``duration_ms`` and ``duration_s``."""
    return profile.task_duration(_continuous_tasks(spark, tables_dir))


_TIE_BREAK = ["subject_id", "record_id", "task_pos"] + [
    c for c in CONTINUOUS_TASK_COLUMNS if c not in ("subject_id", "record_id", "task_pos")
]


def _durations_with_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durations of all received tasks; a redelivered one cannot change an extreme,
    so nothing needs a shuffle."""
    valid = inputs.valid(spark, tables_dir, CONTINUOUS_FEED, keep=())
    return profile.task_duration(rec.explode_tasks(valid, CONTINUOUS).select(*CONTINUOUS_TASK_COLUMNS))


def longest_continuous_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuous task row with the greatest duration; ties go to the smallest keys."""
    return profile.extreme_row(_durations_with_repeats(spark, tables_dir), "duration_ms", True, _TIE_BREAK)


def shortest_continuous_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuous task row with the least duration, negatives included."""
    return profile.extreme_row(_durations_with_repeats(spark, tables_dir), "duration_ms", False, _TIE_BREAK)


def _slim_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    tasks = inputs.slim_tasks(spark, tables_dir, CONTINUOUS_FEED, ["task_id", "starts_at", "ends_at"])
    return profile.task_duration(tasks)


def duration_stats_by_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity: tasks with a duration, their min, max, total and mean."""
    return profile.duration_stats(_slim_durations(spark, tables_dir))


def subject_task_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and activity: continuous tasks with a duration and their
    min, max, total and mean, to compare how fast patients perform a task."""
    return profile.duration_stats(_slim_durations(spark, tables_dir), ["subject_id", "task_id"])


def task_duration_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and activity, by how many milliseconds a day its tasks become longer: the
    median over all pairs of tasks, which single odd recordings do not disturb."""
    tasks = _slim_durations(spark, tables_dir).where("task_id IS NOT NULL AND duration_ms > 0")
    starts = tasks.select("subject_id", "task_id", integer_text(F.col("starts_at")).alias("start"), "duration_ms")
    trend = median_slope(starts, ["subject_id", "task_id"], "start", "duration_ms", DAY_MS)
    return trend.select("subject_id", "task_id", F.col("n").alias("n_tasks"), F.col("slope").alias("ms_per_day"))


def record_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and record type: distinct records with an integer record
    time and the longest time between consecutive ones, to spot devices that
    stopped sending.  Uses hour-wide buckets, so no window holds a whole
    subject's history."""
    ms = integer_text(F.col("record_added_on"))
    times = inputs.all_records(spark, tables_dir).select("subject_id", "record_type", ms.alias("ms")).where(F.col("ms").isNotNull())
    gaps = largest_gap(times, ["subject_id", "record_type"], "ms", 3_600_000)
    return gaps.select("subject_id", "record_type", F.col("n").alias("n_records"), F.col("gap").alias("max_gap_ms"))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per activity."""
    return profile.duration_quantiles(_slim_durations(spark, tables_dir))


def subject_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, record type and activity: task rows."""
    tasks = rec.union_records(*[inputs.slim_tasks(spark, tables_dir, f, ["task_id"]) for f in inputs.FEEDS])
    return (
        tasks.where(F.col("task_id").isNotNull())
        .groupBy("subject_id", "record_type", "task_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def records_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records added per UTC day and record type."""
    ms = integer_text(F.col("record_added_on"))
    return (
        inputs.all_records(spark, tables_dir)
        .where(ms.isNotNull())
        .groupBy("record_type", utc_day_of_millis(ms).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def subject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject: records of each type, tasks, first and last record time."""
    ms = integer_text(F.col("record_added_on"))
    rt = F.col("record_type")
    return (
        inputs.all_records(spark, tables_dir)
        .groupBy("subject_id")
        .agg(
            F.count(F.when(rt == AMBULATORY, 1)).alias("ambulatory_records"),
            F.count(F.when(rt == CONTINUOUS, 1)).alias("continuous_records"),
            F.sum(F.coalesce(F.col("n_tasks"), F.lit(0))).cast("bigint").alias("tasks"),
            F.min(ms).alias("first_added_ms"),
            F.max(ms).alias("last_added_ms"),
        )
    )


def approx_distinct_subjects_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct subjects per feed and UTC day of send time, from
    HyperLogLog++ sketches merged across partitions."""
    frames = [
        inputs.valid(spark, tables_dir, feed, keep=("feed_ts",), fields=KEY_FIELDS).select(
            F.lit(feed).alias("feed"), utc_day_of_millis(epoch_millis_of_timestamp(F.col("feed_ts"))).alias("day"), "subject_id"
        )
        for feed in inputs.FEEDS
    ]
    return (
        rec.union_records(*frames)
        .groupBy("feed", "day")
        .agg(F.approx_count_distinct("subject_id", rsd).alias("subjects"))
    )


# Independent SQL (DuckDB, raw tables as views) that tests compare these
# queries with.

CONTINUOUS_TASK_COUNTS_SQL = FEED_CTES + """
SELECT task_id, count(*) AS n FROM c_tasks WHERE task_id IS NOT NULL GROUP BY task_id ORDER BY n DESC, task_id
"""

BIRTH_YEAR_COUNTS_SQL = SILVER_CTES + """
SELECT birth_year, count(*) AS n FROM subjects WHERE birth_year IS NOT NULL GROUP BY birth_year ORDER BY n DESC, birth_year
"""

DIAGNOSIS_COUNTS_SQL = SILVER_CTES + """
SELECT diagnosis, count(*) AS n FROM subjects WHERE diagnosis IS NOT NULL GROUP BY diagnosis ORDER BY n DESC, diagnosis
"""

DESCRIBE_CONTINUOUS_TASKS_SQL = FEED_CTES + """,
long AS (
  SELECT col AS "column", val AS value FROM c_tasks
  UNPIVOT INCLUDE NULLS (val FOR col IN (accelerometer_filename, gyroscope_filename, accelerometer_values,
                                         gyroscope_values, task_id, task_name, starts_at, ends_at))
),
per_value AS (SELECT "column", value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS rk FROM per_value
),
names AS (
  SELECT * FROM (VALUES ('accelerometer_filename'), ('gyroscope_filename'), ('accelerometer_values'),
                        ('gyroscope_values'), ('task_id'), ('task_name'), ('starts_at'), ('ends_at')) v("column")
)
SELECT names."column",
       CAST(coalesce(sum(per_value.n), 0) AS BIGINT) AS count,
       count(per_value.value) AS unique,
       max(CASE WHEN rk = 1 THEN ranked.value END) AS top,
       max(CASE WHEN rk = 1 THEN ranked.n END) AS freq
FROM names
LEFT JOIN per_value ON per_value."column" = names."column"
LEFT JOIN ranked ON ranked."column" = per_value."column" AND ranked.value = per_value.value
GROUP BY names."column"
"""

CONTINUOUS_TASK_DURATIONS_SQL = FEED_CTES + durations_cte() + """
SELECT * FROM durations
"""

_TIE_ORDER = (
    "subject_id NULLS FIRST, record_id NULLS FIRST, task_pos NULLS FIRST, record_type NULLS FIRST, "
    "accelerometer_filename NULLS FIRST, gyroscope_filename NULLS FIRST, accelerometer_values NULLS FIRST, "
    "gyroscope_values NULLS FIRST, task_id NULLS FIRST, task_name NULLS FIRST, starts_at NULLS FIRST, ends_at NULLS FIRST"
)

LONGEST_CONTINUOUS_TASK_SQL = FEED_CTES + durations_cte() + f"""
SELECT * FROM durations WHERE duration_ms IS NOT NULL ORDER BY duration_ms DESC, {_TIE_ORDER} LIMIT 1
"""

SHORTEST_CONTINUOUS_TASK_SQL = FEED_CTES + durations_cte() + f"""
SELECT * FROM durations WHERE duration_ms IS NOT NULL ORDER BY duration_ms ASC, {_TIE_ORDER} LIMIT 1
"""

DURATION_STATS_BY_TASK_SQL = FEED_CTES + durations_cte() + """
SELECT task_id, count(*) AS n, min(duration_ms) AS min_ms, max(duration_ms) AS max_ms,
       CAST(sum(duration_ms) AS BIGINT) AS total_ms, sum(duration_ms) / count(*) AS mean_ms
FROM durations WHERE task_id IS NOT NULL AND duration_ms IS NOT NULL GROUP BY task_id
"""

SUBJECT_ACTIVITY_PROFILE_SQL = SILVER_CTES + """
SELECT subject_id, record_type, task_id, count(*) AS n FROM tasks WHERE task_id IS NOT NULL GROUP BY ALL
"""

RECORDS_PER_DAY_SQL = SILVER_CTES + f""",
ms AS (SELECT record_type, {integer_of('record_added_on')} AS ms FROM records)
SELECT record_type, CAST(make_timestamp(ms * 1000) AS DATE) AS day, count(*) AS n
FROM ms WHERE ms IS NOT NULL GROUP BY ALL
"""

SUBJECT_SUMMARY_SQL = SILVER_CTES + f"""
SELECT subject_id,
       count(*) FILTER (WHERE record_type = 'Ambulatorio') AS ambulatory_records,
       count(*) FILTER (WHERE record_type = 'Continuo') AS continuous_records,
       CAST(sum(coalesce(n_tasks, 0)) AS BIGINT) AS tasks,
       min({integer_of('record_added_on')}) AS first_added_ms,
       max({integer_of('record_added_on')}) AS last_added_ms
FROM records GROUP BY subject_id
"""

SUBJECT_TASK_DURATIONS_SQL = FEED_CTES + durations_cte() + """
SELECT subject_id, task_id, count(*) AS n, min(duration_ms) AS min_ms, max(duration_ms) AS max_ms,
       CAST(sum(duration_ms) AS BIGINT) AS total_ms, sum(duration_ms) / count(*) AS mean_ms
FROM durations WHERE task_id IS NOT NULL AND duration_ms IS NOT NULL GROUP BY subject_id, task_id
"""

RECORD_GAPS_SQL = SILVER_CTES + f""",
times AS (SELECT subject_id, record_type, {integer_of('record_added_on')} AS ms FROM records),
ordered AS (
  SELECT subject_id, record_type, ms - lag(ms) OVER (PARTITION BY subject_id, record_type ORDER BY ms) AS g
  FROM times WHERE ms IS NOT NULL
)
SELECT subject_id, record_type, count(*) AS n_records, CASE WHEN count(*) >= 2 THEN max(g) END AS max_gap_ms
FROM ordered GROUP BY ALL
"""

TASK_DURATION_TREND_SQL = FEED_CTES + durations_cte() + f""",
points AS (
  SELECT subject_id, task_id, {integer_of('starts_at')} AS t, duration_ms AS d, row_number() OVER () AS i
  FROM durations WHERE task_id IS NOT NULL AND duration_ms > 0
),
slopes AS (
  SELECT a.subject_id, a.task_id, (b.d - a.d) / ((b.t - a.t) / 86400000) AS slope
  FROM points a JOIN points b ON a.subject_id = b.subject_id AND a.task_id = b.task_id AND a.t < b.t
),
sizes AS (SELECT subject_id, task_id, count(*) AS n_tasks FROM points GROUP BY ALL)
SELECT subject_id, task_id, any_value(n_tasks) AS n_tasks, median(slope) AS ms_per_day
FROM slopes JOIN sizes USING (subject_id, task_id) GROUP BY ALL
"""
