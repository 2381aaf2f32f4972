"""Named queries that follow patients and their records over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.functions.records import task_count
from motionlake.functions.text import epoch_millis_of_timestamp, integer_text
from motionlake.operators import history
from motionlake.operators import records as rec
from motionlake.plans import inputs
from motionlake.plans.sql_parts import FEED_CTES, SCALARS, SILVER_CTES, durations_cte, integer_of
from motionlake.schemas import CONTINUOUS, CONTINUOUS_FEED, SCALAR_FIELDS
from motionlake.session import new_work_dir


RECORD_KEYS = ["record_type", "subject_id", "record_id"]


def _latest_records(spark: SparkSession, tables_dir: str, before_ms: int | None = None, keep_version: bool = False) -> DataFrame:
    """The latest version of each record among the messages sent before a moment."""
    frames = []
    for feed in inputs.FEEDS:
        valid = inputs.valid(spark, tables_dir, feed, keep=("feed_ts", "feed_offset"))
        if before_ms is not None:
            valid = valid.where(epoch_millis_of_timestamp(F.col("feed_ts")) < before_ms)
        n_tasks, arrival = task_count(F.col("recorded_tasks")).alias("n_tasks"), F.struct("feed_ts", "feed_offset").alias("arrival")
        frames.append(valid.select("record_type", *SCALAR_FIELDS, n_tasks, rec.record_digest(valid).alias("version"), arrival))
    latest = history.latest_versions(rec.union_records(*frames), RECORD_KEYS, "version", "arrival", keep_version)
    version = ["version"] if keep_version else []
    return latest.select("record_type", *SCALAR_FIELDS, "n_tasks", F.col("arrival.feed_ts").alias("arrived_at"), "n_versions", *version)


def current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each record: a correction sent under the same record
    ID replaces what it corrects, a late redelivery of an old version does not."""
    return _latest_records(spark, tables_dir)


# The copy that is brought up to date holds the messages sent before 10 March 2026, UTC.
COPIED_BEFORE_MS = 1_773_100_800_000


def update_copy(spark: SparkSession, tables_dir: str, folder: str, copied_before_ms: int = COPIED_BEFORE_MS) -> DataFrame:
    """Store a copy of the current records as of a moment (``copy`` below ``folder``), then what
    changed since (``changes``) and the copy with these changes merged (``merged``).

    Returns the changes.  All later steps read stored tables."""

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    copy = stored(_latest_records(spark, tables_dir, copied_before_ms, keep_version=True), "copy")
    current = _latest_records(spark, tables_dir, keep_version=True)
    changes = stored(history.changes_since(copy, current, RECORD_KEYS, "version"), "changes")
    stored(history.merge_changes(copy, changes, RECORD_KEYS), "merged")
    return changes


def record_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which current records were added or corrected since an earlier copy was made, so that
    the copy can be brought up to date without copying everything."""
    return update_copy(spark, tables_dir, new_work_dir(spark, "record-copy")).drop("version")


def subject_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which name and diagnosis each subject had from when to when."""
    ms = integer_text(F.col("record_added_on")).alias("ms")
    records = inputs.all_records(spark, tables_dir).select("subject_id", "name", "diagnosis", ms).where("ms IS NOT NULL")
    return history.value_periods(records, "subject_id", "ms", ["name", "diagnosis"])


def daily_activity_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each continuously monitored subject spent on each activity per day;
    time that several tasks of one activity cover counts once."""
    # Repeated records cover the same time, so they need no deduplication.
    tasks = rec.explode_tasks(inputs.valid(spark, tables_dir, CONTINUOUS_FEED, keep=()), CONTINUOUS).where("task_id IS NOT NULL")
    spans = tasks.select("subject_id", "task_id", integer_text(F.col("starts_at")).alias("start"), integer_text(F.col("ends_at")).alias("end"))
    # Bounds so far apart that their distance is no number give no duration either.
    spans = spans.where(F.try_subtract("end", "start") > 0)
    return history.covered_time_per_day(spans, ["subject_id", "task_id"]).select("subject_id", "day", "task_id", "active_ms")


# Independent SQL (DuckDB, raw tables as views) that tests compare these
# queries with.
def _versions(prefix: str) -> str:
    return f"""SELECT record_type, {SCALARS}, CAST(len(recorded_tasks) AS INTEGER) AS n_tasks,
         min(struct_pack(t := feed_ts, o := feed_offset)) AS arrival
  FROM {prefix}_valid GROUP BY record_type, {SCALARS}, recorded_tasks"""


_RANKED_CTES = FEED_CTES + f""",
versions AS (
  {_versions('c')}
  UNION ALL
  {_versions('a')}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_type, subject_id, record_id ORDER BY arrival DESC) AS rk,
         count(*) OVER (PARTITION BY record_type, subject_id, record_id) AS n_versions
  FROM versions
)"""

CURRENT_RECORDS_SQL = _RANKED_CTES + f"""
SELECT record_type, {SCALARS}, n_tasks, arrival.t AS arrived_at, n_versions FROM ranked WHERE rk = 1
"""

# A current version that first arrived after the copy was made is a change.
RECORD_CHANGE_FEED_SQL = _RANKED_CTES + f""",
first_seen AS (SELECT record_type, subject_id, record_id, min(arrival.t) AS since FROM versions GROUP BY ALL)
SELECT CASE WHEN epoch_ms(since) < {COPIED_BEFORE_MS} THEN 'corrected' ELSE 'added' END AS change,
       record_type, {SCALARS}, n_tasks, arrival.t AS arrived_at, n_versions
FROM ranked JOIN first_seen USING (record_type, subject_id, record_id)
WHERE rk = 1 AND epoch_ms(arrival.t) >= {COPIED_BEFORE_MS}
"""

SUBJECT_HISTORY_SQL = SILVER_CTES + f""",
timed AS (SELECT subject_id, name, diagnosis, {integer_of('record_added_on')} AS ms FROM records),
flagged AS (
  SELECT *, CASE WHEN lag(ms) OVER w IS NOT NULL AND name IS NOT DISTINCT FROM lag(name) OVER w
                  AND diagnosis IS NOT DISTINCT FROM lag(diagnosis) OVER w THEN 0 ELSE 1 END AS starts
  FROM timed WHERE ms IS NOT NULL
  WINDOW w AS (PARTITION BY subject_id ORDER BY ms, name NULLS FIRST, diagnosis NULLS FIRST)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY subject_id ORDER BY ms, name NULLS FIRST, diagnosis NULLS FIRST ROWS UNBOUNDED PRECEDING) AS period
  FROM flagged
),
periods AS (
  SELECT subject_id, period, name, diagnosis, min(ms) AS from_ms, count(*) AS n_records FROM numbered GROUP BY ALL
)
SELECT subject_id, name, diagnosis, from_ms, lead(from_ms) OVER (PARTITION BY subject_id ORDER BY period) AS to_ms, n_records
FROM periods
"""

DAILY_ACTIVITY_TIME_SQL = FEED_CTES + durations_cte() + f""",
spans AS (
  SELECT DISTINCT subject_id, task_id, {integer_of('starts_at')} AS s, {integer_of('ends_at')} AS e
  FROM durations WHERE task_id IS NOT NULL AND duration_ms > 0
),
days AS (SELECT *, unnest(range(s // 86400000, (e - 1) // 86400000 + 1)) AS d FROM spans),
-- Between neighbouring bounds a moment is covered if more spans have started than ended.
bounds AS (
  SELECT subject_id, task_id, d, greatest(s, d * 86400000) AS bound, 1 AS step FROM days
  UNION ALL SELECT subject_id, task_id, d, least(e, (d + 1) * 86400000), -1 FROM days
),
steps AS (SELECT subject_id, task_id, d, bound, sum(step) AS step FROM bounds GROUP BY ALL),
levels AS (
  SELECT subject_id, task_id, d, lead(bound) OVER w - bound AS ms, sum(step) OVER w AS n_open
  FROM steps WINDOW w AS (PARTITION BY subject_id, task_id, d ORDER BY bound)
)
SELECT subject_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, task_id, CAST(sum(ms) AS BIGINT) AS active_ms
FROM levels WHERE n_open > 0 GROUP BY ALL
"""
