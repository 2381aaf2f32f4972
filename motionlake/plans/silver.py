"""Named queries over the parsed feeds and the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.functions.records import task_count
from motionlake.operators import profile
from motionlake.operators import records as rec
from motionlake.plans import inputs
from motionlake.plans.sql_parts import FEED_CTES, SCALARS, SILVER_CTES
from motionlake.schemas import (
    AMBULATORY_FEED,
    AMBULATORY_TASK_COLUMNS,
    CONTINUOUS_FEED,
    CONTINUOUS_TASK_COLUMNS,
    RECORD_FIELDS,
    SCALAR_FIELDS,
)

# The sample lake's continuously monitored subject and the calibration record
# it reuses in both feeds; the lookup queries default to them.
MONITORED_SUBJECT = "dcc66547b6aafb44642023d00644a5df6d3f8526928e1e17fe8ea62ce4bcfa57"
CALIBRATION_RECORD = "calibration0g1h2i3f4e5d6c7b8a9000000000000000000000000"


def parse_continuous_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every continuous message as the ten record fields; malformed ones all null."""
    return inputs.parsed(spark, tables_dir, CONTINUOUS_FEED, keep=())


def parse_ambulatory_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ambulatory message as the ten record fields; malformed ones all null."""
    return inputs.parsed(spark, tables_dir, AMBULATORY_FEED, keep=())


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of both feeds with subject and record IDs, tagged by type."""
    frames = [
        inputs.valid(spark, tables_dir, feed, keep=("feed_offset",)).select(
            "record_type", "feed_offset", *SCALAR_FIELDS, task_count(F.col("recorded_tasks")).alias("n_tasks")
        )
        for feed in inputs.FEEDS
    ]
    return rec.union_records(*frames)


def silver_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid records of both types, with ``n_tasks``."""
    return inputs.all_records(spark, tables_dir)


def silver_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (subject_id, name, diagnosis) with the smallest birth year."""
    return rec.subjects_table(inputs.all_valid(spark, tables_dir))


def silver_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per task of every distinct valid record."""
    return inputs.all_tasks(spark, tables_dir)


def ambulatory_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task rows of distinct valid ambulatory records, with trial numbers."""
    return inputs.tasks(spark, tables_dir, AMBULATORY_FEED).select(*AMBULATORY_TASK_COLUMNS)


def continuous_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks of all continuous records across subjects, each task row once."""
    return inputs.tasks(spark, tables_dir, CONTINUOUS_FEED).select(*CONTINUOUS_TASK_COLUMNS)


def continuous_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid continuous records with their task arrays."""
    return inputs.records(spark, tables_dir, CONTINUOUS_FEED).select(*RECORD_FIELDS, "record_type")


def record_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers of every silver record (both types), without task data."""
    return rec.record_headers(inputs.all_records(spark, tables_dir))


def dual_mode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers of the subjects that have records of both types."""
    # Both sides of the join read the same deduplicated rows, so each feed is parsed once.
    headers = rec.record_headers(inputs.all_records(spark, tables_dir))
    return rec.dual_mode_records(headers, headers)


def distinct_subjects_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subjects present in each record type."""
    # Deduplication does not change which keys exist, so the keys come from
    # the valid messages without shuffling the record payloads.
    return rec.distinct_subjects(inputs.all_valid(spark, tables_dir))


def distinct_records_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's record IDs per record type."""
    return rec.distinct_records(inputs.all_valid(spark, tables_dir))


def shared_record_ids_across_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(subject_id, record_id) pairs present as both record types."""
    return rec.shared_record_ids(inputs.all_valid(spark, tables_dir))


def subject_records_lookup(spark: SparkSession, tables_dir: str, subject_id: str = MONITORED_SUBJECT) -> DataFrame:
    """One subject's records of both types."""
    return rec.subject_records(inputs.all_records(spark, tables_dir), subject_id)


def record_tasks_lookup(
    spark: SparkSession, tables_dir: str, subject_id: str = MONITORED_SUBJECT, record_id: str = CALIBRATION_RECORD
) -> DataFrame:
    """One record key's tasks, of every record type and every version."""
    return rec.record_tasks(inputs.all_tasks(spark, tables_dir), subject_id, record_id)


def subjects_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` subject rows in key order (a top-n, not a full sort)."""
    subjects = rec.subjects_table(inputs.all_valid(spark, tables_dir))
    return profile.preview(subjects, n, ["subject_id", "name", "diagnosis"])


def conflicting_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys with more than one distinct record content."""
    return (
        inputs.all_records(spark, tables_dir)
        .groupBy("record_type", "subject_id", "record_id")
        .agg(F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_versions") > 1)
    )


def record_task_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record key: distinct records and the tasks they hold."""
    return (
        inputs.all_records(spark, tables_dir)
        .groupBy("record_type", "subject_id", "record_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.sum(F.coalesce(F.col("n_tasks"), F.lit(0))).cast("bigint").alias("n_tasks"),
        )
    )


def ambulatory_label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record type: task rows and those carrying an activity label.

    Counted from each record's task array without exploding it."""
    frames = []
    for feed in inputs.FEEDS:
        present = F.col("recorded_tasks").isNotNull()
        tasks = F.when(present, F.size("recorded_tasks")).otherwise(0)
        labelled = F.when(present, F.size(F.filter("recorded_tasks", lambda t: t["task_id"].isNotNull()))).otherwise(0)
        frames.append(inputs.slim_records(spark, tables_dir, feed, tasks.alias("t"), labelled.alias("l")))
    return (
        rec.union_records(*frames)
        .groupBy("record_type")
        .agg(F.sum("t").cast("bigint").alias("tasks"), F.sum("l").cast("bigint").alias("labelled"))
        .where(F.col("tasks") > 0)
    )


def subject_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects whose name, diagnosis or birth year differ across valid records."""
    return (
        inputs.all_valid(spark, tables_dir)
        .groupBy("subject_id")
        .agg(
            F.count_distinct("name").alias("n_names"),
            F.count_distinct("diagnosis").alias("n_diagnoses"),
            F.count_distinct("birth_year").alias("n_birth_years"),
        )
        .where((F.col("n_names") > 1) | (F.col("n_diagnoses") > 1) | (F.col("n_birth_years") > 1))
    )


# Independent SQL (DuckDB, raw tables as views) that tests compare these
# queries with.
_TASK_COLS = (
    "record_type, subject_id, record_id, task_pos, accelerometer_filename, gyroscope_filename, "
    "accelerometer_values, gyroscope_values, task_id, task_name"
)

VALID_RECORDS_SQL = SILVER_CTES + f"""
SELECT record_type, feed_offset, {SCALARS}, n_tasks FROM valid
"""

SILVER_RECORDS_SQL = SILVER_CTES + """
SELECT * FROM records
"""

SILVER_SUBJECTS_SQL = SILVER_CTES + """
SELECT * FROM subjects
"""

SILVER_TASKS_SQL = SILVER_CTES + """
SELECT * FROM tasks
"""

AMBULATORY_TASKS_SQL = FEED_CTES + f"""
SELECT {_TASK_COLS}, trial FROM a_tasks
"""

CONTINUOUS_TASKS_SQL = FEED_CTES + f"""
SELECT {_TASK_COLS}, starts_at, ends_at FROM c_tasks
"""

RECORD_HEADERS_SQL = SILVER_CTES + f"""
SELECT record_type, {SCALARS} FROM records
"""

DUAL_MODE_RECORDS_SQL = SILVER_CTES + f"""
SELECT record_type, {SCALARS} FROM records
WHERE subject_id IN (SELECT subject_id FROM records GROUP BY subject_id HAVING count(DISTINCT record_type) = 2)
"""

DISTINCT_SUBJECTS_BY_TYPE_SQL = SILVER_CTES + """
SELECT DISTINCT record_type, subject_id FROM records
"""

DISTINCT_RECORDS_BY_TYPE_SQL = SILVER_CTES + """
SELECT DISTINCT record_type, subject_id, record_id FROM records
"""

SHARED_RECORD_IDS_ACROSS_TYPES_SQL = SILVER_CTES + """
SELECT subject_id, record_id FROM records GROUP BY subject_id, record_id HAVING count(DISTINCT record_type) = 2
"""

SUBJECT_RECORDS_LOOKUP_SQL = SILVER_CTES + f"""
SELECT * FROM records WHERE subject_id = '{MONITORED_SUBJECT}'
"""

RECORD_TASKS_LOOKUP_SQL = SILVER_CTES + f"""
SELECT * FROM tasks WHERE subject_id = '{MONITORED_SUBJECT}' AND record_id = '{CALIBRATION_RECORD}'
"""

SUBJECTS_PREVIEW_SQL = SILVER_CTES + """
SELECT * FROM subjects ORDER BY subject_id NULLS FIRST, name NULLS FIRST, diagnosis NULLS FIRST LIMIT 20
"""

CONFLICTING_RECORD_IDS_SQL = SILVER_CTES + """
SELECT record_type, subject_id, record_id, count(*) AS n_versions FROM records GROUP BY ALL HAVING count(*) > 1
"""

RECORD_TASK_COUNTS_SQL = SILVER_CTES + """
SELECT record_type, subject_id, record_id, count(*) AS n_records, CAST(sum(coalesce(n_tasks, 0)) AS BIGINT) AS n_tasks
FROM records GROUP BY ALL
"""

AMBULATORY_LABEL_COVERAGE_SQL = SILVER_CTES + """
SELECT record_type, count(*) AS tasks, count(task_id) AS labelled FROM tasks GROUP BY record_type
"""

SUBJECT_ATTRIBUTE_CONFLICTS_SQL = SILVER_CTES + """
SELECT subject_id, count(DISTINCT name) AS n_names, count(DISTINCT diagnosis) AS n_diagnoses,
       count(DISTINCT birth_year) AS n_birth_years
FROM valid GROUP BY subject_id
HAVING count(DISTINCT name) > 1 OR count(DISTINCT diagnosis) > 1 OR count(DISTINCT birth_year) > 1
"""
