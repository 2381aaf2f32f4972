"""Shared first steps of the named queries: parse, validate, deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.functions.records import task_count

from motionlake.operators import records as rec
from motionlake.schemas import AMBULATORY_FEED, CONTINUOUS_FEED, RECORD_TYPE_OF_FEED, SCALAR_FIELDS
from motionlake.sources.feeds import read_feed

FEEDS = (CONTINUOUS_FEED, AMBULATORY_FEED)


def parsed(spark: SparkSession, tables_dir: str, feed: str, keep=rec.FEED_COLUMNS, fields=None) -> DataFrame:
    return rec.parse_messages(read_feed(spark, tables_dir, feed), RECORD_TYPE_OF_FEED[feed], keep, fields)


def valid(spark: SparkSession, tables_dir: str, feed: str, keep=rec.FEED_COLUMNS, fields=None) -> DataFrame:
    return rec.valid_records(parsed(spark, tables_dir, feed, keep, fields), RECORD_TYPE_OF_FEED[feed])


def records(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Distinct valid records of one feed, with their task arrays."""
    return rec.dedup_records(valid(spark, tables_dir, feed, keep=()))


def slim_records(spark: SparkSession, tables_dir: str, feed: str, *cols) -> DataFrame:
    """Distinct valid records of one feed reduced to ``cols`` (column names or
    expressions over the ten record fields).

    Records are told apart by their digest over all ten fields, taken
    before the projection, so two records that differ only in their sensor
    strings stay two rows, while the deduplication shuffle moves the digest
    and the projected columns instead of the record payload."""
    v = valid(spark, tables_dir, feed, keep=())
    slim = v.select("record_type", rec.record_digest(v).alias("_digest"), *cols)
    return slim.dropDuplicates().drop("_digest")


def all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver records of both types with ``n_tasks`` instead of task arrays."""
    n_tasks = task_count(F.col("recorded_tasks")).alias("n_tasks")
    return rec.union_records(*[slim_records(spark, tables_dir, f, *SCALAR_FIELDS, n_tasks) for f in FEEDS])


def slim_tasks(spark: SparkSession, tables_dir: str, feed: str, fields: list[str]) -> DataFrame:
    """Task rows of the distinct valid records of one feed with only the
    record keys, ``task_pos`` and the given task ``fields``."""
    task = F.transform("recorded_tasks", lambda t: F.struct(*[t[f].alias(f) for f in fields]))
    records = slim_records(spark, tables_dir, feed, "subject_id", "record_id", task.alias("tasks"))
    exploded = records.select("record_type", "subject_id", "record_id", F.posexplode("tasks").alias("task_pos", "t"))
    return exploded.select("record_type", "subject_id", "record_id", "task_pos", *[F.col(f"t.{f}").alias(f) for f in fields])


def all_valid(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Valid messages of both feeds with the nine scalar fields only; the task
    arrays are never built."""
    return rec.union_records(*[valid(spark, tables_dir, f, keep, SCALAR_FIELDS) for f in FEEDS])


def tasks(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return rec.explode_tasks(records(spark, tables_dir, feed), RECORD_TYPE_OF_FEED[feed])


def all_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.union_records(*[tasks(spark, tables_dir, f) for f in FEEDS])
