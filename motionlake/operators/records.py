"""From feed messages to the silver record, subject and task tables.

Grains:
* parsed messages  -- one row per feed message, malformed ones as all-null rows
* valid records    -- parsed messages with both subject_id and record_id present
* silver records   -- distinct valid records per record type (all ten fields compared)
* silver subjects  -- one row per (subject_id, name, diagnosis)
* silver tasks     -- one flat row per task array element of each silver record
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.functions.records import parse_record, task_count
from motionlake.schemas import (
    AMBULATORY,
    CONTINUOUS,
    KEY_FIELDS,
    RECORD_FIELDS,
    SCALAR_FIELDS,
    TASK_COLUMNS,
    TASK_SCHEMA_OF_TYPE,
)

FEED_COLUMNS = ("feed_offset", "feed_partition", "feed_ts")


def parse_messages(
    messages: DataFrame, record_type: str, keep: tuple[str, ...] = FEED_COLUMNS, fields: list[str] | None = None
) -> DataFrame:
    """One row per message: the ``keep`` columns and the ten record fields.

    The parsed struct is spread into columns with ``inline`` over a
    one-element array.  The generator keeps the JSON parse in one place, so
    filters on parsed fields (such as the key check) are not pushed below it
    and the parser runs once per message instead of once per filter.
    ``fields`` limits the parse to the record fields a query needs."""
    parsed = parse_record(F.col("value"), record_type, fields)
    return messages.select(*keep, F.inline(F.array(parsed)))


def tag_record_type(df: DataFrame, record_type: str) -> DataFrame:
    """Adds the constant ``record_type`` column in front."""
    return df.select(F.lit(record_type).alias("record_type"), *df.columns)


def drop_null_records(df: DataFrame, required: list[str] = KEY_FIELDS) -> DataFrame:
    """Keeps rows whose required fields are all present (an empty string is present)."""
    return df.dropna(how="any", subset=required)


def valid_records(parsed: DataFrame, record_type: str) -> DataFrame:
    """Parsed messages that can become a silver record, tagged by type."""
    return tag_record_type(drop_null_records(parsed), record_type)


def dedup_records(valid: DataFrame) -> DataFrame:
    """Distinct records: ``record_type`` and all ten record fields compared,
    the task array included.  Feed positions are dropped first, so a
    redelivered message collapses into its first copy while records that
    differ anywhere stay apart."""
    return valid.select("record_type", *RECORD_FIELDS).dropDuplicates()


def with_task_count(records: DataFrame) -> DataFrame:
    """Record headers plus ``n_tasks`` instead of the task array."""
    return records.select("record_type", *SCALAR_FIELDS, task_count(F.col("recorded_tasks")).alias("n_tasks"))


def record_headers(records: DataFrame) -> DataFrame:
    """The nine scalar fields and ``record_type``, without any task data."""
    return records.select("record_type", *SCALAR_FIELDS)


def union_records(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing on one side become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def explode_tasks(records: DataFrame, record_type: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per task array element, keyed by the record keys and the
    element's position (plus any ``carry`` columns).  Null or empty arrays
    give no rows."""
    fields = TASK_SCHEMA_OF_TYPE[record_type].fieldNames()
    keys = ["record_type", "subject_id", "record_id", *carry]
    exploded = records.select(*keys, F.posexplode("recorded_tasks").alias("task_pos", "task"))
    out = exploded.select(*keys, "task_pos", *[F.col(f"task.{f}").alias(f) for f in fields])
    missing = [c for c in TASK_COLUMNS if c not in out.columns]
    types = {"trial": "int"}
    for c in missing:
        out = out.withColumn(c, F.lit(None).cast(types.get(c, "string")))
    return out.select(*TASK_COLUMNS, *carry)


def record_digest(records: DataFrame) -> F.Column:
    """SHA-256 of a record's ten fields, written out with their names and nulls.

    Records that differ in any field have different digests, also where a value
    stands in another field or an array is empty instead of null, so the digest
    stands in for the payload in deduplication state and anti-joins."""
    text = F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(text, 256))


def subjects_table(valid: DataFrame) -> DataFrame:
    """One row per distinct (subject_id, name, diagnosis) over valid records;
    null is a value of its own.  ``birth_year`` is the smallest seen."""
    return valid.groupBy("subject_id", "name", "diagnosis").agg(F.min("birth_year").alias("birth_year"))


def _has(record_type: str) -> F.Column:
    return F.max(F.when(F.col("record_type") == record_type, 1).otherwise(0))


def types_per_subject(records: DataFrame) -> DataFrame:
    """Subjects that have records of both types.  Integer flags keep the
    aggregation hash-based and partial, one row per subject and partition."""
    return (
        records.groupBy("subject_id")
        .agg(_has(AMBULATORY).alias("a"), _has(CONTINUOUS).alias("c"))
        .where((F.col("a") == 1) & (F.col("c") == 1))
        .select("subject_id")
    )


def dual_mode_records(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Headers of the subjects that have at least one record of each type.
    ``records`` only needs ``record_type`` and ``subject_id``; the key set is
    the same before and after deduplication."""
    return headers.join(types_per_subject(records), "subject_id", "left_semi").select(*headers.columns)


def distinct_subjects(records: DataFrame) -> DataFrame:
    return records.select("record_type", "subject_id").distinct()


def distinct_records(records: DataFrame) -> DataFrame:
    return records.select("record_type", "subject_id", "record_id").distinct()


def shared_record_ids(records: DataFrame) -> DataFrame:
    """(subject_id, record_id) pairs present as both record types."""
    return (
        records.groupBy("subject_id", "record_id")
        .agg(_has(AMBULATORY).alias("a"), _has(CONTINUOUS).alias("c"))
        .where((F.col("a") == 1) & (F.col("c") == 1))
        .select("subject_id", "record_id")
    )


def subject_records(records: DataFrame, subject_id: str) -> DataFrame:
    """One subject's records; the equality filter reaches the Parquet scan."""
    return records.where(F.col("subject_id") == F.lit(subject_id))


def record_tasks(tasks: DataFrame, subject_id: str, record_id: str) -> DataFrame:
    """One record's tasks, of every record type."""
    return tasks.where((F.col("subject_id") == F.lit(subject_id)) & (F.col("record_id") == F.lit(record_id)))
