"""Fixed schemas of the record feeds and the names shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Record type labels stored in the silver tables, as the lake has always
# written them: Spanish for "ambulatory" and "continuous".
AMBULATORY = "Ambulatorio"
CONTINUOUS = "Continuo"

# Feed names used in results that mix both feeds.
AMBULATORY_FEED = "ambulatory"
CONTINUOUS_FEED = "continuous"

RECORD_TYPE_OF_FEED = {AMBULATORY_FEED: AMBULATORY, CONTINUOUS_FEED: CONTINUOUS}

# Stored table names of the raw inputs.
FEED_TABLES = {CONTINUOUS_FEED: "continuous_feed", AMBULATORY_FEED: "ambulatory_feed"}
INTAKE_TABLE = "intake_requests"
ARCHIVE_TABLE = "archive_files"
IMPORT_LOG_TABLE = "import_log"

# One message of a feed: position, partition, send time and the raw bytes.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("feed_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Task fields common to both record types, in stored order.
COMMON_TASK_FIELDS = [
    "accelerometer_filename",
    "gyroscope_filename",
    "accelerometer_values",
    "gyroscope_values",
    "task_id",
    "task_name",
]
SENSOR_VALUE_FIELDS = {"accelerometer": "accelerometer_values", "gyroscope": "gyroscope_values"}


def _strings(names):
    return [T.StructField(n, T.StringType()) for n in names]


AMBULATORY_TASK = T.StructType(_strings(COMMON_TASK_FIELDS) + [T.StructField("trial", T.IntegerType())])
CONTINUOUS_TASK = T.StructType(_strings(COMMON_TASK_FIELDS + ["starts_at", "ends_at"]))

# The nine scalar record fields, in stored order.
SCALAR_FIELDS = [
    "subject_id",
    "record_id",
    "name",
    "birth_year",
    "illness_start_year",
    "diagnosis",
    "gender",
    "dominant_hand",
    "record_added_on",
]
RECORD_FIELDS = SCALAR_FIELDS + ["recorded_tasks"]
KEY_FIELDS = ["subject_id", "record_id"]


def record_schema(task: T.StructType) -> T.StructType:
    ints = {"birth_year", "illness_start_year"}
    fields = [
        T.StructField(n, T.IntegerType() if n in ints else T.StringType()) for n in SCALAR_FIELDS
    ]
    return T.StructType(fields + [T.StructField("recorded_tasks", T.ArrayType(task))])


AMBULATORY_RECORD = record_schema(AMBULATORY_TASK)
CONTINUOUS_RECORD = record_schema(CONTINUOUS_TASK)

RECORD_SCHEMA_OF_TYPE = {AMBULATORY: AMBULATORY_RECORD, CONTINUOUS: CONTINUOUS_RECORD}
TASK_SCHEMA_OF_TYPE = {AMBULATORY: AMBULATORY_TASK, CONTINUOUS: CONTINUOUS_TASK}

# Flat task table: record keys, position in the array, then both task shapes.
TASK_COLUMNS = ["record_type", "subject_id", "record_id", "task_pos"] + COMMON_TASK_FIELDS + [
    "trial",
    "starts_at",
    "ends_at",
]
CONTINUOUS_TASK_COLUMNS = [c for c in TASK_COLUMNS if c != "trial"]
AMBULATORY_TASK_COLUMNS = [c for c in TASK_COLUMNS if c not in ("starts_at", "ends_at")]

# Columns of an archive file as a binary-file scan yields them.
ARCHIVE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
SAMPLE_FIELDS = ["x", "y", "z", "timestamp"]
PATH_KEY_FIELDS = ["collection", "subject", "task", "sensor", "trial"]
