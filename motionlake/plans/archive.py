"""Named queries over the sensor archive and its import log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.operators import archive as arc
from motionlake.plans import archive_import
from motionlake.plans.sql_parts import ARCHIVE_CTES, integer_of, number_of
from motionlake.schemas import PATH_KEY_FIELDS, SAMPLE_FIELDS
from motionlake.session import new_work_dir
from motionlake.sources.archive import read_archive_table, read_import_log

KEY_COLUMNS = ["source_key", *PATH_KEY_FIELDS]


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive_table(spark, tables_dir)


def archive_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files at any depth, with their sizes (the content is not read)."""
    return arc.csv_files(_files(spark, tables_dir)).select("file_path", "length")


def archive_path_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each CSV file's trial identity read from its relative path."""
    listing = arc.csv_files(_files(spark, tables_dir).select("file_path"))
    return arc.with_path_keys(listing).select("file_path", *KEY_COLUMNS)


def pending_archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files whose path the import log does not name."""
    listing = arc.csv_files(_files(spark, tables_dir).select("file_path"))
    return arc.pending_files(listing, read_import_log(spark, tables_dir)).select(
        "file_path", arc.source_key(F.col("file_path")).alias("source_key")
    )


def stale_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imported CSV files modified after their latest import."""
    listing = arc.csv_files(_files(spark, tables_dir).select("file_path", "modified_at"))
    return arc.stale_imports(listing, read_import_log(spark, tables_dir))


def header_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose header is not exactly x,y,z,timestamp, with a verdict."""
    return arc.header_verdicts(_files(spark, tables_dir))


def quarantine_rejected_files(spark: SparkSession, verdicts: DataFrame, lake_dir: str) -> DataFrame:
    """Writes the rejected files' verdicts to ``<lake_dir>/rejected_files``
    and returns that table."""
    path = f"{lake_dir}/rejected_files"
    verdicts.write.mode("append").parquet(path)
    return spark.read.schema("file_path string, header string, verdict string").parquet(path)


def archive_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags every CSV file whose header is not exactly x,y,z,timestamp and
    quarantines the verdicts in a new lake folder."""
    return quarantine_rejected_files(spark, header_verdicts(spark, tables_dir), new_work_dir(spark, "archive-headers"))


def archive_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows of every CSV file whose header binds x, y, z and timestamp by name."""
    files = arc.csv_files(_files(spark, tables_dir))
    keyed = files.select("content", arc.source_key(F.col("file_path")).alias("source_key"))
    return arc.csv_rows(keyed, ["source_key"])


def sensor_samples_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the archive import into a new lake folder and returns the samples
    table it wrote: the rows of every file that was not yet imported."""
    lake = new_work_dir(spark, "archive")
    archive_import.import_archive(_files(spark, tables_dir), lake, read_import_log(spark, tables_dir))
    return archive_import.read_samples(spark, lake)


def import_sensor_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the archive import into a new lake folder; one row per CSV file
    with 'processed' or 'skipped'."""
    lake = new_work_dir(spark, "archive")
    return archive_import.import_archive(_files(spark, tables_dir), lake, read_import_log(spark, tables_dir))


# A trial of the sample archive that the lookup defaults to.
DEFAULT_TRIAL = {"collection": "lab_sequences", "subject": "lab1", "task": "sn", "sensor": "accelerometer", "trial": 3}


def sensor_trial_lookup(spark: SparkSession, tables_dir: str, **trial) -> DataFrame:
    """The data rows of one archived trial, chosen by its path keys."""
    want = {**DEFAULT_TRIAL, **trial}
    keyed = arc.with_path_keys(arc.csv_files(_files(spark, tables_dir)))
    cond = F.lit(True)
    for k, v in want.items():
        cond = cond & (F.col(k) == F.lit(v))
    return arc.csv_rows(keyed.where(cond), []).select(*SAMPLE_FIELDS)


def sensor_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric X, Y and Z series of every keyed trial, one row per sample and axis."""
    keyed = arc.keyed_only(arc.with_path_keys(arc.csv_files(_files(spark, tables_dir))))
    rows = arc.csv_rows(keyed, KEY_COLUMNS)
    return arc.sensor_trace(rows, KEY_COLUMNS)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = arc.csv_files(_files(spark, tables_dir))
    return arc.csv_rows(files.select("content", arc.source_key(F.col("file_path")).alias("source_key")), ["source_key"])


def trial_sample_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file with data rows: row count, time range, mean of each axis."""
    return arc.trial_stats(_rows(spark, tables_dir))


def trial_max_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: the largest gap between neighbouring timestamps."""
    return arc.trial_max_gap(_rows(spark, tables_dir)).select("source_key", "max_gap_ms")


def archive_inventory_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive subject: distinct tasks, distinct trials and files."""
    keyed = arc.with_path_keys(arc.csv_files(_files(spark, tables_dir).select("file_path")))
    return arc.inventory_by_subject(keyed)


def sensor_pair_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trials that have only one of the two sensor files."""
    keyed = arc.with_path_keys(arc.csv_files(_files(spark, tables_dir).select("file_path")))
    return arc.sensor_pair_completeness(keyed)


# Independent SQL (DuckDB, raw tables as views) that tests compare these
# queries with.
ARCHIVE_FILE_LISTING_SQL = ARCHIVE_CTES + """
SELECT file_path, length FROM listing
"""

ARCHIVE_PATH_KEYS_SQL = ARCHIVE_CTES + """
SELECT file_path, source_key, collection, subject, task, sensor, trial FROM keyed
"""

PENDING_ARCHIVE_FILES_SQL = ARCHIVE_CTES + """
SELECT file_path, source_key FROM pending
"""

STALE_IMPORTS_SQL = ARCHIVE_CTES + """
SELECT l.file_path, l.modified_at, m.last_imported_at
FROM listing l JOIN (SELECT source_path, max(imported_at) AS last_imported_at FROM import_log GROUP BY 1) m
  ON m.source_path = l.file_path
WHERE l.modified_at > m.last_imported_at
"""

HEADER_VERDICTS_SQL = ARCHIVE_CTES + r""",
headers AS (
  SELECT file_path, length, coalesce(regexp_replace(split_part(try(decode(content)), chr(10), 1), '\r$', ''), '') AS header
  FROM listing
)
SELECT file_path, header,
       CASE WHEN length = 0 THEN 'empty'
            WHEN list_sort(string_split(header, ',')) = ['timestamp', 'x', 'y', 'z'] THEN 'reordered'
            WHEN list_has_all(string_split(header, ','), ['x', 'y', 'z', 'timestamp']) THEN 'extra_columns'
            ELSE 'missing_columns' END AS verdict
FROM headers WHERE length = 0 OR header <> 'x,y,z,timestamp'
"""

ARCHIVE_HEADER_CHECK_SQL = HEADER_VERDICTS_SQL

ARCHIVE_CSV_ROWS_SQL = ARCHIVE_CTES + """
SELECT source_key, x, y, z, timestamp FROM csv_rows
"""

SENSOR_SAMPLES_TABLE_SQL = ARCHIVE_CTES + """
SELECT source_key, collection, subject, task, sensor, trial, x, y, z, timestamp
FROM csv_rows WHERE file_path IN (SELECT file_path FROM pending)
"""

IMPORT_SENSOR_ARCHIVE_SQL = ARCHIVE_CTES + """
SELECT source_key, CASE WHEN file_path IN (SELECT file_path FROM pending) THEN 'processed' ELSE 'skipped' END AS status
FROM listing
"""

SENSOR_TRIAL_LOOKUP_SQL = ARCHIVE_CTES + """
SELECT x, y, z, timestamp FROM csv_rows
WHERE collection = 'lab_sequences' AND subject = 'lab1' AND task = 'sn' AND sensor = 'accelerometer' AND trial = 3
"""

SENSOR_TRACE_SQL = ARCHIVE_CTES + f""",
timed AS (
  SELECT source_key, collection, subject, task, sensor, trial, {integer_of('timestamp')} AS ts, x, y, z
  FROM csv_rows WHERE collection IS NOT NULL
)
SELECT source_key, collection, subject, task, sensor, trial, ts AS timestamp, 'x' AS axis, {number_of('x')} AS value FROM timed WHERE ts IS NOT NULL
UNION ALL
SELECT source_key, collection, subject, task, sensor, trial, ts, 'y', {number_of('y')} FROM timed WHERE ts IS NOT NULL
UNION ALL
SELECT source_key, collection, subject, task, sensor, trial, ts, 'z', {number_of('z')} FROM timed WHERE ts IS NOT NULL
"""

TRIAL_SAMPLE_STATS_SQL = ARCHIVE_CTES + f"""
SELECT source_key, count(*) AS n, min({integer_of('timestamp')}) AS min_ts, max({integer_of('timestamp')}) AS max_ts,
       avg({number_of('x')}) AS mean_x, avg({number_of('y')}) AS mean_y, avg({number_of('z')}) AS mean_z
FROM csv_rows GROUP BY source_key
"""

TRIAL_MAX_GAP_SQL = ARCHIVE_CTES + f""",
ts AS (SELECT source_key, {integer_of('timestamp')} AS ts FROM csv_rows),
gaps AS (
  SELECT source_key, ts - lag(ts) OVER (PARTITION BY source_key ORDER BY ts NULLS LAST) AS gap FROM ts
)
SELECT source_key, max(gap) AS max_gap_ms FROM gaps GROUP BY source_key
"""

ARCHIVE_INVENTORY_BY_SUBJECT_SQL = ARCHIVE_CTES + """
SELECT collection, subject, count(DISTINCT task) AS n_tasks, count(DISTINCT (task, trial)) AS n_trials, count(*) AS n_files
FROM keyed WHERE collection IS NOT NULL GROUP BY ALL
"""

SENSOR_PAIR_COMPLETENESS_SQL = ARCHIVE_CTES + """
SELECT collection, subject, task, trial, min(sensor) AS present_sensor
FROM keyed WHERE collection IS NOT NULL AND sensor IN ('accelerometer', 'gyroscope')
GROUP BY ALL HAVING count(DISTINCT sensor) = 1
"""


def archive_import_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection folder (lower case): CSV files listed, imported (named
    by the import log), pending and stale (modified after their last import),
    to watch the archive import keep up."""
    listing = arc.csv_files(_files(spark, tables_dir).select("file_path", "modified_at"))
    log = read_import_log(spark, tables_dir)
    last = log.groupBy(F.col("source_path").alias("file_path")).agg(F.max("imported_at").alias("last_imported_at"))
    joined = listing.join(last, "file_path", "left")
    collection = F.lower(F.get(F.split(F.col("file_path"), "/", -1), 0))
    imported = F.col("last_imported_at").isNotNull()
    return joined.groupBy(collection.alias("collection")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(imported, 1)).alias("imported"),
        F.count(F.when(~imported, 1)).alias("pending"),
        F.count(F.when(imported & (F.col("modified_at") > F.col("last_imported_at")), 1)).alias("stale"),
    )


ARCHIVE_IMPORT_BACKLOG_SQL = ARCHIVE_CTES + """,
last AS (SELECT source_path, max(imported_at) AS last_imported_at FROM import_log GROUP BY 1)
SELECT lower(string_split(l.file_path, '/')[1]) AS collection, count(*) AS files,
       count(last.source_path) AS imported, count(*) - count(last.source_path) AS pending,
       count(*) FILTER (WHERE l.modified_at > last.last_imported_at) AS stale
FROM listing l LEFT JOIN last ON last.source_path = l.file_path GROUP BY 1
"""
