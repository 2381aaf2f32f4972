"""Erase one subject from every stored table of a lake.

Rows are taken out by writing the partitions that hold them anew, so no earlier load or
refresh still shows the subject, and nothing else is touched.  The removed rows' files
are gone afterwards; therefore only lakes that this same process has built are accepted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.operators.records import union_records
from motionlake.plans import inputs, refine, streams
from motionlake.plans.feeds import QUARANTINE_INVALID_MESSAGES_SQL, invalid_feed_messages
from motionlake.plans.silver import MONITORED_SUBJECT
from motionlake.plans.sql_parts import FEED_CTES, SILVER_CTES
from motionlake.schemas import AMBULATORY, CONTINUOUS, RECORD_TYPE_OF_FEED
from motionlake.session import new_work_dir
from motionlake.streaming import ingest
from motionlake.streaming.bronze import bronze_schema, read_bronze

QUARANTINE_SCHEMA = "feed_offset bigint, reason string, value_text string, feed string"
_built: set[str] = set()


@dataclass(frozen=True)
class StoredTable:
    name: str
    path: str
    schema: object
    partitions: tuple[str, ...]
    holds_text: bool = False  #: messages as text instead of rows with a subject

    def about(self, subject_id: str) -> Column:
        if self.holds_text:
            return F.coalesce(F.contains(F.col("value_text"), F.lit(subject_id)), F.lit(False))
        return F.col("subject_id").eqNullSafe(F.lit(subject_id))


def build_lake(spark: SparkSession, tables_dir: str) -> str:
    """A new lake with both bronze tables, the quarantine and the silver tables; its folder."""
    lake = new_work_dir(spark, "lake")
    ingest.await_all(streams.start_both_feeds(spark, tables_dir, lake, echo=False))
    invalid_feed_messages(spark, tables_dir).write.partitionBy("feed").parquet(f"{lake}/quarantine")
    bronze = {t: read_bronze(spark, f"{lake}/bronze_{t.lower()}", t) for t in (RECORD_TYPE_OF_FEED[f] for f in inputs.FEEDS)}
    refine.rebuild_silver(spark, bronze, f"{lake}/silver")
    _built.add(lake)
    return lake


def _generation(spark: SparkSession, lake: str) -> str:
    return f"{lake}/silver/gen={refine.current_state(spark, f'{lake}/silver')['generation']}"


def record_headers(spark: SparkSession, lake: str) -> StoredTable:
    """The silver records' headers, which refreshes read; not counted, as each repeats a record."""
    return StoredTable("record_headers", f"{_generation(spark, lake)}/record_headers", refine.RECORD_HEADERS_SCHEMA, ("_refresh",))


def stored_tables(spark: SparkSession, lake: str) -> list[StoredTable]:
    generation = _generation(spark, lake)
    by_subject = ("_refresh", "record_type", "bucket")
    return [
        StoredTable("bronze_continuous", f"{lake}/bronze_{CONTINUOUS.lower()}", bronze_schema(CONTINUOUS), ("_version",)),
        StoredTable("bronze_ambulatory", f"{lake}/bronze_{AMBULATORY.lower()}", bronze_schema(AMBULATORY), ("_version",)),
        StoredTable("quarantine", f"{lake}/quarantine", QUARANTINE_SCHEMA, ("feed",), holds_text=True),
        StoredTable("subjects", f"{generation}/subjects", refine.SUBJECTS_SCHEMA, ("_refresh",)),
        StoredTable("records", f"{generation}/records", refine.RECORDS_SCHEMA, by_subject),
        StoredTable("tasks", f"{generation}/tasks", refine.TASKS_SCHEMA, by_subject),
        StoredTable("dual_mode_records", f"{generation}/dual_mode_records", refine.HEADERS_SCHEMA + ", _refresh bigint", ("_refresh",)),
    ]


def _erase(spark: SparkSession, table: StoredTable, subject_id: str, staging: str) -> tuple[str, int, int]:
    """Write the partitions that hold the subject anew without it; rows removed and kept.

    The list of partitions is as long as the loads and refreshes that brought the subject."""
    rows = spark.read.schema(table.schema).parquet(table.path)
    gone = table.about(subject_id)
    counted = rows.groupBy(*table.partitions).agg(F.count(F.when(gone, 1)).alias("removed"), F.count(F.lit(1)).alias("n"))
    total = counted.agg(F.coalesce(F.sum("removed"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counted.where("removed > 0").collect()
    if held:
        place = lambda r: reduce(lambda a, b: a & b, [F.col(p) == F.lit(r[p]) for p in table.partitions])
        kept = rows.where(reduce(lambda a, b: a | b, map(place, held))).where(~gone)
        kept.write.partitionBy(*table.partitions).parquet(staging)
        staged = spark.read.schema(rows.schema).parquet(staging)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*table.partitions).parquet(table.path)
        for r in held:
            if r["removed"] == r["n"]:  # nothing is left that could replace the partition
                folder = "/".join(f"{p}={r[p]}" for p in table.partitions)
                spark.createDataFrame([], rows.drop(*table.partitions).schema).write.mode("overwrite").parquet(f"{table.path}/{folder}")
    return table.name, total[0], total[1] - total[0]


def erase_from(spark: SparkSession, lake: str, subject_id: str) -> DataFrame:
    """Take every row about a subject out of all tables of a lake; per table the rows ``removed``
    and ``kept``.  Erasing again, or erasing an unknown subject, removes nothing."""
    if lake not in _built:
        raise PermissionError(f"{lake} was not built by this process; its files are not removed")
    staging = new_work_dir(spark, "kept-rows")
    counts = [_erase(spark, table, subject_id, f"{staging}/{table.name}") for table in stored_tables(spark, lake)]
    headers = record_headers(spark, lake)
    _erase(spark, headers, subject_id, f"{staging}/{headers.name}")
    return spark.createDataFrame(counts, "table_name string, removed bigint, kept bigint")


def erase_subject(spark: SparkSession, tables_dir: str, subject_id: str = MONITORED_SUBJECT) -> DataFrame:
    """Builds the lake from the feeds, then erases one patient from all of its tables and
    reports what was removed."""
    return erase_from(spark, build_lake(spark, tables_dir), subject_id)


# Independent SQL (DuckDB, raw tables as views) that tests compare the query with.
_COUNTS = "count(*) FILTER ({gone}) AS removed, count(*) FILTER (NOT ({gone})) AS kept"
_SUBJECT = _COUNTS.format(gone=f"coalesce(subject_id = '{MONITORED_SUBJECT}', false)")
ERASE_SUBJECT_SQL = SILVER_CTES + f""",
quarantined AS (SELECT * FROM ({QUARANTINE_INVALID_MESSAGES_SQL.removeprefix(FEED_CTES)}))
SELECT 'bronze_continuous' AS table_name, {_SUBJECT} FROM c_parsed
UNION ALL SELECT 'bronze_ambulatory', {_SUBJECT} FROM a_parsed
UNION ALL SELECT 'quarantine', {_COUNTS.format(gone=f"coalesce(contains(value_text, '{MONITORED_SUBJECT}'), false)")} FROM quarantined
UNION ALL SELECT 'subjects', {_SUBJECT} FROM subjects
UNION ALL SELECT 'records', {_SUBJECT} FROM records
UNION ALL SELECT 'tasks', {_SUBJECT} FROM tasks
UNION ALL SELECT 'dual_mode_records', {_SUBJECT} FROM records
  WHERE subject_id IN (SELECT subject_id FROM records GROUP BY subject_id HAVING count(DISTINCT record_type) = 2)
"""
