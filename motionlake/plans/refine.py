"""Bronze to silver: the subject, record, task and dual-mode header tables.

Layout below ``silver_dir``:

* ``_commits/<n>``                  -- the committed states, the last of which
  holds: generation, last refresh number and the last bronze load of each feed
  it consumed
* ``gen=<g>/subjects/_refresh=k``   -- per-refresh subject aggregates; readers
  merge them (smallest birth year per key), so an upsert rewrites no old file
* ``gen=<g>/records/_refresh=k/record_type=t/bucket=b`` -- distinct records
  with task arrays and a content digest
* ``gen=<g>/tasks/_refresh=k/record_type=t/bucket=b``   -- one flat row per task
* ``gen=<g>/record_headers/_refresh=k``  -- the records again without their tasks,
  in few files: all that later refreshes read of the stored records
* ``gen=<g>/dual_mode_records/_refresh=k``  -- the headers that refresh k added

``bucket`` is ``pmod(xxhash64(subject_id), buckets)``: one subject's records
and tasks sit in one folder per refresh and type, so a lookup by subject
reads only that folder.  Rows are range-partitioned before the write, so a
subject holding a large share of all rows is split over several tasks
instead of landing whole in one.

A rebuild writes refresh 0 of a new generation and then commits
it; nothing of an older generation is touched.  A refresh
k+1 reads only the bronze loads newer than those consumed by refresh k,
inserts the records not seen before and their tasks, and commits by
writing a new file.  It opens none of the many record and task folders of
earlier refreshes, so it takes as long as its loads and the stored headers are
large, however many refreshes went before.  Readers only see committed
refreshes, and a refresh that stopped half-way is redone over its own
partitions, so repeating it gives the same tables.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.operators import records as rec
from motionlake.functions.records import task_count
from motionlake.operators.records import record_digest
from motionlake.schemas import AMBULATORY, CONTINUOUS, RECORD_FIELDS, SCALAR_FIELDS, TASK_COLUMNS
from motionlake.sources import fs
from motionlake.sources.tables import subject_bucket, write_by_subject

TABLES = ("subjects", "records", "tasks", "dual_mode_records")
DEFAULT_BUCKETS = 64
# Stored with each commit.  Tables of layout 1 have no record headers, and all
# dual-mode headers in each refresh.
LAYOUT = 2

UNIFIED_TASK = (
    "struct<accelerometer_filename:string,gyroscope_filename:string,accelerometer_values:string,"
    "gyroscope_values:string,task_id:string,task_name:string,trial:int,starts_at:string,ends_at:string>"
)
SUBJECTS_SCHEMA = "subject_id string, name string, diagnosis string, birth_year int, _refresh bigint"
RECORDS_SCHEMA = (
    "subject_id string, record_id string, name string, birth_year int, illness_start_year int, "
    "diagnosis string, gender string, dominant_hand string, record_added_on string, "
    f"recorded_tasks array<{UNIFIED_TASK}>, digest binary, _refresh bigint, record_type string, bucket int"
)
TASKS_SCHEMA = (
    "subject_id string, record_id string, task_pos int, accelerometer_filename string, "
    "gyroscope_filename string, accelerometer_values string, gyroscope_values string, task_id string, "
    "task_name string, trial int, starts_at string, ends_at string, _refresh bigint, record_type string, bucket int"
)
HEADERS_SCHEMA = (
    "record_type string, subject_id string, record_id string, name string, birth_year int, "
    "illness_start_year int, diagnosis string, gender string, dominant_hand string, record_added_on string"
)
RECORD_HEADERS_SCHEMA = HEADERS_SCHEMA + ", digest binary, _refresh bigint"


def _unified_tasks(record_type: str) -> F.Column:
    def one(t):
        fields = {
            "accelerometer_filename": t["accelerometer_filename"],
            "gyroscope_filename": t["gyroscope_filename"],
            "accelerometer_values": t["accelerometer_values"],
            "gyroscope_values": t["gyroscope_values"],
            "task_id": t["task_id"],
            "task_name": t["task_name"],
            "trial": t["trial"] if record_type == AMBULATORY else F.lit(None).cast("int"),
            "starts_at": t["starts_at"] if record_type == CONTINUOUS else F.lit(None).cast("string"),
            "ends_at": t["ends_at"] if record_type == CONTINUOUS else F.lit(None).cast("string"),
        }
        return F.struct(*[v.alias(k) for k, v in fields.items()])

    return F.transform("recorded_tasks", one)


def distinct_records(bronze: DataFrame, record_type: str) -> DataFrame:
    """Distinct valid records of one bronze table with their digest and the
    task array in the shape shared by both record types."""
    valid = rec.valid_records(bronze.select(*RECORD_FIELDS), record_type)
    distinct = valid.dropDuplicates()
    distinct = distinct.withColumn("digest", record_digest(distinct))
    return distinct.withColumn("recorded_tasks", _unified_tasks(record_type))


def _write(df: DataFrame, path: str, partitions: list[str], order: list[str]) -> None:
    """Write headers of one refresh in few files; only that refresh's partitions are
    replaced, which matters only when an interrupted refresh is redone.

    Headers are dealt by hash: dealing by range would work out all rows once more
    to find the ranges, and headers are always read whole."""
    (
        df.repartition(*partitions, *order)
        .sortWithinPartitions(*partitions, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _commits(spark: SparkSession, silver_dir: str) -> list[int]:
    """The numbers of all commits, oldest first."""
    return sorted(int(n) for n in fs.list_names(spark, f"{silver_dir}/_commits") if n.isdigit())


def current_state(spark: SparkSession, silver_dir: str) -> dict | None:
    """The state that was committed last, or None before the first rebuild."""
    commits = _commits(spark, silver_dir)
    return json.loads(fs.read_text(spark, f"{silver_dir}/_commits/{commits[-1]}")) if commits else None


def _commit(spark: SparkSession, silver_dir: str, generation: str, refresh: int, consumed: dict[str, int], buckets: int) -> None:
    state = {"generation": generation, "refresh": refresh, "consumed": consumed, "buckets": buckets, "layout": LAYOUT}
    number = max(_commits(spark, silver_dir), default=0) + 1
    fs.write_text(spark, f"{silver_dir}/_commits/{number}", json.dumps(state))


def _gen_dir(silver_dir: str, generation: str) -> str:
    return f"{silver_dir}/gen={generation}"


def _apply(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    silver_dir: str,
    generation: str,
    refresh: int,
    since: dict[str, int],
    buckets: int,
) -> None:
    """Write refresh ``refresh`` of a generation from the bronze loads newer
    than ``since``, then commit it."""
    gen = _gen_dir(silver_dir, generation)
    new_loads = {rt: table.where(F.col("_version") > F.lit(since.get(rt, -1))) for rt, table in bronze.items()}
    # The newest load of every feed, in one small job over the load column.
    tops = rec.union_records(
        *[loads.agg(F.max("_version").alias("top")).select(F.lit(rt).alias("rt"), "top") for rt, loads in new_loads.items()]
    ).collect()
    consumed = {r.rt: (since.get(r.rt, -1) if r.top is None else int(r.top)) for r in tops}
    records = rec.union_records(*[distinct_records(loads, record_type) for record_type, loads in new_loads.items()])
    if refresh > 0:
        # Only the digests of the stored records are read.
        seen = _record_headers(spark, gen, refresh - 1).select("record_type", "digest")
        records = records.join(seen, ["record_type", "digest"], "left_anti")
    _write_records_and_tasks(spark, gen, refresh, records, buckets)
    # The subjects of records stored earlier are stored as well, so new headers hold all that is new about subjects.
    new_headers = _record_headers(spark, gen, refresh).where(F.col("_refresh") == F.lit(refresh))
    _write_subjects(rec.subjects_table(new_headers), gen, refresh)
    _write_dual_mode(spark, gen, refresh)
    _commit(spark, silver_dir, generation, refresh, consumed, buckets)


def _write_subjects(subjects: DataFrame, gen: str, refresh: int) -> None:
    # Subjects come out of an aggregation already spread by key and are small
    # (one row per subject, name and diagnosis), so they are written as they are.
    (
        subjects.withColumn("_refresh", F.lit(refresh).cast("bigint"))
        .sortWithinPartitions("subject_id", "name", "diagnosis")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_refresh")
        .parquet(f"{gen}/subjects")
    )


def _write_records_and_tasks(spark: SparkSession, gen: str, refresh: int, records: DataFrame, buckets: int) -> None:
    """Write records as refresh ``refresh``, then their tasks and headers from
    the written records (reading them back cuts the lineage)."""
    records = records.withColumn("_refresh", F.lit(refresh).cast("bigint")).withColumn("_tie", F.col("digest"))
    keys = ["subject_id", "record_id"]
    write_by_subject(records, f"{gen}/records", buckets, keys, ["_refresh", "record_type"], tie_break=["_tie"])

    written = _records_of(spark, gen, refresh)
    tasks = written.select(
        "_refresh", "record_type", "subject_id", "record_id", F.col("digest").alias("_tie"),
        F.posexplode("recorded_tasks").alias("task_pos", "task"),
    ).select("_refresh", "record_type", "subject_id", "record_id", "_tie", "task_pos", "task.*")
    # The files of the records are dealt by subject already, and tasks stay with their records.
    write_by_subject(
        tasks, f"{gen}/tasks", buckets, keys + ["task_pos"], ["_refresh", "record_type"], tie_break=["_tie"], dealt=True
    )
    headers = written.select("record_type", *SCALAR_FIELDS, "digest", "_refresh")
    _write(headers, f"{gen}/record_headers", ["_refresh"], ["record_type", *keys, "digest"])


def _write_dual_mode(spark: SparkSession, gen: str, refresh: int) -> None:
    """Write the dual-mode headers that refresh ``refresh`` adds: those of its own
    records, and the earlier ones of subjects that had one record type before."""
    headers = _record_headers(spark, gen, refresh)
    # Since when a subject has records of a type: read once for the subjects of now and of before.
    types = headers.groupBy("subject_id", "record_type").agg(F.min("_refresh").alias("since"))
    dual = rec.dual_mode_records(headers.drop("digest"), types.where(F.col("since") <= F.lit(refresh)))
    if refresh > 0:
        before = rec.types_per_subject(types.where(F.col("since") < F.lit(refresh))).withColumnRenamed("subject_id", "known")
        dual = dual.join(before, (F.col("subject_id") == F.col("known")) & (F.col("_refresh") < F.lit(refresh)), "left_anti")
    _write(dual.withColumn("_refresh", F.lit(refresh).cast("bigint")), f"{gen}/dual_mode_records", ["_refresh"], ["subject_id", "record_id"])


def compact_silver(spark: SparkSession, silver_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Fold every committed refresh of the current generation into refresh 0
    of a new generation, reading silver (already deduplicated) rather than
    bronze, then switch to it.  Later refreshes continue from the same bronze
    loads.  Keeps the number of folders and files bounded for a lake refreshed
    often."""
    state = current_state(spark, silver_dir)
    if state is None:
        raise FileNotFoundError(f"no committed silver tables below {silver_dir}")
    generation = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    gen = _gen_dir(silver_dir, generation)
    _write_subjects(read_subjects(spark, silver_dir), gen, 0)
    records = read_records(spark, silver_dir).drop("_refresh", "bucket")
    _write_records_and_tasks(spark, gen, 0, records, buckets)
    _write_dual_mode(spark, gen, 0)
    _commit(spark, silver_dir, generation, 0, state["consumed"], buckets)
    return table_counts(spark, silver_dir)


def rebuild_silver(spark: SparkSession, bronze: dict[str, DataFrame], silver_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rebuild every silver table from the whole bronze tables as refresh 0
    of a new generation.  Running it again on unchanged bronze gives
    identical tables."""
    generation = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    _apply(spark, bronze, silver_dir, generation, 0, {}, buckets)
    return table_counts(spark, silver_dir)


def refresh_silver(
    spark: SparkSession, bronze: dict[str, DataFrame], silver_dir: str, buckets: int = DEFAULT_BUCKETS, count: bool = True
) -> DataFrame | None:
    """Bring silver up to date with the bronze loads added since the last
    committed refresh; the first refresh is a rebuild, and only then does
    ``buckets`` matter: later ones keep the number stored with the tables.

    Returns the row count of each table.  Counting lists the folders of all
    refreshes, which ``count=False`` saves where more refreshes follow."""
    state = current_state(spark, silver_dir)
    if state is None:
        return rebuild_silver(spark, bronze, silver_dir, buckets)
    if state.get("layout") != LAYOUT:
        compact_silver(spark, silver_dir, state["buckets"])
        state = current_state(spark, silver_dir)
    _apply(spark, bronze, silver_dir, state["generation"], state["refresh"] + 1, state["consumed"], state["buckets"])
    return table_counts(spark, silver_dir) if count else None


def _records(spark: SparkSession, gen: str, upto: int) -> DataFrame:
    return spark.read.schema(RECORDS_SCHEMA).parquet(f"{gen}/records").where(F.col("_refresh") <= F.lit(upto))


def _records_of(spark: SparkSession, gen: str, refresh: int) -> DataFrame:
    """The records of one refresh; the folders of others are not even listed."""
    path = f"{gen}/records/_refresh={refresh}"
    if not fs.exists(spark, path):  # it brought no new record
        return spark.createDataFrame([], RECORDS_SCHEMA)
    return spark.read.schema(RECORDS_SCHEMA).option("basePath", f"{gen}/records").parquet(path)


def _record_headers(spark: SparkSession, gen: str, upto: int) -> DataFrame:
    return spark.read.schema(RECORD_HEADERS_SCHEMA).parquet(f"{gen}/record_headers").where(F.col("_refresh") <= F.lit(upto))


def _committed(spark: SparkSession, silver_dir: str) -> tuple[str, int]:
    state = current_state(spark, silver_dir)
    if state is None:
        raise FileNotFoundError(f"no committed silver tables below {silver_dir}")
    return _gen_dir(silver_dir, state["generation"]), state["refresh"]


def read_subjects(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The subject table: per-refresh aggregates merged per key."""
    gen, k = _committed(spark, silver_dir)
    parts = spark.read.schema(SUBJECTS_SCHEMA).parquet(f"{gen}/subjects").where(F.col("_refresh") <= F.lit(k))
    return rec.subjects_table(parts)


def read_records(spark: SparkSession, silver_dir: str) -> DataFrame:
    gen, k = _committed(spark, silver_dir)
    return _records(spark, gen, k)


def read_tasks(spark: SparkSession, silver_dir: str) -> DataFrame:
    gen, k = _committed(spark, silver_dir)
    tasks = spark.read.schema(TASKS_SCHEMA).parquet(f"{gen}/tasks").where(F.col("_refresh") <= F.lit(k))
    return tasks.select(*TASK_COLUMNS)


def read_dual_mode(spark: SparkSession, silver_dir: str) -> DataFrame:
    gen, k = _committed(spark, silver_dir)
    schema = HEADERS_SCHEMA + ", _refresh bigint"
    first = 0 if current_state(spark, silver_dir).get("layout") == LAYOUT else k
    return spark.read.schema(schema).parquet(f"{gen}/dual_mode_records").where(F.col("_refresh").between(first, k)).drop("_refresh")


def subject_records(spark: SparkSession, silver_dir: str, subject_id: str) -> DataFrame:
    """One subject's stored records; the bucket filter prunes folders."""
    records, buckets = read_records(spark, silver_dir), current_state(spark, silver_dir)["buckets"]
    return records.where(
        (F.col("bucket") == subject_bucket(F.lit(subject_id), buckets)) & (F.col("subject_id") == F.lit(subject_id))
    ).select("record_type", *SCALAR_FIELDS, task_count(F.col("recorded_tasks")).alias("n_tasks"))


def record_tasks(spark: SparkSession, silver_dir: str, subject_id: str, record_id: str) -> DataFrame:
    """One record's stored tasks, of both record types; the bucket filter
    prunes folders and the sorted files let Parquet statistics skip the rest."""
    gen, k = _committed(spark, silver_dir)
    buckets = current_state(spark, silver_dir)["buckets"]
    tasks = spark.read.schema(TASKS_SCHEMA).parquet(f"{gen}/tasks")
    return tasks.where(
        (F.col("_refresh") <= F.lit(k))
        & (F.col("bucket") == subject_bucket(F.lit(subject_id), buckets))
        & (F.col("subject_id") == F.lit(subject_id))
        & (F.col("record_id") == F.lit(record_id))
    ).select(*TASK_COLUMNS)


def table_counts(spark: SparkSession, silver_dir: str) -> DataFrame:
    frames = {
        "subjects": read_subjects(spark, silver_dir),
        "records": read_records(spark, silver_dir),
        "tasks": read_tasks(spark, silver_dir),
        "dual_mode_records": read_dual_mode(spark, silver_dir),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
