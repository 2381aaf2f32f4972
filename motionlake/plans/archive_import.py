"""Incremental import of the sensor archive into one long samples table.

Layout below ``lake_dir``:

* ``samples/collection=<c>/import_run=<r>/`` -- data rows of the imported files
* ``import_manifest/import_run=<r>/``        -- one row per file a run imported
* ``import_reports/import_run=<r>/``         -- what a run reported per file

A run writes its report, then its samples, then its manifest.  A file counts
as imported when the prior import log or the manifest names it.  A run that
stopped between the two writes left samples without a manifest; the next run
first records those files in the manifest under the stopped run's partition.
A rerun therefore adds no row, and a crash between the writes never
duplicates data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.operators import archive as arc
from motionlake.schemas import PATH_KEY_FIELDS
from motionlake.sources import fs

SAMPLE_COLUMNS = ["source_key", *PATH_KEY_FIELDS, "x", "y", "z", "timestamp"]
# Stored samples schema, given explicitly so partition values are never
# re-inferred (a subject such as '000003' must stay text).
SAMPLES_SCHEMA = (
    "source_key string, subject string, task string, sensor string, trial int, "
    "x string, y string, z string, timestamp string, collection string, import_run string"
)
MANIFEST_SCHEMA = "file_path string, source_key string, imported_at timestamp, import_run string"


def _run_partitions(spark, path: str) -> set[str]:
    return {n.split("=", 1)[1] for n in fs.list_names(spark, path) if n.startswith("import_run=")}


def adopt_orphaned_runs(spark, lake_dir: str) -> None:
    """Record in the manifest the files of any run that wrote samples but
    stopped before its manifest, under that run's own partition, so later
    runs see them as committed without scanning their samples again.
    Rewriting such a partition is idempotent."""
    manifest = f"{lake_dir}/import_manifest"
    samples = f"{lake_dir}/samples"
    committed = _run_partitions(spark, manifest)
    written = set()
    for part in fs.list_names(spark, samples):
        if part.startswith("collection="):
            written |= _run_partitions(spark, f"{samples}/{part}")
    orphaned = sorted(written - committed)
    if not orphaned:
        return
    rows = spark.read.schema(SAMPLES_SCHEMA).parquet(samples).where(F.col("import_run").isin(orphaned))
    (
        rows.select("source_key", "import_run")
        .distinct()
        .select(
            F.concat("source_key", F.lit(".csv")).alias("file_path"),
            "source_key",
            F.current_timestamp().alias("imported_at"),
            "import_run",
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("import_run")
        .parquet(manifest)
    )


def imported_paths(spark, lake_dir: str, prior_log: DataFrame | None) -> DataFrame:
    """Every file path already imported (as ``source_path``): named by the
    prior import log or by the manifest (orphaned runs adopted first)."""
    adopt_orphaned_runs(spark, lake_dir)
    frames = []
    if prior_log is not None:
        frames.append(prior_log.select("source_path"))
    manifest = f"{lake_dir}/import_manifest"
    if _run_partitions(spark, manifest):
        frames.append(spark.read.schema(MANIFEST_SCHEMA).parquet(manifest).select(F.col("file_path").alias("source_path")))
    if not frames:
        return files_schema_empty(spark)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def files_schema_empty(spark) -> DataFrame:
    return spark.createDataFrame([], "source_path string")


def sample_rows(files: DataFrame) -> DataFrame:
    """Data rows of the given files whose header binds by name, keyed by path."""
    keyed = arc.with_path_keys(files)
    return arc.csv_rows(keyed, ["source_key", *PATH_KEY_FIELDS]).select(*SAMPLE_COLUMNS)


def files_to_read(listing: DataFrame, report: DataFrame) -> DataFrame:
    """The listed files that the stored ``report`` calls processed, with their contents.

    A first import reads every file and joins nothing.  Later ones join the shorter of both
    lists, which Spark can send to the scan instead of shuffling the contents."""
    n = {r["status"]: r["count"] for r in report.groupBy("status").count().collect()}
    processed, skipped = n.get("processed", 0), n.get("skipped", 0)
    if not skipped:
        return listing
    status, how = ("processed", "left_semi") if processed <= skipped else ("skipped", "left_anti")
    paths = report.where(F.col("status") == status).select(F.concat("source_key", F.lit(".csv")).alias("file_path"))
    return listing.join(paths, "file_path", how)


def import_archive(files: DataFrame, lake_dir: str, prior_log: DataFrame | None = None) -> DataFrame:
    """Import the archive's pending CSV files; return ``(source_key, status)``
    per listed file, 'processed' or 'skipped'."""
    spark = files.sparkSession
    run_id = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    listing = arc.csv_files(files)
    done = imported_paths(spark, lake_dir, prior_log)
    pending = arc.pending_files(listing, done)

    report_path = f"{lake_dir}/import_reports/import_run={run_id}"
    status = F.when(F.col("p").isNotNull(), "processed").otherwise("skipped")
    report = listing.select("file_path").join(
        pending.select("file_path", F.lit(True).alias("p")), "file_path", "left"
    ).select(arc.source_key(F.col("file_path")).alias("source_key"), status.alias("status"))
    report.write.mode("overwrite").parquet(report_path)
    processed = spark.read.parquet(report_path).where(F.col("status") == "processed")

    todo = files_to_read(listing, spark.read.parquet(report_path))
    (
        sample_rows(todo)
        .withColumn("import_run", F.lit(run_id))
        .write.mode("append")
        .partitionBy("collection", "import_run")
        .parquet(f"{lake_dir}/samples")
    )
    (
        processed.select(
            F.concat("source_key", F.lit(".csv")).alias("file_path"),
            "source_key",
            F.current_timestamp().alias("imported_at"),
            F.lit(run_id).alias("import_run"),
        )
        .write.mode("append")
        .partitionBy("import_run")
        .parquet(f"{lake_dir}/import_manifest")
    )
    return spark.read.parquet(report_path)


def read_samples(spark, lake_dir: str) -> DataFrame:
    """The samples table, without the run column."""
    return spark.read.schema(SAMPLES_SCHEMA).parquet(f"{lake_dir}/samples").select(*SAMPLE_COLUMNS)


def sensor_trial(
    spark, lake_dir: str, collection: str, subject: str, task: str, sensor: str, trial: int
) -> DataFrame:
    """The stored samples of one archived trial; the collection filter prunes
    folders, the others are pushed to the Parquet scan."""
    samples = read_samples(spark, lake_dir)
    cond = (
        (F.col("collection") == F.lit(collection))
        & (F.col("subject") == F.lit(subject))
        & (F.col("task") == F.lit(task))
        & (F.col("sensor") == F.lit(sensor))
        & (F.col("trial") == F.lit(trial))
    )
    return samples.where(cond).select("x", "y", "z", "timestamp")
