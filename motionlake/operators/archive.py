"""The sensor archive: which files exist, what trial each one holds, which
are imported, and their samples.

Input is a file table ``(file_path, modified_at, length, content)`` (see
``motionlake.sources.archive``).  A file's lines are parsed inside its own
row with array functions, so reading the archive needs no shuffle; grouping
happens only where a question spans files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.functions.samples import csv_header_names, header_binds_samples, text_lines
from motionlake.functions.text import decode_utf8, finite_number, integer_text
from motionlake.operators.gaps import largest_gap
from motionlake.schemas import SAMPLE_FIELDS

EXPECTED_HEADER = "x,y,z,timestamp"


def csv_files(files: DataFrame) -> DataFrame:
    """Files whose name ends in '.csv' (case-sensitive), zero-byte ones included."""
    return files.where(F.col("file_path").endswith(".csv"))


def source_key(file_path: F.Column) -> F.Column:
    """The file path without its final '.csv'."""
    return F.regexp_replace(file_path, r"\.csv$", "")


def with_path_keys(files: DataFrame) -> DataFrame:
    """Adds ``source_key`` and the trial identity read from the path
    ``<collection>/<subject>/<task>/<subject>-<task>-<sensor>-<trial>.csv``.
    Paths outside that rule keep their source_key and get null keys."""
    parts = F.split(F.col("file_path"), "/", -1)
    c, p, k, f = (F.get(parts, i) for i in range(4))
    sensor = F.regexp_extract(f, r"-([a-z]+)-([0-9]+)\.csv$", 1)
    trial_text = F.regexp_extract(f, r"-([a-z]+)-([0-9]+)\.csv$", 2)
    trial = trial_text.try_cast("int")
    ok = (
        (F.size(parts) == 4)
        & (sensor != "")
        & (f == F.concat(p, F.lit("-"), k, F.lit("-"), sensor, F.lit("-"), trial_text, F.lit(".csv")))
        & trial.isNotNull()
    )
    keyed = {
        "collection": F.lower(c),
        "subject": p,
        "task": k,
        "sensor": sensor,
        "trial": trial,
    }
    return files.select(
        "*",
        source_key(F.col("file_path")).alias("source_key"),
        *[F.when(ok, v).alias(n) for n, v in keyed.items()],
    )


def first_line(text: F.Column) -> F.Column:
    """The first line of a text without its line end ('' for empty text)."""
    return F.regexp_replace(F.substring_index(text, "\n", 1), "\r$", "")


def header_verdicts(files: DataFrame) -> DataFrame:
    """Files whose header is not exactly 'x,y,z,timestamp', with a verdict:
    empty, reordered, extra_columns or missing_columns."""
    listed = csv_files(files).select(
        "file_path", "length", first_line(decode_utf8(F.col("content"))).alias("header")
    )
    names = csv_header_names(F.col("header"))
    wanted = F.array(*[F.lit(n) for n in SAMPLE_FIELDS])
    has_all = F.size(F.array_except(wanted, names)) == 0
    reordered = F.array_sort(names) == F.array_sort(wanted)
    verdict = (
        F.when(F.col("length") == 0, "empty")
        .when(reordered, "reordered")
        .when(has_all, "extra_columns")
        .otherwise("missing_columns")
    )
    header = F.coalesce(F.col("header"), F.lit(""))
    return listed.where((F.col("length") == 0) | (header != EXPECTED_HEADER)).select(
        "file_path", header.alias("header"), verdict.alias("verdict")
    )


def csv_rows(files: DataFrame, keep: list[str]) -> DataFrame:
    """One row per data row of every file whose header names x, y, z and
    timestamp exactly once: the ``keep`` columns and the four fields as text,
    bound by header name (an empty field is null).  Repeated rows are kept;
    header-only files give none.

    Lines are exploded inside the task that read the file; each line is
    bound using the header carried next to it, so no shuffle is needed."""
    # The header is computed below the explode, once per file, and carried
    # next to each line; computing it above would re-read the file per line.
    texts = files.select(*keep, decode_utf8(F.col("content")).alias("_text"))
    headed = texts.select(*keep, "_text", first_line(F.col("_text")).alias("_header"))
    lines = headed.select(*keep, "_header", F.posexplode(text_lines(F.col("_text"))).alias("_i", "_line"))
    names = csv_header_names(F.col("_header"))
    data = lines.where((F.col("_i") > 0) & (F.col("_line") != "") & header_binds_samples(names))
    fields = F.split(F.col("_line"), ",", -1)
    bound = [
        F.nullif(F.get(fields, (F.array_position(names, F.lit(n)) - 1).cast("int")), F.lit("")).alias(n)
        for n in SAMPLE_FIELDS
    ]
    return data.select(*keep, *bound)


def pending_files(listing: DataFrame, import_log: DataFrame) -> DataFrame:
    """Listed files whose path is not, exactly, a logged ``source_path``."""
    logged = import_log.select(F.col("source_path").alias("file_path"))
    return listing.join(logged, "file_path", "left_anti")


def stale_imports(listing: DataFrame, import_log: DataFrame) -> DataFrame:
    """Imported files modified after their latest import."""
    last = import_log.groupBy(F.col("source_path").alias("file_path")).agg(F.max("imported_at").alias("last_imported_at"))
    return listing.join(last, "file_path").where(F.col("modified_at") > F.col("last_imported_at")).select(
        "file_path", "modified_at", "last_imported_at"
    )


def keyed_only(keyed: DataFrame) -> DataFrame:
    return keyed.where(F.col("collection").isNotNull())


def inventory_by_subject(keyed: DataFrame) -> DataFrame:
    """Per archive subject: distinct task codes, distinct (task, trial) pairs, files."""
    return keyed_only(keyed).groupBy("collection", "subject").agg(
        F.count_distinct("task").alias("n_tasks"),
        F.count_distinct("task", "trial").alias("n_trials"),
        F.count(F.lit(1)).alias("n_files"),
    )


def sensor_pair_completeness(keyed: DataFrame) -> DataFrame:
    """Trials that have a file for only one of the two sensors."""

    def flag(name: str) -> F.Column:
        return F.max(F.when(F.col("sensor") == name, 1).otherwise(0))

    return (
        keyed_only(keyed)
        .where(F.col("sensor").isin("accelerometer", "gyroscope"))
        .groupBy("collection", "subject", "task", "trial")
        .agg(flag("accelerometer").alias("acc"), flag("gyroscope").alias("gyr"))
        .where(F.col("acc") + F.col("gyr") == 1)
        .select(
            "collection", "subject", "task", "trial",
            F.when(F.col("acc") == 1, "accelerometer").otherwise("gyroscope").alias("present_sensor"),
        )
    )


def sensor_trace(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with an integer timestamp become three rows, one per axis, with
    the axis value as a finite number or null."""
    ts = integer_text(F.col("timestamp"))
    axes = F.array(*[F.struct(F.lit(a).alias("axis"), finite_number(F.col(a)).alias("value")) for a in ("x", "y", "z")])
    return (
        rows.where(ts.isNotNull())
        .select(*keys, ts.alias("timestamp"), F.explode(axes).alias("a"))
        .select(*keys, "timestamp", "a.axis", "a.value")
    )


def trial_stats(rows: DataFrame) -> DataFrame:
    """Per file with data rows: row count, integer time range and the mean of
    each axis's numeric values.  A file's rows come from one input row, so
    partial aggregation reduces each file to one row before the shuffle."""
    ts = integer_text(F.col("timestamp"))
    return rows.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
        *[F.avg(finite_number(F.col(a))).alias(f"mean_{a}") for a in ("x", "y", "z")],
    )


def trial_max_gap(rows: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Per file with data rows: the largest gap between neighbouring
    integer timestamps in time order (0 for repeats, null with fewer than two)."""
    ts = rows.select("source_key", integer_text(F.col("timestamp")).alias("ts"))
    return largest_gap(ts, ["source_key"], "ts", bucket_ms).withColumnRenamed("gap", "max_gap_ms")


def in_time_order(trace: DataFrame, keys: list[str]) -> DataFrame:
    """A trace laid out for plotting or export: globally ordered by the trial
    keys, timestamp and axis.  Range partitioning samples the keys, so one
    very long trial is split over several partitions instead of one."""
    order = [*keys, "timestamp", "axis"]
    return trace.repartitionByRange(*order).sortWithinPartitions(*order)
