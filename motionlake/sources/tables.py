"""Stored tables: scans and writes that the jobs share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | str | None = None) -> DataFrame:
    """Current contents of a stored table; a given schema skips inference."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace every row of a table, so a rerun on the same input adds nothing."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def with_schema_of(df: DataFrame, *others: T.StructType) -> DataFrame:
    """``df`` with every column of ``others`` it lacks added as null, so the
    written schema is the union of the old and the new columns."""
    spark = df.sparkSession
    empties = [spark.createDataFrame([], schema) for schema in others]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), empties, df)


def overwrite_merge_schema(spark: SparkSession, df: DataFrame, path: str, new_path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``new_path`` with the union of its columns and those of
    the table at ``path`` (Parquet ignores schema merging on write).  Writing
    to a new path keeps readers of the old table undisturbed."""
    from motionlake.sources import fs

    old = [table_scan(spark, path, fmt).schema] if fs.has_data_files(spark, path) else []
    table_overwrite(with_schema_of(df, *old), new_path, fmt)


def subject_bucket(subject_id: F.Column, buckets: int) -> F.Column:
    """A bounded hash bucket of the subject ID."""
    return F.pmod(F.xxhash64(subject_id), F.lit(buckets)).cast("int")


def write_by_subject(
    df: DataFrame,
    path: str,
    buckets: int,
    order: list[str],
    partitions: list[str] | None = None,
    mode: str = "overwrite",
    tie_break: list[str] | None = None,
    dealt: bool = False,
) -> None:
    """Store rows so that one subject (or one record) can be read alone.

    Rows go to folders by ``partitions`` (default: record type) and a subject
    hash bucket, sorted by ``order`` inside each file so Parquet statistics
    skip the rest.  Range partitioning on the same keys spreads a subject
    holding a large share of the rows over several writers; ``tie_break``
    columns (used for the split and the sort, not stored) keep even one
    heavily repeated key splittable.  Only the partitions present in ``df``
    are replaced.

    ``dealt`` rows were read from files written like this, so each task already
    holds few folders: they are written where they are, without a shuffle."""
    parts = list(partitions or ["record_type"]) + ["bucket"]
    ties = list(tie_break or [])
    out = df.withColumn("bucket", subject_bucket(F.col("subject_id"), buckets))
    (
        (out if dealt else out.repartitionByRange(*parts, *order, *ties))
        .sortWithinPartitions(*parts, *order, *ties)
        .drop(*ties)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )
