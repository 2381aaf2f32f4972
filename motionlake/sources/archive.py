"""The sensor archive as a table of files: ``(file_path, modified_at, length,
content)`` with ``file_path`` relative to the archive root.

A stored table of that shape and a live directory tree read through Spark's
``binaryFile`` source give the same columns, so every archive operator works
on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.schemas import ARCHIVE_TABLE, IMPORT_LOG_TABLE
from motionlake.sources.feeds import read_table


def read_archive_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARCHIVE_TABLE).select("file_path", "modified_at", "length", "content")


def read_import_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, IMPORT_LOG_TABLE).select("source_path", "run_id", "imported_at")


def scan_archive_tree(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Files under ``root`` at any depth whose name matches ``glob``.

    ``content`` is read lazily: a query that selects only paths and lengths
    never opens the files.  A missing root gives no rows.
    """
    from motionlake.sources import fs

    root = root.rstrip("/")
    if not fs.exists(spark, root):
        schema = "file_path string, modified_at timestamp, length bigint, content binary"
        return spark.createDataFrame([], schema)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    # binaryFile paths are fully qualified (scheme and host added) but not
    # URL-encoded; keep the part below the root.
    relative = F.regexp_extract(F.col("path"), r"^.*?" + _escape(_path_part(root)) + r"/(.*)$", 1)
    return files.select(
        relative.alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )


def _path_part(root: str) -> str:
    """The path of a root given with or without a scheme and authority."""
    from urllib.parse import urlparse

    parsed = urlparse(root)
    return (parsed.path if parsed.scheme else root).rstrip("/")


def _escape(text: str) -> str:
    import re

    return re.escape(text)


def csv_scan(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """CSV files of one header layout read with Spark's CSV source: every
    column as text, plus ``file_path``.  The header of each file is checked
    against the first file's and a file whose columns differ in order fails
    the read instead of being bound by position; for trees that mix layouts
    use ``motionlake.operators.archive.csv_rows``, which binds by name per file."""
    df = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .csv(paths)
    )
    return df.select("*", F.col("_metadata.file_path").alias("file_path"))
