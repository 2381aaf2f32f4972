"""Record feeds: stored message tables, file streams and Kafka topics.

A feed message is ``(feed_offset, feed_partition, feed_ts, value)``; ``value``
holds the UTF-8 JSON text of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.schemas import FEED_SCHEMA, FEED_TABLES
from motionlake.sources import fs


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A stored Parquet table of the input folder."""
    return spark.read.parquet(table_path(tables_dir, table))


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """All messages of one feed ('continuous' or 'ambulatory') as a batch."""
    return read_table(spark, tables_dir, FEED_TABLES[feed]).select(*FEED_SCHEMA.fieldNames())


def stream_feed_files(spark: SparkSession, tables_dir: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed table read as a file stream: every file that lands in its folder
    becomes part of a micro-batch, existing files included.  A table that is a
    single file is picked out of the folder around it."""
    path = table_path(tables_dir, FEED_TABLES[feed])
    reader = spark.readStream.format("parquet").schema(FEED_SCHEMA)
    if not fs.is_directory(spark, path):
        path, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_source(spark: SparkSession, fmt: str, options: dict[str, str], path: str | None = None) -> DataFrame:
    """Subscribe to a feed in any streaming format and return the feed columns.

    ``kafka`` maps offset, partition and broker time to the feed columns and
    reads from the earliest offset unless told otherwise; file formats use the
    feed schema.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("startingOffsets", "earliest")
    else:
        reader = reader.schema(FEED_SCHEMA)
    reader = reader.options(**options)
    df = reader.load(path) if path else reader.load()
    if fmt == "kafka":
        df = df.select(
            F.col("offset").alias("feed_offset"),
            F.col("partition").alias("feed_partition"),
            F.col("timestamp").alias("feed_ts"),
            F.col("value"),
        )
    return df
