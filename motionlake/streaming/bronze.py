"""Append-only bronze tables with numbered loads.

A bronze table holds one row per feed message: the ten parsed record fields,
``_version`` (the number of the load that appended the row) and
``_ingested_at`` (that load's time).  It is partitioned by ``_version``, so
reading the table "as of" a load prunes whole folders, and rewriting one
load's folder is how a replayed micro-batch stays exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionlake.schemas import RECORD_SCHEMA_OF_TYPE

LOAD_COLUMNS = [T.StructField("_version", T.LongType()), T.StructField("_ingested_at", T.TimestampType())]


def bronze_schema(record_type: str) -> T.StructType:
    return T.StructType(list(RECORD_SCHEMA_OF_TYPE[record_type].fields) + LOAD_COLUMNS)


def write_load(parsed: DataFrame, path: str, version: int | F.Column) -> None:
    """Write ``parsed`` rows as load ``version`` (a number, or a column giving
    each row's load).  Only the loads present in ``parsed`` are replaced, so
    writing a load again gives the same table."""
    version_col = version if isinstance(version, F.Column) else F.lit(version)
    (
        parsed.withColumn("_version", version_col.cast("bigint"))
        .withColumn("_ingested_at", F.current_timestamp())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_version")
        .parquet(path)
    )


def read_bronze(spark: SparkSession, path: str, record_type: str) -> DataFrame:
    """The bronze table with its schema given, so load numbers stay BIGINT;
    a table that has no load yet reads as empty."""
    from motionlake.sources import fs

    schema = bronze_schema(record_type)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def table_history(bronze: DataFrame) -> DataFrame:
    """The loads of a bronze table, newest first: version, write time, rows."""
    return (
        bronze.groupBy(F.col("_version").alias("version"))
        .agg(F.max("_ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("num_rows"))
        .orderBy(F.col("version").desc())
    )


def table_as_of(bronze: DataFrame, version: int) -> DataFrame:
    """The table as it stood after load ``version``; later loads are pruned
    at the partition level."""
    return bronze.where(F.col("_version") <= F.lit(version))
