"""What the operators share in using Spark: stored tables, and code on executors."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame

import motionlake
from motionlake.session import new_work_dir

_shipped: set[str] = set()


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    This cuts the lineage: what follows reads stored rows, so a lost executor
    costs no more than its own tasks, and values that depend on how tasks were
    scheduled stay as they were first computed.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_code(context: SparkContext) -> None:
    """Send this package to the executors, once for each application.

    They then need no installation of it.  A package that itself came in an
    archive is on the executors already.
    """
    package = os.path.dirname(os.path.abspath(motionlake.__file__))
    if context.applicationId not in _shipped and os.path.isdir(package):
        folder = os.path.realpath(tempfile.mkdtemp(prefix="motionlake-code-"))
        context.addPyFile(shutil.make_archive(f"{folder}/motionlake", "zip", os.path.dirname(package), "motionlake"))
    _shipped.add(context.applicationId)


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package present on the executors."""
    ship_code(df.sparkSession.sparkContext)
    return df.mapInArrow(function, schema)
