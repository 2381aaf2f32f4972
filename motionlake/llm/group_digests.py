"""Digests of the ordered values of groups, however large a group is."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.llm.store import map_arrow


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values of a group that follow each other, as one text."""
    for batch in batches:
        parts: dict[bytes, list[int]] = {}
        for group, value in zip(batch.column("group").to_pylist(), batch.column("value").to_pylist(), strict=True):
            parts.setdefault(group, []).append(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(parts), pa.binary()), pa.array([v[0] for v in parts.values()], pa.int64()), pa.array([",".join(map(str, v)) for v in parts.values()], pa.string())],
            names=["group", "first", "values"],
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, done = None, None, []
    for batch in batches:
        for group, values in zip(batch.column("group").to_pylist(), batch.column("values").to_pylist(), strict=True):
            if digest is None or group != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = group, sha256()
            else:
                digest.update(b",")
            digest.update(values.encode())
        yield _named(done)
        done = []
    if digest:
        yield _named([(current, digest.hexdigest())])


def _named(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["group", "digest"])


def ordered_digests(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(group, digest): SHA-256 in hexadecimal of each binary group's integers, ascending and comma-joined.

    Values are first joined in the order of all rows, so the task that digests a
    group reads a few long texts instead of all its rows.  Rows without a value
    are left out, repeated ones count; an empty table gives no rows.
    """
    plain = rows.select(F.col(group).alias("group"), F.col(value).cast("long").alias("value")).where("value is not null")
    ordered = plain.repartitionByRange("group", "value").sortWithinPartitions("group", "value")
    parts = map_arrow(ordered, _joined, "group binary, first long, values string")
    return map_arrow(parts.repartition("group").sortWithinPartitions("group", "first"), _digests, "group binary, digest string")
