"""Samples embedded in streamed tasks as sensor strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlake.functions.samples import inline_sample_texts, is_complete_sample, plain_sample_count, sample_count
from motionlake.functions.text import finite_number, integer_text
from motionlake.schemas import SENSOR_VALUE_FIELDS

TASK_KEYS = ["record_type", "subject_id", "record_id", "task_pos"]


def _sensor_strings(tasks: DataFrame, keys: list[str]) -> DataFrame:
    """One row per task row and non-null sensor string: keys, sensor, text."""
    pairs = F.array(
        *[F.struct(F.lit(sensor).alias("sensor"), F.col(field).alias("text")) for sensor, field in SENSOR_VALUE_FIELDS.items()]
    )
    return (
        tasks.select(*keys, F.explode(pairs).alias("s"))
        .select(*keys, "s.sensor", "s.text")
        .where(F.col("text").isNotNull())
    )


def inline_samples(tasks: DataFrame, keys: list[str] = TASK_KEYS) -> DataFrame:
    """One row per sample of each task's sensor strings.  ``sample_idx``
    counts the samples of one string from 0; x, y, z are finite numbers or
    null and ``timestamp`` an integer or null.  Samples stay with the task
    whose string holds them."""
    strings = _sensor_strings(tasks, keys)
    # Each sample is split before it becomes a row, so once and not for every value.
    split = F.transform(inline_sample_texts(F.col("text")), lambda e: F.split(e, ",", -1))
    exploded = strings.select(*keys, "sensor", F.posexplode(split).alias("sample_idx", "f"))
    f = F.col("f")
    values = {
        "x": finite_number(F.get(f, 0)),
        "y": finite_number(F.get(f, 1)),
        "z": finite_number(F.get(f, 2)),
        "timestamp": integer_text(F.get(f, 3)),
    }
    # The generator keeps the parsing in one place: filters and aggregates on the values don't repeat it.
    return exploded.select(*keys, "sensor", "sample_idx", F.inline(F.array(F.struct(*[v.alias(k) for k, v in values.items()]))))


def inline_sensor_trace(samples: DataFrame, keys: list[str] = TASK_KEYS) -> DataFrame:
    """Samples with a timestamp as three rows each, one per axis."""
    axes = F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("value")) for a in ("x", "y", "z")])
    return (
        samples.where(F.col("timestamp").isNotNull())
        .select(*keys, "sensor", "timestamp", F.explode(axes).alias("a"))
        .select(*keys, "sensor", "timestamp", "a.axis", "a.value")
    )


def inline_sample_stats(tasks: DataFrame, identity: str, keys: list[str] = TASK_KEYS, message: str | None = None) -> DataFrame:
    """Per task row and sensor string with samples: count, coordinate sums and
    time range.  ``identity`` tells apart task rows that share their keys
    (repeated task rows each keep their own result).  A string's samples come
    from one input row, so partial aggregation reduces them to one row per
    task and sensor before the shuffle.

    With ``message``, the column naming the message that brought a task row,
    tasks may hold redelivered records: these small results are deduplicated
    instead of the records with their sensor strings."""
    by = [*keys, identity, *([message] if message else [])]
    stats = (
        inline_samples(tasks, by)
        .groupBy(*by, "sensor")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("x").alias("sum_x"),
            F.sum("y").alias("sum_y"),
            F.sum("z").alias("sum_z"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )
    once = stats.dropDuplicates([*keys, identity, "sensor"]) if message else stats
    return once.select(*keys, "sensor", "n", "sum_x", "sum_y", "sum_z", "first_ts", "last_ts")


def paired_samples(tasks: DataFrame, identity: str, within_ms: int = 15, keys: list[str] = TASK_KEYS) -> DataFrame:
    """Every accelerometer sample with the gyroscope sample of its task row that is
    nearest in time, at most ``within_ms`` away (nulls if there is none).

    Of equally near samples the earlier wins, then the smaller ``sample_idx``.  The
    window holds the samples of one task row; ``identity`` tells apart rows that
    share their keys."""
    samples = inline_samples(tasks, [*keys, identity]).where(F.col("timestamp").isNotNull())
    gyroscope, axes = F.col("sensor") == "gyroscope", ["x", "y", "z"]
    # Range bounds are added to the order column, which must not overflow.
    most = (1 << 63) - 1 - within_ms
    time = F.greatest(F.least("timestamp", F.lit(most)), F.lit(-most))
    near = Window.partitionBy(*keys, identity).orderBy("_time")
    before = F.max(F.when(gyroscope, F.struct("timestamp", (-F.col("sample_idx")).alias("rank"), *axes))).over(near.rangeBetween(-within_ms, 0))
    after = F.min(F.when(gyroscope, F.struct("timestamp", F.col("sample_idx").alias("rank"), *axes))).over(near.rangeBetween(0, within_ms))
    paired = samples.withColumn("_time", time).withColumn("_before", before).withColumn("_after", after).where(~gyroscope)
    later = F.col("_after.timestamp") - F.col("timestamp") < F.col("timestamp") - F.col("_before.timestamp")
    partner = F.when(F.col("_before").isNull() | later, F.col("_after")).otherwise(F.col("_before"))
    near_enough = F.abs(partner["timestamp"] - F.col("timestamp")) <= within_ms
    return paired.withColumn("_gyr", F.when(near_enough, partner)).select(
        *keys, "sample_idx", "timestamp", *[F.col(a).alias(f"acc_{a}") for a in axes],
        F.col("_gyr.timestamp").alias("gyr_timestamp"), *[F.col(f"_gyr.{a}").alias(f"gyr_{a}") for a in axes],
    )


def sensor_string_quality(tasks: DataFrame) -> DataFrame:
    """Per record type, sensor and string state ('null', 'empty',
    'header_only', 'samples'): task rows, samples, and samples with a missing
    or non-numeric field.

    Each string is split once and gives one row of counts.  Were its samples
    exploded here, Spark would work out the state again for every one of them."""
    pairs = F.array(
        *[F.struct(F.lit(sensor).alias("sensor"), F.col(field).alias("text")) for sensor, field in SENSOR_VALUE_FIELDS.items()]
    )
    strings = tasks.select("record_type", F.explode(pairs).alias("s")).select("record_type", "s.sensor", "s.text")
    text, none = F.col("text"), F.lit(0)
    # The generator keeps the counting in one place; only strings with other than plain samples are looked at closer.
    counted = strings.select("record_type", "sensor", "text", F.inline(F.array(F.struct(sample_count(text).alias("n"), plain_sample_count(text).alias("plain")))))
    complete = F.when(F.col("n") == F.col("plain"), F.col("n")).otherwise(F.size(F.filter(inline_sample_texts(text), is_complete_sample)))
    state = (
        F.when(text.isNull(), "null")
        .when(text == "", "empty")
        .when(F.col("n") == 0, "header_only")
        .otherwise("samples")
    )
    return counted.groupBy("record_type", "sensor", state.alias("state")).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum(F.coalesce("n", none)).alias("samples"),
        F.sum(F.when(text.isNull(), none).otherwise(F.col("n") - complete)).alias("incomplete_samples"),
    )
