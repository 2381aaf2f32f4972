"""Frequencies, categorical profiles, task durations and their extremes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.functions.text import integer_text
from motionlake.session import new_work_dir


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Non-null values of ``column`` with their row counts, largest first then
    by value.  Partial aggregation runs before the shuffle, so a hot value
    never lands whole in one task."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(column).asc())
    )


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-null count, distinct count, commonest value and its
    frequency, ties going to the smallest value.  A column with no value gets
    count 0, unique 0 and null top and freq.

    Values are unpivoted once and counted per (column, value); the per-column
    totals are then partial aggregates, one row per column and partition.
    """
    spark = df.sparkSession
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column", "kv.value")
    per_value = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value")))
    per_column = per_value.groupBy("column").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"), best.alias("best")
    )
    # The profiled columns are a fixed, short list: one literal row each.
    names = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column"))
    return names.join(per_column, "column", "left").select(
        "column",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        F.col("best.value").alias("top"),
        (-F.col("best.neg_n")).cast("bigint").alias("freq"),
    )


# Characters of a value that are counted with its digest; longer values are read again if they may win.
BRIEF_CHARS = 64


def brief_values(values: F.Column) -> F.Column:
    """Digest and first characters of each text in an array; null for null texts."""
    brief = lambda v: F.struct(F.unhex(F.md5(v)).alias("digest"), F.substring(v, 1, BRIEF_CHARS).alias("start"))
    return F.transform(values, lambda v: F.when(v.isNotNull(), brief(v)))


def describe_long_values(briefs: DataFrame, texts: DataFrame, columns: list[str]) -> DataFrame:
    """The profile of ``describe_columns`` for columns with long values, which are never shuffled.

    ``briefs`` has one row per profiled row, with ``brief_values`` of the columns in order as
    ``values``; ``texts`` has the values themselves as an array, in any number of copies.
    Values are counted by digest.  Only where several commonest values begin alike, or
    the commonest one is long, is it looked up among the texts that begin like it."""
    spark = briefs.sparkSession
    path = new_work_dir(spark, "value-counts")
    counts = briefs.select(F.posexplode("values").alias("pos", "v")).where("v IS NOT NULL").groupBy("pos", "v").agg(F.count(F.lit(1)).alias("n"))
    counts.select("pos", "v.*", "n").write.parquet(path)
    stored = spark.read.parquet(path)
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), "start")).alias("best")
    found = {r["pos"]: r for r in stored.groupBy("pos").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"), best).collect()}
    top = {pos: r["best"]["start"] for pos, r in found.items()}
    long = [pos for pos, start in top.items() if len(start) == BRIEF_CHARS]
    if long:
        begins = lambda text: reduce(lambda a, b: a | b, [(F.col("pos") == pos) & (text == F.lit(top[pos])) for pos in long])
        most = F.coalesce(*[F.when(F.col("pos") == pos, F.lit(-found[pos]["best"]["neg_n"])) for pos in long])
        winners = stored.where(begins(F.col("start")) & (F.col("n") == most)).select("pos", "digest")
        like = texts.select(F.posexplode("values").alias("pos", "value")).where(begins(F.substring("value", 1, BRIEF_CHARS)))
        named = like.groupBy("pos", F.unhex(F.md5("value")).alias("digest")).agg(F.min("value").alias("value"))
        top |= {r["pos"]: r["value"] for r in named.join(winners, ["pos", "digest"], "left_semi").groupBy("pos").agg(F.min("value").alias("value")).collect()}
    rows = [
        (c, found[i]["count"], found[i]["unique"], top[i], -found[i]["best"]["neg_n"]) if i in found else (c, 0, 0, None, None)
        for i, c in enumerate(columns)
    ]
    return spark.createDataFrame(rows, "column string, count bigint, unique bigint, top string, freq bigint")


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a stated order (nulls first), repeatable run to
    run; planned as a top-n per partition, never a full sort."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def task_duration(tasks: DataFrame) -> DataFrame:
    """Adds ``duration_ms = ends_at - starts_at`` when both bounds are integer
    texts (else null; negatives kept) and ``duration_s`` in seconds."""
    ms = F.try_subtract(integer_text(F.col("ends_at")), integer_text(F.col("starts_at")))
    return tasks.withColumn("duration_ms", ms).withColumn("duration_s", F.col("duration_ms") / F.lit(1000.0))


def extreme_row(df: DataFrame, measure: str, largest: bool, tie_break: list[str]) -> DataFrame:
    """The row with the largest (or smallest) non-null ``measure``; ties go to
    the smallest ``tie_break`` columns, nulls first.  Runs as a top-1 per
    partition and a merge of those, never a full sort."""
    order = [F.col(measure).desc() if largest else F.col(measure).asc()]
    order += [F.col(c).asc_nulls_first() for c in tie_break]
    return df.where(F.col(measure).isNotNull()).orderBy(*order).limit(1)


def duration_stats(durations: DataFrame, key: str | list[str] = "task_id") -> DataFrame:
    """Per key: tasks with a duration and their min, max, total and mean."""
    keys = [key] if isinstance(key, str) else list(key)
    present = F.col("duration_ms").isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    return durations.where(present).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("duration_ms").alias("min_ms"),
        F.max("duration_ms").alias("max_ms"),
        F.sum("duration_ms").alias("total_ms"),
    ).withColumn("mean_ms", F.col("total_ms") / F.col("n"))


def duration_quantiles(durations: DataFrame, key: str = "task_id", accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per key from a mergeable
    quantile sketch; rank error at most ``1 / accuracy`` of the group size."""
    d = durations.where(F.col(key).isNotNull() & F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy(key).agg(q.alias("q")).select(
        key,
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
