"""What changed over time: record versions, periods of equal values, covered time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlake.functions.text import floor_div

DAY_MS = 86_400_000
# Instants outside the years 1 to 9999 have no calendar day.
FIRST_MS, END_MS = -719_162 * DAY_MS, 2_932_897 * DAY_MS


def latest_versions(messages: DataFrame, keys: list[str], version: str, arrival: str, keep_version: bool = False) -> DataFrame:
    """Per ``keys`` the row of the version that arrived last, ``n_versions`` and its
    first ``arrival``; with ``keep_version`` also the version's name.

    ``version`` names a row's content, so a message that repeats an older version
    later does not bring it back.  Both steps aggregate before their shuffle."""
    values = [c for c in messages.columns if c not in (*keys, version, arrival)]
    first = messages.groupBy(*keys, version, *values).agg(F.min(arrival).alias(arrival))
    last = F.max(F.struct(arrival, version, *values)).alias("last")
    latest = first.groupBy(*keys).agg(last, F.count(F.lit(1)).alias("n_versions"))
    kept = (*values, arrival, version) if keep_version else (*values, arrival)
    return latest.select(*keys, *[F.col(f"last.{c}").alias(c) for c in kept], "n_versions")


def changes_since(copy: DataFrame, current: DataFrame, keys: list[str], version: str) -> DataFrame:
    """The rows of ``current`` that an older ``copy`` lacks (``change`` is 'added') or holds
    in another version ('corrected').  Only the copy's keys and versions are shuffled."""
    old = copy.select(*keys, F.col(version).alias("_old"))
    change = F.when(F.col("_old").isNull(), "added").otherwise("corrected").alias("change")
    changed = current.join(old, keys, "left").where(~F.col("_old").eqNullSafe(F.col(version)))
    return changed.select(change, *current.columns)


def merge_changes(copy: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The copy brought up to date: changed rows in place of those with the same key.
    Merging the same changes again alters nothing."""
    return copy.join(changes.select(*keys), keys, "left_anti").select(*copy.columns).unionByName(changes.select(*copy.columns))


def _merge_runs(rows: DataFrame, groups: list[str], values: list[str]) -> DataFrame:
    """Neighbouring rows of a group with equal values become one, with the first
    ``from_ms`` and all their records."""
    order = Window.partitionBy(*groups).orderBy("from_ms", *[F.col(v).asc_nulls_first() for v in values])
    same = reduce(lambda a, b: a & b, [F.col(v).eqNullSafe(F.lag(v).over(order)) for v in values])
    starts = F.when(same & F.lag("from_ms").over(order).isNotNull(), 0).otherwise(1)
    runs = rows.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(order))
    merged = runs.groupBy(*groups, "_run", *values).agg(F.min("from_ms").alias("from_ms"), F.sum("n_records").alias("n_records"))
    return merged.drop("_run")


def value_periods(records: DataFrame, key: str, ms: str, values: list[str]) -> DataFrame:
    """Periods in which a key's ``values`` stay the same, in order of ``ms``, then
    values: ``from_ms``, ``to_ms`` (start of the next period) and ``n_records``.

    Equal rows are counted first and days are merged by themselves, so the window
    over a whole key holds only the changes and one row a day."""
    counted = records.groupBy(key, F.col(ms).alias("from_ms"), *values).agg(F.count(F.lit(1)).alias("n_records"))
    days = _merge_runs(counted.withColumn("_day", floor_div(F.col("from_ms"), DAY_MS)), [key, "_day"], values)
    periods = _merge_runs(days.drop("_day"), [key], values)
    order = Window.partitionBy(key).orderBy("from_ms", *[F.col(v).asc_nulls_first() for v in values])
    return periods.select(key, *values, "from_ms", F.lead("from_ms").over(order).alias("to_ms"), "n_records")


def covered_time_per_day(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and UTC ``day``: ``active_ms``, the milliseconds covered by at
    least one span from ``start`` up to ``end`` (epoch milliseconds).

    Of spans with one start only the longest counts, so repeats are gone before the
    window over a key's day.  Spans are cut at midnight."""
    longest = spans.where("start < end").groupBy(*keys, "start").agg(F.max("end").alias("end"))
    start, end = F.greatest("start", F.lit(FIRST_MS)), F.least("end", F.lit(END_MS))
    inside = longest.where((F.col("start") < END_MS) & (F.col("end") > FIRST_MS)).select(*keys, start.alias("start"), end.alias("end"))
    days = F.sequence(floor_div(F.col("start"), DAY_MS), floor_div(F.col("end") - 1, DAY_MS))
    cut = inside.select(*keys, "start", "end", F.explode(days).alias("_day"))
    midnight = F.col("_day") * DAY_MS
    parts = cut.select(*keys, "_day", F.greatest("start", midnight).alias("start"), F.least("end", midnight + DAY_MS).alias("end"))
    before = Window.partitionBy(*keys, "_day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.max("end").over(before))
    fresh = parts.select(*keys, "_day", F.greatest(new, F.lit(0)).alias("_new"))
    total = fresh.groupBy(*keys, "_day").agg(F.sum("_new").alias("active_ms"))
    return total.select(*keys, F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "active_ms")
