"""Streamed recordings prepared for sharing with researchers."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.functions.samples import inline_sample_texts
from motionlake.functions.text import integer_text
from motionlake.operators import records as rec
from motionlake.operators.release import blend_in, pseudonym
from motionlake.operators.samples import inline_samples
from motionlake.plans import followup, inputs
from motionlake.plans.feeds import INLINE_CTES
from motionlake.schemas import RECORD_TYPE_OF_FEED, SENSOR_VALUE_FIELDS
from motionlake.session import new_work_dir

TRAITS = ["birth_decade", "gender", "diagnosis"]


def released_people(spark: SparkSession, tables_dir: str, least: int = 5) -> DataFrame:
    """Subjects who share what is told about them with ``least`` or more, by their latest record."""
    late = F.struct(F.isnull("arrived_at"), -F.unix_micros("arrived_at"), "record_type", "record_id", "birth_year", "gender", "diagnosis")
    latest = followup.current_records(spark, tables_dir).groupBy("subject_id").agg(F.min(late).alias("r"))
    decade = (F.col("r.birth_year") - F.pmod("r.birth_year", F.lit(10))).cast("int")
    return blend_in(latest.select("subject_id", decade.alias("birth_decade"), "r.gender", "r.diagnosis"), TRAITS, least)


def _first_moment() -> F.Column:
    """The least timestamp in all sensor strings of a task row."""
    moments = [F.transform(inline_sample_texts(F.col(f)), lambda e: integer_text(F.get(F.split(e, ",", -1), 3))) for f in SENSOR_VALUE_FIELDS.values()]
    return F.least(*[F.array_min(m) for m in moments])


def research_release(spark: SparkSession, tables_dir: str, folder: str | None = None, secret: bytes | None = None) -> DataFrame:
    """The sensor samples without names, IDs or dates, and without patients who stand out;
    written to ``folder`` and read back.

    Participants and recordings get keyed hashes as names.  The same secret gives the same
    names, so that a later release can be joined; without one a new secret is drawn and
    forgotten.  It is part of the job's plan: keep plans and event logs as private as the secret."""
    secret = secret or secrets.token_bytes(32)
    people = released_people(spark, tables_dir).select(pseudonym(secret, F.lit("participant"), F.col("subject_id")).alias("participant"), "subject_id", *TRAITS)
    frames = []
    for feed in inputs.FEEDS:
        records = inputs.records(spark, tables_dir, feed)
        records = records.withColumn("_record", F.hex(rec.record_digest(records)))
        frames.append(rec.explode_tasks(records, RECORD_TYPE_OF_FEED[feed], carry=("_record",)))
    recording = pseudonym(secret, F.lit("recording"), F.col("record_type"), F.col("_record"), F.col("task_pos"))
    # People are joined to whole tasks, whose sensor strings are far smaller than their samples as rows.  They are
    # the side that is held: one short row each, while the tasks only pass by.
    tasks = rec.union_records(*frames).join(people.hint("shuffle_hash"), "subject_id").withColumns({"recording": recording, "_first": _first_moment()})
    samples = inline_samples(tasks, ["participant", *TRAITS, "recording", "task_id", "_first"]).where("timestamp IS NOT NULL")
    elapsed = F.try_subtract("timestamp", "_first").alias("elapsed_ms")
    shared = samples.select("participant", *TRAITS, "recording", "task_id", "sensor", elapsed, "x", "y", "z")
    path = folder or new_work_dir(spark, "release")
    shared.write.parquet(path)
    return spark.read.schema(shared.schema).parquet(path)


# Independent SQL (DuckDB, raw tables as views) that tests compare the release with.  Without
# a secret, names are shown as the IDs and row numbers that they stand for.
_ALIKE = "SELECT {traits}, subject_id FROM {people} QUALIFY count(*) OVER (PARTITION BY {by}) >= 5"
_LEFT = "SELECT * FROM {people} WHERE subject_id NOT IN (SELECT subject_id FROM {released})"
RELEASED_SAMPLES_SQL = INLINE_CTES + f""",
people AS (
  SELECT subject_id, CAST(floor(birth_year / 10) * 10 AS INTEGER) AS birth_decade, gender, diagnosis
  FROM ({followup.CURRENT_RECORDS_SQL})
  QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY arrived_at DESC, record_type, record_id) = 1
),
r0 AS ({_ALIKE.format(traits="birth_decade, gender, diagnosis", people="people", by="birth_decade, gender, diagnosis")}),
p1 AS ({_LEFT.format(people="people", released="r0")}),
r1 AS ({_ALIKE.format(traits="NULL AS birth_decade, gender, diagnosis", people="p1", by="gender, diagnosis")}),
p2 AS ({_LEFT.format(people="p1", released="r1")}),
r2 AS ({_ALIKE.format(traits="NULL, NULL, diagnosis", people="p2", by="diagnosis")}),
p3 AS ({_LEFT.format(people="p2", released="r2")}),
r3 AS ({_ALIKE.format(traits="NULL, NULL, NULL", people="p3", by="1")}),
released AS (SELECT * FROM r0 UNION ALL SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3),
timed AS (SELECT *, timestamp - min(timestamp) OVER (PARTITION BY rid) AS elapsed_ms FROM parsed_samples WHERE timestamp IS NOT NULL)
SELECT subject_id AS participant, birth_decade, gender, diagnosis, rid AS recording, task_id, sensor, elapsed_ms, x, y, z
FROM timed JOIN released USING (subject_id) JOIN (SELECT rid, task_id FROM task_rows) USING (rid)
"""
