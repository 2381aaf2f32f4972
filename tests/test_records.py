"""Parsing, validation, deduplication and task explosion on made-up messages."""

import json

from pyspark.sql import functions as F

from motionlake.functions.records import parse_record
from motionlake.functions.text import integer_text
from motionlake.operators import profile
from motionlake.operators import records as rec
from motionlake.schemas import AMBULATORY, CONTINUOUS, CONTINUOUS_RECORD
from tests.builders import feed, record, task


def parsed(spark, values, record_type=CONTINUOUS):
    return rec.parse_messages(feed(spark, values), record_type)


def test_string_fields_take_numbers_as_text_and_ints_reject_quotes(spark):
    row = parsed(spark, [record(birth_year="1967", illness_start_year=1990, record_added_on=1772438400123)]).first()
    assert row.birth_year is None
    assert row.illness_start_year == 1990
    assert row.record_added_on == "1772438400123"
    assert row.recorded_tasks[0].starts_at == "1000"


def test_malformed_messages_become_all_null_rows(spark):
    bad = ['{"subject_id": "s1", "record_id"', "[]", "null", "", "plain text", '[{"subject_id": "s1"}]']
    rows = parsed(spark, bad).collect()
    assert len(rows) == len(bad)
    for r in rows:
        assert all(r[f] is None for f in ("subject_id", "record_id", "name", "recorded_tasks"))


def test_empty_object_and_undeclared_or_miscased_fields(spark):
    rows = parsed(spark, ["{}", {"Subject_ID": "s9", "record_id": "r", "device": {"model": "x"}}]).collect()
    assert rows[0].subject_id is None and rows[0].record_id is None
    assert rows[1].subject_id is None and rows[1].record_id == "r"


def test_valid_records_need_both_keys_but_empty_strings_count(spark):
    values = [record(subject=""), record(rec=None), {"record_id": "r"}, record()]
    valid = rec.valid_records(parsed(spark, values), CONTINUOUS)
    assert sorted(r.subject_id for r in valid.collect()) == ["", "s1"]


def test_redelivery_collapses_but_changed_content_stays(spark):
    same = record()
    changed = record(tasks=[task("SN", "Escribir")])
    values = [same, same, changed, dict(same)]
    records = rec.dedup_records(rec.valid_records(parsed(spark, values), CONTINUOUS))
    assert records.count() == 2
    tasks = rec.explode_tasks(records, CONTINUOUS)
    assert sorted(r.task_id for r in tasks.collect()) == ["SD", "SN"]


def test_null_and_empty_task_arrays_give_headers_without_tasks(spark):
    values = [record(rec="a", tasks=None) | {"recorded_tasks": None}, record(rec="b", tasks=[])]
    records = rec.dedup_records(rec.valid_records(parsed(spark, values), CONTINUOUS))
    assert records.count() == 2
    assert rec.explode_tasks(records, CONTINUOUS).count() == 0
    counts = {r.record_id: r.n_tasks for r in rec.with_task_count(records).collect()}
    assert counts == {"a": None, "b": 0}


def test_ambulatory_shape_keeps_unlabelled_tasks_and_trial(spark):
    unlabelled = {"accelerometer_filename": "f-a.csv", "gyroscope_filename": "f-g.csv"}
    labelled = {"task_id": "CB", "task_name": "Peinarse", "trial": 1}
    quoted = {"task_id": "CB", "task_name": "Peinarse", "trial": "2"}
    values = [record(tasks=[unlabelled, labelled, quoted])]
    records = rec.dedup_records(rec.valid_records(parsed(spark, values, AMBULATORY), AMBULATORY))
    tasks = rec.explode_tasks(records, AMBULATORY).orderBy("task_pos").collect()
    assert [t.task_id for t in tasks] == [None, "CB", "CB"]
    assert [t.trial for t in tasks] == [None, 1, None]
    assert all(t.starts_at is None for t in tasks)


def test_subject_table_keeps_exact_text_and_smallest_year(spark):
    values = [
        record(name="Test Person", birth_year=1961),
        record(rec="r2", name="Test Person", birth_year=1960),
        record(rec="r3", name="TEST PERSON"),
        record(rec="r4", name="Test Person ", diagnosis=None),
        record(rec="r5", name="Test Person", diagnosis=""),
    ]
    subjects = rec.subjects_table(rec.valid_records(parsed(spark, values), CONTINUOUS))
    got = {(r.name, r.diagnosis): r.birth_year for r in subjects.collect()}
    assert got[("Test Person", "Parkinson")] == 1960
    assert len(got) == 4


def test_durations_skip_non_integer_bounds_and_keep_negatives(spark):
    tasks = [
        task("SD", starts=1000, ends=3000),
        task("SN", starts=5000, ends=4000),
        task("TB", starts=1000, ends="pending"),
        task("CB", starts="1.5e3", ends=2000),
        task("CE", starts=0, ends=2000),
    ]
    records = rec.dedup_records(rec.valid_records(parsed(spark, [record(tasks=tasks)]), CONTINUOUS))
    d = profile.task_duration(rec.explode_tasks(records, CONTINUOUS))
    got = {r.task_id: r.duration_ms for r in d.collect()}
    assert got == {"SD": 2000, "SN": -1000, "TB": None, "CB": None, "CE": 2000}
    longest = profile.extreme_row(d, "duration_ms", True, ["subject_id", "record_id", "task_pos"]).first()
    assert longest.task_id == "SD"  # tie with CE broken by task_pos
    shortest = profile.extreme_row(d, "duration_ms", False, ["subject_id", "record_id", "task_pos"]).first()
    assert shortest.duration_ms == -1000 and shortest.duration_s == -1.0


def test_describe_columns_ties_and_all_null_column(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None), ("c", None)], "v string, w string")
    rows = {r.column: r for r in profile.describe_columns(df, ["v", "w"]).collect()}
    assert (rows["v"]["count"], rows["v"]["unique"], rows["v"]["top"], rows["v"]["freq"]) == (5, 3, "a", 2)
    assert (rows["w"]["count"], rows["w"]["unique"], rows["w"]["top"], rows["w"]["freq"]) == (0, 0, None, None)


def test_value_counts_order_and_exact_text(spark):
    df = spark.createDataFrame([("SD",), ("sd",), ("SD",), ("SD ",), (None,)], "task_id string")
    rows = [(r.task_id, r.n) for r in profile.value_counts(df, "task_id").collect()]
    assert rows == [("SD", 2), ("SD ", 1), ("sd", 1)]


def test_dual_mode_and_shared_ids(spark):
    c = rec.dedup_records(rec.valid_records(parsed(spark, [record("s1", "r1"), record("s2", "r2")]), CONTINUOUS))
    a = rec.dedup_records(
        rec.valid_records(parsed(spark, [record("s1", "r1", tasks=[{"task_id": "CB", "trial": 0}])], AMBULATORY), AMBULATORY)
    )
    records = rec.union_records(rec.with_task_count(c), rec.with_task_count(a))
    dual = rec.dual_mode_records(rec.record_headers(records), records)
    assert sorted((r.record_type, r.subject_id) for r in dual.collect()) == [(AMBULATORY, "s1"), (CONTINUOUS, "s1")]
    assert [(r.subject_id, r.record_id) for r in rec.shared_record_ids(records).collect()] == [("s1", "r1")]


def test_worked_example_of_one_continuous_record(spark):
    # A made-up continuous record of six timed tasks.
    durations = [4100, 12750, 800, 9990, 30200, 5050]
    codes = ["TB", "CB", "TB", "SN", "TB", "CB"]
    start = 1_770_000_000_000
    tasks = [task(c, starts=start + 60_000 * i, ends=start + 60_000 * i + d) for i, (c, d) in enumerate(zip(codes, durations))]
    records = rec.dedup_records(rec.valid_records(parsed(spark, [record(tasks=tasks)]), CONTINUOUS))
    rows = profile.task_duration(rec.explode_tasks(records, CONTINUOUS))
    assert [r.duration_ms for r in rows.orderBy("task_pos").collect()] == durations
    keys = ["subject_id", "record_id", "task_pos"]
    longest = profile.extreme_row(rows, "duration_ms", True, keys).first()
    shortest = profile.extreme_row(rows, "duration_ms", False, keys).first()
    assert (longest.task_id, longest.task_pos, longest.duration_s) == ("TB", 4, 30.2)
    assert (shortest.task_id, shortest.task_pos, shortest.duration_s) == ("TB", 2, 0.8)
    described = {r.column: r for r in profile.describe_columns(rows, ["task_id"]).collect()}["task_id"]
    assert (described["count"], described["unique"], described["top"], described["freq"]) == (6, 3, "TB", 3)
    counts = [(r.task_id, r.n) for r in profile.value_counts(rows, "task_id").collect()]
    assert counts == [("TB", 3), ("CB", 2), ("SN", 1)]


def test_digest_tells_apart_values_that_moved_or_vanished(spark):
    """Made-up records: one value moves to a neighbouring field, an array is empty instead of null."""
    schema = CONTINUOUS_RECORD
    blank = dict.fromkeys(schema.fieldNames()) | {"subject_id": "s", "record_id": "r"}
    one = lambda **t: [dict.fromkeys(schema["recorded_tasks"].dataType.elementType.fieldNames()) | t]
    rows = [
        blank | {"gender": "R"}, blank | {"dominant_hand": "R"}, blank, blank | {"recorded_tasks": []},
        blank | {"recorded_tasks": one(accelerometer_values="v")}, blank | {"recorded_tasks": one(gyroscope_values="v")},
    ]
    records = spark.createDataFrame(rows * 2, schema)
    assert records.select(rec.record_digest(records).alias("d")).distinct().count() == 6


def test_text_around_an_object_makes_no_record(spark):
    text = json.dumps(record("s1", "r1"))
    bad = [text + " trailing", text + text, text + "," + text, "[" + text + "]", text + "]"]
    bad += [text + more for more in ("] x}", "],{}", "} x}", ',"x":{}', '],"x":[{}', "," + text + "]}", ',{"end":true}] }', "//}")]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate([text, f" {text}\n", *bad])], "i int, value binary")
    out = rows.select("i", parse_record(F.col("value"), CONTINUOUS).alias("r")).orderBy("i").select("r.record_id").collect()
    assert [r.record_id for r in out] == ["r1", "r1"] + [None] * len(bad)


def test_integer_text_ends_with_its_digits(spark):
    rows = spark.createDataFrame([("123",), ("123\n",), ("-5",)], "t string")
    assert [r[0] for r in rows.select(integer_text(F.col("t"))).collect()] == [123, None, -5]


def test_profile_of_long_values_equals_the_plain_one(spark):
    """Made-up values: long ones that begin alike and tie, short ones, an all-null column."""
    same = "x,y,z,timestamp " * 5
    rows = [(same + "b", "u", None, same), (same + "a", "v", None, same), (same + "b", "u", None, None), (same + "a", None, None, same + "0"), (same + "0", "v", None, "")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    values = F.array("a", "b", "c", "d")
    out = profile.describe_long_values(df.select(profile.brief_values(values).alias("values")), df.union(df).select(values.alias("values")), df.columns)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, profile.describe_columns(df, df.columns).collect()))
