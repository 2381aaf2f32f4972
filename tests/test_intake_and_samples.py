"""Multipart intake unwrapping and inline sensor samples, on made-up input."""

import datetime as dt

from motionlake.operators import samples

# Made-up request bodies for the test.
BODIES = [
    (1, "boundary", '--boundary\nContent-Disposition: form-data; name="ambulatory-record-body"\n\n{"a": 1}\n\n--boundary--\n'),
    (2, "xyz", '--xyz\r\nContent-Disposition: form-data; name="continuous-record-body"\r\n\r\n{"b":\r\n 2}\r\n--xyz--\r\n'),
    (3, "boundary", '--boundary\nContent-Disposition: form-data; name="Continuous-Record-Body"\n\n{"c": 3}\n--boundary--'),
    (4, "boundary", '--boundary\nContent-Disposition: form-data; name="continuous-record-body"\n\n{"d": 4'),
    (5, "boundary", ""),
    (7, '"q-1"', '--q-1\r\nContent-Disposition: form-data; name="continuous-record-body"\r\n\r\n{"f": 6}\r\n--q-1--'),
    (8, "abc", '--abc\nContent-Disposition: form-data; name="continuous-record-body"\n\n--abc--'),
    (6, "boundary", '--boundary\nContent-Disposition: form-data; name="other"\n\n{"e": 5}\n--boundary--'),
]


def _tasks(spark, acc_strings):
    rows = [("Continuo", "s", "r", i, None, None, a, None, "SD", None, None, None, None) for i, a in enumerate(acc_strings)]
    schema = (
        "record_type string, subject_id string, record_id string, task_pos int, accelerometer_filename string, "
        "gyroscope_filename string, accelerometer_values string, gyroscope_values string, task_id string, "
        "task_name string, trial int, starts_at string, ends_at string"
    )
    return spark.createDataFrame(rows, schema)


def test_inline_samples_split_and_parse(spark):
    tasks = _tasks(spark, ["x,y,z,timestamp 1,2,3,1000  ,NaN,5,1030 7,8,9,x", "x,y,z,timestamp", "", None])
    got = samples.inline_samples(tasks).orderBy("task_pos", "sample_idx").collect()
    assert [(r.task_pos, r.sample_idx, r.x, r.y, r.z, r.timestamp) for r in got] == [
        (0, 0, 1.0, 2.0, 3.0, 1000),
        (0, 1, None, None, 5.0, 1030),
        (0, 2, 7.0, 8.0, 9.0, None),
    ]
    stats = samples.inline_sample_stats(tasks.withColumn("rid", tasks.task_pos), "rid").collect()
    assert len(stats) == 1
    s = stats[0]
    assert (s.n, s.sum_x, s.sum_y, s.sum_z, s.first_ts, s.last_ts) == (3, 8.0, 10.0, 17.0, 1000, 1030)


def test_repeated_task_rows_keep_their_own_stats(spark):
    tasks = _tasks(spark, ["x,y,z,timestamp 1,1,1,1", "x,y,z,timestamp 1,1,1,1"]).selectExpr(
        "record_type", "subject_id", "record_id", "0 AS task_pos", "accelerometer_values", "gyroscope_values",
        "task_pos AS rid",
    )
    stats = sorted(r.sum_x for r in samples.inline_sample_stats(tasks, "rid").collect())
    assert stats == [1.0, 1.0]


def test_sensor_strings_are_counted_without_a_row_for_each_sample(spark):
    strings = ["h 1,2,3,4 -1.5,.5,+2,7  1e2,0,0,9", "h 1,2,3,4 1,2,3 1,2,3,4.5 1e999,2,3,4 NaN,2,3,4", "h", "h  ", "", None, "h 1,2,3,4,5 1,2,3,-4"]
    tasks = spark.createDataFrame([("t", s, None) for s in strings], "record_type string, accelerometer_values string, gyroscope_values string")
    quality = samples.sensor_string_quality(tasks)
    rows = {(r.sensor, r.state): (r.tasks, r.samples, r.incomplete_samples) for r in quality.collect()}
    assert rows == {
        ("accelerometer", "samples"): (3, 10, 4),
        ("accelerometer", "header_only"): (2, 0, 0),
        ("accelerometer", "empty"): (1, 0, 0),
        ("accelerometer", "null"): (1, 0, 0),
        ("gyroscope", "null"): (7, 0, 0),
    }
    plan = quality._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Generate" in line and "explode(" in line and "split(" in line]
