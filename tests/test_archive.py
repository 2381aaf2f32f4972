"""Archive listing, path keys, CSV binding, per-file statistics and the
incremental import, on made-up files."""

import datetime as dt

from pyspark.sql import functions as F

from motionlake.operators import archive as arc
from motionlake.plans import archive_import
from tests.builders import archive

GOOD = "x,y,z,timestamp\n1,2,3,1000\n4,5,6,1030\n"
FILES = [
    ("lab_sequences/lab1/sn/lab1-sn-accelerometer-3.csv", GOOD),
    ("lab_sequences/lab1/sn/lab1-sn-gyroscope-3.csv", "timestamp,x,y,z\r\n1000,7,8,9\r\n1030,,nan,1\r\n"),
    ("ADL_sequences/000003/cb/000003-cb-accelerometer-0.csv", "x,y,z,timestamp,battery\n1,1,1,2000,99\n1,1,1,2000,99"),
    ("hospital_sequences/patient one/sd/patient one-sd-gyroscope-1.csv", "x,y,z,timestamp\n"),
    ("hospital_sequences/patient_two/sd/patient_two-sd-gyroscope-1.csv", ""),
    ("lab_sequences/lab2/tb/lab2-tb-accelerometer-0.csv", "x,y,timestamp\n1,2,3\n"),
    ("lab_sequences/lab2/tb/lab2-tb-accelerometer-1.CSV", GOOD),
    ("lab_sequences/lab2/notes.txt", "hello"),
    ("lab_sequences/calibration.csv", GOOD),
]


def test_listing_is_case_sensitive_and_keeps_empty_files(spark):
    paths = {r.file_path for r in arc.csv_files(archive(spark, FILES)).collect()}
    assert len(paths) == 7
    assert not any(p.endswith((".CSV", ".txt")) for p in paths)


def test_path_keys_keep_leading_zeros_and_null_outside_the_rule(spark):
    keyed = {r.file_path: r for r in arc.with_path_keys(arc.csv_files(archive(spark, FILES))).collect()}
    r = keyed["ADL_sequences/000003/cb/000003-cb-accelerometer-0.csv"]
    assert (r.collection, r.subject, r.task, r.sensor, r.trial) == ("adl_sequences", "000003", "cb", "accelerometer", 0)
    assert r.source_key == "ADL_sequences/000003/cb/000003-cb-accelerometer-0"
    spaced = keyed["hospital_sequences/patient one/sd/patient one-sd-gyroscope-1.csv"]
    assert spaced.subject == "patient one"
    odd = keyed["lab_sequences/calibration.csv"]
    assert odd.source_key == "lab_sequences/calibration" and odd.collection is None and odd.trial is None


def test_rows_bound_by_header_name_never_by_position(spark):
    rows = arc.csv_rows(arc.with_path_keys(arc.csv_files(archive(spark, FILES))), ["source_key"]).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.source_key, []).append((r.x, r.y, r.z, r.timestamp))
    assert by_key["lab_sequences/lab1/sn/lab1-sn-gyroscope-3"] == [("7", "8", "9", "1000"), (None, "nan", "1", "1030")]
    assert by_key["ADL_sequences/000003/cb/000003-cb-accelerometer-0"] == [("1", "1", "1", "2000")] * 2
    assert "hospital_sequences/patient one/sd/patient one-sd-gyroscope-1" not in by_key
    assert "lab_sequences/lab2/tb/lab2-tb-accelerometer-0" not in by_key


def test_header_verdicts(spark):
    got = {r.file_path: (r.header, r.verdict) for r in arc.header_verdicts(archive(spark, FILES)).collect()}
    assert got["lab_sequences/lab1/sn/lab1-sn-gyroscope-3.csv"] == ("timestamp,x,y,z", "reordered")
    assert got["ADL_sequences/000003/cb/000003-cb-accelerometer-0.csv"][1] == "extra_columns"
    assert got["hospital_sequences/patient_two/sd/patient_two-sd-gyroscope-1.csv"] == ("", "empty")
    assert got["lab_sequences/lab2/tb/lab2-tb-accelerometer-0.csv"][1] == "missing_columns"
    assert "lab_sequences/lab1/sn/lab1-sn-accelerometer-3.csv" not in got


def test_trial_stats_and_max_gap(spark):
    files = [
        ("c/p/k/p-k-accelerometer-0.csv", "x,y,z,timestamp\n1,2,3,1060\n3,x,5,1000\n5,6,7,1000\n"),
        ("c/p/k/p-k-accelerometer-1.csv", "x,y,z,timestamp\n1,2,3,later\n"),
        ("c/p/k/p-k-accelerometer-2.csv", "x,y,z,timestamp\n1,2,3,5\n"),
    ]
    rows = arc.csv_rows(arc.csv_files(archive(spark, files)).withColumn("source_key", arc.source_key(F.col("file_path"))), ["source_key"])
    stats = {r.source_key: r for r in arc.trial_stats(rows).collect()}
    s0 = stats["c/p/k/p-k-accelerometer-0"]
    assert (s0.n, s0.min_ts, s0.max_ts, s0.mean_x, s0.mean_y) == (3, 1000, 1060, 3.0, 4.0)
    assert stats["c/p/k/p-k-accelerometer-1"].min_ts is None
    gaps = {r.source_key: r.max_gap_ms for r in arc.trial_max_gap(rows).collect()}
    assert gaps == {"c/p/k/p-k-accelerometer-0": 60, "c/p/k/p-k-accelerometer-1": None, "c/p/k/p-k-accelerometer-2": None}


def _import_log(spark, paths):
    rows = [(p, 1, dt.datetime(2025, 9, 1)) for p in paths]
    return spark.createDataFrame(rows, "source_path string, run_id bigint, imported_at timestamp")


def test_import_processes_pending_files_once(spark, tmp_path):
    files = archive(spark, FILES)
    log = _import_log(spark, ["lab_sequences/lab1/sn/lab1-sn-accelerometer-3.csv"])
    lake = str(tmp_path / "lake")
    first = {r.source_key: r.status for r in archive_import.import_archive(files, lake, log).collect()}
    assert first["lab_sequences/lab1/sn/lab1-sn-accelerometer-3"] == "skipped"
    assert sum(1 for s in first.values() if s == "processed") == 6
    samples = archive_import.read_samples(spark, lake)
    n = samples.count()
    assert n == 6  # reordered-header rows, repeated rows and the unkeyed calibration file
    assert {r.subject for r in samples.where(F.col("collection") == "adl_sequences").collect()} == {"000003"}
    trial = archive_import.sensor_trial(spark, lake, "lab_sequences", "lab1", "sn", "gyroscope", 3).collect()
    assert [(r.x, r.timestamp) for r in trial] == [("7", "1000"), (None, "1030")]
    second = archive_import.import_archive(files, lake, log).collect()
    assert {r.status for r in second} == {"skipped"}
    assert archive_import.read_samples(spark, lake).count() == n


def test_import_recovers_from_a_run_that_stopped_before_its_manifest(spark, tmp_path):
    files = archive(spark, FILES[:2])
    lake = str(tmp_path / "lake")
    # A run that wrote samples but never wrote its manifest.
    rows = archive_import.sample_rows(arc.csv_files(files)).withColumn("import_run", F.lit("0000000000001-crashed"))
    rows.write.mode("append").partitionBy("collection", "import_run").parquet(f"{lake}/samples")
    before = archive_import.read_samples(spark, lake).count()
    report = archive_import.import_archive(files, lake, None).collect()
    assert {r.status for r in report} == {"skipped"}
    assert archive_import.read_samples(spark, lake).count() == before
    manifest = spark.read.parquet(f"{lake}/import_manifest")
    assert manifest.where(F.col("import_run") == "0000000000001-crashed").count() == 2
    again = archive_import.import_archive(files, lake, None).collect()
    assert {r.status for r in again} == {"skipped"}
    assert archive_import.read_samples(spark, lake).count() == before


def test_csv_scan_reads_one_layout_with_paths(spark, tmp_path):
    from motionlake.sources.archive import csv_scan

    for i in range(2):
        (tmp_path / f"t-{i}.csv").write_text(f"x,y,z,timestamp\n{i},2,3,100{i}\n")
    rows = sorted(csv_scan(spark, str(tmp_path)).collect(), key=lambda r: r.timestamp)
    assert [(r.x, r.timestamp) for r in rows] == [("0", "1000"), ("1", "1001")]
    assert rows[0].file_path.endswith("t-0.csv")


def test_max_gap_across_buckets_and_repeats(spark):
    rows = spark.createDataFrame(
        [("f", "5"), ("f", "5"), ("f", "59990"), ("f", "60010"), ("f", "300000"), ("g", "7"), ("g", "7"), ("h", "1")],
        "source_key string, timestamp string",
    )
    got = {r.source_key: r.max_gap_ms for r in arc.trial_max_gap(rows, bucket_ms=60_000).collect()}
    assert got == {"f": 239990, "g": 0, "h": None}
    small = {r.source_key: r.max_gap_ms for r in arc.trial_max_gap(rows, bucket_ms=7).collect()}
    assert small == got


def test_trace_in_time_order(spark):
    files = [("c/p/k/p-k-accelerometer-0.csv", "x,y,z,timestamp\n1,2,3,1060\n3,x,5,1000\n5,6,7,1030\n")]
    keyed = arc.keyed_only(arc.with_path_keys(arc.csv_files(archive(spark, files))))
    keys = ["source_key", "collection", "subject", "task", "sensor", "trial"]
    trace = arc.in_time_order(arc.sensor_trace(arc.csv_rows(keyed, keys), keys), keys)
    rows = [(r.timestamp, r.axis, r.value) for r in trace.collect()]
    assert rows[:3] == [(1000, "x", 3.0), (1000, "y", None), (1000, "z", 5.0)]
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)


def test_file_stream_source_has_feed_columns(spark, tmp_path):
    from motionlake.sources.feeds import stream_source
    from tests.builders import feed, record

    feed(spark, [record()]).write.parquet(str(tmp_path / "feed"))
    stream = stream_source(spark, "parquet", {}, str(tmp_path / "feed"))
    assert stream.isStreaming
    assert stream.columns == ["feed_offset", "feed_partition", "feed_ts", "value"]
