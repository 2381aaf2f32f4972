"""Properties: text rules agree with a plain-Python statement of them, and
results do not depend on the session time zone or on partitioning."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motionlake.functions.text import finite_number, integer_text, utc_day_of_millis
from motionlake.plans import analysis
from motionlake.sources import archive as archive_source

INT_RE = re.compile(r"-?[0-9]+")
NUM_RE = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def py_integer(text):
    if text is None or not INT_RE.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def py_number(text):
    if text is None or not NUM_RE.fullmatch(text):
        return None
    v = float(text)
    return v if v not in (float("inf"), float("-inf")) else None


texts = st.lists(
    st.one_of(st.none(), st.text(alphabet="-+0123456789.eE naNIfty", max_size=24), st.integers().map(str)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_integer_and_number_text_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(integer_text(F.col("t")).alias("i"), finite_number(F.col("t")).alias("d")).collect()
    for v, row in zip(values, got):
        assert row.i == py_integer(v)
        expected = py_number(v)
        assert (row.d is None and expected is None) or abs(row.d - expected) <= 1e-9 * max(1.0, abs(expected))


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(0,), (-1,), (86_399_999,), (1_772_438_399_999,)], "ms bigint")
    before = [r.d for r in df.select(utc_day_of_millis(F.col("ms")).alias("d")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [r.d for r in df.select(utc_day_of_millis(F.col("ms")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert [d.isoformat() for d in before] == ["1970-01-01", "1969-12-31", "1970-01-01", "2026-03-02"]


def test_results_do_not_depend_on_time_zone_or_partitions(spark, data_root):
    tables = f"{data_root}/odd"
    base = sorted(analysis.records_per_day(spark, tables).collect())
    counts = sorted(analysis.continuous_task_counts(spark, tables).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(analysis.records_per_day(spark, tables).collect()) == base
        assert sorted(analysis.continuous_task_counts(spark, tables).collect()) == counts
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_archive_tree_scan_matches_file_table_shape(spark, tmp_path):
    root = tmp_path / "archive"
    (root / "lab_sequences" / "lab 1" / "sn").mkdir(parents=True)
    (root / "lab_sequences" / "lab 1" / "sn" / "lab 1-sn-gyroscope-0.csv").write_text("x,y,z,timestamp\n1,2,3,4\n")
    (root / "lab_sequences" / "notes.txt").write_text("not a trial")
    files = archive_source.scan_archive_tree(spark, str(root)).collect()
    assert [f.file_path for f in files] == ["lab_sequences/lab 1/sn/lab 1-sn-gyroscope-0.csv"]
    assert files[0].length == len("x,y,z,timestamp\n1,2,3,4\n")
    assert archive_source.scan_archive_tree(spark, str(tmp_path / "missing")).count() == 0
    with_scheme = archive_source.scan_archive_tree(spark, f"file://{root}").collect()
    assert [f.file_path for f in with_scheme] == ["lab_sequences/lab 1/sn/lab 1-sn-gyroscope-0.csv"]


def test_task_rows_equal_summed_array_sizes(spark, data_root):
    from motionlake.plans import silver

    for table_set in ("sf0.001", "odd"):
        tables = f"{data_root}/{table_set}"
        total = silver.silver_records(spark, tables).agg(F.sum(F.coalesce("n_tasks", F.lit(0)))).first()[0]
        assert total == silver.silver_tasks(spark, tables).count()


def test_redeliveries_leave_silver_unchanged(spark, data_root):
    from motionlake.operators import records as rec
    from motionlake.schemas import CONTINUOUS
    from motionlake.sources.feeds import read_feed

    messages = read_feed(spark, f"{data_root}/odd", "continuous")
    doubled = messages.unionByName(messages.withColumn("feed_offset", F.col("feed_offset") + F.lit(10**9)))
    once = rec.dedup_records(rec.valid_records(rec.parse_messages(messages, CONTINUOUS), CONTINUOUS))
    twice = rec.dedup_records(rec.valid_records(rec.parse_messages(doubled, CONTINUOUS), CONTINUOUS))
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0
