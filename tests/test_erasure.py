"""One subject erased from every stored table of a lake."""

import pytest
from pyspark.sql import functions as F

from motionlake.plans import erasure, refine
from motionlake.plans.silver import MONITORED_SUBJECT
from motionlake.schemas import AMBULATORY, CONTINUOUS
from motionlake.streaming.bronze import read_bronze


def test_nothing_shows_an_erased_subject(spark, data_root):
    lake = erasure.build_lake(spark, f"{data_root}/odd")
    tables = erasure.stored_tables(spark, lake)
    rows = lambda t: spark.read.schema(t.schema).parquet(t.path)
    content = lambda df: sorted(r[0] for r in df.select(F.xxhash64(F.to_json(F.struct("*")))).collect())
    others = {t.name: content(rows(t).where(~t.about(MONITORED_SUBJECT))) for t in tables}
    first = {r.table_name: (r.removed, r.kept) for r in erasure.erase_from(spark, lake, MONITORED_SUBJECT).collect()}
    assert first["records"][0] > 0 and first["bronze_continuous"][0] > 0
    for t in tables:
        raw = spark.read.parquet(t.path)
        assert raw.where(t.about(MONITORED_SUBJECT)).count() == 0
        assert content(rows(t)) == others[t.name] and len(others[t.name]) == first[t.name][1]
    again = {r.table_name: (r.removed, r.kept) for r in erasure.erase_from(spark, lake, MONITORED_SUBJECT).collect()}
    assert again == {name: (0, kept) for name, (_, kept) in first.items()}

    # Refining what is left of bronze gives the silver tables that were kept.
    bronze = {t: read_bronze(spark, f"{lake}/bronze_{t.lower()}", t) for t in (CONTINUOUS, AMBULATORY)}
    counts = {r.table_name: r.row_count for r in refine.rebuild_silver(spark, bronze, f"{lake}/refined-again").collect()}
    assert counts == {name: first[name][1] for name in counts}


def test_partitions_that_held_only_the_subject_are_emptied(spark, data_root):
    lake = erasure.build_lake(spark, f"{data_root}/odd")
    records = refine.read_records(spark, f"{lake}/silver")
    alone = records.groupBy("record_type", "bucket").agg(F.count_distinct("subject_id").alias("n"), F.min("subject_id").alias("s")).where("n = 1").first()
    erasure.erase_from(spark, lake, alone.s)
    assert refine.read_records(spark, f"{lake}/silver").where(F.col("subject_id") == alone.s).count() == 0
    headers = spark.read.parquet(erasure.record_headers(spark, lake).path)
    assert headers.count() > 0 and headers.where(F.col("subject_id") == alone.s).count() == 0


def test_lakes_of_others_are_refused(spark):
    with pytest.raises(PermissionError):
        erasure.erase_from(spark, "/somewhere/else", "s")
