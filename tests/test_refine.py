"""Silver rebuild and incremental refresh on made-up bronze loads."""

import json

from pyspark.sql import functions as F

from motionlake.operators import records as rec
from motionlake.plans import refine
from motionlake.schemas import AMBULATORY, CONTINUOUS
from motionlake.sources import fs
from motionlake.streaming.bronze import read_bronze, write_load
from tests.builders import feed, record, task


def _bronze(spark, path, values, record_type, version):
    write_load(rec.parse_messages(feed(spark, values), record_type, keep=()), path, version)
    return read_bronze(spark, path, record_type)


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


LOADS = [
    ([record("s1", "r1"), record("s2", "r2")], [record("s1", "a1", tasks=[{"task_id": "CB", "trial": 0}])]),
    ([record("s1", "r1"), record("s3", "r3", tasks=[task("SN"), task("TB")])], []),
    ([record("s1", "r1", name="TEST PERSON", birth_year=1959)], [record("s2", "a2", tasks=[])]),
]


def _write_loads(spark, base, upto):
    c = a = None
    for v, (cont, amb) in enumerate(LOADS[: upto + 1]):
        c = _bronze(spark, f"{base}/c", cont, CONTINUOUS, v)
        a = _bronze(spark, f"{base}/a", amb, AMBULATORY, v) if amb else read_bronze(spark, f"{base}/a", AMBULATORY)
    return {CONTINUOUS: c, AMBULATORY: a}


def test_rebuild_is_idempotent_and_refresh_equals_rebuild(spark, tmp_path):
    base = str(tmp_path)
    bronze = _write_loads(spark, base, 0)
    refine.rebuild_silver(spark, bronze, f"{base}/inc")
    for upto in (1, 2):
        bronze = _write_loads(spark, base, upto)
        incremental = _counts(refine.refresh_silver(spark, bronze, f"{base}/inc"))
    full = _counts(refine.rebuild_silver(spark, bronze, f"{base}/full"))
    again = _counts(refine.rebuild_silver(spark, bronze, f"{base}/full"))
    assert incremental == full == again
    assert full == {"subjects": 4, "records": 6, "tasks": 6, "dual_mode_records": 5}
    subjects = {(r.subject_id, r.name): r.birth_year for r in refine.read_subjects(spark, f"{base}/inc").collect()}
    assert subjects[("s1", "TEST PERSON")] == 1959


def test_subject_lookup_prunes_to_one_bucket(spark, tmp_path):
    base = str(tmp_path)
    bronze = _write_loads(spark, base, 2)
    refine.rebuild_silver(spark, bronze, f"{base}/silver")
    lookup = refine.subject_records(spark, f"{base}/silver", "s1")
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "bucket" in plan
    assert sorted(r.record_type for r in lookup.collect()) == [AMBULATORY, CONTINUOUS, CONTINUOUS]
    assert lookup.where(F.col("subject_id") != "s1").count() == 0
    tasks = refine.record_tasks(spark, f"{base}/silver", "s1", "r1")
    assert sorted(t.task_id for t in tasks.collect()) == ["SD", "SD"]  # two versions of the record


def test_table_helpers_round_trip(spark, tmp_path):
    from motionlake.sources import tables

    old = spark.createDataFrame([(1, "a")], "id int, old_col string")
    tables.table_overwrite(old, str(tmp_path / "t1"))
    new = spark.createDataFrame([(2, 3.5)], "id int, new_col double")
    tables.overwrite_merge_schema(spark, new, str(tmp_path / "t1"), str(tmp_path / "t2"))
    merged = tables.table_scan(spark, str(tmp_path / "t2"))
    assert set(merged.columns) == {"id", "new_col", "old_col"}
    assert merged.first().old_col is None
    tables.table_overwrite(new, str(tmp_path / "t1"))
    assert tables.table_scan(spark, str(tmp_path / "t1")).count() == 1


def test_compaction_keeps_tables_and_later_refreshes(spark, tmp_path):
    base = str(tmp_path)
    bronze = _write_loads(spark, base, 1)
    refine.rebuild_silver(spark, {rt: df.where(F.col("_version") <= 0) for rt, df in bronze.items()}, f"{base}/s")
    before = _counts(refine.refresh_silver(spark, bronze, f"{base}/s"))
    after = _counts(refine.compact_silver(spark, f"{base}/s"))
    assert before == after
    assert refine.current_state(spark, f"{base}/s")["refresh"] == 0
    bronze = _write_loads(spark, base, 2)
    incremental = _counts(refine.refresh_silver(spark, bronze, f"{base}/s"))
    assert incremental == _counts(refine.rebuild_silver(spark, bronze, f"{base}/full"))


def test_later_refreshes_and_lookups_use_the_stored_bucket_count(spark, tmp_path):
    base = str(tmp_path)
    refine.rebuild_silver(spark, _write_loads(spark, base, 0), f"{base}/silver", buckets=16)
    before = refine.read_records(spark, f"{base}/silver").count()
    refine.refresh_silver(spark, _write_loads(spark, base, 0), f"{base}/silver", buckets=5)
    again = _bronze(spark, f"{base}/c", LOADS[0][0], CONTINUOUS, 1)
    refine.refresh_silver(spark, {CONTINUOUS: again}, f"{base}/silver", buckets=5)
    assert refine.read_records(spark, f"{base}/silver").count() == before == 3
    assert [r.record_id for r in refine.subject_records(spark, f"{base}/silver", "s2").collect()] == ["r2"]
    assert refine.record_tasks(spark, f"{base}/silver", "s2", "r2").count() == 1


def test_a_commit_under_way_is_not_seen(spark, tmp_path):
    """A draft that a stopped job left behind changes nothing."""
    silver = str(tmp_path / "silver")
    assert refine.current_state(spark, silver) is None
    for n in range(11):
        refine._commit(spark, silver, f"g{n}", n, {}, 4)
    (tmp_path / "silver" / "_commits" / "12.made-up.draft").write_text('{"gener')
    assert refine.current_state(spark, silver)["generation"] == "g10"


def _rows(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


def test_a_refresh_opens_no_stored_record_or_task(spark, tmp_path):
    base = str(tmp_path)
    refine.rebuild_silver(spark, _write_loads(spark, base, 0), f"{base}/inc")
    stored = [p for table in ("records", "tasks") for p in tmp_path.glob(f"inc/gen=*/{table}/_refresh=0/**/*.parquet")]
    kept = {p: p.read_bytes() for p in stored}
    assert kept
    for p in stored:
        p.write_bytes(b"made up for this test: not a Parquet file")
    bronze = _write_loads(spark, base, 2)
    refine.refresh_silver(spark, bronze, f"{base}/inc")
    for p, data in kept.items():
        p.write_bytes(data)
    refine.rebuild_silver(spark, bronze, f"{base}/full")
    for read in (refine.read_subjects, refine.read_tasks, refine.read_dual_mode):
        assert _rows(read(spark, f"{base}/inc")) == _rows(read(spark, f"{base}/full"))


def test_new_loads_and_records_are_not_read_again_for_smaller_tables(spark, tmp_path, monkeypatch):
    read, own = {}, {name: getattr(refine, name) for name in ("_write_subjects", "_write", "write_by_subject")}

    def watched(name):
        def write(df, path, *args, **kwargs):
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            read.setdefault(path.rpartition("/")[2] if name != "_write_subjects" else "subjects", []).append((df.inputFiles(), plan, kwargs))
            return own[name](df, path, *args, **kwargs)

        return write

    for name in own:
        monkeypatch.setattr(refine, name, watched(name))
    bronze = _write_loads(spark, str(tmp_path), 2)
    refine.refresh_silver(spark, {rt: df.where("_version = 0") for rt, df in bronze.items()}, f"{tmp_path}/inc")
    refine.refresh_silver(spark, bronze, f"{tmp_path}/inc")
    assert len(read["subjects"]) == len(read["tasks"]) == 2
    assert all("/record_headers/" in file for files, *_ in read["subjects"] for file in files)
    # Tasks are written where their records are read: nothing is dealt out by range first.
    assert all(kwargs["dealt"] for *_, kwargs in read["tasks"])


def test_a_repeated_record_alone_changes_no_table(spark, tmp_path):
    first = record("s1", "r1", birth_year=None, diagnosis=None)
    for version, values in enumerate(([first, record("s1", "r2")], [first, first, "not json", None])):
        _bronze(spark, f"{tmp_path}/bronze", values, CONTINUOUS, version)
    bronze = {CONTINUOUS: read_bronze(spark, f"{tmp_path}/bronze", CONTINUOUS)}
    tables = (refine.read_subjects, refine.read_records, refine.read_tasks, refine.read_dual_mode)
    refine.refresh_silver(spark, {CONTINUOUS: bronze[CONTINUOUS].where("_version = 0")}, f"{tmp_path}/silver")
    before = [_rows(read(spark, f"{tmp_path}/silver")) for read in tables]
    refine.refresh_silver(spark, bronze, f"{tmp_path}/silver")
    assert [_rows(read(spark, f"{tmp_path}/silver")) for read in tables] == before and before[0]
    assert refine.current_state(spark, f"{tmp_path}/silver")["consumed"] == {CONTINUOUS: 1}


def test_each_dual_mode_header_is_stored_by_one_refresh(spark, tmp_path):
    base = str(tmp_path)
    for upto in (0, 1, 2, 2):  # the last one brings nothing new
        refine.refresh_silver(spark, _write_loads(spark, base, upto), f"{base}/inc", count=False)
    generation = refine.current_state(spark, f"{base}/inc")["generation"]
    stored = spark.read.parquet(f"{base}/inc/gen={generation}/dual_mode_records")
    assert {r["_refresh"]: r["count"] for r in stored.groupBy("_refresh").count().collect()} == {0: 2, 2: 3}
    refine.rebuild_silver(spark, _write_loads(spark, base, 2), f"{base}/full")
    assert _rows(refine.read_dual_mode(spark, f"{base}/inc")) == _rows(refine.read_dual_mode(spark, f"{base}/full"))


def test_tables_without_record_headers_are_folded_before_a_refresh(spark, tmp_path):
    base = str(tmp_path)
    refine.rebuild_silver(spark, _write_loads(spark, base, 0), f"{base}/inc")
    state = refine.current_state(spark, f"{base}/inc")
    fs.write_text(spark, f"{base}/inc/_commits/2", json.dumps({k: v for k, v in state.items() if k != "layout"}))
    assert refine.read_dual_mode(spark, f"{base}/inc").count() == 2
    bronze = _write_loads(spark, base, 2)
    incremental = _counts(refine.refresh_silver(spark, bronze, f"{base}/inc"))
    assert refine.current_state(spark, f"{base}/inc")["generation"] != state["generation"]
    assert incremental == _counts(refine.rebuild_silver(spark, bronze, f"{base}/full"))
