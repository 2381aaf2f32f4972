"""Copies brought up to date, and recordings prepared for sharing."""

import hashlib
import hmac
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from motionlake.operators import history
from motionlake.operators.release import blend_in, pseudonym
from motionlake.operators.samples import inline_samples
from motionlake.plans import followup, release
from tests.compare import duckdb_rows, normalized, spark_rows

# A secret made up for the tests.
SECRET = b"made up for tests only"


def test_changes_bring_a_copy_up_to_date(spark, data_root, tmp_path):
    # The copy is made just before a correction arrives.
    corrected = followup.current_records(spark, f"{data_root}/odd").where("n_versions > 1")
    moment = corrected.agg(F.min(F.unix_millis("arrived_at"))).first()[0]
    changes = followup.update_copy(spark, f"{data_root}/odd", str(tmp_path), moment)
    copy, merged = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("copy", "merged"))
    assert {r.change for r in changes.select("change").distinct().collect()} == {"added", "corrected"}
    rows = lambda df: normalized(spark_rows(df)[1])
    current = rows(followup.current_records(spark, f"{data_root}/odd"))
    assert rows(merged.drop("version")) == current != rows(copy.drop("version"))
    again = history.merge_changes(merged, changes, followup.RECORD_KEYS)
    assert rows(again.drop("version")) == current
    assert history.changes_since(merged, merged, followup.RECORD_KEYS, "version").count() == 0


def plainly_blended(people, least):
    """Person by person: traits go one after another until enough others look the same."""
    out, left = {}, dict(people)
    for hidden in range(4):
        seen = {k: (None,) * hidden + t[hidden:] for k, t in left.items()}
        sizes = Counter(seen.values())
        out |= {k: t for k, t in seen.items() if sizes[t] >= least}
        left = {k: t for k, t in left.items() if k not in out}
    return out


@pytest.mark.parametrize("least", [2, 5, 40])
def test_nobody_stands_out(spark, least):
    people = {f"p{i}": ((1940, 1950, None)[i % 7 % 3], ("f", "m", None)[i % 11 % 3], ("A", "B", "", None)[i * i % 13 % 4]) for i in range(60)}
    df = spark.createDataFrame([(k, *t) for k, t in people.items()], "id string, decade int, gender string, diagnosis string")
    out = {r.id: tuple(r)[1:] for r in blend_in(df, ["decade", "gender", "diagnosis"], least).collect()}
    assert out == plainly_blended(people, least)
    assert blend_in(df.limit(0), ["decade"]).count() == 0


def test_pseudonyms_are_keyed_hashes(spark):
    got = spark.range(1).select(pseudonym(SECRET, F.lit("participant"), F.lit("sé"))).first()[0]
    text = json.dumps(["participant", "sé"], separators=(",", ":"), ensure_ascii=False).encode()
    assert got == hmac.new(SECRET, text, hashlib.sha256).hexdigest()
    with pytest.raises(ValueError, match="16 to 64 bytes"):
        pseudonym(b"short", F.lit(1))


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_release_holds_the_right_samples(spark, data_root, table_set, tmp_path):
    folder = f"{data_root}/{table_set}"
    shared = release.research_release(spark, folder, str(tmp_path / "release"), SECRET)
    columns, rows = duckdb_rows(release.RELEASED_SAMPLES_SQL, folder)
    assert shared.columns == columns and rows
    names = (columns.index("participant"), columns.index("recording"))
    bare = lambda rows: normalized([tuple(v for k, v in enumerate(r) if k not in names) for r in rows])
    own = [tuple(r) for r in shared.collect()]
    assert bare(own) == bare(rows)
    # Each name stands for one person or one task row.
    for name in names:
        assert sorted(Counter(r[name] for r in own).values()) == sorted(Counter(r[name] for r in rows).values())
    people = {r[names[0]] for r in rows}
    assert not people & {v for r in own for v in r if isinstance(v, str)}
