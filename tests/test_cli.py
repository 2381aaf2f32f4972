"""The command line runs named queries and the import job."""

from motionlake.__main__ import main


def test_query_to_parquet_and_archive_import(spark, data_root, tmp_path, capsys):
    out = str(tmp_path / "counts")
    assert main(["query", "birth_year_counts", "--tables", f"{data_root}/sf0.001", "--output", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
    root = tmp_path / "archive" / "lab_sequences" / "lab1" / "sn"
    root.mkdir(parents=True)
    (root / "lab1-sn-accelerometer-0.csv").write_text("x,y,z,timestamp\n1,2,3,4\n")
    lake = str(tmp_path / "lake")
    assert main(["import-archive", "--root", str(tmp_path / "archive"), "--lake", lake], spark=spark) == 0
    assert "processed" in capsys.readouterr().out
    assert spark.read.parquet(f"{lake}/samples").count() == 1
