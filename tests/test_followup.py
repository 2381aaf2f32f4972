"""Record versions, periods and covered time on made-up rows with known answers."""

import datetime as dt

from motionlake.operators import history, samples
from motionlake.schemas import CONTINUOUS
from tests.builders import feed, record, task

DAY = history.DAY_MS


def test_late_redelivery_does_not_bring_an_old_version_back(spark):
    rows = [("r", "old", 1, "A"), ("r", "new", 2, None), ("r", "old", 3, "A"), ("q", "only", 1, "B")]
    df = spark.createDataFrame(rows, "id string, version string, arrival int, name string")
    out = history.latest_versions(df, ["id"], "version", "arrival").collect()
    assert sorted(tuple(r) for r in out) == [("q", "B", 1, 1), ("r", None, 2, 2)]


def test_periods_join_over_days_and_values_may_return(spark):
    rows = [("s", 5, "A"), ("s", DAY + 5, "A"), ("s", DAY + 5, "A"), ("s", DAY + 6, None), ("s", 3 * DAY, "A")]
    df = spark.createDataFrame(rows, "subject string, ms long, name string")
    out = history.value_periods(df, "subject", "ms", ["name"]).orderBy("from_ms").collect()
    assert [tuple(r) for r in out] == [("s", "A", 5, DAY + 6, 3), ("s", None, DAY + 6, 3 * DAY, 1), ("s", "A", 3 * DAY, None, 1)]


def test_covered_time_counts_once_and_is_cut_at_midnight(spark):
    rows = [("a", 0, 100), ("a", 0, 100), ("a", 50, 150), ("a", 60, 70), ("a", 200, 190), ("b", DAY - 10, DAY + 20), ("b", None, 5)]
    df = spark.createDataFrame(rows, "code string, start long, end long")
    out = history.covered_time_per_day(df, ["code"]).collect()
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    assert sorted(tuple(r) for r in out) == [("a", first, 150), ("b", first, 10), ("b", second, 20)]


def test_nearest_partner_earlier_first_and_none_too_far(spark):
    header = "x,y,z,timestamp "
    row = (CONTINUOUS, "s", "r", 0, 7, header + "1,1,1,100 2,2,2,200 3,3,3,9223372036854775807", header + "4,4,4,90 5,5,5,110 6,6,6,216")
    names = "record_type string, subject_id string, record_id string, task_pos int, row int, accelerometer_values string, gyroscope_values string"
    out = samples.paired_samples(spark.createDataFrame([row], names), "row").orderBy("sample_idx").collect()
    assert [(r.acc_x, r.gyr_timestamp, r.gyr_x) for r in out] == [(1.0, 90, 4.0), (2.0, None, None), (3.0, None, None)]
