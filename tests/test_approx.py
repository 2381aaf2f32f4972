"""Approximate answers stay within their stated error of the exact ones."""

import math

import pytest

from motionlake.plans import analysis
from motionlake.plans.sql_parts import FEED_CTES, SILVER_CTES, durations_cte
from tests.compare import duckdb_rows

EXACT_SUBJECTS_SQL = SILVER_CTES + """
SELECT CASE record_type WHEN 'Continuo' THEN 'continuous' ELSE 'ambulatory' END AS feed,
       CAST(feed_ts AS DATE) AS day, count(DISTINCT subject_id) AS subjects
FROM valid GROUP BY ALL
"""

DURATIONS_SQL = FEED_CTES + durations_cte() + """
SELECT task_id, list_sort(list(duration_ms)) FROM durations
WHERE task_id IS NOT NULL AND duration_ms IS NOT NULL GROUP BY task_id
"""


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_distinct_subjects_within_five_percent(spark, data_root, table_set):
    tables = f"{data_root}/{table_set}"
    got = {(r.feed, r.day.isoformat()): r.subjects for r in analysis.approx_distinct_subjects_per_day(spark, tables).collect()}
    _, rows = duckdb_rows(EXACT_SUBJECTS_SQL, tables)
    exact = {(f, d.isoformat()): n for f, d, n in rows}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_rank(spark, data_root, table_set):
    tables = f"{data_root}/{table_set}"
    got = {r.task_id: r for r in analysis.approx_duration_quantiles(spark, tables).collect()}
    _, rows = duckdb_rows(DURATIONS_SQL, tables)
    assert set(got) == {r[0] for r in rows}
    for task_id, values in rows:
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[task_id][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (task_id, col, v)
            assert not math.isnan(v)
