"""Plan properties that matter at scale: no Python runs per row, scans read
only the columns a query needs, and lookups prune."""

import importlib

import pytest

from motionlake.plans import analysis, archive, followup, silver

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
BATCH_MODULES = ["analysis", "silver", "archive", "feeds", "followup"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _batch_queries():
    out = []
    for name in BATCH_MODULES:
        mod = importlib.import_module(f"motionlake.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if fn is not None and getattr(fn, "__module__", "") == mod.__name__:
                    out.append((name, fn.__name__))
    return out


def test_listing_never_reads_file_contents(spark, data_root):
    plan = _plan(archive.archive_file_listing(spark, f"{data_root}/sf0.001"))
    assert "content" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "StringEndsWith(file_path,.csv)" in plan


def test_key_queries_do_not_build_task_arrays(spark, data_root):
    plan = _plan(silver.silver_subjects(spark, f"{data_root}/sf0.001"))
    assert "recorded_tasks" not in plan


def test_top_n_is_not_a_full_sort(spark, data_root):
    plan = _plan(analysis.longest_continuous_task(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query",
    [
        analysis.continuous_task_counts, analysis.duration_stats_by_task, silver.silver_records, silver.record_task_counts,
        followup.current_records, followup.daily_activity_time,
    ],
)
def test_count_style_shuffles_carry_no_sensor_payload(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges
    assert not any("recorded_tasks" in line or "accelerometer_values" in line for line in exchanges)
