"""Frequencies, time grids, shapes and activities, against plain versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from motionlake.operators import segments
from motionlake.operators.grid import evenly_spaced
from motionlake.operators.recognition import recognise, task_features
from motionlake.operators.segments import movement_steps, steady_segments
from motionlake.operators.similarity import nearest_shapes
from motionlake.operators.spectrum import dominant_frequency
from motionlake.operators.trend import median_slope
from motionlake.plans import movement

TRACE = "k string, timestamp long, value double"


def test_frequency_of_made_up_waves(spark):
    wave = lambda hz, scale=1.0, plus=0.0, n=400: [scale * np.sin(2 * np.pi * hz * 0.03 * i) + plus for i in range(n)]
    series = {"slow": wave(1 / 0.6), "moved": wave(1 / 0.6, 2.0, 1e6), "huge": wave(5.0, 1e300), "flat": [7.0] * 9, "one": [3.0], "pair": [1.0, 2.0], "none": [None]}
    rows = [(k, i * 30, None if v is None else float(v)) for k, own in series.items() for i, v in enumerate(own)]
    out = {r.k: r for r in dominant_frequency(spark.createDataFrame(rows, TRACE), ["k"]).collect()}
    assert out["slow"].dominant_hz == pytest.approx(1 / 0.6) == out["moved"].dominant_hz
    assert out["slow"].dominant_share == pytest.approx(1) == out["moved"].dominant_share
    assert out["huge"].dominant_hz == pytest.approx(5) and out["pair"].dominant_share == 1
    assert (out["flat"].n, out["flat"].dominant_hz, out["one"].dominant_share) == (9, None, None) and "none" not in out


def test_grid_does_not_depend_on_slices(spark):
    rng, rows = random.Random(4), []
    for k in "ab":
        t = -5000
        for _ in range(400):
            t += rng.choice([0, 7, 30, 31, 299, 300, 301, 900])
            rows.append((k, t, rng.choice([None, 0.0, rng.random()])))
    rows += [("edge", 2**63 - 1, 1.0), ("edge", -(2**63), 1.0), ("edge", 2**63 - 8, 2.0)]
    grids = [sorted(map(tuple, evenly_spaced(spark.createDataFrame(rows, TRACE), ["k"], slice_ms=ms).collect())) for ms in (300, 1000, 10**7)]
    assert grids[0] == grids[1] == grids[2] and len(grids[0]) > 1000
    for k in "ab":
        own = {}
        for _, t, v in (r for r in rows if r[0] == k and r[2] is not None):
            own.setdefault(t, []).append(v)
        times = sorted(own)
        expected = {}
        for a, b in zip(times, [*times[1:], times[-1]]):
            va, vb = np.mean(own[a]), np.mean(own[b])
            for g in range(-(-a // 30) * 30, (b if b - a <= 300 else a) + 1, 30):
                expected[g] = va if g == a else va + (vb - va) * (g - a) / max(b - a, 1)
        assert {t: v for key, t, v in grids[0] if key == k} == pytest.approx(expected)


def warped(a, b):
    """Least cost of all alignments, cell by cell."""
    cost = np.full((len(a) + 1, len(b) + 1), np.inf)
    cost[0, 0] = 0
    for i, p in enumerate(a, 1):
        for j, q in enumerate(b, 1):
            cost[i, j] = sum((x - y) ** 2 for x, y in zip(p, q)) + min(cost[i - 1, j], cost[i, j - 1], cost[i - 1, j - 1])
    return cost[-1, -1]


def test_nearest_shapes_equal_brute_force(spark):
    rng = random.Random(2)
    shape = lambda level, n: [(level + rng.random(), np.sin(i / 3), 0.0) for i in range(n)]
    series = {f"s{i:02d}": shape(i % 12, rng.randrange(1, 40)) for i in range(60)} | {"same1": shape(50, 1), "same2": None}
    series["same2"] = series["same1"]
    wanted = shape(3, 25)
    rows = [(k, [tuple(map(float, p)) for p in own]) for k, own in series.items()]
    frame = spark.createDataFrame(rows, "k string, points array<struct<x:double,y:double,z:double>>")
    goal = [dict(zip("xyz", map(float, p))) for p in wanted]
    out = nearest_shapes(frame, "k", goal, 7).orderBy("rank").collect()
    expected = sorted((warped(wanted, own), k) for k, own in series.items())
    assert [r.k for r in out] == [k for _, k in expected[:7]] and [r["rank"] for r in out] == list(range(1, 8))
    assert [r.distance for r in out] == pytest.approx([d for d, _ in expected[:7]])
    assert 7 <= out[0].n_aligned < len(series) / 2
    every = nearest_shapes(frame, "k", goal, 100).orderBy("rank").collect()
    assert [r.distance for r in every] == pytest.approx([d for d, _ in expected]) and [r.k for r in every[-2:]] == ["same1", "same2"]


def test_similar_trials_of_the_archive(spark, data_root):
    trials = movement.similar_trials(spark, f"{data_root}/sf0.01").orderBy("rank").collect()
    assert len({r.source_key for r in trials}) == len(trials) > 0
    assert all("-accelerometer-" in r.source_key for r in trials) and [r.distance for r in trials] == sorted(r.distance for r in trials)
    assert movement.similar_trials(spark, f"{data_root}/odd", source_key="no/such/trial").count() == 0


def made_up_tasks(labels, people=12, own=None):
    """Samples near a level for each activity; ``own`` names the activities of the first person."""
    rng, rows = random.Random(9), []
    for p in range(people):
        for k, label in enumerate(labels):
            for repeat in range(3):
                name = own[k] if own and p == 0 else label
                for i in range(15):
                    for sensor in ("accelerometer", "gyroscope")[: 1 + (p + k) % 2]:
                        rows.append((f"p{p}", name, f"{k}-{repeat}", sensor, *[100.0 * k + rng.gauss(0, 5 + p) for _ in "xyz"]))
    return rows


def recognised(spark, rows):
    samples = spark.createDataFrame(rows, "person string, label string, task string, sensor string, x double, y double, z double")
    features = task_features(samples, ["person", "label", "task"])
    return {(r.person, r.task): (r.label, r.predicted) for r in recognise(features, "person", "label").collect()}


def test_activities_with_a_level_of_their_own_are_recognised(spark):
    out = recognised(spark, made_up_tasks(["CB", "SD", "sd ", "TB"])).values()
    assert np.mean([a == b for a, b in out]) > 0.95


def test_own_labels_never_reach_the_model(spark):
    labels = ["CB", "SD", "TB"]
    plain, mixed = recognised(spark, made_up_tasks(labels)), recognised(spark, made_up_tasks(labels, own=["TB", "only mine", "CB"]))
    assert {k: v[1] for k, v in plain.items() if k[0] == "p0"} == {k: v[1] for k, v in mixed.items() if k[0] == "p0"}
    alone = recognised(spark, made_up_tasks(labels, people=1))
    assert {v[1] for v in alone.values()} == {None}


def test_recognised_tasks_of_the_feeds(spark, data_root):
    rows = movement.activity_recognition(spark, f"{data_root}/odd")
    tasks = {r.task_id for r in rows.select("task_id").distinct().collect()}
    assert rows.where(F.col("predicted").isNull()).count() == 0 and {r.predicted for r in rows.collect()} <= tasks


def test_sensor_signals_are_read_once_for_training_and_recognition(spark, data_root):
    rows = movement.activity_recognition(spark, f"{data_root}/odd")
    assert "from_json" not in rows._jdf.queryExecution().optimizedPlan().toString()


def best_cut(steps):
    """The best segments of a few steps, from all ways to cut them."""
    n, spread = len(steps), lambda part: sum((v - np.mean(part)) ** 2 for v in part)
    penalty, ways = 2 * spread(steps) * np.log(n) / n, []
    for cuts in range(2 ** (n - 1)):
        bounds = [0, *[i for i in range(1, n) if cuts >> (i - 1) & 1], n]
        parts = [steps[i:j] for i, j in zip(bounds, bounds[1:])]
        ways.append((round(sum(map(spread, parts)) + penalty * len(parts), 9), len(parts), bounds))
    return min(ways)[2]


def test_segments_are_the_best_cut(spark):
    rng = random.Random(8)
    series = {f"s{i}": [float(rng.choice([0, 0, 1, 5, 9])) for _ in range(rng.randint(1, 10))] for i in range(60)}
    series |= {"even": [0.1] * 9, "huge": [1e200, 1.0, 1.0]}
    rows = [(k, t * 10, t, v) for k, own in series.items() for t, v in enumerate(own)]
    out = {}
    for r in steady_segments(spark.createDataFrame(rows, "k string, timestamp long, place int, step double"), ["k"]).orderBy("k", "segment").collect():
        assert r.segment == len(out.setdefault(r.k, []))
        out[r.k].append((r.from_ms // 10, r.to_ms // 10, r.n_steps, pytest.approx(r.mean_step)))
    assert len(out.pop("huge")) == 1
    for k, own in out.items():
        bounds = best_cut(series[k])
        assert [(i, j - 1, j - i, np.mean(series[k][i:j])) for i, j in zip(bounds, bounds[1:])] == own


def test_segments_of_a_long_recording_do_not_depend_on_batches(spark):
    rng = np.random.default_rng(3)
    steps = np.concatenate([rng.normal(level, 1, n) for level, n in ((10, 3000), (30, 40), (12, 5000), (5, 2000))])
    rows = spark.createDataFrame([("k", i, i, float(v)) for i, v in enumerate(steps)], "k string, timestamp long, place int, step double")
    key, found = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(key)
    for size in ("10000", "77"):
        spark.conf.set(key, size)
        found.append(sorted(map(tuple, steady_segments(rows, ["k"]).collect())))
    spark.conf.set(key, before)
    assert found[0] == found[1] and [r[4] for r in found[0]] == pytest.approx([3000, 40, 5000, 2000], abs=3)


def test_few_places_stay_open_in_a_long_steady_stretch():
    steps = np.random.default_rng(5).normal(20, 3, 20_000)
    cut = segments._series_cut()(len(steps), steps.mean(), steps.var() * len(steps))
    for start in range(0, len(steps), 1000):
        cut.add(np.arange(len(steps) - start, len(steps) - start - 1000, -1), steps[start : start + 1000])
        assert len(cut.chains) < 400
    assert [s[:4] for s in cut.segments()] == [(0, 1, len(steps), len(steps))]


def test_steps_between_near_samples(spark):
    rows = [("k", 0, 0.0, 0.0, 0.0), ("k", 0, 0.0, 0.0, 0.0), ("k", 300, 3.0, 4.0, 0.0), ("k", 601, 9.0, 9.0, 9.0), ("k", 601, 9.0, 9.0, 10.0), ("k", 650, None, 1.0, 1.0), ("k", None, 1.0, 1.0, 1.0)]
    out = movement_steps(spark.createDataFrame(rows, "k string, timestamp long, x double, y double, z double"), ["k"])
    assert sorted((r.timestamp, r.step) for r in out.collect()) == [(300, 5.0), (601, 1.0)]


def test_steps_do_not_depend_on_slices(spark):
    rng, point = random.Random(6), "k string, timestamp long, x double, y double, z double"
    rows = [("edge", t, 1.0, 1.0, v) for t in (-(2**63), -(2**63) + 1, 2**63 - 2, 2**63 - 1) for v in (0.0, -0.0, 2.0)]
    for k in ("a", "b", None):
        t = -5000
        for _ in range(400):
            t += rng.choice([0, 7, 30, 299, 300, 301, 900])
            rows += [(k, t, *[float(rng.randrange(3)) for _ in "xyz"])] * rng.choice([1, 1, 2])
    expected = []
    for k in {r[0] for r in rows}:
        own = sorted({r[1:] for r in rows if r[0] == k})
        expected += [(str(k), b[0], pytest.approx(np.linalg.norm(np.subtract(b[1:], a[1:])))) for a, b in zip(own, own[1:]) if b[0] - a[0] <= 300]
    for ms in (300, 1000, 60_000, 10**9):
        steps = movement_steps(spark.createDataFrame(rows, point), ["k"], slice_ms=ms).orderBy("k", "timestamp", "place").collect()
        assert [(str(r.k), r.timestamp, r.step) for r in steps] == sorted(expected, key=lambda e: (e[0] != "None", *e[:2])), ms


def test_no_window_or_join_holds_a_whole_recording(spark, data_root):
    plan = movement.movement_segments(spark, f"{data_root}/odd")._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "- Window " in line]
    assert windows and all("slice#" in line.split("windowspecdefinition(")[1].split(" ASC")[0] for line in windows)
    assert "Join" not in plan


def test_series_without_a_key_are_not_cut(spark):
    rows = [(k, t, t, float(t % 5)) for k in ("a", None) for t in range(9)]
    steps = spark.createDataFrame(rows, "k string, timestamp long, place int, step double")
    assert {r.k for r in steady_segments(steps, ["k"]).collect()} == {"a"}
    assert steady_segments(steps.where("k IS NULL"), ["k"]).count() == 0


@pytest.mark.parametrize("held", [50, 1 << 20])
def test_median_of_all_slopes(spark, held):
    rng = random.Random(2)
    series = {f"s{i}": [(rng.randrange(1 + i * 3), rng.randrange(1, 50)) for _ in range(rng.randint(1, 120))] for i in range(30)}
    series |= {"flat": [(i, 7) for i in range(100)], "line": [(i * 3, i) for i in range(100)], "far": [(-(2**63), 1), (2**63 - 1, 2**62), (0, 5)], "once": [(4, 1), (4, 9)]}
    rows = [(k, x, y) for k, own in series.items() for x, y in own]
    out = {r.k: (r.n, r.slope) for r in median_slope(spark.createDataFrame(rows, "k string, x long, y long"), ["k"], "x", "y", 10, held).collect()}
    for k, own in series.items():
        slopes = [(d - b) / ((c - a) / 10) for a, b in own for c, d in own if a < c]
        assert out.get(k) == ((len(own), pytest.approx(np.median(slopes), rel=1e-12, abs=0)) if slopes else None)
