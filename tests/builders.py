"""Small made-up inputs for unit tests."""

from __future__ import annotations

import datetime as dt
import json

from motionlake.schemas import ARCHIVE_FILE_SCHEMA, FEED_SCHEMA

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def feed(spark, values, start=T0, step_s=60):
    """Feed messages from raw texts (or dicts, dumped as JSON), one per offset."""
    rows = []
    for i, v in enumerate(values):
        text = json.dumps(v) if isinstance(v, (dict, list)) else v
        data = None if text is None else text.encode("utf-8")
        rows.append((i, 0, start + dt.timedelta(seconds=i * step_s), data))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def task(task_id="SD", name="Beber", starts=1_000, ends=2_000, acc="x,y,z,timestamp 1,2,3,1000 4,5,6,1030", **extra):
    out = {
        "accelerometer_filename": f"{task_id}-a.csv",
        "gyroscope_filename": f"{task_id}-g.csv",
        "accelerometer_values": acc,
        "gyroscope_values": "x,y,z,timestamp 0,0,0,1000",
        "task_id": task_id,
        "task_name": name,
        "starts_at": starts,
        "ends_at": ends,
    }
    out.update(extra)
    return out


def record(subject="s1", rec="r1", tasks=None, **fields):
    # Invented subjects and names, made up for the tests.
    out = {
        "subject_id": subject,
        "record_id": rec,
        "name": "Test Person",
        "birth_year": 1960,
        "illness_start_year": 2000,
        "diagnosis": "Parkinson",
        "gender": "female",
        "dominant_hand": "right",
        "record_added_on": 1_772_438_400_000,
        "recorded_tasks": [task()] if tasks is None else tasks,
    }
    out.update(fields)
    return out


def archive(spark, files, modified=dt.datetime(2025, 10, 1)):
    """Archive file rows from (path, text-or-bytes) pairs."""
    rows = []
    for path, content in files:
        data = content if isinstance(content, bytes) else content.encode("utf-8")
        rows.append((path, modified, len(data), data))
    return spark.createDataFrame(rows, ARCHIVE_FILE_SCHEMA)
