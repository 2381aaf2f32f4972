"""Building blocks of the independent SQL that tests run on DuckDB over the
raw tables, to check the Spark queries against an independent engine.

The parse rules restate those of ``motionlake.functions.records.parse_record``:
a string field keeps a JSON string or the text of any other JSON value; an
integer field accepts only a JSON integer; text that is not one JSON object
gives null for every field.
"""

from __future__ import annotations

TASK_STRING_FIELDS = [
    "accelerometer_filename",
    "gyroscope_filename",
    "accelerometer_values",
    "gyroscope_values",
    "task_id",
    "task_name",
]


def json_string(doc: str, key: str) -> str:
    return (
        f"(CASE json_type({doc}, '$.{key}') WHEN 'VARCHAR' THEN json_extract_string({doc}, '$.{key}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({doc}, '$.{key}') AS VARCHAR) END)"
    )


def json_int(doc: str, key: str) -> str:
    return (
        f"(CASE WHEN json_type({doc}, '$.{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(CAST(json_extract({doc}, '$.{key}') AS VARCHAR) AS INTEGER) END)"
    )


def task_struct(doc: str, shape: str) -> str:
    fields = [f"'{f}': {json_string(doc, f)}" for f in TASK_STRING_FIELDS]
    if shape == "ambulatory":
        fields.append(f"'trial': {json_int(doc, 'trial')}")
    else:
        fields += [f"'starts_at': {json_string(doc, 'starts_at')}", f"'ends_at': {json_string(doc, 'ends_at')}"]
    return "{" + ", ".join(fields) + "}"


def parsed_cte(prefix: str, table: str, shape: str) -> str:
    """CTEs ``<prefix>_parsed`` (one row per message: feed_offset, feed_ts,
    value and the ten fields), ``<prefix>_valid`` (tagged, keys present),
    ``<prefix>_records`` (distinct valid records) and ``<prefix>_tasks``."""
    record_type = "Ambulatorio" if shape == "ambulatory" else "Continuo"
    scalars = ", ".join(
        [
            f"{json_string('d', 'subject_id')} AS subject_id",
            f"{json_string('d', 'record_id')} AS record_id",
            f"{json_string('d', 'name')} AS name",
            f"{json_int('d', 'birth_year')} AS birth_year",
            f"{json_int('d', 'illness_start_year')} AS illness_start_year",
            f"{json_string('d', 'diagnosis')} AS diagnosis",
            f"{json_string('d', 'gender')} AS gender",
            f"{json_string('d', 'dominant_hand')} AS dominant_hand",
            f"{json_string('d', 'record_added_on')} AS record_added_on",
        ]
    )
    tasks = (
        f"CASE WHEN json_type(d, '$.recorded_tasks') = 'ARRAY' THEN "
        f"list_transform(json_extract(d, '$.recorded_tasks[*]'), lambda t: {task_struct('t', shape)}) END AS recorded_tasks"
    )
    task_cols = TASK_STRING_FIELDS + (["trial"] if shape == "ambulatory" else ["starts_at", "ends_at"])
    task_select = ", ".join(f"t.{c} AS {c}" for c in task_cols)
    return f"""
{prefix}_raw AS (
  SELECT feed_offset, feed_ts, value, try(decode(value)) AS v FROM {table}
),
{prefix}_doc AS (
  SELECT *, CASE WHEN (CASE WHEN json_valid(v) THEN json_type(v) END) = 'OBJECT' THEN v END AS d FROM {prefix}_raw
),
{prefix}_parsed AS (
  SELECT feed_offset, feed_ts, value, {scalars}, {tasks} FROM {prefix}_doc
),
{prefix}_valid AS (
  SELECT '{record_type}' AS record_type, * FROM {prefix}_parsed
  WHERE subject_id IS NOT NULL AND record_id IS NOT NULL
),
{prefix}_records AS (
  SELECT DISTINCT record_type, subject_id, record_id, name, birth_year, illness_start_year, diagnosis,
         gender, dominant_hand, record_added_on, recorded_tasks
  FROM {prefix}_valid
),
{prefix}_tasks AS (
  SELECT record_type, subject_id, record_id, CAST(pos - 1 AS INTEGER) AS task_pos, {task_select}
  FROM (SELECT record_type, subject_id, record_id, unnest(recorded_tasks) AS t,
               generate_subscripts(recorded_tasks, 1) AS pos
        FROM {prefix}_records)
)"""


FEED_CTES = "WITH " + parsed_cte("c", "continuous_feed", "continuous") + "," + parsed_cte("a", "ambulatory_feed", "ambulatory")

SCALARS = (
    "subject_id, record_id, name, birth_year, illness_start_year, diagnosis, gender, dominant_hand, record_added_on"
)

SILVER_CTES = (
    FEED_CTES
    + f""",
records AS (
  SELECT record_type, {SCALARS}, CAST(len(recorded_tasks) AS INTEGER) AS n_tasks FROM c_records
  UNION ALL
  SELECT record_type, {SCALARS}, CAST(len(recorded_tasks) AS INTEGER) AS n_tasks FROM a_records
),
valid AS (
  SELECT record_type, feed_offset, feed_ts, {SCALARS}, CAST(len(recorded_tasks) AS INTEGER) AS n_tasks FROM c_valid
  UNION ALL
  SELECT record_type, feed_offset, feed_ts, {SCALARS}, CAST(len(recorded_tasks) AS INTEGER) AS n_tasks FROM a_valid
),
tasks AS (
  SELECT record_type, subject_id, record_id, task_pos, accelerometer_filename, gyroscope_filename,
         accelerometer_values, gyroscope_values, task_id, task_name, trial,
         CAST(NULL AS VARCHAR) AS starts_at, CAST(NULL AS VARCHAR) AS ends_at FROM a_tasks
  UNION ALL
  SELECT record_type, subject_id, record_id, task_pos, accelerometer_filename, gyroscope_filename,
         accelerometer_values, gyroscope_values, task_id, task_name, CAST(NULL AS INTEGER) AS trial,
         starts_at, ends_at FROM c_tasks
),
subjects AS (
  SELECT subject_id, name, diagnosis, min(birth_year) AS birth_year FROM valid GROUP BY ALL
)"""
)

INTEGER_TEXT = r"^-?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def integer_of(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{INTEGER_TEXT}') THEN TRY_CAST({text} AS BIGINT) END)"


def number_of(text: str) -> str:
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({text}, '{NUMBER_TEXT}') AND isfinite({value}) THEN {value} END)"


def durations_cte() -> str:
    return f""",
durations AS (
  SELECT *, {integer_of('ends_at')} - {integer_of('starts_at')} AS duration_ms,
         CAST({integer_of('ends_at')} - {integer_of('starts_at')} AS DOUBLE) / 1000 AS duration_s
  FROM c_tasks
)"""


ARCHIVE_CTES = r"""WITH
listing AS (
  SELECT file_path, length, modified_at, content, regexp_replace(file_path, '\.csv$', '') AS source_key
  FROM archive_files WHERE ends_with(file_path, '.csv')
),
split_paths AS (
  SELECT *, string_split(file_path, '/') AS parts,
         regexp_extract(string_split(file_path, '/')[4], '-([a-z]+)-([0-9]+)\.csv$', 1) AS s_sensor,
         regexp_extract(string_split(file_path, '/')[4], '-([a-z]+)-([0-9]+)\.csv$', 2) AS s_trial
  FROM listing
),
keyed AS (
  SELECT file_path, source_key, length, modified_at, content,
         CASE WHEN ok THEN lower(parts[1]) END AS collection,
         CASE WHEN ok THEN parts[2] END AS subject,
         CASE WHEN ok THEN parts[3] END AS task,
         CASE WHEN ok THEN s_sensor END AS sensor,
         CASE WHEN ok THEN TRY_CAST(s_trial AS INTEGER) END AS trial
  FROM (SELECT *, coalesce(len(parts) = 4 AND s_sensor <> ''
                  AND parts[4] = parts[2] || '-' || parts[3] || '-' || s_sensor || '-' || s_trial || '.csv'
                  AND TRY_CAST(s_trial AS INTEGER) IS NOT NULL, false) AS ok
        FROM split_paths)
),
texts AS (
  SELECT file_path, source_key, collection, subject, task, sensor, trial, try(decode(content)) AS txt FROM keyed
),
lines AS (
  SELECT file_path, source_key, collection, subject, task, sensor, trial,
         string_split(regexp_replace(split_part(txt, chr(10), 1), '\r$', ''), ',') AS names,
         unnest(string_split_regex(txt, '\r?\n')) AS line,
         generate_subscripts(string_split_regex(txt, '\r?\n'), 1) AS i
  FROM texts
),
csv_rows AS (
  SELECT file_path, source_key, collection, subject, task, sensor, trial,
         nullif(string_split(line, ',')[list_position(names, 'x')], '') AS x,
         nullif(string_split(line, ',')[list_position(names, 'y')], '') AS y,
         nullif(string_split(line, ',')[list_position(names, 'z')], '') AS z,
         nullif(string_split(line, ',')[list_position(names, 'timestamp')], '') AS timestamp,
         i
  FROM lines
  WHERE i > 1 AND line <> ''
    AND list_sort(list_filter(names, lambda h: h IN ('x', 'y', 'z', 'timestamp'))) = ['timestamp', 'x', 'y', 'z']
),
pending AS (
  SELECT * FROM keyed WHERE file_path NOT IN (SELECT source_path FROM import_log)
)"""
