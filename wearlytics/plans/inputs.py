"""Typed inputs shared by the jobs.

``root`` is a snapshot folder with the store's lines or a folder with the
tables that the ingest jobs wrote. Scores and raw samples come from either;
typed tables hold the rows of valid upload folders only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics import tables as T
from wearlytics.functions.times import utc_instant
from wearlytics.operators.surveys import parse_surveys
from wearlytics.sources.activity import daily_activities
from wearlytics.sources.catalog import upload_catalog
from wearlytics.sources.lines import log_entries, raw_rows, score_rows


def scores(spark: SparkSession, root: str, valid_folders_only: bool = True) -> DataFrame:
    typed = T.typed_table(spark, root, "points")
    if typed is not None:
        return typed.withColumn("t", F.unix_millis("ts"))
    return score_rows(T.read_table(spark, root, T.POINT_LINES), valid_folders_only)


def scores_between(spark: SparkSession, root: str, low: dt.datetime, high: dt.datetime) -> DataFrame:
    """Score rows with low <= ts <= high (UTC); of a typed table, only these days are read."""
    rows = scores(spark, root)
    if "day" in rows.columns:
        rows = rows.where(F.col("day").between(low.date(), high.date()))
    return rows.where(F.col("ts").between(utc_instant(low), utc_instant(high)))


def raw(spark: SparkSession, root: str, valid_folders_only: bool = True,
        require_motion: bool = False) -> DataFrame:
    typed = T.typed_table(spark, root, "raw")
    if typed is None:
        return raw_rows(T.read_table(spark, root, T.RAW_LINES), valid_folders_only, require_motion)
    rows = typed.withColumn("t", F.unix_millis("ts"))
    if require_motion:
        for axis in range(3):
            rows = rows.where(F.get("acc", axis).isNotNull())
    return rows


def logs(spark: SparkSession, root: str, valid_folders_only: bool = True) -> DataFrame:
    return log_entries(T.read_table(spark, root, T.LOG_LINES), valid_folders_only)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return upload_catalog(T.read_table(spark, root, T.UPLOAD_DIRS))


def surveys(spark: SparkSession, root: str, valid_folders_only: bool = True) -> DataFrame:
    return parse_surveys(T.read_table(spark, root, T.FEEDBACK_FILES), valid_folders_only)


def activities(spark: SparkSession, root: str) -> DataFrame:
    return daily_activities(T.read_table(spark, root, T.ACTIVITY_FILES))


def listing(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.FILE_LISTING)


# Reference SQL (DuckDB dialect) for the typed inputs, used as common table
# expressions by the jobs' reference queries.  Each job's query states the
# same rules as its Spark plan independently, over the raw input tables.
FOLDER_RE = (r"^\d{4}-\d{2}-\d{2}_\d{2}[:_]\d{2}[:_]\d{2}\.\d+_[^_]+_.+_"
             r"\d+\.\d+\.\d+-\d+_[0-9a-f-]{36}$")

SCORE_ROWS_SQL = f"""
point_src AS (SELECT DISTINCT path, line_no, line FROM point_lines),
point_parts AS (
  SELECT path, line_no, string_split(line, ',') AS f,
         regexp_matches(split_part(path, '/', 1), '{FOLDER_RE}') AS valid_folder,
         right(split_part(path, '/', 1), 36) AS user_uuid
  FROM point_src),
all_scores AS (
  SELECT user_uuid, valid_folder, path, line_no, t, make_timestamp(t * 1000) AS ts,
         score, posture, movement, activity
  FROM (SELECT *, TRY_CAST(f[1] AS BIGINT) AS t, TRY_CAST(f[2] AS DOUBLE) AS score,
               TRY_CAST(f[3] AS DOUBLE) AS posture, TRY_CAST(f[4] AS DOUBLE) AS movement,
               f[5] AS activity FROM point_parts)
  WHERE t > 0),
scores AS (SELECT * EXCLUDE (valid_folder) FROM all_scores WHERE valid_folder)
"""

RAW_ROWS_SQL = f"""
raw_src AS (SELECT DISTINCT path, line_no, line FROM raw_lines),
raw_parts AS (
  SELECT path, line_no, f, CAST((len(f) - 7) // 2 AS INTEGER) AS n,
         regexp_matches(split_part(path, '/', 1), '{FOLDER_RE}') AS valid_folder,
         right(split_part(path, '/', 1), 36) AS user_uuid
  FROM (SELECT *, string_split(line, ',') AS f FROM raw_src) WHERE len(f) > 7),
all_raw AS (
  SELECT * EXCLUDE (f), make_timestamp(t * 1000) AS ts FROM (
    SELECT user_uuid, valid_folder, path, line_no, n AS n_sensors, f,
           list_transform(f[1:n], lambda x: TRY_CAST(x AS INTEGER)) AS "left",
           list_transform(f[n + 1:2 * n], lambda x: TRY_CAST(x AS INTEGER)) AS "right",
           list_transform(f[2 * n + 1:2 * n + 3], lambda x: TRY_CAST(x AS INTEGER)) AS acc,
           list_transform(f[2 * n + 4:2 * n + 6], lambda x: TRY_CAST(x AS INTEGER)) AS gyro,
           TRY_CAST(f[2 * n + 7] AS INTEGER) AS v, TRY_CAST(f[2 * n + 8] AS BIGINT) AS t
    FROM raw_parts)
  WHERE t > 0),
raw AS (SELECT * EXCLUDE (valid_folder) FROM all_raw WHERE valid_folder)
"""

LOG_ROWS_SQL = f"""
log_src AS (SELECT DISTINCT path, line_no, line FROM log_lines),
log_parts AS (
  SELECT path, line_no, line, f,
         replace(split_part(f[1], '.', 1), '_', ':') AS time_text,
         trim(f[3]) AS level_name,
         regexp_matches(split_part(path, '/', 1), '{FOLDER_RE}') AS valid_folder,
         right(split_part(path, '/', 1), 36) AS user_uuid
  FROM (SELECT *, string_split(line, ',') AS f FROM log_src) WHERE len(f) >= 4),
all_logs AS (
  SELECT * FROM (
    SELECT user_uuid, valid_folder, path, line_no, line,
           CASE WHEN regexp_full_match(time_text, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS ts,
           trim(f[2]) AS logger,
           CASE WHEN level_name = 'SEVER' THEN 'SEVERE'
                WHEN level_name IN ('OFF', 'SHOUT', 'SEVERE', 'WARNING', 'INFO', 'CONFIG',
                                    'FINE', 'FINER', 'FINEST') THEN level_name END AS level,
           trim(array_to_string(f[4:], ', ')) AS message
    FROM log_parts)
  WHERE ts IS NOT NULL AND level IS NOT NULL),
logs AS (SELECT * EXCLUDE (valid_folder) FROM all_logs WHERE valid_folder)
"""

CATALOG_SQL = r"""
catalog AS (
  SELECT dir_name, m[9] AS user_uuid,
         CAST(m[1] || ' ' || replace(m[2], '_', ':') AS TIMESTAMP) AS initial_app_start,
         m[3] AS brand, m[4] AS model, TRY_CAST(m[5] AS INTEGER) AS major,
         TRY_CAST(m[6] AS INTEGER) AS minor, TRY_CAST(m[7] AS INTEGER) AS patch,
         TRY_CAST(m[8] AS INTEGER) AS build
  FROM (SELECT dir_name, regexp_extract(dir_name,
          '^(\d{4}-\d{2}-\d{2})_(\d{2}[:_]\d{2}[:_]\d{2}\.\d+)_([^_]+)_(.+)_(\d+)\.(\d+)\.(\d+)-(\d+)_([0-9a-f-]{36})$',
          ['d', 't', 'b', 'mo', 'ma', 'mi', 'pa', 'bu', 'u']) AS s FROM upload_dirs)
  CROSS JOIN LATERAL (SELECT [s.d, s.t, s.b, s.mo, s.ma, s.mi, s.pa, s.bu, s.u] AS m)
  WHERE s.u <> '')
"""
