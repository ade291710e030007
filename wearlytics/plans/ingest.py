"""Ingest jobs: typed tables from the store's line and file tables.

Each ``ingest_*`` job writes its typed tables under ``out_dir`` (a new
folder in the shared folder when not given) and returns the rows read back.
Data rows are partitioned by UTC day and user group, so a day's or a user's
files are found by partition pruning; ``plans.inputs`` reads them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics import tables as T
from wearlytics.functions.times import LAST_MS, utc_day
from wearlytics.operators import surveys as SV
from wearlytics.plans import inputs
from wearlytics.session import fresh_dir
from wearlytics.sinks.files import write_parquet
from wearlytics.sources.lines import LOG_COLUMNS, RAW_COLUMNS, SCORE_COLUMNS, distinct_lines
from wearlytics.functions.paths import kind_of, user_of_path
from wearlytics.functions.fields import as_long, first_field
from wearlytics.sources.store import LINE_KINDS, TEXT_KINDS, import_store


def _by_day(rows: DataFrame, day: Column, path: str) -> DataFrame:
    """Write rows partitioned by day and user group and read them back.

    The number of folders grows with the days, not with the users. Adaptive
    execution splits a large group over several files and puts small ones in
    one task. Each file is sorted by user, so row groups can be skipped.
    """
    out = rows.withColumn("day", day).withColumn("user_group", T.user_group("user_uuid"))
    keys = ["day", "user_group"]
    write_parquet(out.hint("rebalance", *keys).sortWithinPartitions(*keys, "user_uuid"), path, keys)
    return rows.sparkSession.read.schema(out.schema).parquet(path).select(*rows.columns)


def ingest_points(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score rows of valid upload folders, one per (path, line_no).

    Writes ``points`` and, per file, the count of ``dropped_lines``.
    """
    out_dir = out_dir or fresh_dir(spark, "typed-points")
    write_parquet(dropped_lines_per_file(spark, root), f"{out_dir}/dropped_lines")
    return _by_day(inputs.scores(spark, root).select(*SCORE_COLUMNS), utc_day("ts"), f"{out_dir}/points")


def ingest_raw(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Nested raw samples of every device width in one table, written as ``raw``."""
    out_dir = out_dir or fresh_dir(spark, "typed-raw")
    return _by_day(inputs.raw(spark, root).select(*RAW_COLUMNS), utc_day("ts"), f"{out_dir}/raw")


def ingest_logs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parsed log entries of valid upload folders, written as ``logs``."""
    out_dir = out_dir or fresh_dir(spark, "typed-logs")
    return _by_day(inputs.logs(spark, root).select(*LOG_COLUMNS), F.to_date("ts"), f"{out_dir}/logs")


def timed_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Parsed survey files where a name without a readable answer time is
    also rejected ('bad_name')."""
    parsed = inputs.surveys(spark, root)
    reason = F.coalesce(F.when(F.col("kind").isNull(), F.lit("bad_name")), F.col("reason"),
                        F.when(F.col("answered_at").isNull(), F.lit("bad_name")))
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def ingest_feedback(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per survey file: kind by name, answered_at and validity.

    A file is valid when its document is valid for its kind and its name
    carries a readable answer time.  Writes ``app_surveys`` and
    ``health_surveys`` without personal fields, ``survey_rejects`` with the
    reason, and ``survey_files``, which is returned.
    """
    out_dir = out_dir or fresh_dir(spark, "typed-surveys")
    parsed = timed_surveys(spark, root)
    write_parquet(SV.app_surveys(parsed), f"{out_dir}/app_surveys")
    write_parquet(SV.health_surveys(parsed), f"{out_dir}/health_surveys")
    write_parquet(SV.rejects(parsed), f"{out_dir}/survey_rejects")
    files = parsed.select("user_uuid", "path", "kind", "answered_at", "valid")
    write_parquet(files, f"{out_dir}/survey_files")
    return spark.read.schema(files.schema).parquet(f"{out_dir}/survey_files")


def ingest_daily_activity(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Time and label of each daily activity note; written as ``activities`` if ``out_dir`` is given."""
    notes = inputs.activities(spark, root)
    if out_dir is None:
        return notes
    write_parquet(notes, f"{out_dir}/activities")
    return spark.read.schema(notes.schema).parquet(f"{out_dir}/activities")


def dropped_lines_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per score file of a valid folder: distinct lines read and lines
    dropped for a missing or non-positive time - an ingest health report
    that shows which uploads lose rows and how many."""
    lines = distinct_lines(T.read_table(spark, root, T.POINT_LINES)
                           .select("path", "line_no", "line")
                           .where(user_of_path("path").isNotNull()))
    t = as_long(first_field("line"))
    return (lines.groupBy("path")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(~F.coalesce(t.between(1, LAST_MS), F.lit(False)), 1)).alias("n_dropped")))


def write_typed_tables(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Run all ingest jobs into one folder; the written tables by name."""
    for job in (ingest_points, ingest_raw, ingest_logs, ingest_feedback, ingest_daily_activity):
        job(spark, root, out_dir)
    return {name: f"{out_dir}/{name}" for name in
            ("points", "raw", "logs", "app_surveys", "health_surveys", "survey_rejects",
             "survey_files", "activities", "dropped_lines")}


def load_upload_store(spark: SparkSession, store: str, out_dir: str | None = None) -> DataFrame:
    """Load a store of real upload files into the typed tables of all users.

    Writes the snapshot tables to ``<out_dir>/snapshot`` and the typed tables
    to ``<out_dir>/typed``. Returns a row for each file of the five kinds in a
    valid upload folder: ``path``, ``user_uuid``, ``kind``, ``size_bytes`` and
    ``n_rows``, the typed rows that it gave (1 or 0 for a survey or a note).
    """
    out_dir = out_dir or fresh_dir(spark, "upload-store")
    root = import_store(spark, store, f"{out_dir}/snapshot")
    typed = write_typed_tables(spark, root, f"{out_dir}/typed")
    tables = {name: spark.read.parquet(typed[name]) for name in ("points", "raw", "logs", "activities")}
    tables["surveys"] = spark.read.parquet(typed["survey_files"]).where("valid")
    rows = reduce(DataFrame.unionByName, (t.groupBy("path").agg(F.count("*").alias("n_rows")) for t in tables.values()))
    files = inputs.listing(spark, root).select(
        "path", user_of_path("path").alias("user_uuid"), kind_of("path").alias("kind"), "size_bytes")
    return (files.where(F.col("user_uuid").isNotNull() & F.col("kind").isin(*LINE_KINDS, *TEXT_KINDS))
            .join(rows, "path", "left").fillna(0, "n_rows"))


# Reference SQL (DuckDB) of the ingest jobs, over the input tables.
INGEST_POINTS_SQL = "WITH " + inputs.SCORE_ROWS_SQL + """SELECT user_uuid, path, line_no, ts,
  score, posture, movement, activity FROM scores"""

DROPPED_LINES_SQL = f"""SELECT path, count(*) AS n_lines,
  count(*) FILTER (WHERE coalesce(TRY_CAST(string_split(line, ',')[1] AS BIGINT), 0) <= 0)
    AS n_dropped
FROM (SELECT DISTINCT path, line_no, line FROM point_lines)
WHERE regexp_matches(split_part(path, '/', 1), '{inputs.FOLDER_RE}')
GROUP BY path"""

INGEST_RAW_SQL = "WITH " + inputs.RAW_ROWS_SQL + """SELECT user_uuid, path, line_no, n_sensors,
  "left", "right", acc, gyro, v, ts FROM raw"""

INGEST_DAILY_ACTIVITY_SQL = f"""SELECT user_uuid, path, time, label FROM (
  SELECT right(split_part(path, '/', 1), 36) AS user_uuid, path,
    CASE WHEN regexp_full_match(s, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
         THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') END AS time,
    CASE split_part(content, chr(10), 1) WHEN 'office' THEN 'Office'
      WHEN 'homeOffice' THEN 'Homeoffice' WHEN 'physicalWork' THEN 'PhysicalWork'
      WHEN 'freetime' THEN 'Freetime' WHEN 'travel' THEN 'Travel' WHEN 'na' THEN 'NA'
      ELSE 'Other' END AS label
  FROM (SELECT *, replace(regexp_replace(regexp_extract(path, '[^/]*$'), '\\.[^.]*$', ''),
                          '_', ':') AS s FROM activity_files)
  WHERE regexp_matches(split_part(path, '/', 1), '{inputs.FOLDER_RE}'))
WHERE time IS NOT NULL"""
