"""Raw-sample jobs: nesting, flattening, movement, bend, posture, quality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearlytics import tables as T
from wearlytics.functions.fields import field_count, sensors_per_side
from wearlytics.functions.paths import folder_of, kind_of
from wearlytics.functions.times import utc_day
from wearlytics.operators import histogram as H
from wearlytics.operators import raw as R
from wearlytics.plans import inputs
from wearlytics.plans.ingest import INGEST_DAILY_ACTIVITY_SQL
from wearlytics.sources.activity import latest_note_per_day
from wearlytics.sources.catalog import version_text
from wearlytics.sources.lines import distinct_lines

# Posture histogram: trunk pitch within +-60 degrees against bend within
# +-35 degrees, 10 bins each.
POSTURE_LIMITS = [(-60.0, 60.0), (-35.0, 35.0)]
POSTURE_BINS = 10
SOLVED_LIMITS = [(math.radians(a), math.radians(b)) for a, b in POSTURE_LIMITS]


def pack_arrays(spark: SparkSession, root: str) -> DataFrame:
    raw = inputs.raw(spark, root, valid_folders_only=False)
    return raw.select("path", "line_no", "left", "right", "acc", "gyro", "v", "ts")


def unpack_arrays(spark: SparkSession, root: str) -> DataFrame:
    return R.unpack_arrays(pack_arrays(spark, root))


def sensor_count(spark: SparkSession, root: str) -> DataFrame:
    lines = distinct_lines(T.read_table(spark, root, T.RAW_LINES).select("path", "line_no", "line"))
    return lines.select("path", "line_no", field_count("line").alias("fields")) \
        .withColumn("n_sensors", sensors_per_side(F.col("fields")))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per raw file of the listing, from its share of faulty rows."""
    files = inputs.listing(spark, root).where(kind_of("path") == "raw").select("path")
    raw = inputs.raw(spark, root, valid_folders_only=False).select("path", "left", "right")
    return R.file_quality(raw, files)


def quality_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Raw file verdicts counted per phone brand, model and app version."""
    report = quality_report(spark, root).withColumn("dir_name", folder_of("path"))
    cat = version_text(inputs.catalog(spark, root)).select("dir_name", "brand", "model",
                                                           "app_version")
    return (report.join(cat, "dir_name")
            .groupBy("brand", "model", "app_version", "verdict")
            .agg(F.count(F.lit(1)).alias("n_files")))


def movement_score(spark: SparkSession, root: str) -> DataFrame:
    raw = inputs.raw(spark, root, require_motion=True).select(
        "user_uuid", "path", "line_no", "ts", "acc")
    return R.movement_score(raw, axes_complete=True).select(
        "user_uuid", "path", "line_no", "ts", "movement")


def daily_movement(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_movement(movement_score(spark, root))


def nth_sample(spark: SparkSession, root: str, i: int = 0) -> DataFrame:
    from wearlytics.operators.sequence import nth_in_order
    raw = inputs.raw(spark, root).select("user_uuid", "ts", "path", "line_no", "acc")
    return nth_in_order(raw, i, ["ts", "path", "line_no"]).select(
        "user_uuid", "ts", "path", "line_no", "acc")


def _solved_samples(spark: SparkSession, root: str) -> DataFrame:
    """Raw samples with the trunk tilt and bend of their solved angles, in radians."""
    raw = inputs.raw(spark, root).select("user_uuid", "path", "line_no", "ts")
    solved = (T.read_table(spark, root, T.SOLVED_ANGLES)
              .select("path", "line_no", R.solved_tilt("pitch", "end_y", "end_z").alias("tilt"),
                      R.solved_bend("alpha").alias("bend")).distinct())
    return raw.join(solved, ["path", "line_no"])


def bend(spark: SparkSession, root: str) -> DataFrame:
    """Bend of each raw sample with solved angles: the sum of its first nine, in radians."""
    return _solved_samples(spark, root).select("user_uuid", "path", "line_no", "ts", "bend")


def posture_distribution(spark: SparkSession, root: str, n: int = POSTURE_BINS) -> DataFrame:
    """Per user, a sparse 2-D histogram of trunk tilt against bend, from solved angles."""
    hist = H.nd_histogram(_solved_samples(spark, root), ["tilt", "bend"], n, SOLVED_LIMITS, by=["user_uuid"])
    return hist.select("user_uuid", "bin", (F.col("bin") / n).cast("int").alias("pitch_bin"),
                       (F.col("bin") % n).cast("int").alias("bend_bin"), "count")


def posture_by_activity(spark: SparkSession, root: str, n: int = POSTURE_BINS) -> DataFrame:
    """Per user and self-reported activity, the posture distribution of the day's samples.

    Uses solved angles: bend is the sum of the first nine segment angles,
    tilt the case's pitch less 1.5 times the last segment's direction.
    """
    notes = latest_note_per_day(inputs.activities(spark, root)).select("user_uuid", "day", "label")
    samples = _solved_samples(spark, root).withColumn("day", utc_day("ts")).join(notes, ["user_uuid", "day"], "left")
    hist = H.nd_histogram(samples, ["tilt", "bend"], n, SOLVED_LIMITS, by=["user_uuid", "label"])
    total = Window.partitionBy("user_uuid", "label")
    return hist.select("user_uuid", "label", "bin", F.col("count").alias("n_samples"),
                       (F.col("count") / F.sum("count").over(total)).alias("share"))


# Reference SQL (DuckDB) of the raw-sample jobs, over the input tables.
_RAW = "WITH " + inputs.RAW_ROWS_SQL

PACK_ARRAYS_SQL = _RAW + """SELECT path, line_no, "left", "right", acc, gyro, v, ts
FROM all_raw"""

UNPACK_ARRAYS_SQL = _RAW + "SELECT path, line_no, " + ", ".join(
    [f'"left"[{i}] AS l{i}' for i in range(1, 19)]
    + [f'"right"[{i}] AS r{i}' for i in range(1, 19)]
    + [f"acc[{i + 1}] AS {a}" for i, a in enumerate(["x", "y", "z"])]
    + [f"gyro[{i + 1}] AS {a}" for i, a in enumerate(["alpha", "beta", "gamma"])]) \
    + ", v, ts FROM all_raw"

ROUNDTRIP_CSV_SQL = _RAW + """SELECT path, line_no, "left"[1] AS l1, "right"[1] AS r1,
  acc[1] AS x, acc[2] AS y, acc[3] AS z, v, ts FROM all_raw"""

SENSOR_COUNT_SQL = """SELECT path, line_no, fields,
  CASE WHEN fields >= 7 THEN (fields - 7) // 2 ELSE 0 END AS n_sensors
FROM (SELECT DISTINCT path, line_no, len(string_split(line, ',')) AS fields FROM raw_lines)"""

_QUALITY = _RAW + """, per_file AS (
  SELECT path, count(*) AS n_rows,
         count(*) FILTER (WHERE len(list_filter(list_concat("left", "right"),
                                                lambda x: abs(coalesce(x, 0)) > 500)) > 2) AS n_faulty
  FROM all_raw GROUP BY path),
report AS (
  SELECT l.path, coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_faulty, 0) AS n_faulty,
    CASE WHEN coalesce(p.n_rows, 0) = 0 THEN 'severe'
         WHEN CAST(CAST(p.n_faulty AS FLOAT) / CAST(p.n_rows AS FLOAT) AS FLOAT) > CAST(0.02 AS FLOAT)
           THEN 'severe'
         WHEN CAST(CAST(p.n_faulty AS FLOAT) / CAST(p.n_rows AS FLOAT) AS FLOAT) > CAST(0.01 AS FLOAT)
           THEN 'suspicious'
         ELSE 'ok' END AS verdict
  FROM file_listing l LEFT JOIN per_file p USING (path)
  WHERE split_part(l.path, '/', 2) = 'raw')
"""

QUALITY_REPORT_SQL = _QUALITY + "SELECT path, n_rows, n_faulty, verdict FROM report"

QUALITY_BY_VERSION_SQL = _QUALITY + ", " + inputs.CATALOG_SQL + """
SELECT c.brand, c.model,
  printf('%d.%d.%d-%d', c.major, c.minor, c.patch, c.build) AS app_version,
  r.verdict, count(*) AS n_files
FROM report r JOIN catalog c ON split_part(r.path, '/', 1) = c.dir_name
GROUP BY ALL"""

_MOVEMENT = _RAW + """, axes AS (
  SELECT user_uuid, path, line_no, ts, acc[1] AS x, acc[2] AS y, acc[3] AS z FROM raw
  WHERE acc[1] IS NOT NULL AND acc[2] IS NOT NULL AND acc[3] IS NOT NULL),
steps AS (
  SELECT *, row_number() OVER w - 1 AS i,
         abs(x - lag(x) OVER w) + abs(y - lag(y) OVER w) + abs(z - lag(z) OVER w) AS d
  FROM axes WINDOW w AS (PARTITION BY user_uuid ORDER BY ts, path, line_no)),
movement AS (
  SELECT user_uuid, path, line_no, ts,
         CASE WHEN i < 15 THEN 0.0 ELSE
           sum(d) OVER (PARTITION BY user_uuid ORDER BY ts, path, line_no
                        ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) / 15 / 8 END AS movement
  FROM steps)
"""

MOVEMENT_SCORE_SQL = _MOVEMENT + "SELECT * FROM movement"

DAILY_MOVEMENT_SQL = _MOVEMENT + """SELECT user_uuid, CAST(ts AS DATE) AS day,
  avg(movement) AS mean_movement, max(movement) AS max_movement, count(*) AS n_rows
FROM movement GROUP BY user_uuid, day"""

NTH_SAMPLE_SQL = _RAW + """SELECT user_uuid, ts, path, line_no, acc FROM (
  SELECT *, row_number() OVER (PARTITION BY user_uuid ORDER BY ts, path, line_no) - 1 AS i
  FROM raw) WHERE i = 0"""

_SOLVED = _RAW + """, solved AS (
  SELECT DISTINCT path, line_no, pitch - 1.5 * atan2(end_y, end_z) AS tilt,
    CASE WHEN len(list_filter(alpha[1:9], lambda x: x IS NULL)) = 0 THEN list_sum(alpha[1:9]) END AS bend
  FROM solved_angles)
"""

BEND_SQL = _SOLVED + "SELECT user_uuid, path, line_no, ts, bend FROM raw JOIN solved USING (path, line_no)"

POSTURE_DISTRIBUTION_SQL = _SOLVED + """, binned AS (
  SELECT user_uuid, CAST(greatest(0, floor((tilt + radians(60)) / (radians(120) + 1e-8) * 10)) * 10
    + greatest(0, floor((bend + radians(35)) / (radians(70) + 1e-8) * 10)) AS INTEGER) AS bin
  FROM raw JOIN solved USING (path, line_no)
  WHERE tilt IS NOT NULL AND bend IS NOT NULL AND NOT isnan(tilt) AND NOT isnan(bend))
SELECT user_uuid, bin, bin // 10 AS pitch_bin, bin % 10 AS bend_bin, count(*) AS count
FROM binned WHERE bin < 100 GROUP BY ALL"""

POSTURE_BY_ACTIVITY_SQL = _SOLVED + f""", notes AS (
  SELECT user_uuid, CAST(time AS DATE) AS day, arg_max(label, (time, path)) AS label
  FROM ({INGEST_DAILY_ACTIVITY_SQL}) GROUP BY ALL),
binned AS (
  SELECT raw.user_uuid, label,
    CAST(greatest(0, floor((tilt + radians(60)) / (radians(120) + 1e-8) * 10)) * 10
         + greatest(0, floor((bend + radians(35)) / (radians(70) + 1e-8) * 10)) AS BIGINT) AS bin
  FROM raw JOIN solved USING (path, line_no)
  LEFT JOIN notes ON notes.user_uuid = raw.user_uuid AND notes.day = CAST(raw.ts AS DATE)
  WHERE tilt IS NOT NULL AND bend IS NOT NULL AND NOT isnan(tilt) AND NOT isnan(bend)),
counted AS (SELECT user_uuid, label, bin, count(*) AS n_samples FROM binned WHERE bin < 100 GROUP BY ALL)
SELECT user_uuid, label, CAST(bin AS INTEGER) AS bin, n_samples,
  n_samples / sum(n_samples) OVER (PARTITION BY user_uuid, label) AS share FROM counted"""
