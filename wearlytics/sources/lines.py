"""Typed score, raw-sample and log tables from per-line tables.

Each data file of the store is given as rows ``(path, line_no, line)``.
The same (path, line_no) may be delivered more than once; such rows are
copies, so every reader keeps one of them.  Catalyst pushes every row
filter that only reads the line below the de-duplication shuffle, so the
filters are written as cheap string scans (field counts from commas, the
time field by position) instead of a split.  The time columns are derived
the same way, so a caller's later filter on them is cheap where Catalyst
pushes it too.  The full split, the typed parse and the user column run
once per line after the shuffle, spread over its partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearlytics.functions.fields import (as_double, as_int_array, as_long,
                                         field_count, field_from_end, first_field,
                                         last_field, nth_field, sensors_per_side, split_fields)
from wearlytics.functions.logs import normalize_level
from wearlytics.functions.paths import user_of_path
from wearlytics.functions.times import LAST_MS, millis_to_ts, parse_app_time

LINE_KEY = ["path", "line_no"]

SCORE_COLUMNS = ["user_uuid", "path", "line_no", "ts", "score", "posture",
                 "movement", "activity"]
RAW_COLUMNS = ["user_uuid", "path", "line_no", "n_sensors", "left", "right",
               "acc", "gyro", "v", "ts"]
LOG_COLUMNS = ["user_uuid", "path", "line_no", "ts", "logger", "level",
               "message"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (path, line_no).

    Rows equal in (path, line_no) are copies of one line, so a ``distinct``
    over the whole row keeps one of each; it runs as a hash aggregate with
    map-side de-duplication (``dropDuplicates`` on a string column would
    fall back to a sort-based aggregate).
    """
    return lines.distinct()


def _unique(lines: DataFrame, keep: Column, valid_folders_only: bool) -> DataFrame:
    """Lines passing ``keep``, one per (path, line_no), with ``user_uuid``."""
    rows = lines.select("path", "line_no", "line").where(keep)
    if valid_folders_only:
        rows = rows.where(user_of_path("path").isNotNull())
    return distinct_lines(rows).withColumn("user_uuid", user_of_path("path"))


def score_rows(lines: DataFrame, valid_folders_only: bool = True) -> DataFrame:
    """Score points: ``t,score,posture,movement,activity`` per line.

    Cells that are empty, missing or not numbers become null; extra fields
    are ignored.  Rows without a positive epoch-ms ``t`` are dropped.
    """
    t = as_long(first_field("line"))
    parts = split_fields("line")
    return (_unique(lines, t.between(1, LAST_MS), valid_folders_only)
            .withColumn("_f", parts)
            .select("user_uuid", "path", "line_no", t.alias("t"), millis_to_ts(t).alias("ts"),
                    as_double(F.get("_f", 1)).alias("score"),
                    as_double(F.get("_f", 2)).alias("posture"),
                    as_double(F.get("_f", 3)).alias("movement"),
                    F.get("_f", 4).alias("activity")))


def raw_rows(lines: DataFrame, valid_folders_only: bool = True,
             require_motion: bool = False) -> DataFrame:
    """Raw samples, nested: ``left``, ``right`` strain arrays, ``acc``, ``gyro``.

    The width n comes from each line's field count (2n+8 fields), so files
    of 2- and 18-sensor devices land in one table.  Cells that are not
    integers become null in place.  Lines of 7 or fewer fields, and rows
    without a positive ``t``, are dropped; with ``require_motion`` also
    rows whose x, y or z cell is not an integer (checked on the text, so
    the check stays cheap where it runs before the shuffle).
    """
    parts = F.col("_f")
    n = F.col("n_sensors")
    # 2n+8 fields put t last; any other count leaves t past the end.
    nf = field_count("line")
    t = F.when(nf % 2 == 0, as_long(last_field("line")))
    keep = (nf > 7) & t.between(1, LAST_MS)
    if require_motion:
        # x, y, z are the 8th, 7th and 6th fields from the end of a 2n+8 line.
        for k in (8, 7, 6):
            keep = keep & field_from_end("line", k).try_cast("int").isNotNull()
    df = (_unique(lines, keep, valid_folders_only)
          .withColumn("_f", split_fields("line"))
          .withColumn("n_sensors", sensors_per_side(F.size("_f")))
          .select("user_uuid", "path", "line_no", "n_sensors",
                  as_int_array(F.slice(parts, F.lit(1), n)).alias("left"),
                  as_int_array(F.slice(parts, n + 1, n)).alias("right"),
                  as_int_array(F.slice(parts, 2 * n + 1, F.lit(3))).alias("acc"),
                  as_int_array(F.slice(parts, 2 * n + 4, F.lit(3))).alias("gyro"),
                  F.get(parts, 2 * n + 6).try_cast("int").alias("v"),
                  t.alias("t"), millis_to_ts(t).alias("ts")))
    return df


def log_entries(lines: DataFrame, valid_folders_only: bool = True,
                line_filter: Column | None = None) -> DataFrame:
    """Parsed app log entries ``time, logger, level, message``.

    A line needs at least four ','-parts, a time readable as whole seconds
    and an accepted level; the message is parts 4.. joined with ', '.
    ``line_filter`` (on the raw ``line``) is applied before parsing.
    """
    ts = parse_app_time(first_field("line"))
    level = normalize_level(F.trim(nth_field("line", 2)))
    keep = (field_count("line") >= 4) & ts.isNotNull() & level.isNotNull()
    if line_filter is not None:
        keep = line_filter & keep
    parts = F.col("_f")
    return (_unique(lines, keep, valid_folders_only)
            .withColumn("_f", split_fields("line"))
            .select("user_uuid", "path", "line_no",
                    ts.alias("ts"),
                    F.trim(F.get(parts, 1)).alias("logger"),
                    normalize_level(F.trim(F.get(parts, 2))).alias("level"),
                    F.trim(F.array_join(F.slice(parts, F.lit(4), F.size(parts) - 3),
                                        ", ")).alias("message"),
                    "line"))
