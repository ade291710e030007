"""Upload catalog and file listing jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics import tables as T
from wearlytics.plans import inputs
from wearlytics.sources import catalog as C
from wearlytics.sources import files as FL
from wearlytics.sources.catalog import CATALOG_COLUMNS


def upload_catalog(spark: SparkSession, root: str) -> DataFrame:
    return inputs.catalog(spark, root).select(*CATALOG_COLUMNS)


def app_version(spark: SparkSession, root: str) -> DataFrame:
    return C.app_versions(T.read_table(spark, root, T.UPLOAD_DIRS))


def distinct_users(spark: SparkSession, root: str) -> DataFrame:
    return inputs.catalog(spark, root).select("user_uuid").distinct()


def dirs_of_user(spark: SparkSession, root: str, user_uuid: str | None = None) -> DataFrame:
    """Distinct folders of one user (compared exactly).

    Without ``user_uuid`` the user with the most folders is taken (ties: the
    least uuid), chosen inside the plan.
    """
    cat = inputs.catalog(spark, root)
    if user_uuid is not None:
        mine = cat.where(F.col("user_uuid") == F.lit(user_uuid))
    else:
        top = (cat.groupBy("user_uuid").agg(F.count(F.lit(1)).alias("_n"))
               .orderBy(F.desc("_n"), "user_uuid").limit(1).select("user_uuid"))
        mine = cat.join(F.broadcast(top), "user_uuid")
    return mine.select("dir_name", "initial_app_start").dropDuplicates(["dir_name"])


def users_after(spark: SparkSession, root: str, date=dt.date(2023, 6, 1)) -> DataFrame:
    return C.users_after(inputs.catalog(spark, root), date)


def user_dirs_join(spark: SparkSession, root: str) -> DataFrame:
    return C.folders_by_user(inputs.catalog(spark, root))


def first_start(spark: SparkSession, root: str) -> DataFrame:
    return C.first_start_by_brand(inputs.catalog(spark, root))


def file_begin_ms(spark: SparkSession, root: str) -> DataFrame:
    return FL.with_begin_ms(inputs.listing(spark, root)).select(
        "path", "file_name", "has_dash", "begin_ms")


def file_date_prune(spark: SparkSession, root: str, kind: str = "raw",
                    day=dt.date(2023, 6, 1)) -> DataFrame:
    return FL.prune_by_begin_day(inputs.listing(spark, root), kind, day)


def name_contains(spark: SparkSession, root: str, pattern: str = "raw/") -> DataFrame:
    return inputs.listing(spark, root).where(F.col("path").contains(pattern)).select("path")


def activity_bounds(spark: SparkSession, root: str) -> DataFrame:
    return FL.activity_bounds(inputs.listing(spark, root), inputs.catalog(spark, root))


def late_arrivals(spark: SparkSession, root: str, lag_ms: int = 86_400_000) -> DataFrame:
    return FL.late_files(inputs.listing(spark, root), lag_ms)


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for name in T.LINE_TABLES:
        part = FL.repeated_lines(T.read_table(spark, root, name).select("path", "line_no"), name)
        out = part if out is None else out.unionByName(part)
    return out


def infer_kind(spark: SparkSession, root: str) -> DataFrame:
    first = None
    for name in T.LINE_TABLES:
        part = T.read_table(spark, root, name).select("path", "line_no", "line")
        first = part if first is None else first.unionByName(part)
    return FL.first_line_kind(first)


# Reference SQL (DuckDB) of the catalog and listing jobs.
_CATALOG = "WITH " + inputs.CATALOG_SQL

UPLOAD_CATALOG_SQL = _CATALOG + """SELECT dir_name, user_uuid, initial_app_start, brand,
  model, major, minor, patch, build FROM catalog"""

DISTINCT_USERS_SQL = _CATALOG + "SELECT DISTINCT user_uuid FROM catalog"

USERS_AFTER_SQL = _CATALOG + """SELECT user_uuid, min(initial_app_start) AS first_start
FROM catalog GROUP BY user_uuid HAVING CAST(min(initial_app_start) AS DATE) > DATE '2023-06-01'"""

USER_DIRS_JOIN_SQL = _CATALOG + """SELECT user_uuid, list(dir_name ORDER BY dir_name) AS dirs,
  count(*) AS n_dirs, min(initial_app_start) AS first_start, max(initial_app_start) AS last_start
FROM catalog GROUP BY user_uuid"""

FIRST_START_SQL = _CATALOG + """SELECT brand, min(initial_app_start) AS first_start,
  count(*) AS n_dirs FROM catalog GROUP BY ROLLUP (brand)"""

DIRS_OF_USER_SQL = _CATALOG + """, top AS (
  SELECT user_uuid FROM catalog GROUP BY user_uuid ORDER BY count(*) DESC, user_uuid LIMIT 1)
SELECT DISTINCT dir_name, initial_app_start FROM catalog JOIN top USING (user_uuid)"""

APP_VERSION_SQL = r"""SELECT dir_name, text, valid,
  CASE WHEN valid THEN TRY_CAST(regexp_extract(text, '^(\d+)\.(\d+)\.(\d+)-(\d+)$', 1) AS INTEGER) END AS major,
  CASE WHEN valid THEN TRY_CAST(regexp_extract(text, '^(\d+)\.(\d+)\.(\d+)-(\d+)$', 2) AS INTEGER) END AS minor,
  CASE WHEN valid THEN TRY_CAST(regexp_extract(text, '^(\d+)\.(\d+)\.(\d+)-(\d+)$', 3) AS INTEGER) END AS patch,
  CASE WHEN valid THEN TRY_CAST(regexp_extract(text, '^(\d+)\.(\d+)\.(\d+)-(\d+)$', 4) AS INTEGER) END AS build
FROM (SELECT dir_name, p[len(p) - 1] AS text,
             regexp_full_match(p[len(p) - 1], '(\d+)\.(\d+)\.(\d+)-(\d+)') AS valid
      FROM (SELECT dir_name, string_split(dir_name, '_') AS p FROM upload_dirs)
      WHERE len(p) >= 6)"""

_BEGIN = r"""WITH named AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM file_listing),
begins AS (
  SELECT *, contains(file_name, '-') AS has_dash,
    CASE WHEN contains(file_name, '-') AND regexp_full_match(split_part(file_name, '-', 1), '[0-9]+')
         THEN coalesce(TRY_CAST(split_part(file_name, '-', 1) AS BIGINT), 0) ELSE 0 END AS begin_ms
  FROM named)
"""

FILE_BEGIN_MS_SQL = _BEGIN + "SELECT path, file_name, has_dash, begin_ms FROM begins"

FILE_DATE_PRUNE_SQL = _BEGIN + """SELECT path, begin_ms FROM begins
WHERE split_part(path, '/', 2) = 'raw'
  AND begin_ms BETWEEN epoch_ms(TIMESTAMP '2023-06-01') AND epoch_ms(TIMESTAMP '2023-06-02')"""

LATE_ARRIVALS_SQL = _BEGIN + """SELECT path, begin_ms, modified_at,
  epoch_ms(modified_at) - begin_ms AS lag_ms FROM begins
WHERE split_part(path, '/', 2) IN ('points', 'raw', 'logs') AND begin_ms > 0
  AND epoch_ms(modified_at) - begin_ms > 86400000"""

NAME_CONTAINS_SQL = "SELECT path FROM file_listing WHERE contains(path, 'raw/')"

ACTIVITY_BOUNDS_SQL = _BEGIN + ", " + inputs.CATALOG_SQL + f""", per_user AS (
  SELECT right(split_part(path, '/', 1), 36) AS user_uuid, min(begin_ms) AS first_ms,
         max(begin_ms) AS last_ms, count(*) AS n_files FROM begins
  WHERE split_part(path, '/', 2) = 'logs'
    AND regexp_matches(split_part(path, '/', 1), '{inputs.FOLDER_RE}')
  GROUP BY 1)
SELECT u.user_uuid, coalesce(first_ms, 0) AS first_ms, coalesce(last_ms, 0) AS last_ms,
  coalesce(n_files, 0) AS n_files
FROM (SELECT DISTINCT user_uuid FROM catalog) u LEFT JOIN per_user USING (user_uuid)"""

DUPLICATE_LINES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, path, sum(c) AS n_rows, count(*) AS n_distinct,
  sum(c) - count(*) AS n_repeated
FROM (SELECT path, line_no, count(*) AS c FROM {t} GROUP BY path, line_no)
GROUP BY path HAVING sum(c) - count(*) > 0 """ for t in T.LINE_TABLES)

INFER_KIND_SQL = """SELECT path, fields, CASE WHEN fields = 5 THEN 'points'
    WHEN fields >= 10 THEN 'raw' ELSE 'logs' END AS kind
FROM (SELECT DISTINCT path, len(string_split(line, ',')) AS fields FROM (
  SELECT path, line FROM point_lines WHERE line_no = 0 UNION ALL
  SELECT path, line FROM raw_lines WHERE line_no = 0 UNION ALL
  SELECT path, line FROM log_lines WHERE line_no = 0))"""
