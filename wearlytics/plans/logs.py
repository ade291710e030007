"""Log jobs: parsing, search, events, counts, sensors, blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics import tables as T
from wearlytics.functions.paths import user_of_path
from wearlytics.operators import logs as L
from wearlytics.plans import inputs
from wearlytics.sources.lines import LOG_COLUMNS

DEFAULT_SEARCH = "disconnected from"
DEFAULT_FIRST = "saturation added: [1-9]"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.LOG_LINES)


def log_parse(spark: SparkSession, root: str) -> DataFrame:
    return inputs.logs(spark, root, valid_folders_only=False).select(
        "path", "line_no", "ts", "logger", "level", "message")


def log_search(spark: SparkSession, root: str, pattern: str = DEFAULT_SEARCH) -> DataFrame:
    return L.log_search(_lines(spark, root), pattern).select(*LOG_COLUMNS)


def log_first(spark: SparkSession, root: str, pattern: str = DEFAULT_FIRST) -> DataFrame:
    return L.first_per_user(L.log_search(_lines(spark, root), pattern))


def log_events(spark: SparkSession, root: str) -> DataFrame:
    return L.classify_events(inputs.logs(spark, root)).select(
        "user_uuid", "path", "line_no", "ts", "event")


def log_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return L.event_counts(L.classify_events(inputs.logs(spark, root)))


def disconnects_per_day(spark: SparkSession, root: str) -> DataFrame:
    return L.disconnects_per_day(inputs.logs(spark, root))


def vibrations_per_block(spark: SparkSession, root: str, gap_ms: int = 300_000) -> DataFrame:
    return L.block_event_counts(inputs.logs(spark, root), gap_ms).select(
        "user_uuid", "block_start", "block_end", "n_entries", "n_vibration", "n_connection_loss")


def log_problems(spark: SparkSession, root: str) -> DataFrame:
    """Which problems the app logs, how many users they hit, and since which version."""
    return L.log_problems(inputs.logs(spark, root), inputs.catalog(spark, root))


def sensor_outages(spark: SparkSession, root: str, gap_ms: int = 300_000) -> DataFrame:
    """How long sensors stay lost: each loss with the reconnection that ends it."""
    return L.sensor_outages(inputs.logs(spark, root), gap_ms)


def sensor_names(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root).select("path", "line_no", "line") \
        .where(user_of_path("path").isNotNull())
    per_file = L.file_sensor_names(lines).withColumn("user_uuid", user_of_path("path"))
    return L.user_sensor_names(per_file)


def log_level(spark: SparkSession, root: str) -> DataFrame:
    return L.level_counts(_lines(spark, root))


def parse_time(spark: SparkSession, root: str) -> DataFrame:
    return L.line_times(_lines(spark, root))


def parse_time_frac(spark: SparkSession, root: str) -> DataFrame:
    return L.line_times(_lines(spark, root), with_fraction=True)


def ts_to_epoch(spark: SparkSession, root: str) -> DataFrame:
    return L.with_epoch_ms(inputs.logs(spark, root)).select("path", "line_no", "ts", "epoch_ms")


# Reference SQL (DuckDB) of the log jobs, over the input tables.
_LOGS = "WITH " + inputs.LOG_ROWS_SQL

_EVENT = """CASE WHEN regexp_matches(line, 'VibrationTrigger, INFO, vibration:') THEN 'vibration'
  WHEN regexp_matches(line, 'disconnected from') THEN 'connection_loss'
  WHEN regexp_matches(line, 'saturation added: [1-9]') THEN 'exercise'
  WHEN regexp_matches(line, 'FBGB') THEN 'fgbg'
  WHEN regexp_matches(line, 'put: HiveKey.vibrationTriggerLevel') THEN 'vibration_level_change'
  END"""

INGEST_LOGS_SQL = _LOGS + "SELECT user_uuid, path, line_no, ts, logger, level, message FROM logs"

LOG_PARSE_SQL = _LOGS + "SELECT path, line_no, ts, logger, level, message FROM all_logs"

LOG_SEARCH_SQL = _LOGS + """SELECT user_uuid, path, line_no, ts, logger, level, message
FROM logs WHERE regexp_matches(line, 'disconnected from')"""

LOG_FIRST_SQL = _LOGS + """SELECT user_uuid, ts, path, line_no, message FROM (
  SELECT *, row_number() OVER (PARTITION BY user_uuid ORDER BY ts, path, line_no) AS k
  FROM logs WHERE regexp_matches(line, 'saturation added: [1-9]')) WHERE k = 1"""

LOG_EVENTS_SQL = _LOGS + f"""SELECT user_uuid, path, line_no, ts, event FROM (
  SELECT *, {_EVENT} AS event FROM logs) WHERE event IS NOT NULL"""

LOG_EVENT_COUNTS_SQL = _LOGS + f"""SELECT user_uuid, CAST(ts AS DATE) AS day, event,
  count(*) AS n_events FROM (SELECT *, {_EVENT} AS event FROM logs)
WHERE event IS NOT NULL GROUP BY ALL"""

DISCONNECTS_PER_DAY_SQL = _LOGS + """SELECT user_uuid,
  nullif(regexp_extract(regexp_extract(message, 'disconnected from(.*)$', 1),
                        'FT[A-F0-9]{3}', 0), '') AS sensor,
  CAST(ts AS DATE) AS day, count(*) AS n_disconnects
FROM logs WHERE contains(line, 'disconnected from') GROUP BY ALL"""

VIBRATIONS_PER_BLOCK_SQL = _LOGS + f""", ordered AS (
  SELECT *, {_EVENT} AS event,
         lag(epoch_us(ts)) OVER (PARTITION BY user_uuid ORDER BY ts) AS prev_us FROM logs),
blocked AS (
  SELECT *, sum(CASE WHEN prev_us IS NULL OR epoch_us(ts) - prev_us > 300000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_uuid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS block
  FROM ordered)
SELECT user_uuid, min(ts) AS block_start, max(ts) AS block_end, count(*) AS n_entries,
  count(*) FILTER (WHERE event = 'vibration') AS n_vibration,
  count(*) FILTER (WHERE event = 'connection_loss') AS n_connection_loss
FROM blocked GROUP BY user_uuid, block"""

LOG_PROBLEMS_SQL = _LOGS + "," + inputs.CATALOG_SQL + """, problems AS (
  SELECT *, split_part(path, '/', 1) AS dir_name, trim(regexp_replace(regexp_replace(
    split_part(message, '\\n', 1), 'FT[A-F0-9]{3}', '<sensor>', 'g'), '[0-9]+', '#', 'g')) AS template
  FROM logs WHERE level IN ('WARNING', 'SEVERE', 'SHOUT')),
versions AS (SELECT DISTINCT dir_name, [major, minor, patch, build] AS v FROM catalog)
SELECT logger, template, count(*) AS n_entries, count(DISTINCT user_uuid) AS n_users, min(ts) AS first_seen,
  max(ts) AS last_seen, min(v)[1] || '.' || min(v)[2] || '.' || min(v)[3] || '-' || min(v)[4] AS first_version
FROM problems LEFT JOIN versions USING (dir_name) GROUP BY logger, template"""

SENSOR_OUTAGES_SQL = _LOGS + """, timed AS (
  SELECT *, lag(epoch_us(ts)) OVER (PARTITION BY user_uuid ORDER BY ts, path, line_no) AS prev_us FROM logs),
blocked AS (
  SELECT *, sum(CASE WHEN epoch_us(ts) - prev_us > 300000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_uuid ORDER BY ts, path, line_no ROWS UNBOUNDED PRECEDING) AS block FROM timed),
links AS (
  SELECT *, contains(message, 'disconnected from') AS lost, max(ts) OVER (PARTITION BY user_uuid, block) AS block_end,
    regexp_extract(message, CASE WHEN lost THEN '(?s)^.*?disconnected from.*?(FT[A-F0-9]{3})'
                            ELSE '(?s)^.*?connected to.*?(FT[A-F0-9]{3})' END, 1) AS sensor FROM blocked),
marked AS (
  SELECT *, lost AND NOT coalesce(lag(lost) OVER w, false) AS begins,
    min(ts) FILTER (WHERE NOT lost) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS reconnected_at
  FROM links WHERE sensor <> '' WINDOW w AS (PARTITION BY user_uuid, block, sensor ORDER BY ts, path, line_no)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_uuid, block, sensor
    ORDER BY ts, path, line_no ROWS UNBOUNDED PRECEDING) AS outage FROM marked WHERE lost),
counted AS (SELECT *, count(*) OVER (PARTITION BY user_uuid, block, sensor, outage) AS n_losses FROM numbered)
SELECT user_uuid, sensor, path, line_no, ts AS lost_at, reconnected_at,
  (epoch_us(coalesce(reconnected_at, block_end)) - epoch_us(ts)) // 1000000 AS seconds, n_losses
FROM counted WHERE begins"""

SENSOR_NAMES_SQL = f"""WITH texts AS (
  SELECT path, string_agg(line, chr(10) ORDER BY line_no) AS text
  FROM (SELECT DISTINCT path, line_no, line FROM log_lines)
  WHERE regexp_matches(split_part(path, '/', 1), '{inputs.FOLDER_RE}')
  GROUP BY path),
firsts AS (SELECT right(split_part(path, '/', 1), 36) AS user_uuid,
                  regexp_extract(text, 'FT[A-F0-9]{{3}}', 0) AS sensor FROM texts)
SELECT user_uuid, list(DISTINCT sensor ORDER BY sensor) AS sensors
FROM firsts WHERE sensor <> '' GROUP BY user_uuid"""

LOG_LEVEL_SQL = """SELECT name, CASE WHEN name IN ('SEVER', 'SEVERE') THEN 'SEVERE'
    WHEN name IN ('OFF', 'SHOUT', 'WARNING', 'INFO', 'CONFIG', 'FINE', 'FINER', 'FINEST')
    THEN name END AS level, count(*) AS n_lines
FROM (SELECT trim(string_split(line, ',')[3]) AS name
      FROM (SELECT DISTINCT path, line_no, line FROM log_lines)
      WHERE len(string_split(line, ',')) >= 3)
GROUP BY name"""

PARSE_TIME_SQL = """SELECT path, line_no, text,
  CASE WHEN regexp_full_match(s, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') END AS time
FROM (SELECT path, line_no, split_part(line, ',', 1) AS text,
             replace(split_part(split_part(line, ',', 1), '.', 1), '_', ':') AS s
      FROM (SELECT DISTINCT path, line_no, line FROM log_lines))"""

PARSE_TIME_FRAC_SQL = """SELECT path, line_no, text,
  CASE WHEN regexp_full_match(s, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\.\\d{1,9}')
       THEN TRY_CAST(left(s, 26) AS TIMESTAMP) END AS time
FROM (SELECT path, line_no, split_part(line, ',', 1) AS text,
             replace(split_part(line, ',', 1), '_', ':') AS s
      FROM (SELECT DISTINCT path, line_no, line FROM log_lines))"""

TS_TO_EPOCH_SQL = _LOGS + """SELECT path, line_no, ts,
  CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS epoch_ms FROM logs"""
