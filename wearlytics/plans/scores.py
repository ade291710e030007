"""Score jobs: summaries, time slices, blocks, labels, differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics import tables as T
from wearlytics.functions.paths import begin_ms_of_name, file_name_of, user_of_path
from wearlytics.functions.times import utc_day, utc_day_of_millis, utc_instant
from wearlytics.operators import scores as SC
from wearlytics.operators import sequence as SQ
from wearlytics.plans import inputs
from wearlytics.sources.files import files_of_kind, with_begin_ms
from wearlytics.sources.lines import SCORE_COLUMNS, score_rows

STUDY_BEGIN = dt.datetime(2023, 1, 1)
STUDY_END = dt.datetime(2024, 1, 1)


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    return SC.score_summary(inputs.scores(spark, root))


def daily_summary(spark: SparkSession, root: str, min_rows: int = 50) -> DataFrame:
    return SC.daily_summary(inputs.scores(spark, root), min_rows)


def merge_summaries(spark: SparkSession, root: str, min_rows: int = 50) -> DataFrame:
    return SC.merge_summaries(daily_summary(spark, root, min_rows))


def user_score_summary(spark: SparkSession, root: str, min_rows: int = 50) -> DataFrame:
    return SC.user_score_summary(inputs.scores(spark, root), min_rows,
                                 STUDY_BEGIN.date(), STUDY_END.date())


def timespan(spark: SparkSession, root: str) -> DataFrame:
    return SC.timespan(inputs.scores(spark, root), STUDY_BEGIN, STUDY_END)


def activity_blocks(spark: SparkSession, root: str, gap_ms: int = 300_000) -> DataFrame:
    return (SQ.blocks(inputs.scores(spark, root), "ts", gap_ms)
            .select("user_uuid", "block_start", "block_end", "n_rows"))


def chunk_labels(spark: SparkSession, root: str, gap_ms: int = 300_000) -> DataFrame:
    rows = inputs.scores(spark, root).select("user_uuid", "path", "line_no", "ts")
    return SQ.label_blocks(rows, "ts", gap_ms).select("user_uuid", "path", "line_no", "ts",
                                                      "block_start")


def day_labels(spark: SparkSession, root: str, min_rows: int = 50) -> DataFrame:
    """Each score row with its UTC day and whether that user-day is kept."""
    from pyspark.sql import Window
    rows = inputs.scores(spark, root).select("user_uuid", "path", "line_no",
                                             utc_day("ts").alias("day"))
    per_day = Window.partitionBy("user_uuid", "day")
    return rows.withColumn("kept", F.count(F.lit(1)).over(per_day) > min_rows)


def between(spark: SparkSession, root: str, begin=dt.datetime(2023, 5, 1),
            end=dt.datetime(2023, 5, 31, 23, 59, 59)) -> DataFrame:
    """Score rows with begin <= ts <= end (UTC); the range reaches the scan
    as a filter on the epoch-ms column."""
    return inputs.scores_between(spark, root, begin, end).select("user_uuid", "path", "line_no", "ts", "score")


def one_day(spark: SparkSession, root: str, day=dt.date(2023, 6, 1)) -> DataFrame:
    return _scores_of_day(spark, root, day).select("user_uuid", "path", "line_no", "ts", "score")


def _scores_of_day(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    begin = dt.datetime.combine(day, dt.time())
    return (inputs.scores_between(spark, root, begin, begin + dt.timedelta(days=1, microseconds=-1)))


def busiest_user(spark: SparkSession, root: str) -> str:
    """The user with most score files in the listing whose names tell their begin."""
    top = _begun_files(spark, root).groupBy("user_uuid").count().orderBy(F.desc("count"), "user_uuid").first()
    return top["user_uuid"] if top else ""


def _begun_files(spark: SparkSession, root: str) -> DataFrame:
    return (with_begin_ms(files_of_kind(inputs.listing(spark, root), "points"))
            .where(F.col("begin_ms") > 0).withColumn("user_uuid", user_of_path("path"))
            .where(F.col("user_uuid").isNotNull()))


def user_day_scores(spark: SparkSession, root: str, user_uuid: str | None = None,
                    day: dt.date | None = None) -> DataFrame:
    """One user's score rows of one UTC day, from the files that can reach it.

    A file can when its name gives a begin before the day's end, or none.
    Other files' lines are filtered out by their path, before any parsing.
    By default, the user with most score files in the listing, and the day
    on which most of them begin. With typed tables, both must be given; only
    the day's folder of the user's group is read then.
    """
    if T.typed_table(spark, root, "points") is not None:
        if user_uuid is None or day is None:
            raise ValueError("typed tables have no file listing: give user_uuid and day")
        return (_scores_of_day(spark, root, day)
                .where((F.col("user_group") == T.user_group(F.lit(user_uuid))) & (F.col("user_uuid") == user_uuid))
                .select(*SCORE_COLUMNS))
    if user_uuid is None:
        user_uuid = busiest_user(spark, root)
    if day is None:
        top = (_begun_files(spark, root).where(F.col("user_uuid") == user_uuid)
               .groupBy(utc_day_of_millis("begin_ms").alias("day")).count().orderBy(F.desc("count"), "day").first())
        day = top["day"] if top else dt.date(1970, 1, 1)
    low, high = utc_instant(day), utc_instant(day + dt.timedelta(days=1))
    lines = T.read_table(spark, root, T.POINT_LINES).where(
        (user_of_path("path") == user_uuid) & (begin_ms_of_name(file_name_of("path")) < F.unix_millis(high)))
    return (score_rows(lines).where((F.col("ts") >= low) & (F.col("ts") < high)).select(*SCORE_COLUMNS))


def epoch_to_ts(spark: SparkSession, root: str) -> DataFrame:
    rows = inputs.scores(spark, root, valid_folders_only=False)
    return rows.select("path", "line_no", "t", "ts")


def data_points(spark: SparkSession, root: str, value: str = "posture") -> DataFrame:
    """(time in ms, value) pairs; a null value fails the job.

    The check is a row filter, so it runs where the rows are, also for a
    caller that only counts them or selects other columns.
    """
    rows = inputs.scores(spark, root)
    fails = F.raise_error(F.lit(f"null {value} in score rows")).cast("boolean")
    return (rows.where(F.when(F.col(value).isNull(), fails).otherwise(True))
            .select("user_uuid", F.unix_millis("ts").alias("t_ms"), F.col(value).cast("double").alias("value")))


def diff(spark: SparkSession, root: str) -> DataFrame:
    rows = inputs.scores(spark, root).select("user_uuid", "path", "line_no", "ts", "score")
    out = SQ.with_previous(rows, ["score"], ["ts", "path", "line_no"])
    return out.select("user_uuid", "path", "line_no", "ts",
                      (F.col("score") - F.col("prev_score")).alias("d_score"))


def extrema(spark: SparkSession, root: str) -> DataFrame:
    from wearlytics.operators.histogram import extrema as ext
    return ext(inputs.scores(spark, root), ["score", "posture", "movement"], ["user_uuid"])


def span_join(spark: SparkSession, root: str, gap_ms: int = 300_000,
              bucket_ms: int = 3_600_000) -> DataFrame:
    """Score rows joined to the users' log activity blocks [start, end]."""
    from wearlytics.functions.times import ntz_as_utc
    from wearlytics.operators.timeslice import range_join
    spans = (SQ.blocks(inputs.logs(spark, root).select("user_uuid", "ts"), "ts", gap_ms)
             .select("user_uuid", ntz_as_utc("block_start").alias("block_start"),
                     ntz_as_utc("block_end").alias("block_end")))
    rows = inputs.scores(spark, root).select("user_uuid", "path", "line_no", "ts", "score")
    return range_join(rows, spans, "ts", "block_start", "block_end", bucket_ms).select(
        "user_uuid", "block_start", "path", "line_no", "ts", "score")


def columnar_export(spark: SparkSession, root: str) -> DataFrame:
    """Per user and UTC day, the rows as parallel arrays in time order."""
    rows = inputs.scores(spark, root)
    item = F.struct("ts", "path", "line_no", F.unix_millis("ts").alias("t"), "score",
                    "posture", "movement", "activity")
    grouped = (rows.groupBy("user_uuid", utc_day("ts").alias("day"))
               .agg(F.array_sort(F.collect_list(item)).alias("_r")))
    def field_of(name: str):
        return F.transform("_r", lambda r: r[name]).alias(name)

    return grouped.select("user_uuid", "day",
                          *[field_of(c) for c in ["t", "score", "posture", "movement", "activity"]])


# Reference SQL (DuckDB) of the score jobs, over the input tables.
_SCORES = "WITH " + inputs.SCORE_ROWS_SQL

_SUMMARY = """coalesce(avg(score), 50.0) AS average_score, count(*) AS duration,
  coalesce(min(score), 0.0) AS min_score, coalesce(max(score), 0.0) AS max_score"""

SCORE_SUMMARY_SQL = _SCORES + f"SELECT user_uuid, {_SUMMARY} FROM scores GROUP BY user_uuid"

DAILY_SUMMARY_SQL = _SCORES + f"""SELECT user_uuid, CAST(ts AS DATE) AS day, {_SUMMARY}
FROM scores GROUP BY user_uuid, day HAVING count(*) > 50"""

MERGE_SUMMARIES_SQL = _SCORES + f""", daily AS (
  SELECT user_uuid, CAST(ts AS DATE) AS day, {_SUMMARY}
  FROM scores GROUP BY user_uuid, day HAVING count(*) > 50)
SELECT user_uuid, count(*) AS n_days, avg(average_score) AS average_score,
       sum(duration) AS duration, min(min_score) AS min_score, max(max_score) AS max_score
FROM daily GROUP BY user_uuid"""

USER_SCORE_SUMMARY_SQL = _SCORES + f""", daily AS (
  SELECT user_uuid, CAST(ts AS DATE) AS day, {_SUMMARY} FROM scores GROUP BY user_uuid, day),
kept AS (SELECT * FROM daily WHERE duration > 50 AND day >= DATE '2023-01-01'
         AND day < DATE '2024-01-01'),
overall AS (SELECT user_uuid, {_SUMMARY} FROM scores GROUP BY user_uuid)
SELECT o.user_uuid, o.average_score, o.duration, o.min_score, o.max_score,
  coalesce(list(struct_pack(day := k.day, average_score := k.average_score,
                            duration := k.duration, min_score := k.min_score,
                            max_score := k.max_score) ORDER BY k.day)
           FILTER (WHERE k.day IS NOT NULL), []) AS days
FROM overall o LEFT JOIN kept k USING (user_uuid)
GROUP BY o.user_uuid, o.average_score, o.duration, o.min_score, o.max_score"""

TIMESPAN_SQL = _SCORES + """SELECT user_uuid,
  greatest(min(ts), TIMESTAMP '2023-01-01 00:00:00') AS "begin",
  least(max(ts), TIMESTAMP '2024-01-01 00:00:00') AS "end"
FROM scores GROUP BY user_uuid"""

_BLOCKED = _SCORES + """, ordered AS (
  SELECT *, lag(epoch_us(ts)) OVER (PARTITION BY user_uuid ORDER BY ts) AS prev_us FROM scores),
blocked AS (
  SELECT *, sum(CASE WHEN prev_us IS NULL OR epoch_us(ts) - prev_us > 300000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_uuid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS block
  FROM ordered)
"""

ACTIVITY_BLOCKS_SQL = _BLOCKED + """SELECT user_uuid, min(ts) AS block_start,
  max(ts) AS block_end, count(*) AS n_rows FROM blocked GROUP BY user_uuid, block"""

CHUNK_LABELS_SQL = _BLOCKED + """SELECT user_uuid, path, line_no, ts,
  min(ts) OVER (PARTITION BY user_uuid, block) AS block_start FROM blocked"""

DAY_LABELS_SQL = _SCORES + """SELECT user_uuid, path, line_no, CAST(ts AS DATE) AS day,
  count(*) OVER (PARTITION BY user_uuid, CAST(ts AS DATE)) > 50 AS kept FROM scores"""

BETWEEN_SQL = _SCORES + """SELECT user_uuid, path, line_no, ts, score FROM scores
WHERE ts BETWEEN TIMESTAMP '2023-05-01 00:00:00' AND TIMESTAMP '2023-05-31 23:59:59'"""

ONE_DAY_SQL = _SCORES + """SELECT user_uuid, path, line_no, ts, score FROM scores
WHERE ts >= TIMESTAMP '2023-06-01 00:00:00' AND ts < TIMESTAMP '2023-06-02 00:00:00'"""

EPOCH_TO_TS_SQL = _SCORES + "SELECT path, line_no, t, ts FROM all_scores"

DATA_POINTS_SQL = _SCORES + """SELECT user_uuid, epoch_us(ts) // 1000 AS t_ms,
  posture AS value FROM scores"""

DIFF_SQL = _SCORES + """SELECT user_uuid, path, line_no, ts,
  score - lag(score) OVER (PARTITION BY user_uuid ORDER BY ts, path, line_no) AS d_score
FROM scores"""

EXTREMA_SQL = _SCORES + " UNION ALL ".join(
    f"""SELECT user_uuid, '{c}' AS "column", min({c}) FILTER (WHERE NOT isnan({c})) AS min_value,
  max({c}) FILTER (WHERE NOT isnan({c})) AS max_value,
  avg({c}) FILTER (WHERE NOT isnan({c})) AS mean_value FROM scores GROUP BY user_uuid """
    for c in ["score", "posture", "movement"])

SPAN_JOIN_SQL = "WITH " + inputs.LOG_ROWS_SQL + "," + inputs.SCORE_ROWS_SQL + """,
log_order AS (
  SELECT user_uuid, ts, lag(epoch_us(ts)) OVER (PARTITION BY user_uuid ORDER BY ts) AS prev_us
  FROM logs),
log_blocks AS (
  SELECT user_uuid, ts, sum(CASE WHEN prev_us IS NULL OR epoch_us(ts) - prev_us > 300000000
                                 THEN 1 ELSE 0 END)
         OVER (PARTITION BY user_uuid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS block
  FROM log_order),
spans AS (SELECT user_uuid, min(ts) AS block_start, max(ts) AS block_end
          FROM log_blocks GROUP BY user_uuid, block)
SELECT s.user_uuid, p.block_start, s.path, s.line_no, s.ts, s.score
FROM scores s JOIN spans p ON s.user_uuid = p.user_uuid
 AND s.ts >= p.block_start AND s.ts <= p.block_end"""

COLUMNAR_EXPORT_SQL = _SCORES + """SELECT user_uuid, CAST(ts AS DATE) AS day,
  list(epoch_us(ts) // 1000 ORDER BY ts, path, line_no) AS t,
  list(score ORDER BY ts, path, line_no) AS score,
  list(posture ORDER BY ts, path, line_no) AS posture,
  list(movement ORDER BY ts, path, line_no) AS movement,
  list(activity ORDER BY ts, path, line_no) AS activity
FROM scores GROUP BY user_uuid, day"""
