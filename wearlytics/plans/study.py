"""Study jobs: failing sensors, wearing time, the effect of alerts, and how participants fare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics import tables as T
from wearlytics.functions import surveys as S
from wearlytics.functions.logs import TRIGGER_LEVEL_PATTERN
from wearlytics.functions.paths import kind_of
from wearlytics.functions.times import ntz_to_micros, utc_day, utc_instant
from wearlytics.operators.logs import classify_events
from wearlytics.operators.timeslice import means_around, totals_by_setting
from wearlytics.plans import inputs
from wearlytics.plans.ingest import timed_surveys
from wearlytics.plans.scores import (ACTIVITY_BLOCKS_SQL, STUDY_BEGIN, STUDY_END, USER_SCORE_SUMMARY_SQL,
                                     activity_blocks, user_score_summary)
from wearlytics.plans.surveys import TIMED_SURVEYS_SQL
from wearlytics.sources.lines import log_entries, score_rows

#: Readings beyond this magnitude can't come from a working strain sensor.
STRAIN_LIMIT = 500
US_PER_WEEK = 7 * 86_400_000_000
US_PER_HOUR = 3_600_000_000


def sensor_faults(spark: SparkSession, root: str) -> DataFrame:
    """Missing, out-of-range and extreme readings per user, day and strain sensor.

    A sensor whose smallest value equals its largest over many samples is stuck.
    """
    sides = F.array(*(F.struct(F.lit(x).alias("side"), F.col(x).alias("readings")) for x in ("left", "right")))
    readings = (inputs.raw(spark, root).select("user_uuid", utc_day("ts").alias("day"), F.explode(sides).alias("s"))
                .select("user_uuid", "day", "s.side", F.posexplode("s.readings").alias("place", "value"))
                .withColumn("size", F.abs(F.col("value").cast("long"))))
    return (readings.groupBy("user_uuid", "day", "side", (F.col("place") + 1).alias("position"))
            .agg(F.count("*").alias("n_samples"), F.count_if(F.col("value").isNull()).alias("n_missing"),
                 F.count_if(F.col("size") > STRAIN_LIMIT).alias("n_over"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("mean_value")))


def study_retention(spark: SparkSession, root: str) -> DataFrame:
    """Active users and their mean wearing hours per start month and week since the start.

    A user starts with their earliest upload folder.  An activity block counts
    whole in the week that it begins in; blocks before the start don't count.
    """
    starts = (inputs.catalog(spark, root).groupBy("user_uuid").agg(F.min("initial_app_start").alias("start"))
              .where("start is not null")
              .select("user_uuid", ntz_to_micros("start").alias("start_us"),
                      F.trunc(F.col("start").cast("date"), "month").alias("cohort")))
    begin, end = F.unix_micros("block_start"), F.unix_micros("block_end")
    weeks = (activity_blocks(spark, root).join(starts, "user_uuid").where(begin >= F.col("start_us"))
             .groupBy("cohort", "user_uuid", F.floor((begin - F.col("start_us")) / US_PER_WEEK).cast("int").alias("week"))
             .agg(F.sum(end - begin).alias("worn_us")))
    active = weeks.groupBy("cohort", "week").agg(F.count("*").alias("n_active"), F.avg("worn_us").alias("mean_us"))
    sizes = starts.groupBy("cohort").agg(F.count("*").alias("n_users"))
    return active.join(sizes, "cohort").select(
        "cohort", "week", "n_users", "n_active", (F.col("n_active") / F.col("n_users")).alias("active_share"),
        (F.col("mean_us") / US_PER_HOUR).alias("mean_hours"))


def vibration_effect(spark: SparkSession, root: str, window_s: int = 60) -> DataFrame:
    """Mean scores in the seconds before and after vibration alerts, per user and strength.

    Works on the guided sessions, where scores and the app log were recorded
    together. Alerts without a score on either side don't count.
    """
    lines = T.read_table(spark, root, T.SESSION_LINES)
    scores = score_rows(lines.where(kind_of("path") == "points")).select(
        "user_uuid", F.unix_micros("ts").alias("at"), "score")
    strength = F.regexp_extract("message", r"vibration:\s*([+-]?\d+)", 1).try_cast("int")
    alerts = (classify_events(log_entries(lines.where(kind_of("path") == "logs")))
              .where(F.col("event") == "vibration")
              .select("user_uuid", ntz_to_micros("ts").alias("at"), strength.alias("strength")))
    seen = (means_around(alerts, scores, "score", window_s * 1_000_000)
            .where(F.col("mean_before").isNotNull() & F.col("mean_after").isNotNull()))
    means = seen.groupBy("user_uuid", "strength").agg(
        F.count("*").alias("n_alerts"), F.avg("mean_before").alias("mean_before"), F.avg("mean_after").alias("mean_after"))
    return means.withColumn("mean_change", F.col("mean_after") - F.col("mean_before"))


def scores_by_trigger_level(spark: SparkSession, root: str) -> DataFrame:
    """Each user's scores by the vibration trigger level set on the phone at that time.

    Takes the guided sessions, too.  The level is null before a user's first setting.
    """
    sessions = T.read_table(spark, root, T.SESSION_LINES)

    def lines(table: str, kind: str) -> DataFrame:
        return T.read_table(spark, root, table).select("path", "line_no", "line").unionByName(
            sessions.where(kind_of("path") == kind).select("path", "line_no", "line"))

    level = F.regexp_extract("message", TRIGGER_LEVEL_PATTERN, 1).try_cast("int")
    settings = (log_entries(lines(T.LOG_LINES, "logs"), line_filter=F.col("line").contains("vibrationTriggerLevel"))
                .select("user_uuid", ntz_to_micros("ts").alias("at"), "path", "line_no", level.alias("setting"))
                .where("setting is not null"))
    scores = score_rows(lines(T.POINT_LINES, "points")).select("user_uuid", F.unix_micros("ts").alias("at"), "score")
    return totals_by_setting(scores, settings, "score").select(
        "user_uuid", F.col("setting").alias("level"), "n_rows", "n_days", F.col("mean").alias("mean_score"))


def study_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Score trend, wearing time, change in back pain and benefit of every participant.

    ``score_trend`` is the slope of a least-squares line through the average
    scores of the well-covered days, in points per week. First and last pain
    levels come from the user's first and last valid health survey.
    """
    users = inputs.catalog(spark, root).select("user_uuid").distinct()
    day = F.explode("days").alias("d")
    slope = F.regr_slope(F.col("d.average_score"), F.unix_date("d.day").cast("double"))
    trend = (user_score_summary(spark, root).select("user_uuid", day).groupBy("user_uuid")
             .agg(F.count("*").alias("n_days"), F.when(F.count("*") > 1, slope * 7).alias("score_trend")))
    begin = F.col("block_start")
    worn = (activity_blocks(spark, root).where((begin >= utc_instant(STUDY_BEGIN)) & (begin < utc_instant(STUDY_END)))
            .groupBy("user_uuid").agg((F.sum(F.unix_micros("block_end") - F.unix_micros(begin)) / US_PER_HOUR).alias("wear_hours")))
    valid = timed_surveys(spark, root).where("valid")
    when = F.struct("answered_at", "path")
    pain = F.try_variant_get("_doc", "$.backpainLevel", "double")
    health, app = F.col("kind") == S.HEALTH, F.col("kind") == S.APP
    answers = valid.groupBy("user_uuid").agg(
        F.min_by(pain, F.when(health, when)).alias("pain_first"), F.max_by(pain, F.when(health, when)).alias("pain_last"),
        F.count_if(health).alias("n_health"),
        F.max_by(S.string_of(F.col("_doc"), "deviceBenefit"), F.when(app, when)).alias("benefit"))
    return (users.join(trend, "user_uuid", "left").join(worn, "user_uuid", "left").join(answers, "user_uuid", "left")
            .select("user_uuid", F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"), "score_trend",
                    F.coalesce("wear_hours", F.lit(0.0)).alias("wear_hours"), "pain_first", "pain_last",
                    F.when(F.col("n_health") > 1, F.col("pain_last") - F.col("pain_first")).alias("pain_change"), "benefit"))


SENSOR_FAULTS_SQL = f"""WITH {inputs.RAW_ROWS_SQL}, sides AS (
  SELECT user_uuid, CAST(ts AS DATE) AS day, 'left' AS side, "left" AS r FROM raw
  UNION ALL SELECT user_uuid, CAST(ts AS DATE), 'right', "right" FROM raw),
readings AS (
  SELECT user_uuid, day, side, unnest(range(1, len(r) + 1)) AS position, unnest(r) AS value FROM sides)
SELECT user_uuid, day, side, position, count(*) AS n_samples, count(*) - count(value) AS n_missing,
  count(*) FILTER (WHERE abs(value) > 500) AS n_over, min(value) AS min_value, max(value) AS max_value,
  avg(value) AS mean_value
FROM readings GROUP BY ALL"""

STUDY_RETENTION_SQL = f"""WITH {inputs.CATALOG_SQL}, blocks AS ({ACTIVITY_BLOCKS_SQL}),
starts AS (SELECT user_uuid, min(initial_app_start) AS start FROM catalog GROUP BY user_uuid HAVING start IS NOT NULL),
weeks AS (
  SELECT date_trunc('month', start) AS month, user_uuid,
    (epoch_us(block_start) - epoch_us(start)) // {US_PER_WEEK} AS week,
    sum(epoch_us(block_end) - epoch_us(block_start)) AS worn_us
  FROM blocks JOIN starts USING (user_uuid) WHERE block_start >= start GROUP BY ALL),
sizes AS (SELECT date_trunc('month', start) AS month, count(*) AS n_users FROM starts GROUP BY ALL)
SELECT CAST(month AS DATE) AS cohort, week, n_users, count(*) AS n_active, count(*) / n_users AS active_share,
  avg(worn_us) / {US_PER_HOUR} AS mean_hours
FROM weeks JOIN sizes USING (month) GROUP BY month, week, n_users"""


VIBRATION_EFFECT_SQL = ("WITH " + inputs.SCORE_ROWS_SQL.replace("point_lines", "session_points") + "," +
                        inputs.LOG_ROWS_SQL.replace("log_lines", "session_logs")).replace("WITH ", """WITH
session_points AS (SELECT * FROM session_lines WHERE split_part(path, '/', 2) = 'points'),
session_logs AS (SELECT * FROM session_lines WHERE split_part(path, '/', 2) = 'logs'),
""", 1) + """, alerts AS (
  SELECT row_number() OVER () AS i, user_uuid, ts AS a,
    TRY_CAST(nullif(regexp_extract(message, 'vibration:\\s*([+-]?\\d+)', 1), '') AS INTEGER) AS strength
  FROM logs WHERE regexp_matches(line, 'VibrationTrigger, INFO, vibration:')),
sides AS (
  SELECT i, any_value(a.user_uuid) AS user_uuid, any_value(strength) AS strength,
    avg(score) FILTER (WHERE s.ts < a) AS before, avg(score) FILTER (WHERE s.ts >= a) AS after
  FROM alerts a JOIN scores s ON s.user_uuid = a.user_uuid
    AND s.ts >= a - INTERVAL 60 SECOND AND s.ts < a + INTERVAL 60 SECOND GROUP BY i)
SELECT user_uuid, strength, count(*) AS n_alerts, avg(before) AS mean_before, avg(after) AS mean_after,
  avg(after) - avg(before) AS mean_change
FROM sides WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY ALL"""

SCORES_BY_TRIGGER_LEVEL_SQL = ("WITH " + inputs.SCORE_ROWS_SQL.replace("point_lines", "all_points") + "," +
                               inputs.LOG_ROWS_SQL.replace("log_lines", "all_log_lines")).replace("WITH ", """WITH
all_points AS (SELECT path, line_no, line FROM point_lines
  UNION ALL SELECT path, line_no, line FROM session_lines WHERE split_part(path, '/', 2) = 'points'),
all_log_lines AS (SELECT path, line_no, line FROM log_lines
  UNION ALL SELECT path, line_no, line FROM session_lines WHERE split_part(path, '/', 2) = 'logs'),
""", 1) + """, settings AS (
  SELECT user_uuid, ts, arg_max(setting, (path, line_no)) AS level FROM (
    SELECT *, TRY_CAST(nullif(regexp_extract(message, 'put: HiveKey\\.vibrationTriggerLevel -> ([0-9]+)', 1), '') AS INTEGER)
      AS setting FROM logs) WHERE setting IS NOT NULL GROUP BY ALL)
SELECT s.user_uuid, l.level, count(*) AS n_rows, count(DISTINCT CAST(s.ts AS DATE)) AS n_days, avg(score) AS mean_score
FROM scores s ASOF LEFT JOIN settings l ON s.user_uuid = l.user_uuid AND s.ts >= l.ts GROUP BY ALL"""

STUDY_OUTCOMES_SQL = f"""WITH {inputs.CATALOG_SQL}, blocks AS ({ACTIVITY_BLOCKS_SQL}),
summary AS ({USER_SCORE_SUMMARY_SQL}), surveys AS ({TIMED_SURVEYS_SQL}),
days AS (SELECT user_uuid, unnest(days) AS d FROM summary),
trend AS (SELECT user_uuid, count(*) AS n_days,
  CASE WHEN count(*) > 1 THEN 7 * regr_slope(d.average_score, d.day - DATE '2023-01-01') END AS score_trend
  FROM days GROUP BY user_uuid),
worn AS (SELECT user_uuid, sum(epoch_us(block_end) - epoch_us(block_start)) / {US_PER_HOUR} AS wear_hours
  FROM blocks WHERE year(block_start) = 2023 GROUP BY user_uuid),
pain AS (SELECT user_uuid, count(*) AS n, arg_min(p, (answered_at, path)) AS pain_first, arg_max(p, (answered_at, path)) AS pain_last
  FROM (SELECT *, CAST(json_extract(content, '$.backpainLevel') AS DOUBLE) AS p FROM surveys WHERE kind = 'health') GROUP BY user_uuid),
liked AS (SELECT user_uuid, arg_max(json_extract_string(content, '$.deviceBenefit'), (answered_at, path)) AS benefit
  FROM surveys WHERE kind = 'app' GROUP BY user_uuid)
SELECT user_uuid, coalesce(n_days, 0) AS n_days, score_trend, coalesce(wear_hours, 0) AS wear_hours, pain_first, pain_last,
  CASE WHEN n > 1 THEN pain_last - pain_first END AS pain_change, benefit
FROM (SELECT DISTINCT user_uuid FROM catalog) LEFT JOIN trend USING (user_uuid) LEFT JOIN worn USING (user_uuid)
  LEFT JOIN pain USING (user_uuid) LEFT JOIN liked USING (user_uuid)"""
