"""Per-user roll-ups: metadata from folders, logs, notes, surveys, scores.

Every part is first reduced to one row per user (partial aggregation per
task), so the final joins are between tables of one row per user that are
already hash-partitioned by user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.functions.paths import user_of_path
from wearlytics.operators.logs import file_sensor_names, user_sensor_names

METADATA_COLUMNS = ["user_uuid", "first_start", "brand", "model", "app_version",
                    "n_folders", "sensors", "activities", "n_app_surveys",
                    "n_health_surveys", "measured_days", "average_score"]


def sensors_by_user(log_lines: DataFrame) -> DataFrame:
    lines = (log_lines.select("path", "line_no", "line")
             .where(user_of_path("path").isNotNull()))
    per_file = file_sensor_names(lines).withColumn("user_uuid", user_of_path("path"))
    return user_sensor_names(per_file)


def activities_by_user(activities: DataFrame) -> DataFrame:
    return (activities.groupBy("user_uuid")
            .agg(F.array_sort(F.collect_list(F.struct("time", "label"))).alias("activities")))


def survey_counts(parsed: DataFrame) -> DataFrame:
    valid = parsed.where(F.col("valid") & F.col("answered_at").isNotNull())
    return (valid.groupBy("user_uuid")
            .agg(F.count(F.when(F.col("kind") == "app", 1)).alias("n_app_surveys"),
                 F.count(F.when(F.col("kind") == "health", 1)).alias("n_health_surveys")))


def core_metadata(folders: DataFrame, sensors: DataFrame, score_summary: DataFrame) -> DataFrame:
    """The users of ``folders`` with their sensors and score coverage.

    Takes the same parts as ``user_metadata``.
    """
    scores = score_summary.select("user_uuid", "average_score",
                                  F.size("days").cast("bigint").alias("measured_days"))
    return (folders.join(sensors, "user_uuid", "left").join(scores, "user_uuid", "left")
            .select("user_uuid", "first_start", "brand", "model", "app_version",
                    F.col("n_folders").cast("bigint").alias("n_folders"),
                    F.coalesce("sensors", F.array().cast("array<string>")).alias("sensors"),
                    F.coalesce("measured_days", F.lit(0)).cast("bigint").alias("measured_days"),
                    "average_score"))


def user_metadata(folders: DataFrame, sensors: DataFrame, activities: DataFrame,
                  surveys: DataFrame, score_summary: DataFrame) -> DataFrame:
    """Join the per-user parts onto the users of ``folders``.

    folders: user_uuid, first_start, brand, model, app_version, n_folders;
    sensors: user_uuid, sensors; activities: user_uuid, activities;
    surveys: user_uuid, n_app_surveys, n_health_surveys;
    score_summary: user_uuid, average_score, days.
    Empty sets give empty arrays and 0; average_score is null without rows.
    """
    out = (core_metadata(folders, sensors, score_summary)
           .join(activities, "user_uuid", "left")
           .join(surveys, "user_uuid", "left"))
    empty_notes = F.array().cast("array<struct<time:timestamp_ntz,label:string>>")
    return out.select(
        "user_uuid", "first_start", "brand", "model", "app_version", "n_folders", "sensors",
        F.coalesce("activities", empty_notes).alias("activities"),
        F.coalesce("n_app_surveys", F.lit(0)).cast("bigint").alias("n_app_surveys"),
        F.coalesce("n_health_surveys", F.lit(0)).cast("bigint").alias("n_health_surveys"),
        "measured_days", "average_score")
