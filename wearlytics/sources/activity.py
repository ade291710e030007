"""Daily activity notes: (user, time, label) per note file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.functions.paths import file_name_of, user_of_path
from wearlytics.functions.times import parse_whole_seconds

# Label written in a note's first line -> activity label; anything else
# (other case, blanks, empty, other words) is "Other".
ACTIVITY_LABELS = {
    "office": "Office",
    "homeOffice": "Homeoffice",
    "physicalWork": "PhysicalWork",
    "freetime": "Freetime",
    "travel": "Travel",
    "na": "NA",
}
OTHER_LABEL = "Other"


def decode_label(first_line):
    expr = None
    for raw, label in ACTIVITY_LABELS.items():
        cond = first_line == raw
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_LABEL))


def daily_activities(files: DataFrame) -> DataFrame:
    """Time from the file name (extension cut, '_' read as ':'), label from
    the first line of the content; files with unreadable names are dropped."""
    name = file_name_of("path")
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    first_line = F.substring_index("content", "\n", 1)
    return (files.withColumn("user_uuid", user_of_path("path"))
            .where(F.col("user_uuid").isNotNull())
            .select("user_uuid", "path", parse_whole_seconds(stem).alias("time"),
                    decode_label(first_line).alias("label"))
            .where(F.col("time").isNotNull()))


def latest_note_per_day(activities: DataFrame) -> DataFrame:
    """Per user and calendar date: the label of the latest note (ties by path)."""
    latest = F.max_by("label", F.struct("time", "path"))
    return (activities.groupBy("user_uuid", F.to_date("time").alias("day"))
            .agg(latest.alias("label")))
