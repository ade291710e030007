"""Per-user roll-up, export and incremental metadata upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics import tables as T
from wearlytics.functions.paths import folder_of
from wearlytics.operators import scores as SC
from wearlytics.operators import users as U
from wearlytics.operators.surveys import parse_surveys
from wearlytics.plans import inputs
from wearlytics.session import fresh_dir
from wearlytics.sinks.export import export_users
from wearlytics.sources.activity import daily_activities
from wearlytics.sources.catalog import latest_folder, upload_catalog
from wearlytics.sources.lines import LOG_COLUMNS, RAW_COLUMNS, SCORE_COLUMNS, score_rows


def _metadata(upload_dirs: DataFrame, log_lines: DataFrame, point_lines: DataFrame,
              activity_files: DataFrame, feedback_files: DataFrame) -> DataFrame:
    parsed = parse_surveys(feedback_files)
    return U.user_metadata(
        latest_folder(upload_catalog(upload_dirs)),
        U.sensors_by_user(log_lines),
        U.activities_by_user(daily_activities(activity_files)),
        U.survey_counts(parsed),
        SC.user_score_summary(score_rows(point_lines)))


def user_metadata(spark: SparkSession, root: str) -> DataFrame:
    def r(name: str) -> DataFrame:
        return T.read_table(spark, root, name)

    return _metadata(r(T.UPLOAD_DIRS), r(T.LOG_LINES), r(T.POINT_LINES),
                     r(T.ACTIVITY_FILES), r(T.FEEDBACK_FILES))


def user_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each user's metadata (JSON) and logs, raw samples and scores
    (Parquet) partitioned by user; return rows written per user and kind."""
    out_dir = out_dir or fresh_dir(spark, "user_export")
    return export_users(spark, out_dir, user_metadata(spark, root),
                        inputs.logs(spark, root).select(*LOG_COLUMNS),
                        inputs.raw(spark, root).select(*RAW_COLUMNS),
                        inputs.scores(spark, root).select(*SCORE_COLUMNS))
