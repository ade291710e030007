"""Per-user metadata kept current by merging batches of new uploads.

Each run handles the upload folders listed in ``(batch_start, batch_end]``.
It reads the lines of those folders only and reduces them to small parts, one
per folder: the sensors seen, and score sums per day.  The parts are stored, so
a user's metadata is put together from their folders' parts, old and new, and
no line is ever read for a second batch.

A run writes one numbered version: the parts of its folders, then the table
of users with new users inserted, changed users replaced and the others kept.
A version counts once its users are complete.  A run that was stopped leaves
the previous version current and can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics import tables as T
from wearlytics.functions.paths import folder_of, user_of_path
from wearlytics.functions.times import utc_instant
from wearlytics.operators import scores as SC
from wearlytics.operators import users as U
from wearlytics.operators.logs import file_sensor_names, user_sensor_names
from wearlytics.sources.catalog import latest_folder, upload_catalog
from wearlytics.sources.lines import score_rows
from wearlytics.streaming.store import list_versions

UPSERT_COLUMNS = ["user_uuid", "first_start", "brand", "model", "app_version", "n_folders",
                  "sensors", "measured_days", "average_score"]
USERS, FOLDERS, SENSORS, DAYS = "users", "folders", "sensors", "days"


def folder_sensors(log_lines: DataFrame) -> DataFrame:
    """Distinct sensors of each upload folder's log files: user_uuid, dir_name, sensor."""
    return (file_sensor_names(log_lines)
            .select(user_of_path("path").alias("user_uuid"), folder_of("path").alias("dir_name"), "sensor")
            .distinct())


def folder_days(point_lines: DataFrame) -> DataFrame:
    """Score sums of each upload folder by user and UTC day."""
    return SC.day_partials(score_rows(point_lines).withColumn("dir_name", folder_of("path")), "user_uuid", "dir_name")


def _complete(spark: SparkSession, store_dir: str) -> list[int]:
    return list_versions(spark, store_dir, f"{USERS}/_SUCCESS")


def _read(spark: SparkSession, store_dir: str, part: str, versions: list[int]) -> DataFrame:
    return spark.read.parquet(*(f"{store_dir}/version={v}/{part}" for v in versions))


def read_current(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The current table of users, or None before the first batch."""
    versions = _complete(spark, store_dir)
    return _read(spark, store_dir, USERS, versions[-1:]) if versions else None


def merge_upload_batch(spark: SparkSession, root: str, store_dir: str, batch_end,
                       batch_start=None) -> DataFrame:
    """Merge the uploads listed in (batch_start, batch_end] into the store
    and return the new current table.

    A folder that an earlier batch has handled is not read again.
    """
    done = _complete(spark, store_dir)
    version = max(list_versions(spark, store_dir, None), default=-1) + 1
    target = f"{store_dir}/version={version}"

    visible = T.read_table(spark, root, T.UPLOAD_DIRS).where(F.col("listed_at") <= utc_instant(batch_end))
    batch = visible if batch_start is None else visible.where(F.col("listed_at") > utc_instant(batch_start))
    batch = upload_catalog(batch).select("user_uuid", "dir_name").distinct()
    new = batch.join(_read(spark, store_dir, FOLDERS, done), "dir_name", "left_anti") if done else batch
    new.select("user_uuid", "dir_name").write.parquet(f"{target}/{FOLDERS}")
    new = _read(spark, store_dir, FOLDERS, [version]).select("dir_name")

    def lines(name: str) -> DataFrame:
        table = T.read_table(spark, root, name)
        return table.join(new, folder_of("path") == new["dir_name"], "left_semi")

    folder_sensors(lines(T.LOG_LINES)).write.parquet(f"{target}/{SENSORS}")
    folder_days(lines(T.POINT_LINES)).write.parquet(f"{target}/{DAYS}")

    changed = batch.select("user_uuid").distinct()

    def parts(part: str) -> DataFrame:
        return _read(spark, store_dir, part, [*done, version]).join(changed, "user_uuid", "left_semi")

    fresh = U.core_metadata(
        latest_folder(upload_catalog(visible).join(changed, "user_uuid", "left_semi")),
        user_sensor_names(parts(SENSORS)),
        SC.summarize_days(SC.merge_partials(parts(DAYS)))).select(*UPSERT_COLUMNS)
    current = read_current(spark, store_dir)
    merged = fresh if current is None else current.join(changed, "user_uuid", "left_anti").unionByName(fresh)
    merged.write.parquet(f"{target}/{USERS}")
    return read_current(spark, store_dir)
