"""Catalog of upload folders: user, start time, phone and app version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.functions.paths import UPLOAD_FOLDER_PARTS

# App version text: maj.min.patch-build.
APP_VERSION_PATTERN = r"^(\d+)\.(\d+)\.(\d+)-(\d+)$"
CATALOG_COLUMNS = ["dir_name", "user_uuid", "initial_app_start", "brand", "model",
                   "major", "minor", "patch", "build"]


def upload_catalog(upload_dirs: DataFrame, name: str = "dir_name") -> DataFrame:
    """One row per folder name that is a valid upload folder.

    The start time joins date and time with a space, '_' read as ':', and
    keeps its fraction (to microseconds) as a naive time.
    """
    def part(i: int):
        return F.regexp_extract(name, UPLOAD_FOLDER_PARTS, i)

    start = F.concat_ws(" ", part(1), F.replace(part(2), F.lit("_"), F.lit(":")))
    return (upload_dirs.where(F.col(name).rlike(UPLOAD_FOLDER_PARTS))
            .select(F.col(name).alias("dir_name"), part(9).alias("user_uuid"),
                    start.try_cast("timestamp_ntz").alias("initial_app_start"),
                    part(3).alias("brand"), part(4).alias("model"),
                    *[part(4 + i).try_cast("int").alias(c)
                      for i, c in enumerate(["major", "minor", "patch", "build"], start=1)]))


def version_text(catalog: DataFrame) -> DataFrame:
    """Add ``app_version`` = 'major.minor.patch-build'."""
    return catalog.withColumn(
        "app_version", F.format_string("%d.%d.%d-%d", "major", "minor", "patch", "build"))


def app_versions(upload_dirs: DataFrame, name: str = "dir_name") -> DataFrame:
    """Decode the version part (second-to-last '_'-part) of folder names
    with at least six '_'-parts; invalid texts give nulls."""
    parts = F.split(F.col(name), "_", -1)
    text = F.element_at(parts, -2)
    valid = text.rlike(APP_VERSION_PATTERN)

    def grp(i: int):
        return F.when(valid, F.regexp_extract(text, APP_VERSION_PATTERN, i).try_cast("int"))

    return (upload_dirs.where(F.size(parts) >= 6)
            .select(F.col(name).alias("dir_name"), text.alias("text"), valid.alias("valid"),
                    grp(1).alias("major"), grp(2).alias("minor"), grp(3).alias("patch"),
                    grp(4).alias("build")))


def folders_by_user(catalog: DataFrame) -> DataFrame:
    """Per user: sorted folder names, their count, first and last start."""
    return (catalog.groupBy("user_uuid")
            .agg(F.array_sort(F.collect_list("dir_name")).alias("dirs"),
                 F.count(F.lit(1)).alias("n_dirs"),
                 F.min("initial_app_start").alias("first_start"),
                 F.max("initial_app_start").alias("last_start")))


def first_start_by_brand(catalog: DataFrame) -> DataFrame:
    """Earliest start and folder count per brand, plus a total row (brand null)."""
    return (catalog.rollup("brand")
            .agg(F.min("initial_app_start").alias("first_start"),
                 F.count(F.lit(1)).alias("n_dirs")))


def users_after(catalog: DataFrame, date) -> DataFrame:
    """Users whose earliest start has a calendar date strictly after ``date``."""
    return (catalog.groupBy("user_uuid").agg(F.min("initial_app_start").alias("first_start"))
            .where(F.to_date("first_start") > F.lit(date)))


def latest_folder(catalog: DataFrame) -> DataFrame:
    """Per user: first start, folder count, and phone/app of the latest folder
    (ties by folder name)."""
    latest = F.max_by(F.struct("brand", "model", "app_version"),
                      F.struct("initial_app_start", "dir_name"))
    return (version_text(catalog).groupBy("user_uuid")
            .agg(F.min("initial_app_start").alias("first_start"), latest.alias("_l"),
                 F.count(F.lit(1)).alias("n_folders"))
            .select("user_uuid", "first_start", "_l.brand", "_l.model", "_l.app_version",
                    "n_folders"))
