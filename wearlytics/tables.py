"""Access to the input tables of an upload store snapshot.

A snapshot is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``): the upload folder list, the file listing, one
row per line of each data file kind, and the whole text of survey and daily
activity files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPLOAD_DIRS = "upload_dirs"
FILE_LISTING = "file_listing"
POINT_LINES = "point_lines"
RAW_LINES = "raw_lines"
LOG_LINES = "log_lines"
FEEDBACK_FILES = "feedback_files"
ACTIVITY_FILES = "activity_files"
SOLVED_ANGLES = "solved_angles"
SESSION_LINES = "session_lines"

LINE_TABLES = (POINT_LINES, RAW_LINES, LOG_LINES)

#: Every stored table with the column that names a row's upload folder or file.
STORED_TABLES = {UPLOAD_DIRS: "dir_name"} | dict.fromkeys(
    (FILE_LISTING, *LINE_TABLES, FEEDBACK_FILES, ACTIVITY_FILES, SOLVED_ANGLES, SESSION_LINES), "path")

#: Groups that the typed tables deal users to; each is a folder for each day.
USER_GROUPS = 16


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def user_group(user: str | Column) -> Column:
    """The group of a user in the typed tables."""
    return F.pmod(F.xxhash64(user), F.lit(USER_GROUPS)).cast("int")


def typed_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A typed table that an ingest job wrote to ``root``, or None if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}")
    if not path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path):
        return None
    return spark.read.parquet(path.toString())
