"""The store's file listing: kinds, names, begin times, arrival lags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.functions.paths import begin_ms_of_name, file_name_of, kind_of, user_of_path
from wearlytics.functions.times import MS_PER_DAY, utc_instant

DATA_KINDS = ["points", "raw", "logs"]


def with_begin_ms(listing: DataFrame) -> DataFrame:
    """Add file_name, has_dash and begin_ms (0 for names without a number)."""
    name = file_name_of("path")
    return (listing.withColumn("file_name", name)
            .withColumn("has_dash", F.col("file_name").contains("-"))
            .withColumn("begin_ms", begin_ms_of_name(F.col("file_name"))))


def files_of_kind(listing: DataFrame, kind: str | list[str]) -> DataFrame:
    kinds = [kind] if isinstance(kind, str) else list(kind)
    return listing.where(kind_of("path").isin(kinds))


def prune_by_begin_day(listing: DataFrame, kind: str, day) -> DataFrame:
    """Files of ``kind`` whose name's begin_ms lies in [day 00:00, next day
    00:00] UTC, both ends included (the file store's own pruning rule)."""
    lo = F.unix_millis(utc_instant(day))
    return (with_begin_ms(files_of_kind(listing, kind))
            .where(F.col("begin_ms").between(lo, lo + MS_PER_DAY))
            .select("path", "begin_ms"))


def late_files(listing: DataFrame, lag_ms: int = MS_PER_DAY) -> DataFrame:
    """Data files whose arrival is more than ``lag_ms`` after their begin."""
    lag = F.unix_millis("modified_at") - F.col("begin_ms")
    return (with_begin_ms(files_of_kind(listing, DATA_KINDS))
            .where(F.col("begin_ms") > 0)
            .withColumn("lag_ms", lag)
            .where(F.col("lag_ms") > lag_ms)
            .select("path", "begin_ms", "modified_at", "lag_ms"))


def activity_bounds(listing: DataFrame, users: DataFrame) -> DataFrame:
    """Per user of ``users``: min and max begin_ms of their log files and the
    number of files (0, 0, 0 without log files)."""
    logs = (with_begin_ms(files_of_kind(listing, "logs"))
            .withColumn("user_uuid", user_of_path("path"))
            .where(F.col("user_uuid").isNotNull())
            .groupBy("user_uuid")
            .agg(F.min("begin_ms").alias("first_ms"), F.max("begin_ms").alias("last_ms"),
                 F.count(F.lit(1)).alias("n_files")))
    return (users.select("user_uuid").distinct().join(logs, "user_uuid", "left")
            .select("user_uuid", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ["first_ms", "last_ms", "n_files"]]))


def repeated_lines(lines: DataFrame, table_name: str) -> DataFrame:
    """Per path: rows, distinct line numbers and repeats (paths with repeats)."""
    per_line = lines.groupBy("path", "line_no").agg(F.count(F.lit(1)).alias("_c"))
    return (per_line.groupBy("path")
            .agg(F.sum("_c").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct"))
            .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))
            .where(F.col("n_repeated") > 0)
            .select(F.lit(table_name).alias("table_name"), "path", "n_rows",
                    "n_distinct", "n_repeated"))


def first_line_kind(lines: DataFrame) -> DataFrame:
    """Kind of a file from its line 0's field count: 5 points, >= 10 raw,
    otherwise logs."""
    fields = F.size(F.split("line", ",", -1))
    return (lines.where(F.col("line_no") == 0).select("path", "line")
            .dropDuplicates(["path"])
            .select("path", fields.alias("fields"))
            .withColumn("kind", F.when(F.col("fields") == 5, "points")
                        .when(F.col("fields") >= 10, "raw").otherwise("logs")))
