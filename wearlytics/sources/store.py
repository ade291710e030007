"""A store of real upload files, read into the line and file tables.

A store is a folder of upload folders: ``<store>/<folder>/<kind>/<file name>``.
``import_store`` turns it into a snapshot folder, which every job reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearlytics import tables as T
from wearlytics.functions.paths import folder_of, kind_of
from wearlytics.session import fresh_dir
from wearlytics.tables import table_path

LINE_KINDS = {"points": T.POINT_LINES, "raw": T.RAW_LINES, "logs": T.LOG_LINES}
TEXT_KINDS = {"feedback": T.FEEDBACK_FILES, "dailyActivity": T.ACTIVITY_FILES}

READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "lineSep": "\n",
    # The default local file system keeps checksum files, whose names can't hold a ':'.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _relative(spark: SparkSession, store: str, location: Column, encoded: bool) -> Column:
    """The part of a file's location below the store, spelled as on disk."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(store).toUri().getPath().rstrip("/") + "/"
    if encoded:  # a '+' is no blank in a location
        location = F.url_decode(F.replace(location, F.lit("+"), F.lit("%2B")))
    return F.substring(location, F.locate(folder, location) + len(folder), F.length(location))


def file_listing(spark: SparkSession, store: str) -> DataFrame:
    """All files of a store: ``path`` below it, ``size_bytes`` and ``modified_at``.

    Spark passes over names that begin with '.' or '_'. Its file sources skip
    empty files, too, so those come from the list of names, without a time.
    """
    found = spark.read.format("binaryFile").options(**READ_OPTIONS).load(store)
    sized = found.select(_relative(spark, store, F.col("path"), False).alias("path"),
                         F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    names = spark.createDataFrame([(x,) for x in found.inputFiles()], "location string")
    names = names.select(_relative(spark, store, F.col("location"), True).alias("path"))
    return names.join(sized, "path", "left").fillna(0, "size_bytes")


def _texts(spark: SparkSession, store: str, kinds: list[str], whole: bool) -> DataFrame:
    """Text of the files of some kinds; other files are not opened."""
    text = spark.read.options(**READ_OPTIONS).text(store, wholetext=whole)
    path = _relative(spark, store, F.col("_metadata.file_path"), True)
    return text.where(kind_of(path).isin(kinds)).select(
        path.alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")


def numbered_lines(staged: DataFrame) -> DataFrame:
    """Lines ``path, line_no, line`` from ``path, block, id, value``.

    Large files are read in several blocks at once. ``id`` rises along each
    block, so a line's number is its place there after all lines of the
    blocks before. Only one row per block is summed up and joined.
    """
    blocks = staged.groupBy("path", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")
    return (staged.join(blocks.select("path", "block", shift.alias("shift")), ["path", "block"])
            .select("path", (F.col("id") + F.col("shift")).cast("int").alias("line_no"), F.col("value").alias("line")))


def import_store(spark: SparkSession, store: str, root: str) -> str:
    """Write a store's files as the tables of a new snapshot folder ``root``.

    Data files become one row per line, ended by a newline only; survey and
    activity files one row each, empty ones included. Files of other kinds are
    listed but not read. The lines are first written as they are read, with
    their block, so that numbers don't depend on how a later read is split.
    """
    listing = file_listing(spark, store)
    listing.write.parquet(table_path(root, T.FILE_LISTING))
    listing = T.read_table(spark, root, T.FILE_LISTING)
    folders = listing.groupBy(folder_of("path").alias("dir_name")).agg(F.min("modified_at").alias("listed_at"))
    folders.write.parquet(table_path(root, T.UPLOAD_DIRS))

    staging = fresh_dir(spark, "store-lines")
    lines = _texts(spark, store, list(LINE_KINDS), whole=False)
    (lines.select("*", F.monotonically_increasing_id().alias("id"), kind_of("path").alias("kind"))
     .write.partitionBy("kind").parquet(staging))
    schema = "path string, block long, value string, id long, kind string"
    staged = spark.read.schema(schema).parquet(staging)
    for kind, table in LINE_KINDS.items():
        numbered_lines(staged.where(F.col("kind") == kind)).write.parquet(table_path(root, table))
    texts = _texts(spark, store, list(TEXT_KINDS), whole=True).select("path", F.col("value").alias("content"))
    empty = (listing.where((F.col("size_bytes") == 0) & kind_of("path").isin(list(TEXT_KINDS)))
             .select("path", F.lit("").alias("content")))
    texts = texts.unionByName(empty)
    for kind, table in TEXT_KINDS.items():
        texts.where(kind_of("path") == kind).write.parquet(table_path(root, table))
    return root
