"""Streaming jobs over landing folders of line and listing files.

Landing files are Parquet with the columns of the store's tables:
lines ``(path, line_no, line)`` and listing rows
``(path, size_bytes, modified_at)``.  Each job runs until the files
available at its start are processed (``availableNow``) or continuously
with a processing-time trigger; its checkpoint folder keeps progress
across stops and restarts, and every write it makes is idempotent, so a
micro-batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructType, TimestampType, DoubleType

from wearlytics.functions.logs import event_class
from wearlytics.functions.paths import kind_of
from wearlytics.functions.times import utc_day
from wearlytics.operators import raw as R
from wearlytics.operators import scores as SC
from wearlytics.operators import sequence as SQ
from wearlytics.sources.lines import (LOG_COLUMNS, SCORE_COLUMNS, distinct_lines, log_entries,
                                      raw_rows, score_rows)
from wearlytics.streaming.store import append_new, partitions_of, read_if_exists, read_view, write_view_batch

LINE_SCHEMA = "path string, line_no int, line string"
LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"
LINE_KEY = ["path", "line_no"]
USER_DAY = ["user_uuid", "day"]
# Files are spread over this many hash buckets of their path in the
# quality stores, so a batch only scans the buckets it touches.
PATH_BUCKETS = 64


def file_stream(spark: SparkSession, landing_dir: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def _start(df: DataFrame, handler, checkpoint_dir: str, available_now: bool,
           interval: str) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


def _score_rows(batch: DataFrame) -> DataFrame:
    return score_rows(batch).select(*SCORE_COLUMNS).withColumn("day", utc_day("ts"))


def _held(rows: DataFrame) -> DataFrame:
    """Keep a batch's rows for all of its steps.

    Spark doesn't merge the small partitions of kept rows by itself, and every
    later shuffle would write a file for each pair of them. So there are two for each core.
    """
    return rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism).persist()


def _stored(spark: SparkSession, table_dir: str, like: DataFrame, keys: DataFrame,
            on: list[str], partition: str, touched: list) -> DataFrame:
    """Stored rows of the groups in ``keys``; only the partitions ``touched`` are read."""
    table = read_if_exists(spark, table_dir, like.schema)
    return table.where(F.col(partition).isin(touched)).join(keys, on, "left_semi")


def _store_days(rows: DataFrame, table_dir: str) -> DataFrame:
    """Store new rows by day; return all stored rows of the user-days that ``rows`` touch."""
    days = partitions_of(rows, "day")
    append_new(rows, table_dir, LINE_KEY, "day", days)
    return _stored(rows.sparkSession, table_dir, rows, rows.select(*USER_DAY).distinct(), USER_DAY, "day", days)


def ingest_points_stream(spark: SparkSession, landing_dir: str, table_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Store score rows of arriving line files, each (path, line_no) once,
    partitioned by UTC day."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _held(_score_rows(batch))
        try:
            append_new(rows, table_dir, LINE_KEY, "day", partitions_of(rows, "day"))
        finally:
            rows.unpersist()

    return _start(file_stream(spark, landing_dir, LINE_SCHEMA, max_files_per_trigger),
                  handle, checkpoint_dir, available_now, interval)


def daily_summary_stream(spark: SparkSession, landing_dir: str, table_dir: str,
                         view_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Store score rows and keep a per (user, day) summary view; only the
    user-days a batch touches are recomputed, so late files count too."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _held(_score_rows(batch))
        try:
            stored = _store_days(rows, table_dir)
            write_view_batch(stored.groupBy(*USER_DAY).agg(*SC.summary_aggs()), view_dir, batch_id)
        finally:
            rows.unpersist()

    return _start(file_stream(spark, landing_dir, LINE_SCHEMA, max_files_per_trigger),
                  handle, checkpoint_dir, available_now, interval)


def read_daily_summary(spark: SparkSession, view_dir: str, min_rows: int = 50) -> DataFrame:
    schema = StructType().add("user_uuid", StringType()).add("day", DateType()) \
        .add("average_score", DoubleType()).add("duration", LongType()) \
        .add("min_score", DoubleType()).add("max_score", DoubleType())
    return read_view(spark, view_dir, USER_DAY, schema).where(F.col("duration") > min_rows)


def activity_blocks_stream(spark: SparkSession, landing_dir: str, table_dir: str,
                           view_dir: str, checkpoint_dir: str, gap_ms: int = 300_000,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Store score rows and keep each user's gap blocks current.

    The view holds the blocks of single days, and only those of the user-days
    that a batch touches are rebuilt from the stored rows. A late file may join
    or split blocks of several days; ``read_activity_blocks`` does that.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _held(_score_rows(batch))
        try:
            stored = _store_days(rows, table_dir)
            parts = SQ.day_blocks(stored, "ts", gap_ms).withColumn("day", utc_day("block_start"))
            write_view_batch(parts, view_dir, batch_id)
        finally:
            rows.unpersist()

    return _start(file_stream(spark, landing_dir, LINE_SCHEMA, max_files_per_trigger),
                  handle, checkpoint_dir, available_now, interval)


def read_activity_blocks(spark: SparkSession, view_dir: str, gap_ms: int = 300_000) -> DataFrame | None:
    """Gap blocks from the view's single days; ``gap_ms`` must be the stream's."""
    schema = StructType().add("user_uuid", StringType()).add("day", DateType()).add("block_start", TimestampType()) \
        .add("block_end", TimestampType()).add("n_rows", LongType())
    view = read_view(spark, view_dir, USER_DAY, schema)
    return None if view is None else SQ.join_days(view, gap_ms)


def log_events_stream(spark: SparkSession, landing_dir: str, table_dir: str,
                      view_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Store classified log entries and keep event counts per user, day and
    class, recomputing the user-days a batch touches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        entries = _held(log_entries(batch).withColumn("event", event_class(F.col("line")))
                        .select(*LOG_COLUMNS, "event").withColumn("day", F.to_date("ts")))
        try:
            stored = _store_days(entries, table_dir)
            counts = (stored.where(F.col("event").isNotNull()).groupBy(*USER_DAY, "event")
                      .agg(F.count(F.lit(1)).alias("n_events")))
            write_view_batch(counts, view_dir, batch_id)
        finally:
            entries.unpersist()

    return _start(file_stream(spark, landing_dir, LINE_SCHEMA, max_files_per_trigger),
                  handle, checkpoint_dir, available_now, interval)


def read_log_event_counts(spark: SparkSession, view_dir: str) -> DataFrame:
    schema = StructType().add("user_uuid", StringType()).add("day", DateType()) \
        .add("event", StringType()).add("n_events", LongType())
    return read_view(spark, view_dir, USER_DAY, schema).select(
        "user_uuid", "day", "event", "n_events")


def quality_stream(spark: SparkSession, lines_landing: str, listing_landing: str,
                   facts_dir: str, files_dir: str, view_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None,
                   available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Quality verdict per raw file from two streams: raw lines and the
    file listing.

    A file gets its verdict once it is complete: when it is listed and the
    bytes of its distinct lines, each with its line break, add up to the
    listed size.  An empty file is complete as soon as it is listed."""
    def bucket(path: str = "path"):
        return F.pmod(F.xxhash64(path), F.lit(PATH_BUCKETS)).cast("int").alias("bucket")

    lines = file_stream(spark, lines_landing, LINE_SCHEMA, max_files_per_trigger).select(
        F.lit("line").alias("src"), "path", "line_no", "line",
        F.lit(None).cast("bigint").alias("size_bytes"))
    listing = file_stream(spark, listing_landing, LISTING_SCHEMA, max_files_per_trigger).select(
        F.lit("file").alias("src"), "path", F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("string").alias("line"), "size_bytes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            arrived = batch.where(F.col("src") == "line")
            parsed = (raw_rows(arrived, valid_folders_only=False)
                      .select("path", "line_no", R.faulty_row().alias("faulty")))
            # Lines that the parser drops count towards a file's size too.
            facts = (distinct_lines(arrived.select("path", "line_no", "line"))
                     .select("path", "line_no", (F.octet_length("line") + 1).alias("n_bytes"))
                     .join(parsed, LINE_KEY, "left")
                     .select("path", "line_no", "n_bytes", "faulty", bucket()))
            buckets = partitions_of(batch.select(bucket()), "bucket")
            append_new(facts, facts_dir, LINE_KEY, "bucket", buckets, files=batch)
            files = (batch.where((F.col("src") == "file") & (kind_of("path") == "raw"))
                     .select("path", "size_bytes", bucket()))
            append_new(files, files_dir, ["path"], "bucket", buckets)
            touched = batch.select("path", bucket()).distinct()
            listed = _stored(spark, files_dir, files, touched, ["bucket", "path"], "bucket", buckets)
            stored = _stored(spark, facts_dir, facts, listed, ["bucket", "path"], "bucket", buckets)
            received = stored.groupBy("path").agg(F.sum("n_bytes").alias("received"))
            complete = (listed.join(received, "path", "left")
                        .where(F.coalesce("received", F.lit(0)) == F.col("size_bytes")))
            write_view_batch(R.file_quality(stored.where(F.col("faulty").isNotNull()), complete, faulty="faulty"),
                             view_dir, batch_id)
        finally:
            batch.unpersist()

    return _start(lines.unionByName(listing), handle, checkpoint_dir, available_now, interval)


def read_quality(spark: SparkSession, view_dir: str) -> DataFrame:
    schema = StructType().add("path", StringType()).add("n_rows", LongType()) \
        .add("n_faulty", LongType()).add("verdict", StringType())
    return read_view(spark, view_dir, ["path"], schema)
