"""App log operators: search, first match, event classes and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearlytics.functions.fields import split_fields
from wearlytics.functions.logs import (CONNECT_MARKER, DISCONNECT_MARKER,
                                       PROBLEM_LEVELS, event_class, first_sensor_name,
                                       message_template, normalize_level, sensor_after)
from wearlytics.functions.paths import folder_of
from wearlytics.functions.times import ntz_to_micros, ntz_to_millis, parse_app_time, parse_app_time_frac
from wearlytics.operators.sequence import blocks, label_blocks
from wearlytics.sources.lines import distinct_lines, log_entries


def log_search(lines: DataFrame, pattern: str, valid_folders_only: bool = True) -> DataFrame:
    """Parsed entries whose raw line holds a match of ``pattern``.

    The regular expression runs on the raw line before parsing, a narrow
    filter with no shuffle ahead of the de-duplication.
    """
    return log_entries(lines, valid_folders_only, line_filter=F.col("line").rlike(pattern))


def first_per_user(entries: DataFrame, user: str = "user_uuid") -> DataFrame:
    """Per user the entry with the least (ts, path, line_no).

    A ``min`` over a struct is an ordinary aggregate, so each task keeps one
    candidate per user before the shuffle.
    """
    first = F.min(F.struct("ts", "path", "line_no", "message"))
    return (entries.groupBy(user).agg(first.alias("_f"))
            .select(user, "_f.ts", "_f.path", "_f.line_no", "_f.message"))


def classify_events(entries: DataFrame) -> DataFrame:
    """Entries with their app event class; entries of no class are dropped."""
    return (entries.withColumn("event", event_class(F.col("line")))
            .where(F.col("event").isNotNull()))


def event_counts(events: DataFrame, user: str = "user_uuid") -> DataFrame:
    """Count events per user, calendar date of ts and class."""
    return (events.groupBy(user, F.to_date("ts").alias("day"), "event")
            .agg(F.count(F.lit(1)).alias("n_events")))


def disconnects_per_day(entries: DataFrame, user: str = "user_uuid") -> DataFrame:
    """Connection losses per user, sensor and day.

    Sensor: first sensor name after the marker in the message, else null.
    """
    sensor = sensor_after(F.col("message"), DISCONNECT_MARKER)
    return (entries.where(F.col("line").contains(DISCONNECT_MARKER))
            .groupBy(user, sensor.alias("sensor"), F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_disconnects")))


def file_sensor_names(lines: DataFrame) -> DataFrame:
    """Per log file: the first sensor name in its text (lines in order).

    A name cannot span lines, so the file's first match is the first match
    of its lowest-numbered line that has one: a ``min`` over
    (line_no, match) per path, with partial aggregation and no need to
    assemble whole file texts.
    """
    found = first_sensor_name(F.col("line"))
    return (lines.select("path", "line_no", found.alias("_m"))
            .where(F.col("_m").isNotNull())
            .groupBy("path").agg(F.min(F.struct("line_no", "_m")).alias("_first"))
            .select("path", F.col("_first._m").alias("sensor")))


def user_sensor_names(file_sensors: DataFrame, user: str = "user_uuid") -> DataFrame:
    """Sorted distinct sensor names per user."""
    return (file_sensors.groupBy(user)
            .agg(F.array_sort(F.collect_set("sensor")).alias("sensors")))


def block_event_counts(entries: DataFrame, gap_ms: int = 300_000,
                       user: str = "user_uuid") -> DataFrame:
    """Per gap block of log entries: bounds, entries, vibrations, losses."""
    labelled = label_blocks(entries.withColumn("event", event_class(F.col("line")))
                            .select(user, "ts", "event"), "ts", gap_ms, user)
    return (labelled.groupBy(user, "block_start")
            .agg(F.max("ts").alias("block_end"), F.count(F.lit(1)).alias("n_entries"),
                 F.count(F.when(F.col("event") == "vibration", 1)).alias("n_vibration"),
                 F.count(F.when(F.col("event") == "connection_loss", 1)).alias("n_connection_loss")))


def log_problems(entries: DataFrame, catalog: DataFrame, user: str = "user_uuid") -> DataFrame:
    """Problems by logger and message template, the users they hit, and the first app version.

    The version is the lowest of the ``catalog`` folders that logged the
    problem, null if it has none of them.  Entries are counted by folder before
    the join, so a message that is logged all the time doesn't weigh on it.
    """
    by_folder = (entries.where(F.col("level").isin(PROBLEM_LEVELS))
                 .groupBy("logger", message_template(F.col("message")).alias("template"), user, folder_of("path").alias("dir_name"))
                 .agg(F.count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")))
    version = F.struct("major", "minor", "patch", "build")
    versions = catalog.select("dir_name", version.alias("version")).distinct()
    text = F.format_string("%d.%d.%d-%d", *(f"v.{x}" for x in ("major", "minor", "patch", "build")))
    return (by_folder.join(versions, "dir_name", "left").groupBy("logger", "template")
            .agg(F.sum("n").alias("n_entries"), F.count_distinct(user).alias("n_users"),
                 F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), F.min("version").alias("v"))
            .select("logger", "template", "n_entries", "n_users", "first_seen", "last_seen",
                    F.when(F.col("v").isNotNull(), text).alias("first_version")))


def sensor_outages(entries: DataFrame, gap_ms: int = 300_000, user: str = "user_uuid") -> DataFrame:
    """Each time a sensor was lost, and when it was connected again.

    An outage begins with the loss of a connected sensor and ends with the
    sensor's next connection in the same gap block of log entries, or else
    with the block.  Losses in between count into ``n_losses``.  Entries
    that name no sensor are passed over.

    Only losses and connections are ordered, by sensor and block; the number
    of connections so far tells the outages of a block apart.
    """
    message = F.col("message")
    lost = message.contains(DISCONNECT_MARKER)
    sensor = F.when(lost, sensor_after(message, DISCONNECT_MARKER)).otherwise(sensor_after(message, CONNECT_MARKER))
    links = (label_blocks(entries.select(user, "ts", "path", "line_no", lost.alias("lost"), sensor.alias("sensor")),
                          "ts", gap_ms, user)
             .where(F.col("sensor").isNotNull()))
    in_order = Window.partitionBy(user, "block_start", "sensor").orderBy("ts", "path", "line_no")
    before = F.count_if(~F.col("lost")).over(in_order) - F.when(F.col("lost"), 0).otherwise(1)
    first = F.min(F.when(F.col("lost"), F.struct("ts", "path", "line_no")))
    outages = (links.withColumn("before", before).groupBy(user, "block_start", "sensor", "before")
               .agg(first.alias("f"), F.min(F.when(~F.col("lost"), F.col("ts"))).alias("reconnected_at"),
                    F.count_if("lost").alias("n_losses"))
               .where("n_losses > 0"))
    ends = blocks(entries, "ts", gap_ms, user).select(user, "block_start", "block_end")
    seconds = (ntz_to_micros(F.coalesce("reconnected_at", "block_end")) - ntz_to_micros("lost_at")) / 1_000_000
    return (outages.join(ends, [user, "block_start"]).withColumn("lost_at", F.col("f.ts"))
            .select(user, "sensor", "f.path", "f.line_no", "lost_at", "reconnected_at",
                    F.floor(seconds).alias("seconds"), "n_losses"))


def level_counts(lines: DataFrame) -> DataFrame:
    """Lines per level name (3rd part, trimmed, exact case) with its
    accepted level (null when not accepted)."""
    parts = split_fields("line")
    named = (distinct_lines(lines.select("path", "line_no", "line"))
             .where(F.size(parts) >= 3)
             .select(F.trim(F.get(parts, 2)).alias("name")))
    return (named.groupBy("name").agg(F.count(F.lit(1)).alias("n_lines"))
            .select("name", normalize_level(F.col("name")).alias("level"), "n_lines"))


def line_times(lines: DataFrame, with_fraction: bool = False) -> DataFrame:
    """Time text (up to the first ',') of each line and its parsed time."""
    text = F.substring_index("line", ",", 1)
    parse = parse_app_time_frac if with_fraction else parse_app_time
    return (distinct_lines(lines.select("path", "line_no", "line"))
            .select("path", "line_no", text.alias("text"))
            .withColumn("time", parse(F.col("text"))))


def with_epoch_ms(entries: DataFrame, ts: str = "ts", out: str = "epoch_ms") -> DataFrame:
    """Epoch ms of a naive UTC time, floored, whatever the session zone."""
    return entries.withColumn(out, ntz_to_millis(ts))


