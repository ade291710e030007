"""Time slices and the range join of rows to time spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

US_PER_DAY = 86_400_000_000


def range_join(rows: DataFrame, spans: DataFrame, time_col: str, start_col: str,
               end_col: str, bucket_ms: int = 3_600_000, user: str = "user_uuid") -> DataFrame:
    """Rows joined to every span of their user with start <= time <= end.

    Spans are exploded into the fixed-width time buckets they touch, so the
    join is an equi-join on (user, bucket) plus the range condition; each
    bucket only pairs rows and spans that overlap it, never a user's whole
    history.  A row in several spans appears once per span.
    """
    bucket_us = bucket_ms * 1000
    b_row = F.floor(F.unix_micros(time_col) / bucket_us)
    first = F.floor(F.unix_micros(start_col) / bucket_us)
    last = F.floor(F.unix_micros(end_col) / bucket_us)
    span_b = spans.withColumn("_b", F.explode(F.sequence(first, last)))
    return (rows.withColumn("_b", b_row)
            .join(span_b, [user, "_b"])
            .where((F.col(time_col) >= F.col(start_col)) & (F.col(time_col) <= F.col(end_col)))
            .drop("_b"))


def means_around(events: DataFrame, rows: DataFrame, value: str, window: int,
                 user: str = "user_uuid", at: str = "at") -> DataFrame:
    """Events with the mean of a user's values just before and just after each.

    ``at`` is a time in microseconds in both inputs. ``mean_before`` covers
    at - window <= t < at, ``mean_after`` at <= t < at + window; null without
    a value there. A value serves every event that it is near to.

    Both sides are frames of one window over a user's day, so nothing is
    joined. Values near midnight also count in the day next to theirs.
    """
    def day(t: Column) -> Column:
        return F.floor(t / US_PER_DAY)

    t = F.col(at)
    near = F.explode(F.sequence(day(t - window + 1), day(t + window)))
    values = rows.where(F.col(value).isNotNull()).select(user, at, F.col(value).alias("_value"), near.alias("_day"))
    marked = events.select(user, at, day(t).alias("_day"), F.struct(*events.columns).alias("_event"))
    order = Window.partitionBy(user, "_day").orderBy(at)
    return (values.unionByName(marked, allowMissingColumns=True)
            .select("_event", F.avg("_value").over(order.rangeBetween(-window, -1)).alias("mean_before"),
                    F.avg("_value").over(order.rangeBetween(0, window - 1)).alias("mean_after"))
            .where(F.col("_event").isNotNull()).select("_event.*", "mean_before", "mean_after"))


def totals_by_setting(rows: DataFrame, settings: DataFrame, value: str, user: str = "user_uuid") -> DataFrame:
    """Rows, days and mean of ``value`` per user and the setting that held at the time.

    ``rows`` have the user, ``at`` (epoch microseconds) and ``value``;
    ``settings`` the user, ``at``, ``path``, ``line_no`` and ``setting``.  A
    setting holds from its own time to the user's next one, over any gap; of
    several at one time the last by path and line counts.  Rows before the
    first have a null setting.

    Each user's days are ordered by themselves and reduced to a row for each
    setting; only these few rows are then ordered across days.
    """
    empty = settings.schema
    both = (settings.select(user, "at", "path", "line_no", "setting", F.lit(None).cast("double").alias("value"), F.lit(0).alias("own"))
            .unionByName(rows.select(user, "at", F.lit(None).cast("string").alias("path"),
                                     F.lit(None).cast(empty["line_no"].dataType).alias("line_no"),
                                     F.lit(None).cast(empty["setting"].dataType).alias("setting"),
                                     F.col(value).alias("value"), F.lit(1).alias("own")))
            .withColumn("day", F.floor(F.col("at") / US_PER_DAY)))
    in_day = Window.partitionBy(user, "day").orderBy("at", "own", "path", "line_no")
    set_at = F.max(F.when(F.col("own") == 0, F.struct("at", "path", "line_no")))
    days = (both.withColumn("holds", F.last("setting", ignorenulls=True).over(in_day))
            .groupBy(user, "day", "holds")
            .agg(F.sum("own").alias("n"), F.sum("value").alias("sum"), F.count("value").alias("n_values"), set_at.alias("set_at")))
    # A day's rows before its first setting take the last one of an earlier day.
    across = Window.partitionBy(user).orderBy("day", F.asc_nulls_first("set_at")).rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("setting", F.last("holds", ignorenulls=True).over(across)).where("n > 0")
            .groupBy(user, "setting")
            .agg(F.sum("n").alias("n_rows"), F.count_distinct("day").alias("n_days"),
                 F.try_divide(F.sum("sum"), F.sum("n_values")).alias("mean")))
