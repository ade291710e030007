"""Score summaries per user, per day, and merged.

A summary of a set of score rows is: mean of the non-null scores (50.0
when there is none), ``duration`` = the row count including null scores,
and min / max of the non-null scores (0.0 when there is none).

Per-day partial sums are the unit of work: one ``groupBy(user, day)``
with map-side partial aggregation shrinks the rows to one per user-day
before the shuffle; per-user results roll up from those partials.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.functions.times import utc_day, utc_instant

DEFAULT_SCORE = 50.0
DEFAULT_EXTREME = 0.0
SUMMARY_COLUMNS = ["average_score", "duration", "min_score", "max_score"]


def _finish(sum_col, n_col, dur_col, min_col, max_col):
    return [
        F.coalesce(sum_col / n_col, F.lit(DEFAULT_SCORE)).alias("average_score"),
        dur_col.cast("bigint").alias("duration"),
        F.coalesce(min_col, F.lit(DEFAULT_EXTREME)).alias("min_score"),
        F.coalesce(max_col, F.lit(DEFAULT_EXTREME)).alias("max_score"),
    ]


def summary_aggs(score: str = "score"):
    """Aggregate expressions of one summary over a group of rows."""
    return [
        F.coalesce(F.avg(score), F.lit(DEFAULT_SCORE)).alias("average_score"),
        F.count(F.lit(1)).alias("duration"),
        F.coalesce(F.min(score), F.lit(DEFAULT_EXTREME)).alias("min_score"),
        F.coalesce(F.max(score), F.lit(DEFAULT_EXTREME)).alias("max_score"),
    ]


def score_summary(scores: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One summary per group (default: per user)."""
    by = by or ["user_uuid"]
    return scores.groupBy(*by).agg(*summary_aggs())


def day_partials(scores: DataFrame, *by: str) -> DataFrame:
    """Per group (default: per user) and UTC day: score sum, non-null count, rows, min, max."""
    return (scores.groupBy(*(by or ["user_uuid"]), utc_day("ts").alias("day"))
            .agg(F.sum("score").alias("_sum"), F.count("score").alias("_n"),
                 F.count(F.lit(1)).alias("_rows"), F.min("score").alias("_min"),
                 F.max("score").alias("_max")))


def merge_partials(parts: DataFrame, user: str = "user_uuid") -> DataFrame:
    """One row per user and day from the partial results of disjoint sets of rows."""
    return (parts.groupBy(user, "day")
            .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"), F.sum("_rows").alias("_rows"),
                 F.min("_min").alias("_min"), F.max("_max").alias("_max")))


def daily_summary(scores: DataFrame, min_rows: int = 50,
                  user: str = "user_uuid") -> DataFrame:
    """Summary per user and UTC day, for days with more than ``min_rows`` rows."""
    return (scores.groupBy(user, utc_day("ts").alias("day"))
            .agg(*summary_aggs())
            .where(F.col("duration") > min_rows))


def merge_summaries(daily: DataFrame, user: str = "user_uuid") -> DataFrame:
    """Merge summaries per user: unweighted mean of the averages, summed
    durations, least min and greatest max."""
    return (daily.groupBy(user)
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.avg("average_score").alias("average_score"),
                 F.sum("duration").cast("bigint").alias("duration"),
                 F.min("min_score").alias("min_score"),
                 F.max("max_score").alias("max_score")))


def user_score_summary(scores: DataFrame, min_rows: int = 50,
                       first_day: dt.date = dt.date(2023, 1, 1),
                       end_day: dt.date = dt.date(2024, 1, 1),
                       user: str = "user_uuid") -> DataFrame:
    """Per user: the overall summary plus an array of the well-covered days.

    Both parts come from one pass of per-day partial aggregates; see
    ``summarize_days``.
    """
    return summarize_days(day_partials(scores, user), min_rows, first_day, end_day, user)


def summarize_days(parts: DataFrame, min_rows: int = 50,
                   first_day: dt.date = dt.date(2023, 1, 1),
                   end_day: dt.date = dt.date(2024, 1, 1),
                   user: str = "user_uuid") -> DataFrame:
    """``user_score_summary`` from partial results, one row per user and day.

    Days count when ``first_day <= day < end_day`` and they hold more than
    ``min_rows`` rows; the array is sorted by day.
    """
    day_struct = F.struct(
        F.col("day"),
        *_finish(F.col("_sum"), F.col("_n"), F.col("_rows"), F.col("_min"), F.col("_max")))
    keep = ((F.col("_rows") > min_rows) & (F.col("day") >= F.lit(first_day))
            & (F.col("day") < F.lit(end_day)))
    return (parts.groupBy(user)
            .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"),
                 F.sum("_rows").alias("_rows"), F.min("_min").alias("_min"),
                 F.max("_max").alias("_max"),
                 F.array_sort(F.collect_list(F.when(keep, day_struct))).alias("days"))
            .select(user, *_finish(F.col("_sum"), F.col("_n"), F.col("_rows"),
                                   F.col("_min"), F.col("_max")), "days"))


def timespan(scores: DataFrame, begin_bound: dt.datetime | None = None,
             end_bound: dt.datetime | None = None,
             user: str = "user_uuid") -> DataFrame:
    """Per user: first and last ``ts``, clamped up to ``begin_bound`` and down
    to ``end_bound`` when given.  No check that begin <= end afterwards."""
    begin = F.min("ts")
    end = F.max("ts")
    if begin_bound is not None:
        begin = F.greatest(begin, utc_instant(begin_bound))
    if end_bound is not None:
        end = F.least(end, utc_instant(end_bound))
    return scores.groupBy(user).agg(begin.alias("begin"), end.alias("end"))
