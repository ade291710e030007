"""Per-user ordered windows that stay balanced when one user is huge.

Gap sessionisation, first differences, moving sums and positions all need
each user's rows in time order.  A window partitioned by user alone would
put a heavy user's whole history into one task, so every operator here
partitions by (user, UTC day) instead - a group whose size is bounded by
the sensor's sample rate, not by how much history a user has - and then
stitches the day edges with small per-(user, day) tables:

* ``day_blocks`` and ``join_days``: gap blocks of single days, then across days;
* ``with_previous``: the previous row's values across day edges;
* ``nth_in_order``: global positions, from each day's first rows only;
* ``edge_rows``: the first and last k rows of each day, so a k-row
  lookback can be finished on a small table.

The stitching tables come from a second, narrow read of the input. Where it
removes copies of lines first, Spark runs that shuffle once for both reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearlytics.functions.times import ntz_to_micros

US_PER_DAY = 86_400_000_000
BUCKET = "_bucket"


def micros_of(df: DataFrame, time_col: str) -> Column:
    """Epoch microseconds of a TIMESTAMP or TIMESTAMP_NTZ column."""
    kind = df.schema[time_col].dataType.typeName()
    if kind == "timestamp_ntz":
        return ntz_to_micros(time_col)
    return F.unix_micros(F.col(time_col))


def with_day_bucket(df: DataFrame, time_col: str, out: str = BUCKET) -> DataFrame:
    """Add the UTC day number of ``time_col`` as the bucket column."""
    return df.withColumn(out, F.floor(micros_of(df, time_col) / US_PER_DAY))


def _opened(df: DataFrame, time_col: str, gap_ms: int, user: str) -> DataFrame:
    """Rows with ``_open``: the start of their gap block, as far as their day alone tells."""
    in_day = Window.partitionBy(user, BUCKET).orderBy("_us")
    prev = F.lag("_us").over(in_day)
    opens = F.when(prev.isNull() | (F.col("_us") - prev > gap_ms * 1000), F.col(time_col))
    return (with_day_bucket(df, time_col).withColumn("_us", micros_of(df, time_col))
            .withColumn("_open", F.last(opens, ignorenulls=True).over(
                in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))))


def day_blocks(df: DataFrame, time_col: str = "ts", gap_ms: int = 300_000, user: str = "user_uuid") -> DataFrame:
    """Gap blocks of each UTC day by itself: start, end and row count."""
    return (_opened(df.select(user, time_col), time_col, gap_ms, user)
            .groupBy(user, BUCKET, F.col("_open").alias("block_start"))
            .agg(F.max(time_col).alias("block_end"), F.count(F.lit(1)).alias("n_rows")).drop(BUCKET))


def _joined(parts: DataFrame, gap_ms: int, user: str) -> DataFrame:
    """Add to each day's blocks ``_start``: where the block began, possibly days before."""
    by_user = Window.partitionBy(user).orderBy("block_start")
    gap = micros_of(parts, "block_start") - F.lag(micros_of(parts, "block_end")).over(by_user)
    opens = F.when(gap.isNull() | (gap > gap_ms * 1000), F.col("block_start"))
    return parts.withColumn("_start", F.last(opens, ignorenulls=True).over(
        by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def join_days(parts: DataFrame, gap_ms: int = 300_000, user: str = "user_uuid") -> DataFrame:
    """Whole gap blocks from those of single days."""
    return (_joined(parts, gap_ms, user).groupBy(user, F.col("_start").alias("block_start"))
            .agg(F.max("block_end").alias("block_end"), F.sum("n_rows").alias("n_rows")))


def blocks(df: DataFrame, time_col: str = "ts", gap_ms: int = 300_000, user: str = "user_uuid") -> DataFrame:
    """One row per gap block: first and last time and the row count.

    Per user, rows in time order start a new block where the time minus
    the previous row's time is strictly greater than ``gap_ms``; a gap of
    exactly ``gap_ms`` and equal times stay in one block.
    """
    return join_days(day_blocks(df, time_col, gap_ms, user), gap_ms, user)


def label_blocks(df: DataFrame, time_col: str = "ts", gap_ms: int = 300_000,
                 user: str = "user_uuid", out: str = "block_start") -> DataFrame:
    """Label each row with the first time of its gap block, as in ``blocks``.

    ``out`` has the type of ``time_col``. Only a map of each day's block
    starts is joined to the rows, which stay where the day's window put them.
    """
    parts = with_day_bucket(_joined(day_blocks(df, time_col, gap_ms, user), gap_ms, user), "block_start")
    starts = parts.groupBy(user, BUCKET).agg(
        F.map_from_entries(F.collect_list(F.struct("block_start", "_start"))).alias("_starts"))
    return (_opened(df, time_col, gap_ms, user).join(starts, [user, BUCKET])
            .withColumn(out, F.element_at("_starts", F.col("_open"))).drop("_us", "_open", "_starts", BUCKET))


def with_previous(df: DataFrame, value_cols: list[str], order_cols: list[str],
                  time_col: str = "ts", user: str = "user_uuid",
                  prefix: str = "prev_") -> DataFrame:
    """Add the previous row's values per user in ``order_cols`` order.

    Null for the user's first row.  Inside a day the previous row comes
    from ``lag``; a day's first row takes the last row of the user's latest
    earlier day, found with a ``max_by`` per day and a lag over the small
    per-day table.
    """
    in_day = Window.partitionBy(user, BUCKET).orderBy(*order_cols)
    passed = with_day_bucket(df, time_col).withColumn("_rn", F.row_number().over(in_day))
    for v in value_cols:
        passed = passed.withColumn("_lag_" + v, F.lag(v).over(in_day))
    by_user = Window.partitionBy(user).orderBy(BUCKET)
    tails = (with_day_bucket(df, time_col).groupBy(user, BUCKET)
             .agg(F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_last"))
             .withColumn("_carry", F.lag("_last").over(by_user))
             .select(user, BUCKET, "_carry"))
    out = passed.join(tails, [user, BUCKET])
    for v in value_cols:
        out = out.withColumn(prefix + v, F.when(F.col("_rn") == 1, F.col(f"_carry.{v}"))
                             .otherwise(F.col("_lag_" + v)))
    return out.drop("_carry", "_rn", BUCKET, *["_lag_" + v for v in value_cols])


def nth_in_order(df: DataFrame, i: int, order_cols: list[str],
                 time_col: str = "ts", user: str = "user_uuid") -> DataFrame:
    """The row at 0-based position ``i`` of each user in ``order_cols`` order.

    A user's rows 0..i all lie among the first i+1 rows of their days, and
    come first when those are ordered, so only each day's first i+1 rows
    are numbered per user.  Users with ``i`` or fewer rows have no row.

    For ``i == 0`` no row is sorted at all: a per-user minimum of the
    leading order column (a small partial aggregate) selects the candidate
    rows by a join on (user, that value), and ``min_by`` over the remaining
    order columns picks among ties.  Nulls sort first, as in the window.
    """
    if i == 0:
        return _first_in_order(df, order_cols, user)
    in_day = Window.partitionBy(user, BUCKET).orderBy(*order_cols)
    per_user = Window.partitionBy(user).orderBy(*order_cols)
    return (with_day_bucket(df, time_col)
            .withColumn("_pos", F.row_number().over(in_day))
            .where(F.col("_pos") <= i + 1)
            .withColumn("_pos", F.row_number().over(per_user))
            .where(F.col("_pos") == i + 1)
            .drop("_pos", BUCKET))


def _first_in_order(df: DataFrame, order_cols: list[str], user: str) -> DataFrame:
    lead = order_cols[0]
    first = (df.groupBy(user)
             .agg(F.when(F.bool_or(F.col(lead).isNull()), F.lit(None))
                  .otherwise(F.min(lead)).alias("_first"))
             .withColumnRenamed(user, "_user"))
    cond = (F.col(user) == F.col("_user")) & F.col(lead).eqNullSafe(F.col("_first"))
    candidates = df.join(first, cond, "left_semi")
    rest = [c for c in df.columns if c != user]
    pick = F.min_by(F.struct(*rest), F.struct(*order_cols))
    return candidates.groupBy(user).agg(pick.alias("_row")).select(user, "_row.*")


def positioned(df: DataFrame, order_cols: list[str], time_col: str = "ts",
               user: str = "user_uuid") -> DataFrame:
    """Add in-day position ``_pos``, day size ``_n`` and the day column."""
    in_day = Window.partitionBy(user, BUCKET).orderBy(*order_cols)
    whole = Window.partitionBy(user, BUCKET)
    return (with_day_bucket(df, time_col)
            .withColumn("_pos", F.row_number().over(in_day) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(whole)))


def edge_rows(pos_df: DataFrame, k: int, order_cols: list[str],
              user: str = "user_uuid") -> DataFrame:
    """First k and last k rows of each day, numbered per user (``_gpos``).

    For any of a day's first k rows, its k predecessors in the user's order
    are all edge rows, so a k-row lookback over the edge rows alone, ordered
    per user, is exact for them.  A user's first k rows overall are the
    first k edge rows, so ``_gpos < k`` marks them.  At most 2k rows per
    user-day.
    """
    per_user = Window.partitionBy(user).orderBy(*order_cols)
    return (pos_df.where((F.col("_pos") < k) | (F.col("_pos") >= F.col("_n") - k))
            .withColumn("_gpos", F.row_number().over(per_user) - 1))
