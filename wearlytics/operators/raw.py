"""Raw sensor samples: nesting, flattening, movement, bend, file quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearlytics.operators.sequence import BUCKET, edge_rows, positioned
from wearlytics.functions.times import utc_day

# Fixed width of the flat raw layout: strain sensors per side.
FLAT_SENSORS = 18
MOTION_AXES = ["x", "y", "z"]
GYRO_AXES = ["alpha", "beta", "gamma"]

# Quality rule: a row is faulty when more than FAULTY_VALUES of its strain
# values exceed FAULTY_MAGNITUDE in magnitude; a file is severe above
# SEVERE_SHARE faulty rows, suspicious above SUSPICIOUS_SHARE.
FAULTY_MAGNITUDE = 500
FAULTY_VALUES = 2
SEVERE_SHARE = 0.02
SUSPICIOUS_SHARE = 0.01

# Movement score: mean of the last MOVEMENT_WINDOW 3-axis absolute first
# differences, divided by MOVEMENT_SCALE; the first MOVEMENT_WINDOW rows
# of a user score 0.
MOVEMENT_WINDOW = 15
MOVEMENT_SCALE = 8.0

# Bend: sum of the first BEND_SEGMENTS segment angles.
BEND_SEGMENTS = 9


def unpack_arrays(packed: DataFrame, width: int = FLAT_SENSORS,
                  keep: list[str] | None = None) -> DataFrame:
    """Nested raw rows -> fixed wide columns l1..l<width>, r1..r<width>,
    x, y, z, alpha, beta, gamma; an index past an array's end is null."""
    keep = keep if keep is not None else ["path", "line_no"]
    cols = [F.col(c) for c in keep]
    cols += [F.get("left", i).alias(f"l{i + 1}") for i in range(width)]
    cols += [F.get("right", i).alias(f"r{i + 1}") for i in range(width)]
    cols += [F.get("acc", i).alias(a) for i, a in enumerate(MOTION_AXES)]
    cols += [F.get("gyro", i).alias(a) for i, a in enumerate(GYRO_AXES)]
    return packed.select(*cols, "v", "ts")


def pack_arrays(wide: DataFrame, n: int, keep: list[str] | None = None) -> DataFrame:
    """Wide raw rows (l1..ln, r1..rn, x..gamma) -> nested arrays."""
    keep = keep if keep is not None else ["path", "line_no"]
    return wide.select(
        *keep,
        F.array(*[F.col(f"l{i + 1}") for i in range(n)]).alias("left"),
        F.array(*[F.col(f"r{i + 1}") for i in range(n)]).alias("right"),
        F.array(*MOTION_AXES).alias("acc"), F.array(*GYRO_AXES).alias("gyro"),
        "v", "ts")


def faulty_row(left: str = "left", right: str = "right") -> Column:
    """More than FAULTY_VALUES strain values over FAULTY_MAGNITUDE in
    magnitude (null cells count as 0; exactly the magnitude is not over)."""
    over = F.filter(F.concat(F.col(left), F.col(right)),
                    lambda x: F.abs(F.coalesce(x.cast("bigint"), F.lit(0))) > FAULTY_MAGNITUDE)
    return F.size(over) > FAULTY_VALUES


def verdict(n_rows: Column, n_faulty: Column) -> Column:
    """'severe' | 'suspicious' | 'ok' from the faulty share in 32-bit float."""
    share = (n_faulty.cast("float") / n_rows.cast("float")).cast("float")
    return (F.when(n_rows == 0, F.lit("severe"))
            .when(share > F.lit(SEVERE_SHARE).cast("float"), F.lit("severe"))
            .when(share > F.lit(SUSPICIOUS_SHARE).cast("float"), F.lit("suspicious"))
            .otherwise(F.lit("ok")))


def file_quality(raw: DataFrame, files: DataFrame, faulty: str | None = None) -> DataFrame:
    """Quality verdict per file of ``files`` (column ``path``) from its raw rows.

    ``faulty`` names a precomputed per-row flag; without it the flag is
    computed from the ``left`` and ``right`` arrays.  Files without rows are
    included, with 0 rows, as severe.
    """
    flag = F.col(faulty) if faulty else faulty_row()
    per_file = (raw.groupBy("path")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.sum(flag.cast("bigint")).alias("n_faulty")))
    joined = files.select("path").join(per_file, "path", "left")
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    n_faulty = F.coalesce("n_faulty", F.lit(0)).cast("bigint")
    return joined.select("path", n_rows.alias("n_rows"), n_faulty.alias("n_faulty"),
                         verdict(n_rows, n_faulty).alias("verdict"))


def movement_score(raw: DataFrame, window: int = MOVEMENT_WINDOW,
                   scale: float = MOVEMENT_SCALE, user: str = "user_uuid",
                   keep: list[str] | None = None, axes_complete: bool = False) -> DataFrame:
    """Smoothed movement per raw sample.

    Per user in (ts, path, line_no) order, with rows lacking an axis value
    dropped (``axes_complete`` says the input holds no such rows, e.g. when
    the reader already removed them, and skips the row filter): d_i = |dx| + |dy| + |dz| against the previous row, and
    movement_i = (d_(i-window+1) + ... + d_i) / window / scale, 0.0 for the
    user's first ``window`` rows.  One (user, day) window pass computes
    every row whose lookback stays inside its day, and a day's first rows
    are finished over the small table of day edges.  Both branches read the
    pass's input with the same columns, so Spark reuses its (user, day)
    shuffle: the samples are scanned, de-duplicated and shuffled once, and
    nothing of full size is written besides that shuffle.
    """
    keep = keep if keep is not None else ["path", "line_no", "ts"]
    order = ["ts", "path", "line_no"]
    cols = list(dict.fromkeys([user, *order, *keep]))
    df = raw.select(*cols, *[F.get("acc", i).alias(a) for i, a in enumerate(MOTION_AXES)])
    if not axes_complete:
        df = df.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())

    def step(w: Window) -> Column:
        return sum((F.abs(F.col(a) - F.lag(a).over(w)) for a in MOTION_AXES), F.lit(0))

    in_day = Window.partitionBy(user, BUCKET).orderBy(*order)
    passed = (positioned(df, order)
              .withColumn("_d", step(in_day))
              .withColumn("_s", F.sum("_d").over(in_day.rowsBetween(-(window - 1), 0)))
              .drop("_d"))
    interior = (passed.where(F.col("_pos") >= window)
                .select(*cols, (F.col("_s") / window / scale).alias("movement")))
    per_user = Window.partitionBy(user).orderBy(*order)
    heads = (edge_rows(passed.drop("_s"), window, order)
             .withColumn("_d", step(per_user))
             .withColumn("_s", F.sum("_d").over(per_user.rowsBetween(-(window - 1), 0)))
             .where(F.col("_pos") < window)
             .select(*cols, F.when(F.col("_gpos") < window, F.lit(0.0))
                     .otherwise(F.col("_s") / window / scale).alias("movement")))
    return interior.unionByName(heads)


def daily_movement(movement: DataFrame, user: str = "user_uuid") -> DataFrame:
    """Per user and UTC day: mean and max movement and the row count."""
    return (movement.groupBy(user, utc_day("ts").alias("day"))
            .agg(F.avg("movement").alias("mean_movement"),
                 F.max("movement").alias("max_movement"),
                 F.count(F.lit(1)).alias("n_rows")))


def solved_bend(angles: str = "alpha", segments: int = BEND_SEGMENTS) -> Column:
    """Sum of the first solved segment angles; null if one of them is."""
    return F.aggregate(F.slice(angles, 1, segments), F.lit(0.0), lambda total, x: total + x)


def solved_tilt(pitch: str = "pitch", end_y: str = "end_y", end_z: str = "end_z") -> Column:
    """Trunk tilt in radians: the case's pitch, corrected by where the last segment points."""
    return F.col(pitch) - 1.5 * F.atan2(end_y, end_z)
