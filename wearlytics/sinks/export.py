"""Per-user export: metadata as JSON, logs, raw samples and scores as Parquet.

Each kind is written partitioned by ``user_uuid`` so any user's files can
be read back alone (partition pruning).  Rows are gathered by user first, so
a user has few files, however many tasks write; a heavy user's rows are split
over several tasks by their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ["metadata", "logs", "raw", "points"]


def _by_user(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", "user_uuid")


def export_users(spark: SparkSession, out_dir: str, metadata: DataFrame,
                 logs: DataFrame, raw: DataFrame, points: DataFrame) -> DataFrame:
    """Write every kind under ``out_dir/<kind>/user_uuid=<uuid>/`` and return
    rows (user_uuid, kind, n_rows) counted from what was written."""
    # A file for each user's one row takes its time, so rows are dealt out to all tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    metadata.repartition(tasks).write.mode("errorifexists").partitionBy("user_uuid") \
        .json(f"{out_dir}/metadata")
    # The users are read back from the written metadata folders, so the
    # roll-up that produced them is computed once, not once per kind.
    users = (spark.read.schema("value string, user_uuid string").text(f"{out_dir}/metadata")
             .select("user_uuid").distinct())
    for kind, df in {"logs": logs, "raw": raw, "points": points}.items():
        _by_user(df.join(users, "user_uuid", "left_semi")).write.mode("errorifexists").partitionBy("user_uuid") \
            .parquet(f"{out_dir}/{kind}")
    counts = None
    for kind in KINDS:
        # One JSON record per line: counting text lines needs no schema pass.
        if kind == "metadata":
            written = spark.read.schema("value string, user_uuid string").text(f"{out_dir}/{kind}")
        else:
            # A kind without rows leaves no file to infer a schema from.
            written = spark.read.schema("user_uuid string").parquet(f"{out_dir}/{kind}")
        c = (written.groupBy("user_uuid")
             .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("kind", F.lit(kind)))
        counts = c if counts is None else counts.unionByName(c)
    expected = users.withColumn("kind", F.explode(F.array(*[F.lit(k) for k in KINDS])))
    return (expected.join(counts, ["user_uuid", "kind"], "left")
            .select("user_uuid", "kind", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))
