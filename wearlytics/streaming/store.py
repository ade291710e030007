"""Exactly-once keyed tables and per-batch views on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

BATCH_COL = "_batch"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or (
        fs.exists(p) and len(fs.listStatus(p)) > 0)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a stored table (with a fixed schema when given, so partition
    values keep their types), or None before its first write."""
    if not _exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def partitions_of(rows: DataFrame, partition: str) -> list:
    """The stored partitions that ``rows`` belong to: a few days or buckets."""
    return [r[0] for r in rows.select(partition).distinct().collect()]


def append_new(batch: DataFrame, table_dir: str, key: list[str], partition: str, touched: list,
               files: DataFrame | None = None) -> None:
    """Append the batch's rows whose key is not stored yet.

    Rows repeated inside the batch count once; rows already stored (from an
    earlier batch, a repeated delivery, or a replay of this batch after a
    restart) are left out.  Only the stored partitions the batch touches
    (``touched``, see ``partitions_of``) are scanned for keys, and of these only
    the keys of files that the batch holds are compared: few, unless a file
    comes again.  ``key`` begins with the file.  ``files`` has the batch's files
    where taking them from its rows would compute these twice.

    Each task writes few partitions, so a batch adds few files to each.
    """
    spark = batch.sparkSession
    new = batch.dropDuplicates(key)
    stored = read_if_exists(spark, table_dir, batch.schema)
    if stored is not None:
        files = (batch if files is None else files).select(key[0]).distinct()
        stored_keys = (stored.where(F.col(partition).isin(touched)).select(*key)
                       .join(F.broadcast(files), key[0], "left_semi"))
        # Stored keys take little room in a file but not in the driver, so they are not broadcast.
        new = new.join(stored_keys.hint("merge"), key, "left_anti")
    new.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(table_dir)


def write_view_batch(rows: DataFrame, view_dir: str, batch_id: int) -> None:
    """Write one micro-batch's recomputed groups; a replay overwrites them."""
    rows.write.mode("overwrite").parquet(f"{view_dir}/{BATCH_COL}={batch_id}")


def read_view(spark: SparkSession, view_dir: str, group: list[str],
              schema=None) -> DataFrame | None:
    """Rows of each group's latest batch."""
    if schema is not None:
        schema = schema.add(BATCH_COL, LongType())
    view = read_if_exists(spark, view_dir, schema)
    if view is None:
        return None
    latest = view.groupBy(*group).agg(F.max(BATCH_COL).alias("_latest"))
    return (view.join(latest, group)
            .where(F.col(BATCH_COL) == F.col("_latest"))
            .drop(BATCH_COL, "_latest"))


def list_versions(spark: SparkSession, store_dir: str, marker: str | None = "_SUCCESS") -> list[int]:
    """Versions (``version=<n>`` folders) that hold the file ``marker``; all of them without one."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(store_dir)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("version=") and (marker is None or fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), marker))):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)
