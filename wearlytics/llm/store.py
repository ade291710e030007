"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wearlytics.session import fresh_dir

#: Spark setting that deletes a query's shuffle files when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the tables that this process has written.
_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete what the queries inside shuffle as soon as each has ended."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back.

    Later steps read the files, so a lost executor costs a re-read and not
    the work behind them. What was shuffled for it is deleted at once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    with shuffles_deleted(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _made[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` returned, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_made.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def dealt(df: DataFrame) -> DataFrame:
    """Spread rows by all of their columns.

    A join then has to shuffle this side by its key, next to the other side,
    which is what lets adaptive execution split a partition with a hot key.
    """
    return df.repartition(*df.columns)
