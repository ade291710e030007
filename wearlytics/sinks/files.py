"""Parquet and CSV sinks and their exact read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> str:
    """Write Parquet (column statistics are written by default)."""
    writer = df.write.mode(mode).option("parquet.enable.statistics", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_headerless_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write CSV without a header; nulls as empty cells."""
    (df.write.mode(mode).option("header", "false").option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return path


def flat_raw_schema(width: int = 18) -> StructType:
    """Schema of the flat raw CSV: path, line_no, l1..ln, r1..rn, x, y, z,
    alpha, beta, gamma, v, t (epoch ms)."""
    fields = [StructField("path", StringType()), StructField("line_no", IntegerType())]
    fields += [StructField(f"l{i + 1}", IntegerType()) for i in range(width)]
    fields += [StructField(f"r{i + 1}", IntegerType()) for i in range(width)]
    fields += [StructField(a, IntegerType()) for a in ["x", "y", "z", "alpha", "beta", "gamma", "v"]]
    fields += [StructField("t", LongType())]
    return StructType(fields)


def read_flat_raw_csv(spark: SparkSession, path: str, width: int = 18) -> DataFrame:
    """Read the flat raw CSV with its fixed schema; ts from epoch ms."""
    df = (spark.read.schema(flat_raw_schema(width)).option("header", "false")
          .option("mode", "PERMISSIVE").csv(path))
    return df.withColumn("ts", F.timestamp_millis("t")).drop("t")


def write_text_lines(df: DataFrame, path: str, header: str, column: str = "line",
                     mode: str = "errorifexists") -> str:
    """Write one text column as plain lines, each output file starting with
    ``header``.

    Uses the CSV writer with a single column named by the header, quoting
    and whitespace trimming off and a separator that text lines do not use,
    so every line is written exactly as it is.  Each part file carries the
    header, as Spark's CSV output does, so files can be read one by one.
    """
    (df.select(F.col(column).alias(header)).write.mode(mode)
     .option("header", "true").option("sep", "\u0001").option("quote", "\u0000")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", "").csv(path))
    return path
