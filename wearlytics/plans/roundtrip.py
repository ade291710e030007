"""Write-and-read-back jobs for the Parquet and CSV sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearlytics.plans import inputs
from wearlytics.plans.raw import unpack_arrays
from wearlytics.session import fresh_dir
from wearlytics.sinks.files import read_flat_raw_csv, write_headerless_csv, write_parquet
from wearlytics.sources.lines import SCORE_COLUMNS
from pyspark.sql import functions as F


def roundtrip_parquet(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed score table as Parquet to a fresh folder, read it back."""
    out_dir = out_dir or fresh_dir(spark, "roundtrip_parquet")
    write_parquet(inputs.scores(spark, root).select(*SCORE_COLUMNS), out_dir)
    return spark.read.parquet(out_dir).select(*SCORE_COLUMNS)


def roundtrip_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write flat raw rows as headerless CSV (ts as epoch ms), read back."""
    out_dir = out_dir or fresh_dir(spark, "roundtrip_csv")
    flat = unpack_arrays(spark, root)
    cols = [c for c in flat.columns if c != "ts"]
    write_headerless_csv(flat.select(*cols, F.unix_millis("ts").alias("t")), out_dir)
    back = read_flat_raw_csv(spark, out_dir)
    return back.select("path", "line_no", "l1", "r1", "x", "y", "z", "v", "ts")
