"""Histogram jobs over score rows (score against posture)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearlytics.operators import histogram as H
from wearlytics.plans import inputs

# Score in [0, 100] against posture in [-20, 40] degrees, 10 bins each.
SCORE_POSTURE_DIMS = ["score", "posture"]
SCORE_POSTURE_LIMITS = [(0.0, 100.0), (-20.0, 40.0)]
BINS = 10


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return inputs.scores(spark, root, valid_folders_only=False).select(*SCORE_POSTURE_DIMS)


def hist_nd(spark: SparkSession, root: str, n: int = BINS,
            limits=tuple(SCORE_POSTURE_LIMITS)) -> DataFrame:
    return H.nd_histogram(_rows(spark, root), SCORE_POSTURE_DIMS, n, list(limits))


def hist_borders(spark: SparkSession, root: str, n: int = BINS,
                 limits=tuple(SCORE_POSTURE_LIMITS)) -> DataFrame:
    return H.histogram_borders(_rows(spark, root), SCORE_POSTURE_DIMS, n, list(limits))


def hist_matrix(spark: SparkSession, root: str, n: int = BINS,
                limits=tuple(SCORE_POSTURE_LIMITS)) -> DataFrame:
    return H.histogram_matrix(hist_nd(spark, root, n, limits), n)


# Reference SQL (DuckDB) of the histogram jobs.
_BINNED = "WITH " + inputs.SCORE_ROWS_SQL + """, clean AS (
  SELECT score AS x0, posture AS x1 FROM all_scores
  WHERE score IS NOT NULL AND posture IS NOT NULL AND NOT isnan(score) AND NOT isnan(posture)),
binned AS (
  SELECT greatest(floor((x0 - 0.0) / greatest(1e-8 + 100.0 - 0.0, 1e-6) * 10), 0) * 10
       + greatest(floor((x1 - -20.0) / greatest(1e-8 + 40.0 - -20.0, 1e-6) * 10), 0) AS bin
  FROM clean),
hist AS (
  SELECT CAST(r.range AS INTEGER) AS bin, count(b.bin) AS count
  FROM range(100) r LEFT JOIN binned b ON b.bin = r.range GROUP BY r.range)
"""

HIST_ND_SQL = _BINNED + "SELECT bin, count FROM hist"

HIST_MATRIX_SQL = _BINNED + "SELECT bin // 10 AS r, " + ", ".join(
    f"sum(count) FILTER (WHERE bin % 10 = {c}) AS c{c}" for c in range(10)) \
    + " FROM hist GROUP BY r"

HIST_BORDERS_SQL = """SELECT 0 AS dim, 10 AS n,
  list_transform(range(11), lambda k: 0.0 + k * (100.0 - 0.0) / 10) AS edges
UNION ALL SELECT 1, 10, list_transform(range(11), lambda k: -20.0 + k * (40.0 - -20.0) / 10)"""
