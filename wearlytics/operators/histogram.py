"""Equal-width N-dimensional histograms and vector extrema.

For dimension k with limits [lo, hi] and n bins, delta = max(1e-8 + hi - lo,
1e-6) and i_k = floor((x_k - lo) / delta * n), negative values giving 0.
The flat bin is sum(i_k * n^(d-1-k)), dimension 0 most significant; a row
counts when flat < n^d, so an overflow in a minor dimension spills into the
next bin of the major one.  Rows with a null or NaN value are dropped.
A dimension without limits takes the data's min and max, as scalar
subqueries that Spark evaluates once (merged into one aggregate pass).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH_EPSILON = 1e-8
MIN_WIDTH = 1e-6


def _bounds(df: DataFrame, dims: list[str], limits) -> DataFrame:
    """One row with _lo<k>, _hi<k> per dimension."""
    limits = list(limits or [None] * len(dims))
    aggs = []
    for k, (d, lim) in enumerate(zip(dims, limits)):
        if lim is None:
            aggs += [F.min(d).cast("double").alias(f"_lo{k}"),
                     F.max(d).cast("double").alias(f"_hi{k}")]
        else:
            aggs += [F.lit(float(lim[0])).alias(f"_lo{k}"),
                     F.lit(float(lim[1])).alias(f"_hi{k}")]
    return df.agg(*aggs)


def _is_clean(dims: list[str]) -> Column:
    ok = F.lit(True)
    for d in dims:
        ok = ok & F.col(d).isNotNull() & ~F.isnan(F.col(d).cast("double"))
    return ok


def _clean(df: DataFrame, dims: list[str]) -> DataFrame:
    return df.where(_is_clean(dims))


def flat_bin(df: DataFrame, dims: list[str], n: int = 10, limits=None) -> Column:
    """The flat bin index of a row; null when a value is null or NaN or the
    row falls past the last bin."""
    d = len(dims)
    total = n ** d
    clean = _clean(df, dims)
    limits = list(limits or [None] * d)
    lo, hi = [], []
    for dim, lim in zip(dims, limits):
        if lim is None:
            lo.append(clean.select(F.min(dim).cast("double")).scalar())
            hi.append(clean.select(F.max(dim).cast("double")).scalar())
        else:
            lo.append(F.lit(float(lim[0])))
            hi.append(F.lit(float(lim[1])))
    flat = F.lit(0).cast("bigint")
    for k, dim in enumerate(dims):
        delta = F.greatest(F.lit(WIDTH_EPSILON) + hi[k] - lo[k], F.lit(MIN_WIDTH))
        ratio = (F.col(dim).cast("double") - lo[k]) / delta * n
        idx = F.floor(F.greatest(F.least(ratio, F.lit(float(total))), F.lit(0.0)))
        flat = flat + idx * (n ** (d - 1 - k))
    return F.when(_is_clean(dims) & (flat < total), flat.cast("int"))


def with_bin(df: DataFrame, dims: list[str], n: int = 10, limits=None,
             out: str = "bin") -> DataFrame:
    """Add the flat bin index; rows outside the n^d bins are dropped."""
    return df.withColumn(out, flat_bin(df, dims, n, limits)).where(F.col(out).isNotNull())


def nd_histogram(df: DataFrame, dims: list[str], n: int = 10, limits=None,
                 by: list[str] | None = None, dense: bool | None = None) -> DataFrame:
    """Counts per flat bin (and per ``by`` group).

    Without groups the result is dense (every bin 0..n^d-1, empty ones 0);
    with groups it is sparse unless ``dense`` is set.

    Rows without a bin are counted as nothing rather than filtered out: a
    row filter here would be pushed below the readers' de-duplication and
    evaluate the whole feature computation twice per row.
    """
    by = by or []
    rows = df.select(*by, *dims)
    counts = (rows.select(*by, flat_bin(rows, dims, n, limits).alias("bin"))
              .groupBy(*by, "bin").agg(F.count("bin").alias("count"))
              .where(F.col("count") > 0))
    dense = (not by) if dense is None else dense
    if not dense:
        return counts
    total = n ** len(dims)
    if by:
        # Every group gets its n^d bins, generated next to the group's key.
        bins = counts.select(*by).distinct().withColumn(
            "bin", F.explode(F.sequence(F.lit(0), F.lit(total - 1))))
    else:
        spark = df.sparkSession
        bins = spark.range(total).select(F.col("id").cast("int").alias("bin"))
    return (bins.join(counts, [*by, "bin"], "left")
            .select(*by, "bin", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def histogram_borders(df: DataFrame, dims: list[str], n: int = 10, limits=None) -> DataFrame:
    """n+1 equally spaced edges lo + k*(hi-lo)/n per dimension."""
    bounds = _bounds(_clean(df, dims), dims, limits)
    rows = [F.struct(F.lit(k).alias("dim"), F.col(f"_lo{k}").alias("lo"),
                     F.col(f"_hi{k}").alias("hi")) for k in range(len(dims))]
    return (bounds.select(F.explode(F.array(*rows)).alias("_d"))
            .select(F.col("_d.dim").cast("int").alias("dim"), F.lit(n).alias("n"),
                    F.transform(F.sequence(F.lit(0), F.lit(n)),
                                lambda k: F.col("_d.lo") + k * (F.col("_d.hi") - F.col("_d.lo")) / n)
                    .alias("edges")))


def histogram_matrix(hist: DataFrame, n: int = 10) -> DataFrame:
    """A dense 2-D histogram as rows r = bin div n with columns c0..c(n-1)."""
    cells = hist.select((F.col("bin") / n).cast("int").alias("r"),
                        (F.col("bin") % n).cast("int").alias("c"), "count")
    wide = cells.groupBy("r").pivot("c", list(range(n))).agg(F.first("count"))
    return wide.select("r", *[F.coalesce(F.col(str(c)), F.lit(0)).cast("bigint").alias(f"c{c}")
                              for c in range(n)])


def extrema(df: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """Per group and column: min, max and mean over non-null, non-NaN values.

    Aggregates run per group first (partial aggregation), then the small
    result is unpivoted to one row per (group, column).
    """
    aggs = []
    for c in columns:
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 F.avg(v).alias(f"{c}__mean")]
    wide = df.groupBy(*by).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__min").alias("min_value"),
                              F.col(f"{c}__max").alias("max_value"),
                              F.col(f"{c}__mean").alias("mean_value")) for c in columns])
    return wide.select(*by, F.inline(rows))

