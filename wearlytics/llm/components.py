"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.store import dealt, written


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has two columns of one type, in any direction and order;
    repeated links, links of a node to itself and links with a null count for
    nothing.  Nodes without a link to another have no row.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then itself and its smaller neighbours to
    the smallest one.  Chains shrink by halves, and a hub with very many
    links is summed before each shuffle and split by adaptive execution.
    """
    a, b = links.columns
    edges = _distinct(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                      .where(F.col(a).isNotNull() & F.col(b).isNotNull()))
    edges = written(edges, "links")
    seen = _mark(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = dealt(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = written(_distinct(large), "links")
        low = dealt(large.groupBy("u").agg(F.min("v").alias("m")))
        small = (large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))))
        edges = written(_distinct(small), "links")
        now = _mark(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("u <> v").distinct()


def _mark(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    return tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
