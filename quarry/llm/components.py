"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node of edges ``a``, ``b`` (long).

    Alternates two steps that hang each node's neighbours under the smallest of
    them, until every component is a star.  Nodes with many edges are joined,
    never gathered.
    """
    ordered = lambda df: df.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    at, seen = stored(ordered(edges.filter("a is not null and b is not null"))), None
    while True:
        both = at.unionByName(at.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.min("a")).alias("m"))
        large = ordered(both.filter("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        at = stored(ordered(large.join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                             .unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))))
        now = at.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return at.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                at.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now
