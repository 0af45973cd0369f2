"""Exact, reproducible splits and samples ordered by a seeded digest.

Rows are ordered by the hex MD5 of ``'<seed>:<key>'``.  A global sort would
put every row through one ordering; instead rows are bucketed by a digest
prefix (prefix order is digest order), the buckets are counted, their
starting offsets are a running sum over at most 16^L bucket counts, and
``row_number`` runs within each bucket only.  MD5 spreads rows evenly, so
buckets are balanced and none is hot.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Aim for at most this many rows per bucket; at most 16^5 buckets.
ROWS_PER_BUCKET = 2_000_000
MAX_PREFIX = 5


def digest(key: str, seed: int | str) -> F.Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def prefix_length(n: int) -> int:
    """Digest prefix length giving buckets of at most ROWS_PER_BUCKET rows."""
    if n <= ROWS_PER_BUCKET:
        return 1
    return min(MAX_PREFIX, max(1, math.ceil(math.log(n / ROWS_PER_BUCKET, 16))))


def digest_positions(df: DataFrame, key: str, seed: int | str = 42) -> tuple[DataFrame, int]:
    """Add ``pos``: 0-based place in digest order (ties by smaller key); also return n.

    ``key`` must be unique.
    """
    n = df.count()
    L = prefix_length(n)
    with_d = df.withColumn("_d", digest(key, seed)).withColumn("_b", F.substring("_d", 1, L))
    counts = with_d.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    # At most 16^L rows, so the running sum and the broadcast are bounded.
    offsets = counts.select("_b", (F.sum("_c").over(Window.orderBy("_b")) - F.col("_c")).alias("_off"))
    within = Window.partitionBy("_b").orderBy("_d", key)
    out = (with_d.join(F.broadcast(offsets), "_b")
           .withColumn("pos", F.col("_off") + F.row_number().over(within) - 1)
           .drop("_b", "_off"))
    return out, n


def train_test_split(df: DataFrame, key: str, seed: int | str = 42,
                     fraction: float = 0.75) -> DataFrame:
    """Add ``split`` and ``pos``: the first floor(fraction * n) rows in digest order train.

    The result depends only on the keys and the seed, never on partitioning.
    """
    positioned, n = digest_positions(df, key, seed)
    cut = math.floor(fraction * n)
    return positioned.withColumn("split", F.when(F.col("pos") < cut, "train").otherwise("test")).drop("_d")


def first_in_order(df: DataFrame, n: int | None, order: str = "pos") -> DataFrame:
    """The first ``n`` rows by ``order`` (all when ``n`` is None), ranked from 1.

    ``order`` holds different whole numbers from 0.  A limit is a distributed
    top-n (each task keeps n rows); without one, rows are numbered within
    stretches of ``order`` and the stretches' sizes are added up.
    """
    if n is not None:
        head = df.orderBy(order).limit(n)
        return head.withColumn("rank", F.row_number().over(Window.orderBy(order)).cast("int"))
    placed = df.withColumn("_b", F.floor(F.col(order) / ROWS_PER_BUCKET))
    counts = placed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_b", (F.sum("_c").over(Window.orderBy("_b")) - F.col("_c")).alias("_off"))
    within = Window.partitionBy("_b").orderBy(order)
    return (placed.join(F.broadcast(offsets), "_b")
            .withColumn("rank", F.col("_off") + F.row_number().over(within)).drop("_b", "_off"))
