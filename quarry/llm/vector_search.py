"""Nearest neighbours by inner product.

Queries and rows are dealt into blocks.  Each block of queries meets each block of
rows in a task of its own, as one matrix product, and the best of all blocks stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table, settled


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)


def search(vectors: DataFrame, is_query: Column, k: int = 20, block_rows: int = 10_000) -> DataFrame:
    """The ``k`` nearest rows, or all if there are fewer, for each query row, by inner product.

    ``vectors`` has ``vec_id`` (taken as unique; of a repeated id any one row
    counts) and ``embedding``, an array of numbers.  Vectors that are null,
    empty, zero or hold null or non-finite components take no part, nor do
    those of another width than most.  Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    usable = (vectors.select(F.col("vec_id").cast("long"), values.alias("embedding"), is_query.alias("asks"))
              .filter(F.col("vec_id").isNotNull() & sound).dropDuplicates(["vec_id"]))
    usual = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = settled(usable.filter(F.size("embedding") == usual["width"]))
    rows, asks = usable.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = (max(1, -(-n // block_rows)) for n in (rows, asks))
    dealt = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = usable.select("vec_id", "embedding", dealt(row_blocks).alias("row_block"), each(query_blocks).alias("query_block"))
    asked = usable.filter("asks").select("vec_id", "embedding", each(row_blocks).alias("row_block"), dealt(query_blocks).alias("query_block"))

    def best(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and rows.num_rows:
            ids, matrix = np.asarray(rows["vec_id"]), _matrix(rows["embedding"].combine_chunks())
            order = np.argsort(ids)
            ids, matrix = ids[order], matrix[order]
            own, asks = np.asarray(queries["vec_id"]), _matrix(queries["embedding"].combine_chunks())
            for i in range(0, len(own), 256):
                scores = asks[i: i + 256] @ matrix.T
                scores[own[i: i + 256, None] == ids] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                rows_at = np.repeat(np.arange(len(top)), top.shape[1])
                keep = scores[rows_at, top.ravel()] > -np.inf
                # The product of two rows alone does not depend on what else is in the block.
                exact = np.array([np.dot(a, b) for a, b in zip(asks[i + rows_at[keep]], matrix[top.ravel()[keep]])])
                found.append((own[i + rows_at[keep]], ids[top.ravel()[keep]], exact))
        q, v, s = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.float64())})

    key = ["row_block", "query_block"]
    pairs = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(best, "query_id long, vec_id long, score double")
    ranked = pairs.groupBy("query_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.below")).alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
