"""Basket feed as a stream: running basket counts per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import baskets as B
from quarry.session import input_signature, job_folder, table_path
from quarry.sources.tables import BASKET_LINES
from quarry.streaming.common import read_batches, read_stream, run_available, use_rocksdb, write_batch


def product_count_stream(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> None:
    """Stream basket lines; per batch, write product counts and quarantined lines.

    A basket_id already seen is ignored (state store).  Counts are written
    per batch and summed on read, so each task only ever holds one batch.
    """
    use_rocksdb(spark)
    lines = read_stream(spark, source, BASKET_LINES, max_files).dropDuplicates(["basket_id"])
    parsed = B.parse_basket_lines(lines)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counts = (B.item_occurrences(batch.filter(F.col("status") == "valid")).groupBy("item")
                  .agg(F.count(F.lit(1)).alias("n")))
        write_batch(counts, f"{folder}/counts", batch_id)
        write_batch(batch.filter(F.col("status") == "invalid").select("basket_id", "store_id", "line"),
                    f"{folder}/quarantine", batch_id)
        batch.unpersist()

    run_available(parsed, sink, f"{folder}/checkpoint")


def product_count_results(spark: SparkSession, folder: str) -> DataFrame:
    """``item, n``: baskets per product over every batch so far."""
    parts = read_batches(spark, f"{folder}/counts", "item bigint, n bigint, batch int")
    return parts.groupBy("item").agg(F.sum("n").cast("long").alias("n"))


def basket_stream_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets per product after streaming the whole basket table."""
    src = table_path(data_dir, "basket_lines")
    folder = job_folder(spark, "basket_stream_counts", input_signature(spark, src))
    product_count_stream(spark, src, folder)
    return product_count_results(spark, folder)
