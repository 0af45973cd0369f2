"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.bayes import drop_unknown
from quarry.session import shared_root, stored, table_path

#: Separators of words: space and the control characters 0x09 to 0x0D.
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def wrapped(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one struct ``row``, so that its columns clash with no name used beside them."""
    return docs.select(F.struct("*").alias("row"))


def known(rows: DataFrame, column: str, among: DataFrame) -> DataFrame:
    """Nearly only those rows whose ``column`` is in the one column of ``among``, picked before any shuffle."""
    return drop_unknown(rows.withColumnRenamed(column, "token"), among.toDF("token")).withColumnRenamed("token", column)


def settled(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there.

    A lost executor then costs a reread, not the work behind these rows.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def by_slices(texts: pa.Array, of: Callable[[pa.Array], np.ndarray], limit: int = 4 << 20) -> np.ndarray:
    """Apply ``of`` to runs of about ``limit`` bytes, so that temporaries stay small."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    out, at = [], 0
    while at < len(texts):
        to = max(at + 1, int(ends.searchsorted((ends[at - 1] if at else 0) + limit, side="right")))
        out.append(of(texts.slice(at, to - at)))
        at = to
    return np.concatenate(out) if out else of(texts)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = pc.cumulative_sum(pc.binary_length(batch.column(column)).cast(pa.int64()).fill_null(0)).to_numpy()
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(ends.searchsorted(before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to
