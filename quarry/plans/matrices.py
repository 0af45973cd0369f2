"""Sparse matrix jobs over raw ``row,col,value`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import matrix as M
from quarry.session import input_signature, job_folder, path_exists, table_path
from quarry.sources.tables import read_table

# B is shipped whole to every task only while it has at most this many cells.
BROADCAST_CELLS = 2_000_000


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matrix line with its parse: ``i, j, v`` or a reason it failed."""
    return M.parse_matrix_lines(read_table(spark, data_dir, "matrix_lines"))


def matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed cell per valid line; repeated coordinates stay separate rows."""
    return M.valid_cells(parsed_lines(spark, data_dir)).select("line_id", "matrix", "i", "j", "v")


def matrix_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that does not parse, with the raw text and the reason."""
    return M.invalid_lines(parsed_lines(spark, data_dir)).select("line_id", "matrix", "line", "reason")


def matrix_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cell per matrix and coordinate, summing repeated entries."""
    return M.canonical(matrix_cells(spark, data_dir), by=("matrix",)).select("matrix", "i", "j", "v")


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, bool]:
    cells = matrix_cells(spark, data_dir)
    a = cells.filter(F.col("matrix") == "A")
    b = cells.filter(F.col("matrix") == "B")
    return a, b, b.count() <= BROADCAST_CELLS


def matrix_partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of an A cell and a B cell sharing the inner index, with its product."""
    a, b, small_b = _sides(spark, data_dir)
    return M.partial_products(a, b, broadcast_b=small_b, keep_ids="line_id") \
        .select("a_line_id", "b_line_id", "i", "k", "j", "v")


def sparse_matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product A·B of the valid lines: one row per cell with at least one pair."""
    a, b, small_b = _sides(spark, data_dir)
    return M.matmul(a, b, broadcast_b=small_b)


def staged_matmul(spark: SparkSession, a: DataFrame, b: DataFrame, folder: str,
                  broadcast_b: bool = False) -> DataFrame:
    """Two-phase product through an intermediate folder, resumable after a stop.

    Phase one writes every partial product ``(i, j, v)`` to
    ``<folder>/partials``; phase two reads only that folder and writes the
    summed cells to ``<folder>/product``.  A phase counts as done when its
    output carries Spark's ``_SUCCESS`` marker, so a rerun skips finished
    phases and redoes an interrupted one from scratch (overwrite).
    """
    partials, product = f"{folder}/partials", f"{folder}/product"
    if not path_exists(spark, f"{partials}/_SUCCESS"):
        (M.partial_products(a, b, broadcast_b).select("i", "j", "v")
         .write.mode("overwrite").parquet(partials))
    if not path_exists(spark, f"{product}/_SUCCESS"):
        M.sum_cells(spark.read.parquet(partials)).write.mode("overwrite").parquet(product)
    return spark.read.parquet(product)


def sparse_matmul_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same product as :func:`sparse_matmul`, in two phases with partials on disk.

    The intermediate folder lives under the session's shared checkpoint
    folder and is keyed by the input files, so a rerun over the same input
    resumes at the first unfinished phase.
    """
    src = table_path(data_dir, "matrix_lines")
    folder = job_folder(spark, "matmul_staged", input_signature(spark, src))
    a, b, small_b = _sides(spark, data_dir)
    return staged_matmul(spark, a, b, folder, broadcast_b=small_b)
