"""Line-oriented text formats read and written by the jobs.

Readers declare their layout (``read.text`` plus column expressions, never
inferred types) and keep a line's position as ``line_no`` from the file
path, the split offset and the row's place in its split, which reproduces
line order across the splits of a file.  Writers emit one record per line;
Spark writes one part file per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.bayes import CLASSES, NaiveBayesModel


def _with_line_order(df: DataFrame) -> DataFrame:
    order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                     F.monotonically_increasing_id())
    return df.withColumn("line_order", order)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_order, value``: every line of the text files under ``path``."""
    return _with_line_order(spark.read.text(path)).select("line_order", "value")


def read_matrix_text(spark: SparkSession, path: str, matrix: str) -> DataFrame:
    """``line_id, matrix, line`` from a text file of ``row,col,value`` lines.

    ``line_id`` numbers lines consistently within one read; parse with
    :func:`quarry.operators.matrix.parse_matrix_lines`.
    """
    return (read_lines(spark, path)
            .select(F.xxhash64(F.col("line_order")).alias("line_id"), F.lit(matrix).alias("matrix"),
                    F.col("value").alias("line")))


def write_matrix(cells: DataFrame, path: str) -> None:
    """Write cells as ``i,j<TAB>v`` lines, unordered."""
    cells.select(F.format_string("%d,%d\t%d", "i", "j", "v").alias("value")) \
        .write.mode("overwrite").text(path)


def read_matrix_output(spark: SparkSession, path: str) -> DataFrame:
    """Read ``i,j<TAB>v`` lines back into ``i, j, v``."""
    parts = F.split(F.col("value"), "[,\t]")
    return spark.read.text(path).select(parts[0].cast("long").alias("i"), parts[1].cast("long").alias("j"),
                                        parts[2].cast("long").alias("v"))


def read_basket_text(spark: SparkSession, path: str) -> DataFrame:
    """``basket_id, line`` from a text file with one basket per line."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("basket_id"),
                                        F.col("value").alias("line"))


def write_itemsets(itemsets: DataFrame, path: str) -> None:
    """Write one itemset per line, items comma-joined, without counts."""
    itemsets.select(F.array_join("items", ",").alias("value")).write.mode("overwrite").text(path)


def read_itemsets(spark: SparkSession, path: str) -> DataFrame:
    """Read itemset lines back into sorted ``items`` arrays."""
    return spark.read.text(path).select(
        F.array_sort(F.split("value", ",").cast("array<bigint>")).alias("items"))


# Characters that would break a one-record-per-line file.
LINE_BREAKS = "[\r\n]"


def write_reviews(reviews: DataFrame, path: str, id_width: int = 20) -> None:
    """Write ``review_id`` padded to ``id_width``, one space, then the text.

    Line breaks inside a text become spaces, which tokenizes identically.  An
    id longer than ``id_width`` raises an error, as cutting it could make two
    reviews one.
    """
    fits = F.when(F.length("review_id") > id_width, F.raise_error(F.concat(F.lit("review id too long: "), "review_id")))
    text = F.regexp_replace(F.coalesce("text", F.lit("")), LINE_BREAKS, " ")
    reviews.select(F.concat(F.coalesce(fits.cast("string"), F.rpad("review_id", id_width, " ")), F.lit(" "), text).alias("value")) \
        .write.mode("overwrite").text(path)


def read_reviews(spark: SparkSession, path: str, id_width: int = 20) -> DataFrame:
    """Fixed-width review lines: characters 1-20 are the id, text starts at 22."""
    return read_lines(spark, path).select(
        F.rtrim(F.substring("value", 1, id_width)).alias("review_id"),
        F.substring("value", id_width + 2, 1 << 30).alias("text"), "line_order")


def read_label_lines(spark: SparkSession, path: str) -> DataFrame:
    """Label lines ``id veracity sentiment``; ``n_fields`` flags lines of another shape.

    Lines must hold exactly three whitespace-separated fields; filter
    ``n_fields != 3`` to report the others.
    """
    f = F.regexp_extract_all(F.col("value"), F.lit(r"\S+"), 0)
    return read_lines(spark, path).select(
        "line_order", F.size(f).alias("n_fields"), F.get(f, 0).alias("review_id"),
        F.get(f, 1).alias("veracity"), F.get(f, 2).alias("sentiment"))


def write_labels(labels: DataFrame, path: str) -> None:
    """Write ``id veracity sentiment`` lines (predictions or labels)."""
    labels.select(F.concat_ws(" ", "review_id", "veracity", "sentiment").alias("value")) \
        .write.mode("overwrite").text(path)


MODEL_COLUMNS = [f"p_{c}" for _, c in CLASSES]


def write_model(rows: DataFrame, path: str) -> None:
    """Write a model in its text layout: the priors line first, then one line per token.

    ``rows`` is the layout of :func:`quarry.plans.reviews.model_rows`.  The
    single priors row is placed in the first part file by putting it in the
    first partition of the union; token lines keep their own partitions.
    """
    as_text = [F.col(c).cast("string") for c in MODEL_COLUMNS]
    priors = rows.filter(F.col("token").isNull()).select(F.concat_ws(" ", *as_text).alias("value"))
    tokens = rows.filter(F.col("token").isNotNull()).select(
        F.concat_ws(" ", F.col("token"), *as_text).alias("value"))
    priors.coalesce(1).union(tokens).write.mode("overwrite").text(path)


def read_model(spark: SparkSession, path: str) -> NaiveBayesModel:
    """Read a model file: lines of four fields are priors, of five a token."""
    parts = F.split(F.col("value"), " ")
    lines = spark.read.text(path).select(parts.alias("f"), F.size(parts).alias("n"))
    prior_row = lines.filter(F.col("n") == 4).first()
    priors = {c: float(prior_row["f"][k]) for k, (_, c) in enumerate(CLASSES)}
    likelihoods = lines.filter(F.col("n") == 5).select(
        F.col("f")[0].alias("token"),
        *[F.col("f")[k + 1].cast("double").alias(f"lp_{c}") for k, (_, c) in enumerate(CLASSES)])
    return NaiveBayesModel(priors, likelihoods)
