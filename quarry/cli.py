"""Command-line entry points: ``python -m quarry <command> ...``.

Each command reads its inputs with declared layouts, runs one job on Spark
and writes its outputs; rows that cannot be parsed are written to a
quarantine folder beside the output instead of failing the run.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import baskets as B
from quarry.operators import bayes as NB
from quarry.operators import itemsets as I
from quarry.operators import matrix as M
from quarry.operators import trips as T
from quarry.plans import trips as trip_plans
from quarry.session import build_session, ensure_checkpoint_dir
from quarry.sources import tables, text


def _lines(spark: SparkSession, path: str, fmt: str, schema, text_reader) -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return text_reader(spark, path)


def itemsets(spark: SparkSession, args) -> None:
    """Frequent itemsets of basket lines at a support ratio."""
    raw = _lines(spark, args.input, args.format, tables.BASKET_LINES, text.read_basket_text)
    # Only a table of deliveries can repeat a basket; each line of a text file is one.
    parsed = B.parse_basket_lines(B.distinct_baskets(raw) if args.format == "parquet" else raw).persist()
    parsed.filter(F.col("status") == "invalid").drop("items", "status") \
        .write.mode("overwrite").parquet(f"{args.output}/quarantine")
    valid = parsed.filter(F.col("status") == "valid").select("basket_id", "items")
    text.write_itemsets(I.frequent_itemsets(valid, args.support, method=args.method),
                        f"{args.output}/itemsets")


def matmul(spark: SparkSession, args) -> None:
    """Product of two matrices given as ``row,col,value`` text files."""
    lines = text.read_matrix_text(spark, args.a, "A").unionByName(text.read_matrix_text(spark, args.b, "B"))
    parsed = M.parse_matrix_lines(lines).persist()
    M.invalid_lines(parsed).write.mode("overwrite").parquet(f"{args.output}/quarantine")
    cells = M.valid_cells(parsed)
    product = M.matmul(cells.filter(F.col("matrix") == "A"), cells.filter(F.col("matrix") == "B"))
    text.write_matrix(product, f"{args.output}/product")


def nb_train(spark: SparkSession, args) -> None:
    """Train the two-headed model from a review text file and a label file."""
    from quarry.plans.reviews import model_rows

    reviews = text.read_reviews(spark, args.text)
    labels = text.read_label_lines(spark, args.labels)
    labels.filter(F.col("n_fields") != 3).write.mode("overwrite").parquet(f"{args.output}/bad_label_lines")
    label_lines = NB.binarize_labels(labels.filter(F.col("n_fields") == 3))
    current = NB.keep_last(reviews, "review_id", "line_order")
    latest = NB.keep_last(label_lines.select("review_id", "veracity", "sentiment", "line_order"),
                          "review_id", "line_order")
    training = current.join(latest.select("review_id", "veracity", "sentiment"), "review_id")
    model = NB.train(training, label_lines)
    text.write_model(model_rows(model), f"{args.output}/model")


def nb_classify(spark: SparkSession, args) -> None:
    """Label every review of a text file with a saved model."""
    model = text.read_model(spark, args.model)
    current = NB.keep_last(text.read_reviews(spark, args.text), "review_id", "line_order")
    pred = NB.classify(current.select("review_id", "text"), model, lowercase=args.lowercase)
    text.write_labels(pred, args.output)


def trips_load(spark: SparkSession, args) -> None:
    """Typed, duplicate-free trips written as a table partitioned by pickup date."""
    trips = T.typed_trips(spark.read.schema(tables.TRIPS).parquet(args.input))
    write_typed(trips, args.output)


def write_typed(trips: DataFrame, path: str) -> None:
    """Write typed trips partitioned by pickup date (one folder per day)."""
    (trips.withColumn("pickup_date", F.to_date("pickup_ts"))
     .repartition("pickup_date").write.mode("overwrite").partitionBy("pickup_date").parquet(path))


def trips_clean(spark: SparkSession, args) -> None:
    """Cleaned trips, plus removed trips with the rules or fences that removed them."""
    typed = T.typed_trips(spark.read.schema(tables.TRIPS).parquet(args.input)).persist()
    valid = T.drop_invalid(typed).persist()
    fences = trip_plans.fences_of(valid)
    T.drop_outliers(valid, fences).write.mode("overwrite").parquet(f"{args.output}/clean")
    by_rule = T.invalid_only(typed).select("trip_id", F.lit("rules").alias("stage"),
                                           T.broken_rules().alias("reasons"))
    by_fence = (valid.select("trip_id", F.lit("fences").alias("stage"), T.outlier_columns(fences).alias("reasons"))
                .filter(F.size("reasons") > 0))
    by_rule.write.mode("overwrite").parquet(f"{args.output}/quarantine")
    by_rule.unionByName(by_fence).write.mode("overwrite").parquet(f"{args.output}/removed")


def trips_report(spark: SparkSession, args) -> None:
    """The whole analysis of a trip CSV: cleaned trips, figures, distance histogram and the tip model's fit."""
    from quarry.operators import stats
    from quarry.plans import report, tipmodel

    clean, figures = report.analyse_file(spark, args.input, dict(c.split("=", 1) for c in args.column))
    clean.write.mode("overwrite").parquet(f"{args.output}/clean")
    figures.write.mode("overwrite").parquet(f"{args.output}/figures")
    written = spark.read.parquet(f"{args.output}/clean")
    stats.histogram(written, "trip_distance", "0.1").write.mode("overwrite").parquet(f"{args.output}/distance_histogram")
    tipmodel.model_quality(tipmodel.split_clean(written)).write.mode("overwrite").parquet(f"{args.output}/tip_model")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry", description=__doc__)
    p.add_argument("--master", default=None, help="Spark master (default: the session's)")
    p.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints")
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("itemsets", help="frequent itemsets of basket lines")
    s.add_argument("input"), s.add_argument("support", type=float), s.add_argument("output")
    s.add_argument("--format", choices=["text", "parquet"], default="text")
    s.add_argument("--method", choices=["apriori", "son", "fpgrowth"], default="apriori",
                   help="one-pass level-wise mining, two-pass SON over chunks, or MLlib FP-growth")
    s.set_defaults(run=itemsets)

    s = sub.add_parser("matmul", help="sparse product of two text matrices")
    s.add_argument("a"), s.add_argument("b"), s.add_argument("output")
    s.set_defaults(run=matmul)

    s = sub.add_parser("nb-train", help="train the two-headed Naive Bayes model")
    s.add_argument("text"), s.add_argument("labels"), s.add_argument("output")
    s.set_defaults(run=nb_train)

    s = sub.add_parser("nb-classify", help="label reviews with a saved model")
    s.add_argument("text"), s.add_argument("model"), s.add_argument("output")
    s.add_argument("--lowercase", action="store_true")
    s.set_defaults(run=nb_classify)

    s = sub.add_parser("trips-load", help="typed trip table partitioned by pickup date")
    s.add_argument("input"), s.add_argument("output")
    s.set_defaults(run=trips_load)

    s = sub.add_parser("trips-clean", help="rule and fence cleaning with removed rows kept")
    s.add_argument("input"), s.add_argument("output")
    s.set_defaults(run=trips_clean)

    s = sub.add_parser("trips-report", help="clean, summarize and model the trips of a CSV file")
    s.add_argument("input"), s.add_argument("output")
    s.add_argument("--column", action="append", default=[], metavar="THEIRS=OURS",
                   help="a column of the file and its name in the trip table; repeat for each")
    s.set_defaults(run=trips_report)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(master=args.master) if args.master else build_session()
    if args.checkpoint_dir:
        ensure_checkpoint_dir(spark, args.checkpoint_dir)
    args.run(spark, args)
