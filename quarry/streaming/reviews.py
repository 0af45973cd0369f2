"""Review and label feeds as streams: classification upserts and live term counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import REVIEW_STOP_WORDS
from quarry.operators import bayes as NB
from quarry.plans import reviews as review_plans
from quarry.session import input_signature, job_folder, path_exists, table_path
from quarry.sources.tables import REVIEW_LABELS, REVIEWS, read_table
from quarry.streaming.common import read_batches, read_stream, run_available, write_batch

PREDICTIONS = "line_no bigint, review_id string, veracity string, sentiment string, batch int"


def _fixed_inputs(spark: SparkSession, data_dir: str, folder: str) -> tuple[NB.NaiveBayesModel, DataFrame]:
    # The model and the labelled ids are fixed for the life of the stream:
    # computed once, stored beside the checkpoint, and reused on restart.
    model_dir, ids_dir = f"{folder}/model", f"{folder}/labelled_ids"
    if not path_exists(spark, f"{model_dir}/likelihoods/_SUCCESS"):
        model = review_plans.train_model(spark, data_dir)
        spark.createDataFrame([(c, float(model.priors.get(c, 0.0))) for _, c in NB.CLASSES],
                              "label string, prior double").write.mode("overwrite").parquet(f"{model_dir}/priors")
        model.likelihoods.write.mode("overwrite").parquet(f"{model_dir}/likelihoods")
    if not path_exists(spark, f"{ids_dir}/_SUCCESS"):
        (read_table(spark, data_dir, "review_labels").select("review_id").distinct()
         .write.mode("overwrite").parquet(ids_dir))
    priors = {r["label"]: r["prior"] for r in spark.read.parquet(f"{model_dir}/priors").collect()}
    model = NB.NaiveBayesModel(priors, spark.read.parquet(f"{model_dir}/likelihoods"))
    return model, spark.read.parquet(ids_dir)


def classify_stream(spark: SparkSession, source: str, folder: str, model: NB.NaiveBayesModel,
                    labelled_ids: DataFrame, max_files: int | None = None) -> None:
    """Score each arriving unlabelled review line; write one prediction per line."""
    lines = read_stream(spark, source, REVIEWS, max_files).select("line_no", "review_id", "text")

    def sink(batch: DataFrame, batch_id: int) -> None:
        todo = batch.join(labelled_ids, "review_id", "left_anti").persist()
        # Lines are scored one by one (keyed by line_no): two versions of one
        # review in the same batch must not pool their tokens.
        decided = NB.classify(todo.select("line_no", "text"), model, key="line_no")
        out = todo.select("line_no", "review_id").join(decided, "line_no")
        write_batch(out, f"{folder}/predictions", batch_id)
        todo.unpersist()

    run_available(lines, sink, f"{folder}/checkpoint")


def current_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The upserted table: each review id's prediction from its latest line."""
    preds = read_batches(spark, f"{folder}/predictions", PREDICTIONS).drop("batch")
    return NB.keep_last(preds, "review_id", "line_no").select("review_id", "veracity", "sentiment")


def reviews_stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every unlabelled review after the whole review feed has streamed."""
    src = table_path(data_dir, "reviews")
    key = (input_signature(spark, src), input_signature(spark, table_path(data_dir, "review_labels")))
    folder = job_folder(spark, "reviews_stream_classify", *key)
    model, ids = _fixed_inputs(spark, data_dir, folder)
    classify_stream(spark, src, folder, model, ids)
    return current_predictions(spark, folder)


# --- live term counts -------------------------------------------------------

LINES = "review_id string, line_no bigint, kind string, text string, veracity string, sentiment string, batch int"


def _events(spark: SparkSession, reviews_src: str, labels_src: str, max_files: int | None) -> DataFrame:
    reviews = read_stream(spark, reviews_src, REVIEWS, max_files).select(
        "review_id", "line_no", F.lit("review").alias("kind"), F.coalesce("text", F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("veracity"), F.lit(None).cast("string").alias("sentiment"))
    labels = NB.binarize_labels(read_stream(spark, labels_src, REVIEW_LABELS, max_files)).select(
        "review_id", "line_no", F.lit("label").alias("kind"), F.lit(None).cast("string").alias("text"),
        "veracity", "sentiment")
    return reviews.unionByName(labels)


def _contributions(lines: DataFrame, batch_id: int) -> DataFrame:
    """``text``, labels and ``sign`` of what batch ``batch_id`` withdraws (-1) and adds (1).

    ``lines`` holds every line up to that batch of the ids that it names.  An id
    counts once it has both a text and labels.
    """
    def latest(name: str, which: Column) -> Column:
        line = lambda kind: F.when(which & (F.col("kind") == kind), F.col("line_no"))
        return F.struct(*[F.max_by(c, line(kind)).alias(c) for c, kind in (("text", "review"), ("veracity", "label"), ("sentiment", "label"))]).alias(name)

    known = lambda state: F.col(f"{state}.text").isNotNull() & F.col(f"{state}.veracity").isNotNull()
    side = lambda state, sign: F.when(known(state), F.struct(f"{state}.*", F.lit(sign).alias("sign")))
    return (lines.groupBy("review_id").agg(latest("before", F.col("batch") < batch_id), latest("after", F.lit(True)))
            .filter(~F.col("before").eqNullSafe(F.col("after")))
            .select(F.explode(F.array(side("before", -1), side("after", 1))).alias("side")).filter("side is not null").select("side.*"))


def term_count_stream(spark: SparkSession, reviews_src: str, labels_src: str, folder: str,
                      stop_words=REVIEW_STOP_WORDS, max_files: int | None = None) -> None:
    """Stream review and label lines; write per-batch signed count changes.

    Every batch's lines are kept.  When an id's latest text or latest labels
    change, the old contribution is withdrawn (negative deltas) and the new one
    added, so summing every delta gives the counts of the current texts under
    their current labels.  A batch looks up its ids among the earlier lines, and
    a replayed batch writes the same rows.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/lines", batch_id)
        lines = read_batches(spark, f"{folder}/lines", LINES).filter(F.col("batch") <= batch_id)
        new = lines.filter(F.col("batch") == batch_id)
        if batch_id:
            lines = lines.join(new.select("review_id"), "review_id", "left_semi")
        terms = (NB.token_rows(_contributions(lines, batch_id), ["veracity", "sentiment", "sign"], lowercase=True, stop_words=stop_words)
                 .groupBy("token", "veracity", "sentiment").agg(F.sum("sign").alias("delta")))
        # Every label line counts toward the priors.
        labels = new.filter("kind = 'label'").groupBy(F.lit(None).cast("string").alias("token"), "veracity", "sentiment").agg(F.count("*").alias("delta"))
        write_batch(terms.unionByName(labels), f"{folder}/deltas", batch_id)

    run_available(_events(spark, reviews_src, labels_src, max_files), sink, f"{folder}/checkpoint")


def _deltas(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/deltas",
                        "token string, veracity string, sentiment string, delta bigint, batch int")


def live_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``head, label, token, n`` of the current state; tokens at zero are absent."""
    d = _deltas(spark, folder).filter(F.col("token").isNotNull())
    per_head = [d.groupBy(F.lit(h).alias("head"), F.col(h).alias("label"), "token")
                .agg(F.sum("delta").alias("n")) for h in NB.HEADS]
    return per_head[0].unionByName(per_head[1]).filter(F.col("n") >= 1) \
        .select("head", "label", "token", F.col("n").cast("long"))


def live_class_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``head, label, lines``: label lines per class so far, the priors' numerators."""
    d = _deltas(spark, folder).filter(F.col("token").isNull())
    per_head = [d.groupBy(F.lit(h).alias("head"), F.col(h).alias("label"))
                .agg(F.sum("delta").cast("long").alias("lines")) for h in NB.HEADS]
    return per_head[0].unionByName(per_head[1])


def nb_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts kept current while review and label lines stream in."""
    r_src, l_src = table_path(data_dir, "reviews"), table_path(data_dir, "review_labels")
    folder = job_folder(spark, "nb_term_counts", input_signature(spark, r_src), input_signature(spark, l_src))
    term_count_stream(spark, r_src, l_src, folder)
    return live_term_counts(spark, folder)


def nb_class_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label lines per class kept by the live term-count stream (the priors' numerators)."""
    r_src, l_src = table_path(data_dir, "reviews"), table_path(data_dir, "review_labels")
    folder = job_folder(spark, "nb_term_counts", input_signature(spark, r_src), input_signature(spark, l_src))
    term_count_stream(spark, r_src, l_src, folder)
    return live_class_lines(spark, folder)
