"""Review jobs: current texts, labels, tokens, Naive Bayes training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import REVIEW_STOP_WORDS
from quarry.operators import bayes as NB
from quarry.operators import neural, topics
from quarry.operators.stats import top_k_per_group
from quarry.session import checkpointed
from quarry.sources.tables import read_table


def review_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last line written for each review id (text as stored)."""
    reviews = read_table(spark, data_dir, "reviews")
    return NB.keep_last(reviews, "review_id", "line_no") \
        .select("review_id", "line_no", "hotel_id", "posted_ts", "text")


def review_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label line with its raw values mapped onto the two binary labels."""
    return NB.binarize_labels(read_table(spark, data_dir, "review_labels")) \
        .select("line_no", "review_id", "veracity", "sentiment")


def review_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews labelled more than once, and whether their lines disagree per head."""
    return (review_label_lines(spark, data_dir).groupBy("review_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 (F.min("veracity") != F.max("veracity")).alias("veracity_conflict"),
                 (F.min("sentiment") != F.max("sentiment")).alias("sentiment_conflict"))
            .filter(F.col("n_lines") >= 2))


def latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The binarized labels of each review id's last label line."""
    return NB.keep_last(review_label_lines(spark, data_dir), "review_id", "line_no")


def labelled(current: DataFrame, labels: DataFrame) -> DataFrame:
    """Current texts paired with latest labels on review id (inner join)."""
    return current.join(labels.select("review_id", "veracity", "sentiment"), "review_id")


def labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's current text with its latest labels."""
    return labelled(review_current(spark, data_dir), latest_labels(spark, data_dir)) \
        .select("review_id", "text", "veracity", "sentiment")


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences of every current text, case kept, with their position."""
    return NB.token_rows(review_current(spark, data_dir), ["review_id"], lowercase=False,
                         with_pos=True).select("review_id", F.col("pos").cast("int"), "token")


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed priors of both heads over all label lines."""
    return NB.class_priors(review_label_lines(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str, stop_words=REVIEW_STOP_WORDS) -> DataFrame:
    """Per-token class counts of the training reviews (lower-cased, stop words removed)."""
    return NB.vocabulary_counts(labelled_reviews(spark, data_dir), stop_words)


def term_counts(spark: SparkSession, data_dir: str, stop_words=REVIEW_STOP_WORDS) -> DataFrame:
    """Occurrences of each training token per class of each head."""
    return NB.term_counts(vocabulary(spark, data_dir, stop_words))


def vocabulary_stats(spark: SparkSession, data_dir: str, stop_words=REVIEW_STOP_WORDS) -> DataFrame:
    """Token total per class and the shared vocabulary size V."""
    totals = NB.class_totals(vocabulary(spark, data_dir, stop_words))
    return spark.createDataFrame([(h, c, totals[c], totals["V"]) for h, c in NB.CLASSES],
                                 "head string, label string, total bigint, vocab_size bigint")


def top_tokens_by_class(spark: SparkSession, data_dir: str, k: int = 20,
                        stop_words=REVIEW_STOP_WORDS) -> DataFrame:
    """The k most frequent training tokens of each class (ties: code-point order)."""
    counts = term_counts(spark, data_dir, stop_words)
    return (top_k_per_group(counts, ["head", "label"], [F.desc("n"), F.asc("token")], k,
                            spread_key="token")
            .select("head", "label", F.col("rank").cast("int"), "token", "n"))


def review_vocabulary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct lower-cased words over current reviews, and the exact token count.

    The distinct count is a HyperLogLog sketch of 2^16 registers (relative
    standard error about 0.4%), so its state stays small however many words
    there are.
    """
    words = NB.token_rows(review_current(spark, data_dir), [], lowercase=True)
    return words.agg(F.hll_sketch_estimate(F.hll_sketch_agg("token", 16)).cast("double").alias("est_distinct"),
                     F.count(F.lit(1)).alias("n_tokens"))


def train_model(spark: SparkSession, data_dir: str, stop_words=REVIEW_STOP_WORDS) -> NB.NaiveBayesModel:
    """The two-headed model trained on every labelled review."""
    training = labelled_reviews(spark, data_dir)
    return NB.train(training, review_label_lines(spark, data_dir), stop_words)


def nb_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed log2 likelihoods of every vocabulary token for the four classes."""
    return train_model(spark, data_dir).long()


def model_rows(model: NB.NaiveBayesModel) -> DataFrame:
    """The model in its file layout: a priors row (token NULL), then one row per token."""
    spark = model.likelihoods.sparkSession
    cols = [f"p_{c}" for _, c in NB.CLASSES]
    priors = spark.createDataFrame([(None, *[float(model.priors.get(c, 0.0)) for _, c in NB.CLASSES])],
                                   "token string, " + ", ".join(f"{c} double" for c in cols))
    tokens = model.likelihoods.select("token", *[F.col(f"lp_{c}").alias(f"p_{c}") for _, c in NB.CLASSES])
    return priors.unionByName(tokens)


def nb_model_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved-model rows: priors first, then tokens with four log2 likelihoods."""
    return model_rows(train_model(spark, data_dir))


def unlabelled_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews whose id has no label line."""
    labels = read_table(spark, data_dir, "review_labels").select("review_id")
    return review_current(spark, data_dir).join(labels, "review_id", "left_anti")


def nb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four log2 class scores of every unlabelled review."""
    wide = NB.scores_wide(unlabelled_current(spark, data_dir), train_model(spark, data_dir))
    return NB.scores_long(wide)


def nb_classify(spark: SparkSession, data_dir: str, lowercase: bool = False) -> DataFrame:
    """Veracity and sentiment of every unlabelled review, tokens matched with case kept."""
    return NB.classify(unlabelled_current(spark, data_dir), train_model(spark, data_dir),
                       lowercase=lowercase)


def nb_classify_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`nb_classify`, with classification tokens lower-cased first."""
    return nb_classify(spark, data_dir, lowercase=True)


def holdout_split(spark: SparkSession, data_dir: str, fold: int = 5) -> tuple[DataFrame, DataFrame]:
    """Labelled reviews to train on, and those held out: the ones whose current line_no ``fold`` divides."""
    data = labelled(review_current(spark, data_dir), latest_labels(spark, data_dir))
    held = (F.col("line_no") % fold) == 0
    return data.filter(~held), data.filter(held)


def accuracy(predicted: DataFrame, truth: DataFrame) -> DataFrame:
    """``head, n_test, n_correct, accuracy`` of predictions against labelled reviews."""
    truth = truth.select("review_id", *[F.col(h).alias(f"t_{h}") for h in NB.HEADS])
    rows = [F.struct(F.lit(h).alias("head"), (F.col(h) == F.col(f"t_{h}")).alias("ok")) for h in NB.HEADS]
    return (predicted.join(truth, "review_id").select(F.inline(F.array(*rows))).groupBy("head")
            .agg(F.count(F.lit(1)).alias("n_test"), F.count_if("ok").alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_test")))


def nb_holdout_accuracy(spark: SparkSession, data_dir: str, fold: int = 5) -> DataFrame:
    """Accuracy per head, training on four fifths of labelled reviews and testing on the rest.

    A review is held out when the line_no of its current row is divisible by
    ``fold``.  Priors count every label line of the training reviews.
    """
    train_docs, test_docs = holdout_split(spark, data_dir, fold)
    prior_lines = review_label_lines(spark, data_dir).join(
        train_docs.select("review_id"), "review_id", "left_semi")
    model = NB.train(train_docs, prior_lines)
    return accuracy(NB.classify(test_docs.select("review_id", "text"), model), test_docs)


def review_neural_net(spark: SparkSession, data_dir: str, fold: int = 5) -> DataFrame:
    """Labels that a neural network trained on the other labelled reviews gives the held-out fifth."""
    train_docs, test_docs = holdout_split(spark, data_dir, fold)
    return neural.classify(test_docs, neural.train(train_docs, NB.HEADS), NB.HEADS)


def review_model_accuracy(spark: SparkSession, data_dir: str, fold: int = 5) -> DataFrame:
    """Held-out accuracy per head of the neural network beside that of Naive Bayes."""
    _, test_docs = holdout_split(spark, data_dir, fold)
    network = accuracy(review_neural_net(spark, data_dir, fold), test_docs).withColumnRenamed("accuracy", "neural_net")
    bayes = nb_holdout_accuracy(spark, data_dir, fold).select("head", F.col("accuracy").alias("naive_bayes"))
    return network.join(bayes, "head").select("head", "n_test", "neural_net", "naive_bayes")


def hotel_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel: current reviews, and how many the model calls negative or deceptive.

    The per-review predictions are aggregated per hotel with a partial
    aggregate, so a hotel holding a tenth of all reviews costs no more
    than any other.
    """
    current = review_current(spark, data_dir)
    pred = NB.classify(current.select("review_id", "text"), train_model(spark, data_dir))
    return (current.select("review_id", "hotel_id").join(pred, "review_id")
            .groupBy("hotel_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count_if(F.col("sentiment") == "negative").alias("n_negative"),
                 F.count_if(F.col("veracity") == "deceptive").alias("n_deceptive")))


def review_label_audit(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Labels that a model trained on the other reviews contradicts, with the margin between the two classes."""
    data = (labelled(review_current(spark, data_dir), latest_labels(spark, data_dir))
            .withColumn("fold", F.pmod("line_no", F.lit(folds)).cast("int")))
    scores = NB.cross_scores(data, folds).persist()
    truth = data.select("review_id", *[F.col(h).alias(f"t_{h}") for h in NB.HEADS])

    def contradiction(head: str, first: str, second: str):
        label = F.col(f"t_{head}")
        score = lambda of: F.when(of == first, F.round(f"s_{first}", 9)).otherwise(F.round(f"s_{second}", 9))
        return F.struct(F.lit(head).alias("head"), label.alias("label"), F.col(head).alias("predicted"),
                        (score(F.col(head)) - score(label)).alias("margin"))

    return (NB.decide(scores).join(scores, "review_id").join(truth, "review_id")
            .select("review_id", F.inline(F.array(*[contradiction(h, *cs) for h, cs in NB.HEADS.items()])))
            .filter("label <> predicted"))


def _word_counts(reviews: DataFrame) -> DataFrame:
    return (NB.token_rows(reviews, ["review_id"], lowercase=True, stop_words=REVIEW_STOP_WORDS)
            .groupBy("review_id", "token").agg(F.count(F.lit(1)).alias("n")))


def _topic_words(current: DataFrame, k: int, fold: int) -> DataFrame:
    return topics.fit_topics(_word_counts(current.filter(F.col("line_no") % fold != 0)), "review_id", k)[0]


def review_topics(spark: SparkSession, data_dir: str, k: int = 5, fold: int = 5) -> DataFrame:
    """The themes guests write about: each word's probability in each topic.

    Reviews whose current line_no ``fold`` divides are left out, to test the topics on.
    """
    words = _topic_words(review_current(spark, data_dir), k, fold)
    return words.select(F.inline(F.array(*[F.struct(F.lit(i).alias("topic"), "token", F.col(f"p{i}").alias("p")) for i in range(k)])))


def review_topic_shares(spark: SparkSession, data_dir: str, k: int = 5, fold: int = 5) -> DataFrame:
    """How much of each review is about each topic; reviews without a known word are left out."""
    current = review_current(spark, data_dir)
    shares = topics.topic_shares(_word_counts(current), checkpointed(_topic_words(current, k, fold)), "review_id", k)
    return shares.select("review_id", F.inline(F.array(*[F.struct(F.lit(i).alias("topic"), F.col(f"t{i}").alias("share")) for i in range(k)])))
