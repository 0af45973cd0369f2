"""Review jobs: reference SQL, the hand-made training set, and file round trips."""

import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import bayes as NB
from quarry.operators import neural, topics
from quarry.plans import reviews as P
from quarry.plans import reviews_sql as S
from quarry.sources import text as io
from tests.compare import assert_same

SQL_CASES = [
    (P.review_current, S.REVIEW_CURRENT_SQL, 1),
    (P.review_label_lines, S.REVIEW_LABEL_LINES_SQL, 1),
    (P.review_label_conflicts, S.REVIEW_LABEL_CONFLICTS_SQL, 1),
    (P.labelled_reviews, S.LABELLED_REVIEWS_SQL, 1),
    (P.review_tokens, S.REVIEW_TOKENS_SQL, 2),
    (P.class_priors, S.CLASS_PRIORS_SQL, 2),
    (P.term_counts, S.TERM_COUNTS_SQL, 3),
    (P.vocabulary_stats, S.VOCABULARY_STATS_SQL, 2),
    (P.nb_train, S.NB_TRAIN_SQL, 3),
    (P.nb_scores, S.NB_SCORES_SQL, 3),
]


@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_review_job_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql, key_cols=key)


# Made-up reviews and labels for the test.
TRAIN = [("d1", "Great great room, the hotel", "truthful", "positive"),
         ("d2", "Dirty room", "truthful", "negative"),
         ("d3", "Amazing luxury, great!", "deceptive", "positive"),
         ("d4", "dirty awful awful", "deceptive", "negative")]
TEST = [("t1", "great room"), ("t2", "awful"), ("t3", "AWFUL"), ("t4", "unseen the")]


@pytest.fixture()
def small_model(spark):
    train = spark.createDataFrame(TRAIN, "review_id string, text string, veracity string, sentiment string")
    return NB.train(train, train, stop_words=["the", "hotel"])


def test_small_training_set(spark, small_model):
    assert small_model.priors == {"deceptive": 0.5, "truthful": 0.5, "negative": 0.5, "positive": 0.5}
    lp = {r["token"]: r for r in small_model.likelihoods.collect()}
    assert len(lp) == 6
    great = lp["great"]
    assert math.isclose(2 ** great["lp_deceptive"], 2 / 12)
    assert math.isclose(2 ** great["lp_truthful"], 3 / 11)
    assert math.isclose(2 ** great["lp_negative"], 1 / 11)
    assert math.isclose(2 ** great["lp_positive"], 4 / 12)
    for _, c in NB.CLASSES:
        assert math.isclose(sum(2 ** r[f"lp_{c}"] for r in lp.values()), 1.0)


def test_small_predictions(spark, small_model):
    docs = spark.createDataFrame(TEST, "review_id string, text string")
    got = {r["review_id"]: (r["veracity"], r["sentiment"]) for r in NB.classify(docs, small_model).collect()}
    assert got == {"t1": ("truthful", "positive"), "t2": ("deceptive", "negative"),
                   "t3": ("truthful", "positive"), "t4": ("truthful", "positive")}
    low = {r["review_id"]: (r["veracity"], r["sentiment"])
           for r in NB.classify(docs, small_model, lowercase=True).collect()}
    assert low["t3"] == ("deceptive", "negative")


def test_zero_prior_class_never_predicted(spark):
    train = spark.createDataFrame([("a", "bad bad", "truthful", "negative")],
                                  "review_id string, text string, veracity string, sentiment string")
    model = NB.train(train, train, stop_words=[])
    docs = spark.createDataFrame([("x", "bad"), ("y", "other")], "review_id string, text string")
    got = {r["review_id"]: (r["veracity"], r["sentiment"]) for r in NB.classify(docs, model).collect()}
    assert got == {"x": ("truthful", "negative"), "y": ("truthful", "negative")}


def test_tokenizer_unicode(spark):
    df = spark.createDataFrame([("a", "Café don't a_b x² 42")], "review_id string, text string")
    got = [r["token"] for r in NB.token_rows(df, ["review_id"], lowercase=False, with_pos=True)
           .orderBy("pos").collect()]
    assert got == ["Café", "don", "t", "a_b", "x²", "42"]


def test_binarize_is_exact(spark):
    rows = [(1, "x", "deceptive", "negative"), (2, "x", "Deceptive", "negative "),
            (3, "x", None, None), (4, "x", "deceptive ", "n/a")]
    df = spark.createDataFrame(rows, "line_no long, review_id string, veracity string, sentiment string")
    got = {r["line_no"]: (r["veracity"], r["sentiment"]) for r in NB.binarize_labels(df).collect()}
    assert got == {1: ("deceptive", "negative"), 2: ("truthful", "positive"),
                   3: ("truthful", "positive"), 4: ("truthful", "positive")}


def test_model_file_round_trip(spark, sf001, tmp_out):
    model = P.train_model(spark, sf001)
    path = f"{tmp_out}/model"
    io.write_model(P.model_rows(model), path)
    first = sorted(__import__("glob").glob(f"{path}/part-*"))[0]
    assert len(open(first).readline().split()) == 4
    back = io.read_model(spark, path)
    assert back.priors == model.priors
    a = {r["token"]: tuple(r)[1:] for r in model.likelihoods.collect()}
    b = {r["token"]: tuple(r)[1:] for r in back.likelihoods.collect()}
    assert a == b


def test_review_file_round_trip(spark, sf001, tmp_out):
    cur = P.review_current(spark, sf001)
    io.write_reviews(cur, f"{tmp_out}/reviews")
    back = io.read_reviews(spark, f"{tmp_out}/reviews")
    a = NB.token_rows(cur, ["review_id"], lowercase=False).groupBy("review_id").count()
    b = NB.token_rows(back, ["review_id"], lowercase=False).groupBy("review_id").count()
    assert sorted(a.collect()) == sorted(b.collect())


def test_label_file_reader_reports_bad_lines(spark, tmp_out):
    path = f"{tmp_out}/labels.txt"
    with open(path, "w") as fh:
        fh.write("aaaaaaaaaaaaaaaaaaaa deceptive positive\nbbbbbbbbbbbbbbbbbbbb truthful\n")
    rows = io.read_label_lines(spark, path).collect()
    assert sorted(r["n_fields"] for r in rows) == [2, 3]


def test_predictions_round_trip(spark, small_model, tmp_out):
    docs = spark.createDataFrame(TEST, "review_id string, text string")
    pred = NB.classify(docs, small_model)
    io.write_labels(pred, f"{tmp_out}/pred")
    back = io.read_label_lines(spark, f"{tmp_out}/pred").select("review_id", "veracity", "sentiment")
    assert sorted(back.collect()) == sorted(pred.collect())


def test_approximate_vocabulary_close_to_exact(spark, sf001):
    words = NB.token_rows(P.review_current(spark, sf001), [], lowercase=True)
    exact, total = words.select(F.count_distinct("token"), F.count("*")).first()
    got = P.review_vocabulary_approx(spark, sf001).first()
    assert abs(got.est_distinct - exact) <= 0.02 * exact and got.n_tokens == total


def test_holdout_and_hotels_cover_everything(spark, sf001):
    acc = {r["head"]: r for r in P.nb_holdout_accuracy(spark, sf001).collect()}
    assert set(acc) == {"veracity", "sentiment"}
    assert all(0.5 < r["accuracy"] <= 1 for r in acc.values())
    hotels = P.hotel_review_sentiment(spark, sf001)
    assert hotels.agg(F.sum("n_reviews")).first()[0] == P.review_current(spark, sf001).count()


def test_top_tokens(spark, sf001):
    top = P.top_tokens_by_class(spark, sf001, k=5).collect()
    counts = P.term_counts(spark, sf001).collect()
    for h, c in NB.CLASSES:
        expect = sorted([(r["n"], r["token"]) for r in counts if r["head"] == h and r["label"] == c],
                        key=lambda x: (-x[0], x[1].encode("utf-8")))[:5]
        got = sorted([(r["rank"], r["n"], r["token"]) for r in top if r["head"] == h and r["label"] == c])
        assert [(n, t) for _, n, t in got] == expect


def test_other_heads_and_tie_winners(spark):
    # Made-up two-document corpus with a single head whose tie goes to "ham".
    heads = {"kind": ("spam", "ham")}
    train = spark.createDataFrame([("a", "buy now", "spam"), ("b", "hello friend", "x")],
                                  "review_id string, text string, kind string")
    lines = NB.binarize_labels(train, heads)
    model = NB.train(lines, lines, stop_words=[], heads=heads)
    docs = spark.createDataFrame([("p", "buy buy"), ("q", "friend"), ("r", "unseen")],
                                 "review_id string, text string")
    got = {r["review_id"]: r["kind"] for r in NB.classify(docs, model).collect()}
    assert got == {"p": "spam", "q": "ham", "r": "ham"}
    assert NB.scores_long(NB.scores_wide(docs, model), heads=heads).count() == 6


MORE_SQL = [
    (P.nb_classify, S.NB_CLASSIFY_SQL),
    (P.nb_classify_lowercase, S.NB_CLASSIFY_LOWERCASE_SQL),
    (P.hotel_review_sentiment, S.HOTEL_REVIEW_SENTIMENT_SQL),
    (P.nb_model_file, S.NB_MODEL_FILE_SQL),
    (P.top_tokens_by_class, S.TOP_TOKENS_BY_CLASS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE_SQL, ids=[c[0].__name__ for c in MORE_SQL])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_more_review_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_holdout_accuracy_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(P.nb_holdout_accuracy(spark, data_dir), data_dir, S.NB_HOLDOUT_ACCURACY_SQL)


def test_long_review_id_is_refused(spark, tmp_out):
    rows = spark.createDataFrame([("x" * 21, "text")], "review_id string, text string")
    with pytest.raises(Exception, match="review id too long"):
        io.write_reviews(rows, f"{tmp_out}/long")


def test_network_beats_the_commonest_label(spark, sf001):
    train_docs, test_docs = P.holdout_split(spark, sf001)
    predicted = P.review_neural_net(spark, sf001)
    assert predicted.count() == test_docs.count() >= 100
    for head in NB.HEADS:
        common = train_docs.groupBy(head).count().orderBy(F.desc("count")).first()[0]
        baseline = test_docs.filter(F.col(head) == common).count() / test_docs.count()
        right = {r["head"]: r["accuracy"] for r in P.accuracy(predicted, test_docs).collect()}
        assert right[head] >= baseline + 0.1


def test_network_keeps_texts_as_short_lists_of_features(spark):
    # Made-up texts; as rows of all features they would fill two gigabytes.
    rows = [(f"r{i}", f"{'splendid' if i % 2 else 'dreadful'} word{i % 7}", "good" if i % 2 else "bad") for i in range(1000)]
    docs = spark.createDataFrame(rows, "review_id string, text string, kind string")
    heads = {"kind": ("good", "bad")}
    model = neural.train(docs, heads, features=2**18, hidden=2, passes=10)
    got = {r["review_id"]: r["kind"] for r in neural.classify(docs, model, heads).collect()}
    assert got == {i: kind for i, _, kind in rows}


def test_only_known_words_pass_the_filter(spark):
    known = spark.createDataFrame([(f"k{i}",) for i in range(3000)], "token string")
    rows = spark.createDataFrame([(i, f"{c}{i}") for i in range(3000) for c in "ku"], "n int, token string")
    kept = [r["token"] for r in NB.drop_unknown(rows, known).collect()]
    assert {f"k{i}" for i in range(3000)} <= set(kept) and len(kept) < 3030
    assert NB.drop_unknown(rows, known.limit(0)).count() == 0


def test_label_audit_equals_a_model_per_fold(spark, sf001):
    data = P.labelled(P.review_current(spark, sf001), P.latest_labels(spark, sf001)).persist()
    expected = {}
    for fold in range(5):
        others, own = data.filter(F.col("line_no") % 5 != fold), data.filter(F.col("line_no") % 5 == fold)
        model = NB.train(others, others)
        scores = {r["review_id"]: r for r in NB.scores_wide(own, model).collect()}
        labels = {r["review_id"]: r for r in own.collect()}
        for r in NB.classify(own.select("review_id", "text"), model).collect():
            for head in NB.HEADS:
                label, predicted, s = labels[r["review_id"]][head], r[head], scores[r["review_id"]]
                if label != predicted:
                    expected[r["review_id"], head] = label, predicted, s[f"s_{predicted}"] - s[f"s_{label}"]
    got = {(r["review_id"], r["head"]): tuple(r)[2:] for r in P.review_label_audit(spark, sf001).collect()}
    assert set(got) == set(expected) and len(got) > 50
    for k, (label, predicted, margin) in got.items():
        assert (label, predicted) == expected[k][:2] and math.isclose(margin, expected[k][2], abs_tol=1e-8)


def test_topics_fit_held_out_reviews_better_than_word_shares(spark, sf001):
    table = P.review_topics(spark, sf001).persist()
    current = P.review_current(spark, sf001)
    train_words = P._word_counts(current.filter("line_no % 5 <> 0")).persist()
    tokens = train_words.groupBy("token").agg(F.sum("n").alias("u")).persist()
    sums = table.groupBy("topic").agg(F.sum("p").alias("p"), F.count("*").alias("n"), F.min("p").alias("least")).collect()
    assert len(sums) == 5 and all(abs(r["p"] - 1) < 1e-6 and r["least"] > 0 and r["n"] == tokens.count() for r in sums)
    words = table.groupBy("token").pivot("topic", list(range(5))).agg(F.first("p")).toDF("token", *[f"p{i}" for i in range(5)]).persist()
    held = P._word_counts(current.filter("line_no % 5 = 0")).persist()
    mixtures = topics.topic_shares(held, words, "review_id")
    chance = sum(F.col(f"p{i}") * F.col(f"t{i}") for i in range(5))
    total = tokens.agg(F.sum("u")).first()[0]
    gain = (held.join(words, "token").join(mixtures, "review_id").join(tokens, "token")
            .agg(F.sum(F.col("n") * (F.log2(chance) - F.log2(F.col("u") / total))) / F.sum("n")).first()[0])
    assert gain >= 0.1


def test_topic_rounds_write_little(spark, sf001):
    counts = P._word_counts(P.review_current(spark, sf001)).persist()
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    written = lambda: sum(os.path.getsize(f"{d}/{f}") for d, _, files in os.walk(root) for f in files)
    before = written()
    topics.fit_topics(counts, "review_id", rounds=4)
    # Less than the table of word counts with a share for each topic, which has about 60 bytes a row.
    assert written() - before < 4 * 20 * counts.count()
