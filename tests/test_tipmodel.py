"""Tip model: exact split and sample against SQL, SVR against a linear fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import sampling, stats, svr
from quarry.plans import tipmodel as P
from quarry.plans import tipmodel_sql as S
from tests.compare import assert_same

SQL_CASES = [
    (P.tip_percent_non_cash, S.TIP_PERCENT_NON_CASH_SQL, 1),
    (P.trip_train_test_split, S.TRIP_TRAIN_TEST_SPLIT_SQL, 1),
    (P.trip_training_sample, S.TRIP_TRAINING_SAMPLE_SQL, 1),
    (P.tip_baseline_r2, S.TIP_BASELINE_R2_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tip_job_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql, key_cols=key)


def test_split_independent_of_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = {r["k"]: (r["split"], r["pos"]) for r in sampling.train_test_split(df.repartition(7), "k").collect()}
    b = {r["k"]: (r["split"], r["pos"]) for r in sampling.train_test_split(df.coalesce(1), "k").collect()}
    assert a == b
    assert sorted(p for _, p in a.values()) == list(range(5000))
    assert sum(1 for s, _ in a.values() if s == "train") == 3750


def test_svr_beats_linear_on_curved_data(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(-3, 3, size=(3000, 2))
    y = np.sin(x[:, 0]) * 3 + x[:, 1] ** 2 + rng.normal(0, 0.1, 3000)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)],
                               "a double, b double, y double")
    model = svr.fit(df, ["a", "b"], "y", landmarks=64)
    r2_svr = stats.r_squared(svr.predict(df, model), "y", "prediction").first()["r2"]
    beta = svr.linear_fit(df, ["a", "b"], "y")
    r2_lin = stats.r_squared(svr.linear_predict(df, ["a", "b"], beta), "y", "prediction").first()["r2"]
    assert r2_svr > 0.95 and r2_svr > r2_lin + 0.3


def test_tip_model_beats_linear_by_margin(spark, sf001):
    got = {r["split"]: r for r in P.tip_model(spark, sf001).collect()}
    split = P.split_rows(spark, sf001)
    sample = P.training_sample(split)
    beta = svr.linear_fit(sample, P.FEATURES, P.TARGET)
    test = svr.complete_rows(split.filter(F.col("split") == "test"), P.FEATURES, P.TARGET)
    for name, rows in (("train", svr.complete_rows(sample, P.FEATURES, P.TARGET)), ("test", test)):
        lin = stats.r_squared(svr.linear_predict(rows, P.FEATURES, beta), P.TARGET, "prediction").first()
        assert got[name]["n"] == lin["n"]
        assert got[name]["r2"] >= lin["r2"] + 0.05, (name, got[name]["r2"], lin["r2"])


def test_r_squared_is_not_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "y double, p double")
    r = stats.r_squared(df, "y", "p").first()
    assert (r["sse"], r["sst"], r["r2"]) == (3.0, 2.0, -0.5)


def test_sample_without_size_keeps_every_training_row(spark, sf001):
    split = P.split_rows(spark, sf001)
    everything = P.training_sample(split, size=None)
    train = split.filter((F.col("split") == "train") & ~F.coalesce(F.col("tip_percent") > 70, F.lit(False)))
    assert everything.count() == train.count()
    ranks = sorted(r["rank"] for r in everything.select("rank").collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_partial_sums_are_added_by_tasks(spark):
    parts = spark.range(0, 2500, numPartitions=50).selectExpr("array(double(id), 1d) AS g", "array(double(2 * id)) AS h", "0.5d AS loss")
    for n in (2500, 20):  # many partial sums, and few enough to take as they are
        rows = svr.added_up(parts.limit(n), n).collect()
        assert len(rows) <= svr.FAN_IN
        assert np.isclose(sum(r["loss"] for r in rows), n / 2) and sum(r["g"][1] for r in rows) == n
