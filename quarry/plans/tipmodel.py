"""The tip-percentage model: modelling table, exact split, sample, kernel SVR, R².

Tip amount is both a feature and the numerator of the target, so the fit is
optimistic by construction; held-out R² is reported next to the training R²
to show how much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sampling, stats, svr
from quarry.operators import trips as T
from quarry.plans import trips as trip_plans
from quarry.session import checkpointed

FEATURES = ["tip_amount", "payment_type", "fare_amount"]
TARGET = "tip_percent"
SEED = 42
SAMPLE_SIZE = 10_000
HIGH_TIP = 70.0


def modelling_rows(clean: DataFrame) -> DataFrame:
    """Cleaned trips not paid in cash (NULL payment type kept), with tip percentage."""
    return (T.non_cash_trips(clean)
            .select("trip_id", "payment_type", "tip_amount", "fare_amount", "total_amount",
                    T.percent_of("tip_amount", "total_amount").alias("tip_percent")))


def tip_percent_non_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table: tip as a percentage of the total for non-cash cleaned trips."""
    return modelling_rows(trip_plans.trips_clean(spark, data_dir))


def split_clean(clean: DataFrame, seed: int = SEED) -> DataFrame:
    """Modelling rows of cleaned trips with ``split`` and ``pos``, checkpointed to the shared folder."""
    # The split counts the rows, counts them per bucket and numbers them:
    # three passes over rows that took a cleaning pipeline to produce.
    rows = modelling_rows(clean).persist()
    try:
        return checkpointed(sampling.train_test_split(rows, "trip_id", seed))
    finally:
        rows.unpersist()


def split_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """:func:`split_clean` of the cleaned trip table."""
    return split_clean(trip_plans.trips_clean(spark, data_dir), seed)


def trip_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 75/25 split ordered by the MD5 of '42:' + trip_id."""
    return split_rows(spark, data_dir).select("trip_id", "split", "pos")


def training_sample(split: DataFrame, size: int | None = SAMPLE_SIZE) -> DataFrame:
    """Training rows without tips above 70%, the first ``size`` in digest order."""
    train = split.filter((F.col("split") == "train") & ~F.coalesce(F.col(TARGET) > HIGH_TIP, F.lit(False)))
    return sampling.first_in_order(train, size)


def trip_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-size training sample, ranked in digest order."""
    return training_sample(split_rows(spark, data_dir)).select("trip_id", "rank")


def fit_model(split: DataFrame) -> tuple[svr.SVRModel, DataFrame]:
    """Fit the kernel SVR on the training sample; return it with the sample."""
    sample = training_sample(split).persist()
    model = svr.fit(sample, FEATURES, TARGET, cost=1.0, epsilon=0.1, gamma=1.0 / len(FEATURES),
                    landmarks=256, seed=SEED)
    return model, sample


def tip_svr_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A description of the fitted regression: settings, sizes and coefficients."""
    model, sample = fit_model(split_rows(spark, data_dir))
    rows = [("n_train", float(sample.count())), ("landmarks", float(len(model.landmarks))),
            ("feature_dim", float(model.transform.shape[1])), ("gamma", model.gamma),
            ("cost", 1.0), ("epsilon", 0.1), ("iterations", float(model.iterations)),
            ("y_mean", model.y_mean), ("y_scale", model.y_scale),
            ("intercept", float(model.weights[-1]))]
    rows += [(f"mean_{c}", float(v)) for c, v in zip(FEATURES, model.mean)]
    rows += [(f"scale_{c}", float(v)) for c, v in zip(FEATURES, model.scale)]
    return spark.createDataFrame(rows, "name string, value double")


def tip_svr_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted tip percentage for every modelling row, with its split."""
    split = split_rows(spark, data_dir)
    model, _ = fit_model(split)
    return svr.predict(split.select("trip_id", "split", *FEATURES, TARGET), model) \
        .select("trip_id", "split", TARGET, "prediction")


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² of the kernel SVR on the training sample and on every test row."""
    return model_quality(split_rows(spark, data_dir))


def model_quality(split: DataFrame) -> DataFrame:
    """``split, n, r2`` of the kernel SVR that the split's training sample gives."""
    spark = split.sparkSession
    model, sample = fit_model(split)
    train = svr.predict(svr.complete_rows(sample, FEATURES, TARGET), model)
    test = svr.predict(svr.complete_rows(split.filter(F.col("split") == "test"), FEATURES, TARGET), model)
    out = []
    for name, df in (("train", train), ("test", test)):
        # R² takes two passes (mean, then squares); keep the predictions.
        scored = df.select(TARGET, "prediction").persist()
        row = stats.r_squared(scored, TARGET, "prediction").first()
        scored.unpersist()
        out.append((name, row["n"], row["r2"]))
    return spark.createDataFrame(out, "split string, n bigint, r2 double")


def tip_baseline_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² on the test rows of predicting the sample's mean tip percentage per payment type."""
    split = split_rows(spark, data_dir)
    sample = training_sample(split)
    overall = sample.agg(F.avg(TARGET)).first()[0]
    means = sample.groupBy(F.col("payment_type").alias("_pt")).agg(F.avg(TARGET).alias("_mean"))
    test = split.filter(F.col("split") == "test")
    predicted = (test.join(means, test["payment_type"].eqNullSafe(means["_pt"]), "left")
                 .withColumn("prediction", F.coalesce(F.col("_mean"), F.lit(overall))))
    return stats.r_squared(predicted, TARGET, "prediction")
