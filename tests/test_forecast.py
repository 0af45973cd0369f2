"""Demand forecasts against the mean of each zone, and on made-up events."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quarry.operators.seasonal import forecast_week
from quarry.plans import trips as P

START = datetime(2015, 9, 24)


def test_forecast_beats_zone_means(spark, sf001):
    start = F.lit(START).cast("timestamp_ntz")
    valid = P.trips_valid(spark, sf001).select("pu_location_id", "pickup_ts").persist()
    before = valid.filter(F.col("pickup_ts") < start)
    actual = (valid.filter(F.col("pickup_ts") >= start)
              .groupBy("pu_location_id", F.date_trunc("hour", "pickup_ts").cast("timestamp_ntz").alias("hour_start")).count())
    means = before.filter(F.col("pickup_ts") >= start - F.expr("interval 21 days")).groupBy("pu_location_id").agg((F.count("*") / 504).alias("mean"))
    forecast = P.zone_demand_forecast(spark, sf001)
    assert forecast.count() == 168 * before.select("pu_location_id").distinct().count()
    error = lambda c: F.sum((F.col(c) - F.col("count")) ** 2).alias(c)
    errors = (forecast.join(actual, ["pu_location_id", "hour_start"], "left").join(means, "pu_location_id", "left").fillna(0)
              .agg(error("forecast"), error("mean")).first())
    assert errors["forecast"] <= 0.95 * errors["mean"]


def test_busy_place_follows_its_own_week(spark):
    # Place 1 has 50 events at 8 o'clock each day, place 2 as many at 20 o'clock; place 3 was last seen years ago.
    events = [(p, START - timedelta(days=d, hours=-h)) for p, h in ((1, 8), (2, 20)) for d in range(1, 22) for _ in range(50)]
    events += [(3, datetime(2009, 1, 1)), (4, START), (1, START + timedelta(hours=3))]
    df = spark.createDataFrame(events, "place long, at timestamp_ntz")
    got = {(r["place"], r["hour_start"]): r["forecast"] for r in forecast_week(df, "place", "at", START).collect()}
    assert len(got) == 3 * 168 and {p for p, _ in got} == {1, 2, 3}
    assert got[1, START + timedelta(hours=8)] > 2 * got[1, START + timedelta(hours=20)] > 0
    assert got[1, START + timedelta(hours=3)] == 0 == max(v for (p, _), v in got.items() if p == 3)
