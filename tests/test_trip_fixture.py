"""The whole trip cleaning chain on fourteen hand-made trips with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import stats
from quarry.operators import trips as T
from quarry.plans import trips as P

# Made-up trips: each row plants one case of the cleaning rules.
ROWS = """\
1,2015-09-01 08:00:00,2015-09-01 08:10:00,1,1,1.0,6.0,2.0,8.0,1
2,2015-09-01 08:20:00,2015-09-01 08:30:00,1,2,2.0,9.0,0.0,10.0,2
3,2015-09-01 08:40:00,2015-09-01 09:00:00,2,4,6.0,16.0,4.0,20.0,1
4,2015-09-01 09:00:00,2015-09-01 09:15:00,3,1,3.0,29.0,0.0,30.0,2
5,2015-09-01 09:30:00,2015-09-01 09:20:00,1,1,2.0,9.0,1.0,10.0,1
6,2015-09-01 09:40:00,2015-09-01 09:50:00,1,1,-1.0,5.0,0.0,5.0,1
7,2015-09-01 10:00:00,2015-09-01 10:10:00,1,,2.0,1.0,4.0,5.0,1
8,2015-09-01 10:00:00,2015-09-01 11:00:00,1,1,50.0,20.0,0.0,20.0,1
9,2015-09-01 10:20:00,2015-09-01 10:40:00,2,1,3.0,52.0,0.0,52.0,1
10,2015-09-01 11:00:00,2015-09-01 11:05:00,1,1,1.0,5.0,-1.0,4.0,1
11,2015-09-01 11:10:00,2015-09-01 11:15:00,1,1,1.0,-5.0,0.0,-5.0,3
12,2015-09-01 11:20:00,2015-09-01 11:25:00,1,1,0.0,5.0,0.0,5.0,2
13,2015-09-01 11:30:00,2015-09-01 11:35:00,1,1,1.0,0.0,0.0,0.0,2
14,2015-09-01 11:40:00,2015-09-01 11:45:00,1,5,1.0,5.0,0.0,5.0,2"""

SCHEMA = ("trip_id long, pickup_ts string, dropoff_ts string, rate_code int, passenger_count int, "
          "trip_distance double, fare_amount double, tip_amount double, total_amount double, payment_type int")


@pytest.fixture()
def typed(spark):
    rows = []
    for line in ROWS.splitlines():
        f = line.split(",")
        rows.append((int(f[0]), f[1], f[2], int(f[3]), int(f[4]) if f[4] else None, *map(float, f[5:9]), int(f[9])))
    df = spark.createDataFrame(rows, SCHEMA).withColumns({
        "pickup_ts": F.to_timestamp_ntz("pickup_ts"), "dropoff_ts": F.to_timestamp_ntz("dropoff_ts"),
        "pu_location_id": F.lit(1)})
    return T.typed_trips(df.unionByName(df))  # every trip sent twice


def ids(df):
    return sorted(r["trip_id"] for r in df.select("trip_id").collect())


def test_rules_and_fences(spark, typed):
    valid = T.drop_invalid(typed)
    assert ids(valid) == list(range(1, 10))
    assert ids(T.drop_invalid(typed, list(T.RULES))) == [1, 2, 3, 4, 7, 8, 9]
    q = stats.quartiles(valid, T.FENCE_COLUMNS)
    assert q == {"trip_distance": [2.0, 3.0], "tip_amount": [0.0, 2.0], "fare_amount": [6.0, 20.0],
                 "total_amount": [8.0, 20.0]}
    fences = P.fences_of(valid)
    assert fences == {"trip_distance": (-3.0, 8.0), "tip_amount": (-5.0, 7.0), "fare_amount": (-4.0, 30.0),
                      "total_amount": (-2.0, 30.0)}
    clean = T.drop_outliers(valid, fences)
    assert ids(clean) == list(range(1, 8))
    own = T.drop_outliers(valid, P.fences_of(valid, iqr_from=None))
    assert 9 in ids(own)


def test_reports(spark, typed):
    clean = T.drop_outliers(T.drop_invalid(typed), P.fences_of(T.drop_invalid(typed)))
    hourly = {r["hour_of_day"]: r for r in stats.group_stats(clean, "hour_of_day", "trip_distance").collect()}
    assert (hourly[8]["mean_trip_distance"], hourly[8]["median_trip_distance"]) == (3.0, 2.0)
    assert math.isclose(hourly[9]["mean_trip_distance"], 4 / 3) and hourly[9]["median_trip_distance"] == 2.0
    assert (hourly[10]["mean_trip_distance"], hourly[10]["median_trip_distance"]) == (2.0, 2.0)
    prof = P.profile_of(T.airport_trips(clean)).first()
    assert (prof["n"], prof["mean_total"], prof["mean_distance"]) == (2, 25.0, 4.5)
    assert (prof["top_payment_type"], prof["peak_hour"]) == (1, 8)
    tips = {r["trip_id"]: r["tip_percent"] for r in clean.collect()}
    assert [tips[i] for i in range(1, 8)] == [25.0, 0.0, 20.0, 0.0, 10.0, 0.0, 80.0]
    assert ids(T.non_cash_trips(clean)) == [1, 3, 5, 6, 7]


def test_empty_airport_profile(spark, typed):
    prof = P.profile_of(T.airport_trips(typed.filter(F.col("rate_code") == 1))).first()
    assert prof["n"] == 0 and prof["mean_total"] is None and prof["top_payment_type"] is None


def test_null_and_empty_cases(spark):
    schema = "trip_id long, tip_amount double, total_amount double, fare_amount double, trip_distance double, " \
             "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, passenger_count int, payment_type int, rate_code int"
    rows = [(1, 1.0, 10.0, 8.0, 2.0, None, None, 1, None, None),
            (2, 0.0, 5.0, 5.0, 1.0, None, None, None, 2, 2),
            (3, 2.0, 9.0, 7.0, 3.0, None, None, 2, 1, 3)]
    df = spark.createDataFrame(rows, schema)
    assert ids(T.drop_invalid(df)) == [1, 2, 3]          # nothing breaks a rule: every row kept
    assert ids(T.non_cash_trips(df)) == [1, 3]           # NULL payment type is kept, cash dropped
    assert ids(T.airport_trips(df)) == [2, 3]            # NULL rate code is not an airport trip
