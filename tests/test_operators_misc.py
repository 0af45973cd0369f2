"""Smaller operators: CSV trip reader, histogram widths, basket subsets, join hints."""

from itertools import combinations

from pyspark.sql import functions as F

from quarry.operators import baskets as B
from quarry.operators import matrix as M
from quarry.operators import stats
from quarry.sources.tables import read_trips_csv

# Made-up trip rows for the test, in the layout of a raw feed file.
CSV = """VendorID,lpep_pickup_datetime,Lpep_dropoff_datetime,RateCodeID,Passenger_count,Trip_distance,Fare_amount,Tip_amount,Total_amount,Payment_type,Extra_col
2,2015-09-01 08:00:00,2015-09-01 08:10:00,1,1,1.0,6.0,2.0,8.0,1,x
2,2015-09-01 09:30:00,2015-09-01 09:20:00,2,,2.5,9.0,1.0,10.0,2,y
"""


def test_read_trips_csv(spark, tmp_out):
    path = f"{tmp_out}/trips.csv"
    open(path, "w").write(CSV)
    rename = {"VendorID": "vendor_id", "lpep_pickup_datetime": "pickup_ts", "Lpep_dropoff_datetime": "dropoff_ts",
              "RateCodeID": "rate_code", "Passenger_count": "passenger_count", "Trip_distance": "trip_distance",
              "Fare_amount": "fare_amount", "Tip_amount": "tip_amount", "Total_amount": "total_amount",
              "Payment_type": "payment_type"}
    df = read_trips_csv(spark, path, rename)
    rows = sorted(df.collect(), key=lambda r: r["pickup_ts"])
    assert len(df.columns) == 21 and "Extra_col" not in df.columns
    assert rows[0]["tip_amount"] == 2.0 and rows[0]["pickup_ts"].hour == 8
    assert rows[1]["passenger_count"] is None and rows[1]["rate_code"] == 2
    assert rows[0]["trip_id"] < 0 and rows[0]["trip_id"] != rows[1]["trip_id"]  # an id of its own


def test_pretty_width_and_histogram():
    assert str(stats.pretty_width(0, 100, 500)) == "0.2"
    assert str(stats.pretty_width(0, 100, 1000)) == "0.1"
    assert str(stats.pretty_width(0, 7, 5000)) == "0.001"


def test_histogram_width_one(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (2.0,), (3.0,)], "x double")
    got = [(r["lo"], r["hi"], r["n"]) for r in stats.histogram(df, "x", 1).orderBy("bin").collect()]
    assert got == [(0.0, 1.0, 2), (1.0, 2.0, 2), (2.0, 3.0, 1)]


def test_numeric_summary_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = stats.numeric_summary(df, ["x"]).first()
    assert (r["min"], r["q1"], r["median"], r["mean"], r["q3"], r["max"]) == (1.0, 1.75, 2.5, 4.0, 4.75, 10.0)


def test_basket_subsets(spark):
    df = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [5])], "basket_id long, items array<long>")
    got = sorted(tuple(r["items"]) for r in B.subsets(df, 2).collect())
    assert got == sorted(combinations([1, 2, 3, 4], 2))
    assert B.subsets(df, 1).count() == 5


def test_matmul_merge_hint(spark):
    a = spark.createDataFrame([(0, 0, 1), (0, 1, 2), (1, 0, 3)], "i long, j long, v long")
    b = spark.createDataFrame([(0, 0, 4), (1, 0, 5)], "i long, j long, v long")
    got = sorted(tuple(r) for r in M.matmul(a, b, hint="merge").collect())
    assert got == [(0, 0, 14), (1, 0, 12)]


def test_numeric_summary_approx_close(spark):
    df = spark.range(0, 100_001).select((F.col("id") / 100).alias("x"))
    exact = stats.numeric_summary(df, ["x"]).first()
    approx = stats.numeric_summary(df, ["x"], exact=False).first()
    for k in ("q1", "median", "q3"):
        assert abs(exact[k] - approx[k]) <= 1000 / 10_000 + 1e-9
    assert exact["mean"] == approx["mean"]


def test_rank_selection_equals_percentile(spark):
    # Many ties and a long tail; a small limit forces several narrowing rounds.
    df = spark.range(0, 50_000).select(
        (F.when(F.col("id") % 7 == 0, 3.0).otherwise(F.pow(F.col("id") % 997, 1.5) / 10)).alias("v"))
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    expect = df.agg(F.percentile("v", probs)).first()[0]
    got = stats.selected_quantiles(df, "v", probs, accuracy=100, limit=50)
    assert all(abs(a - b) <= 1e-9 * max(1.0, abs(b)) for a, b in zip(got, expect)), (got, expect)


def test_csv_trips_without_ids_all_stay(spark, tmp_out):
    from quarry.operators.trips import dedup_trips
    from quarry.sources.tables import read_trips_csv

    with open(f"{tmp_out}/trips.csv", "w") as out:
        out.write("Tip_amount\n" + "1.5\n" * 5)
    assert dedup_trips(read_trips_csv(spark, f"{tmp_out}/trips.csv", {"Tip_amount": "tip_amount"})).count() == 5
