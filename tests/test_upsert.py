"""Keyed upserts: merging batch by batch, reruns and replays."""

from pyspark.sql import functions as F

from quarry.operators.upsert import upsert
from quarry.plans import trips as P
from quarry.plans import trips_sql as S
from quarry.sources.tables import read_table
from tests.compare import assert_same


def test_trip_upsert_matches_sql(spark, odd):
    assert_same(P.trips_dedup_upsert(spark, odd), odd, S.TRIPS_DEDUP_UPSERT_SQL, key_cols=1)


def test_batches_and_replays_give_the_same_table(spark, odd):
    trips = read_table(spark, odd, "trips")
    rows = lambda df: sorted(map(str, df.collect()))
    whole = rows(P.upsert_trips(None, trips))
    table = None
    for day in (F.col("ingest_ts") < "2015-09-10", F.coalesce(F.col("ingest_ts") >= "2015-09-10", F.lit(True)), F.col("ingest_ts") < "2015-09-20"):
        table = P.upsert_trips(table, trips.filter(day)).checkpoint()
    assert rows(table) == whole == rows(P.upsert_trips(table, trips))


def test_later_record_replaces_row(spark):
    make = lambda *rows: spark.createDataFrame(rows, "k long, v string, t long")
    table = upsert(None, make((1, "a", 1), (2, "b", 1), (None, "n", 1)), "k", F.col("t"))
    table = upsert(table, make((1, "c", 2), (1, "d", 3), (2, "old", 0), (3, "e", 1), (None, "m", 1)), "k", F.col("t"))
    assert {r["k"]: r["v"] for r in table.collect()} == {1: "d", 2: "b", 3: "e", None: "m"}
