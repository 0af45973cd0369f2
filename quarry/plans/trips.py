"""Trip analytics jobs: typed load, data-quality rules, cleaning and summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import seasonal, stats
from quarry.operators import trips as T
from quarry.operators.upsert import upsert
from quarry.sources.tables import read_table


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips with duration_s, hour_of_day and tip_percent.

    Only the columns the typed table keeps are read from Parquet.
    """
    raw = read_table(spark, data_dir, "trips").select(
        "trip_id", "pickup_ts", "dropoff_ts", "rate_code", "passenger_count",
        "pu_location_id", "trip_distance", "fare_amount", "tip_amount",
        "total_amount", "payment_type")
    return T.typed_trips(raw)


def trips_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, duplicate-free trip table (see :func:`typed_trips`)."""
    return typed_trips(spark, data_dir)


def trip_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct trip, one boolean per data-quality rule."""
    return (typed_trips(spark, data_dir).transform(T.flag_violations)
            .select("trip_id", *T.RULES))


def trip_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips breaking each rule, and whether cleaning enforces the rule.

    All nine counts come from one aggregation pass.
    """
    counts = typed_trips(spark, data_dir).agg(
        *[F.count_if(T.broken(name)).alias(name) for name in T.RULES])
    rows = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("n"),
                     F.lit(r in T.ENFORCED_RULES).alias("enforced")) for r in T.RULES]
    return counts.select(F.inline(F.array(*rows)))


def trips_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips that break no enforced rule (NULL comparisons keep a row)."""
    return typed_trips(spark, data_dir).transform(T.drop_invalid)


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips removed by rule cleaning, each with all the rules it breaks."""
    return (typed_trips(spark, data_dir).transform(T.invalid_only)
            .select("trip_id", T.broken_rules().alias("rules")))


def trip_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, mean and max of distance, tip, fare and total of valid trips."""
    return stats.numeric_summary(trips_valid(spark, data_dir), T.FENCE_COLUMNS)


def fences_of(valid: DataFrame, exact: bool = True, probs: tuple[float, float] = (0.25, 0.75),
              iqr_from: str | None = "trip_distance") -> dict[str, tuple[float, float]]:
    """IQR fences of the four fence columns, from one quantile pass over ``valid``."""
    q = stats.quartiles(valid, T.FENCE_COLUMNS, probs, exact=exact)
    return T.iqr_fences({c: (v[0], v[1]) for c, v in q.items()}, iqr_from=iqr_from)


def trip_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier fences of the four columns, all scaled by the distance IQR."""
    fences = fences_of(trips_valid(spark, data_dir))
    return spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in fences.items()],
                                 "column string, lo double, hi double")


def _valid_persisted(spark: SparkSession, data_dir: str) -> DataFrame:
    # The fences need one pass over the valid trips and the filter another;
    # persisting keeps the deduplicating shuffle from running twice.
    return trips_valid(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def clean(valid: DataFrame, exact: bool = True, iqr_from: str | None = "trip_distance") -> DataFrame:
    """Rule-valid trips within the IQR fences computed over them."""
    return T.drop_outliers(valid, fences_of(valid, exact=exact, iqr_from=iqr_from))


def trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based cleaning, then removal of rows outside any interquartile fence."""
    return clean(_valid_persisted(spark, data_dir))


def trip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-valid trips outside a fence, naming the columns that are outside."""
    valid = _valid_persisted(spark, data_dir)
    fences = fences_of(valid)
    return (valid.select("trip_id", T.outlier_columns(fences).alias("columns"))
            .filter(F.size("columns") > 0))


def trip_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the four columns of valid trips, in one pass.

    ``percentile_approx`` with accuracy 10,000 bounds the rank error by n/10,000.
    """
    return stats.quantile_table(trips_valid(spark, data_dir), T.FENCE_COLUMNS, exact=False)


def trips_clean_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning with fences from approximate quartiles: one fixed-size pass."""
    return clean(_valid_persisted(spark, data_dir), exact=False)


# Lateness buckets of a record's arrival after the trip ended, each up to and with its limit.
LATENESS_BUCKETS = [("on_time", "15 minutes"), ("delayed", "1 hour"), ("late", "24 hours")]


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the trip ends its record arrives, in five buckets."""
    trips = read_table(spark, data_dir, "trips").select("trip_id", "pickup_ts", "dropoff_ts", "ingest_ts")
    end, arrival = F.coalesce("dropoff_ts", "pickup_ts"), F.col("ingest_ts")
    bucket = F.when(arrival < end, "clock_fault")
    for name, limit in LATENESS_BUCKETS:
        bucket = bucket.when(arrival <= end + F.expr(f"interval {limit}"), name)
    bucket = bucket.otherwise("very_late")
    return (T.dedup_trips(trips).groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n")))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shorthand for the fully cleaned trips."""
    return trips_clean(spark, data_dir)


def distance_histogram(spark: SparkSession, data_dir: str, width: str = "0.1") -> DataFrame:
    """Equal-width histogram of distance over cleaned trips, empty bins included."""
    return stats.histogram(cleaned(spark, data_dir), "trip_distance", width)


def hourly_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count, mean and exact median distance per pickup hour of cleaned trips."""
    return (stats.group_stats(cleaned(spark, data_dir), "hour_of_day", "trip_distance")
            .withColumnRenamed("mean_trip_distance", "mean_distance")
            .withColumnRenamed("median_trip_distance", "median_distance"))


def airport_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total and distance, top payment type and busiest hour of airport trips.

    One pass builds a per-(payment type, hour) count table; every figure of
    the profile is then an aggregate over that small table.
    """
    air = T.airport_trips(cleaned(spark, data_dir))
    return profile_of(air)


def _top(air: DataFrame, col: str, value_name: str, n_name: str) -> DataFrame:
    # One row: the commonest non-NULL value and its count, smallest value on ties.
    best = F.max_by(F.struct("value", "n"), F.struct(F.col("n"), -F.col("value")))
    return (stats.frequency_table(air, col).agg(best.alias("t"))
            .select(F.col("t.value").alias(value_name), F.col("t.n").alias(n_name)))


def profile_of(air: DataFrame) -> DataFrame:
    """The airport profile of an already filtered DataFrame.

    Three one-row aggregates are stacked and folded with ``max``: each column
    is set in exactly one of them.  With no rows, n is 0 and the rest NULL.
    """
    means = air.agg(F.count(F.lit(1)).alias("n"), F.avg("total_amount").alias("mean_total"),
                    F.avg("trip_distance").alias("mean_distance"))
    parts = (means.unionByName(_top(air, "payment_type", "top_payment_type", "top_payment_n"),
                               allowMissingColumns=True)
             .unionByName(_top(air, "hour_of_day", "peak_hour", "peak_hour_n"), allowMissingColumns=True))
    cols = ["n", "mean_total", "mean_distance", "top_payment_type", "top_payment_n",
            "peak_hour", "peak_hour_n"]
    return parts.agg(*[F.max(c).alias(c) for c in cols])


def airport_frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport trips per payment type and per pickup hour, NULL values left out."""
    air = T.airport_trips(cleaned(spark, data_dir))
    stacked = air.select(F.inline(F.array(
        F.struct(F.lit("payment_type").alias("dimension"), F.col("payment_type").alias("value")),
        F.struct(F.lit("hour_of_day").alias("dimension"), F.col("hour_of_day").alias("value")))))
    return (stacked.filter(F.col("value").isNotNull()).groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("n")))


# The zone lookup is broadcast only while it stays under this many rows.
ZONE_BROADCAST_LIMIT = 100_000


def zone_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and mean tip percentage per pickup day and zone, with names.

    Trips are aggregated per (day, zone) first, so the join to the lookup sees
    one row per group.  A hot zone only shrinks in the map-side partial
    aggregate.  The lookup is broadcast after its size is checked.
    """
    daily = (cleaned(spark, data_dir)
             .groupBy(F.to_date("pickup_ts").alias("pickup_date"), "pu_location_id")
             .agg(F.count(F.lit(1)).alias("n_trips"), F.avg("fare_amount").alias("mean_fare"),
                  F.avg(T.percent_of("tip_amount", "total_amount")).alias("mean_tip_percent")))
    zones = (read_table(spark, data_dir, "taxi_zones")
             .select(F.col("location_id").alias("pu_location_id"), "borough", "zone")
             .dropDuplicates(["pu_location_id"]))
    if zones.count() <= ZONE_BROADCAST_LIMIT:
        zones = F.broadcast(zones)
    return (daily.join(zones, "pu_location_id", "left")
            .select("pickup_date", "pu_location_id", "borough", "zone", "n_trips", "mean_fare",
                    "mean_tip_percent"))


def zone_demand_forecast(spark: SparkSession, data_dir: str, first_day: datetime = datetime(2015, 9, 24)) -> DataFrame:
    """Expected pickups per zone and hour in the week from ``first_day``, from the valid trips before it."""
    return seasonal.forecast_week(trips_valid(spark, data_dir), "pu_location_id", "pickup_ts", first_day)


def upsert_trips(table: DataFrame | None, trips: DataFrame) -> DataFrame:
    """The trip table with newly arrived records merged by trip_id; the last to arrive stays."""
    return upsert(table, trips, "trip_id", F.coalesce("ingest_ts", F.lit("1970-01-01").cast("timestamp_ntz")))


def trips_dedup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table after merging every record by trip_id, in arrival order."""
    return upsert_trips(None, read_table(spark, data_dir, "trips"))


def trip_removal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct trip removed by full cleaning, with the stage and the reasons.

    Stage ``rules`` lists every rule the trip breaks; stage ``fences`` lists
    the columns outside their interquartile fences.  Together with
    :func:`trips_clean` it covers every distinct trip exactly once.
    """
    typed = typed_trips(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    valid = T.drop_invalid(typed)
    fences = fences_of(valid)
    by_rule = T.invalid_only(typed).select("trip_id", F.lit("rules").alias("stage"),
                                           T.broken_rules().alias("reasons"))
    by_fence = (valid.select("trip_id", F.lit("fences").alias("stage"),
                             T.outlier_columns(fences).alias("reasons"))
                .filter(F.size("reasons") > 0))
    return by_rule.unionByName(by_fence)
