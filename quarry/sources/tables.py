"""Declared schemas of the six input tables, and a reader that enforces them.

Reading with a declared schema (never inferred types) keeps every job's
types stable whatever file a folder holds, and lets Parquet prune columns
and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import table_path

TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_ts", T.TimestampNTZType()),
    T.StructField("dropoff_ts", T.TimestampNTZType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("rate_code", T.IntegerType()),
    T.StructField("pu_location_id", T.IntegerType()),
    T.StructField("do_location_id", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("ehail_fee", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("trip_type", T.IntegerType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
])

TAXI_ZONES = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

MATRIX_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("matrix", T.StringType()),
    T.StructField("line", T.StringType()),
])

BASKET_LINES = T.StructType([
    T.StructField("basket_id", T.LongType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("placed_ts", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("hotel_id", T.LongType()),
    T.StructField("posted_ts", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
])

REVIEW_LABELS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("veracity", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

SCHEMAS = {
    "trips": TRIPS,
    "taxi_zones": TAXI_ZONES,
    "matrix_lines": MATRIX_LINES,
    "basket_lines": BASKET_LINES,
    "reviews": REVIEWS,
    "review_labels": REVIEW_LABELS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def has_ids(spark: SparkSession, path: str, rename: dict | None = None) -> bool:
    """Whether a trip CSV with a header has a column of trip ids."""
    return "trip_id" in {(rename or {}).get(c, c) for c in spark.read.option("header", True).csv(path).columns}


def read_trips_csv(spark: SparkSession, path: str, rename: dict | None = None) -> DataFrame:
    """Read a trip CSV with a header into the declared trip schema.

    ``rename`` maps the file's column names to ours (for example
    ``{"lpep_pickup_datetime": "pickup_ts", "Tip_amount": "tip_amount"}``).
    Fields are read as text and cast to the declared types; columns of the
    schema that the file lacks are NULL, and extra file columns are dropped.
    Trips without an id get a negative one of their own, so that removing
    repeated ids keeps them all.
    """
    from pyspark.sql import functions as F

    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    for src, dst in (rename or {}).items():
        if src in raw.columns:
            raw = raw.withColumnRenamed(src, dst)
    cols = []
    for field in TRIPS.fields:
        if field.name in raw.columns:
            col = F.col(field.name)
            if field.dataType == T.TimestampNTZType():
                col = F.to_timestamp_ntz(F.trim(col))
            cols.append(col.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    own_id = -1 - F.monotonically_increasing_id()
    return raw.select(*cols).withColumn("trip_id", F.coalesce("trip_id", own_id))
