"""The whole trip analysis end to end, as one tidy report table.

Rows are ``section, metric, value``: cleaning counts, fences, descriptive
statistics, histogram shape, hourly distance, the airport profile and the
tip model's fit.  Every figure is an aggregate computed by Spark; only the
figures themselves reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import stats
from quarry.operators import trips as T
from quarry.plans import tipmodel
from quarry.plans import trips as trip_plans
from quarry.sources.tables import has_ids, read_table, read_trips_csv

SCHEMA = "section string, metric string, value double"


def _long(df: DataFrame, section: str, metric_col: str, value_cols: list[str]) -> DataFrame:
    rows = [F.struct(F.lit(section).alias("section"),
                     F.concat_ws(".", F.col(metric_col).cast("string"), F.lit(v)).alias("metric"),
                     F.col(v).cast("double").alias("value")) for v in value_cols]
    return df.select(F.inline(F.array(*rows)))


def trip_figures(typed: DataFrame, valid: DataFrame, clean: DataFrame) -> DataFrame:
    """``section, item, value``: line counts of each cleaning step, distance per hour, and the airport profile.

    ``typed``, ``valid`` and ``clean`` are the same trips before cleaning, after
    the rules and after the fences.  Hours without trips are left out; without
    airport trips their number is 0 and the other airport figures are NULL.
    """
    def figures(df: DataFrame, section: str, items: dict[str, str]) -> DataFrame:
        return df.select(F.inline(F.array(*[F.struct(F.lit(section).alias("section"), F.lit(i).alias("item"), F.col(c).cast("double").alias("value"))
                                            for i, c in items.items()])))

    out = None
    for name, rows in (("read", typed), ("valid", valid), ("clean", clean)):
        part = figures(rows.agg(F.count(F.lit(1)).alias("n")), "lines", {name: "n"})
        out = part if out is None else out.unionByName(part)
    hourly = stats.group_stats(clean, "hour_of_day", "trip_distance")
    for figure in ("mean", "median"):
        out = out.unionByName(hourly.select(F.lit(f"{figure}_distance").alias("section"), F.col("hour_of_day").cast("string").alias("item"),
                                            F.col(f"{figure}_trip_distance").alias("value")))
    profile = trip_plans.profile_of(T.airport_trips(clean))
    return out.unionByName(figures(profile, "airport", {c: c for c in ("n", "mean_total", "mean_distance", "top_payment_type", "peak_hour")}))


def analyse_file(spark: SparkSession, path: str, columns: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Load and clean the trips of a CSV file; return the cleaned trips and their :func:`trip_figures`.

    ``columns`` maps the file's column names to those of the trip table.  In a
    file without trip ids each line is one trip, equal lines included.
    """
    trips = read_trips_csv(spark, path, columns)
    typed = T.typed_trips(trips, distinct=has_ids(spark, path, columns)).persist(StorageLevel.MEMORY_AND_DISK)
    valid = T.drop_invalid(typed)
    clean = T.drop_outliers(valid, trip_plans.fences_of(valid))
    return clean, trip_figures(typed, valid, clean)


def taxi_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning, summaries, histogram, hourly and airport profiles and the tip model."""
    raw = read_table(spark, data_dir, "trips")
    typed = trip_plans.typed_trips(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    valid = typed.transform(T.drop_invalid).persist(StorageLevel.MEMORY_AND_DISK)
    fences = trip_plans.fences_of(valid)
    clean = T.drop_outliers(valid, fences).persist(StorageLevel.MEMORY_AND_DISK)

    counts = [("rows_read", raw.count()), ("distinct_trips", typed.count()),
              ("rule_valid", valid.count()), ("clean", clean.count())]
    parts = [spark.createDataFrame([("cleaning", k, float(v)) for k, v in counts], SCHEMA),
             spark.createDataFrame([("fences", f"{c}.{side}", v) for c, (lo, hi) in fences.items()
                                    for side, v in (("lo", lo), ("hi", hi))], SCHEMA)]
    summary = stats.numeric_summary(valid, T.FENCE_COLUMNS)
    parts.append(_long(summary, "summary", "column", ["min", "q1", "median", "mean", "q3", "max"]))
    hist = stats.histogram(clean, "trip_distance", "0.1")
    parts.append(hist.agg(F.count(F.lit(1)).cast("double").alias("bins"),
                          F.max("n").cast("double").alias("largest_bin"),
                          F.sum("n").cast("double").alias("rows"))
                 .select(F.inline(F.array(*[F.struct(F.lit("histogram").alias("section"),
                                                     F.lit(m).alias("metric"), F.col(m).alias("value"))
                                            for m in ("bins", "largest_bin", "rows")]))))
    # Histograms at about 500, 1,000 and 5,000 breaks, widths rounded to 1, 2 or 5 x 10^k.
    lo_hi = clean.agg(F.min("trip_distance").alias("lo"), F.max("trip_distance").alias("hi")).first()
    for breaks in (500, 1000, 5000):
        if lo_hi["lo"] is None:
            break
        width = stats.pretty_width(lo_hi["lo"], lo_hi["hi"], breaks)
        h = stats.histogram(clean, "trip_distance", width)
        parts.append(h.agg(F.count(F.lit(1)).cast("double").alias("bins"),
                           F.max("n").cast("double").alias("largest_bin"))
                     .select(F.inline(F.array(
                         F.struct(F.lit("histogram").alias("section"), F.lit(f"breaks{breaks}.width").alias("metric"),
                                  F.lit(float(width)).alias("value")),
                         F.struct(F.lit("histogram").alias("section"), F.lit(f"breaks{breaks}.bins").alias("metric"),
                                  F.col("bins").alias("value")),
                         F.struct(F.lit("histogram").alias("section"),
                                  F.lit(f"breaks{breaks}.largest_bin").alias("metric"),
                                  F.col("largest_bin").alias("value"))))))
    hourly = stats.group_stats(clean, "hour_of_day", "trip_distance")
    parts.append(_long(hourly, "hourly", "hour_of_day", ["n", "mean_trip_distance", "median_trip_distance"]))
    profile = trip_plans.profile_of(T.airport_trips(clean))
    cols = ["n", "mean_total", "mean_distance", "top_payment_type", "top_payment_n", "peak_hour", "peak_hour_n"]
    parts.append(profile.select(F.inline(F.array(*[
        F.struct(F.lit("airport").alias("section"), F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
        for c in cols]))))
    fit = tipmodel.tip_model(spark, data_dir)
    parts.append(fit.select(F.inline(F.array(
        F.struct(F.lit("tip_model").alias("section"), F.concat(F.col("split"), F.lit(".n")).alias("metric"),
                 F.col("n").cast("double").alias("value")),
        F.struct(F.lit("tip_model").alias("section"), F.concat(F.col("split"), F.lit(".r2")).alias("metric"),
                 F.col("r2").alias("value"))))))
    base = tipmodel.tip_baseline_r2(spark, data_dir)
    parts.append(base.select(F.lit("tip_model").alias("section"), F.lit("baseline_test.r2").alias("metric"),
                             F.col("r2").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
