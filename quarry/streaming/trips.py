"""Trip feed as a stream: rule-based cleaning and event-time hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import trips as T
from quarry.session import input_signature, job_folder, table_path
from quarry.sources.tables import TRIPS
from quarry.streaming.common import read_batches, read_stream, run_available, use_rocksdb, write_batch

TYPED_SCHEMA = ("trip_id bigint, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, rate_code int, "
                "passenger_count int, pu_location_id int, trip_distance double, fare_amount double, "
                "tip_amount double, total_amount double, payment_type int, duration_s bigint, "
                "hour_of_day int, tip_percent double")


def _typed_stream(stream: DataFrame) -> DataFrame:
    # A trip_id already seen is ignored: the id set lives in the state store.
    deduped = stream.dropDuplicates(["trip_id"])
    return (deduped.transform(T.with_duration).transform(T.with_hour).transform(T.with_percent)
            .select(*T.TYPED_COLUMNS))


def clean_stream(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> None:
    """Run the cleaning stream over ``source`` into ``<folder>/valid`` and ``<folder>/quarantine``."""
    use_rocksdb(spark)
    typed = _typed_stream(read_stream(spark, source, TRIPS, max_files))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(T.drop_invalid(batch), f"{folder}/valid", batch_id)
        write_batch(T.invalid_only(batch).select("trip_id", T.broken_rules().alias("rules")),
                    f"{folder}/quarantine", batch_id)
        batch.unpersist()

    run_available(typed, sink, f"{folder}/checkpoint")


def clean_results(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The valid and quarantined trips written so far."""
    valid = read_batches(spark, f"{folder}/valid", TYPED_SCHEMA + ", batch int").drop("batch")
    quarantine = read_batches(spark, f"{folder}/quarantine",
                              "trip_id bigint, rules array<string>, batch int").drop("batch")
    return valid, quarantine


def trips_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips after streaming the whole trip table through rule-based cleaning.

    The run's folder is keyed by the input, so a rerun resumes from the
    checkpoint and adds nothing when no new file has arrived.
    """
    src = table_path(data_dir, "trips")
    folder = job_folder(spark, "trips_stream_clean", input_signature(spark, src))
    clean_stream(spark, src, folder)
    return clean_results(spark, folder)[0]


# A trip is on time in its pickup hour's window while it arrives at most this
# many hours after the window ends.
LATENESS_HOURS = 2

HOURLY_PARTIALS = ("window_start timestamp_ntz, n bigint, dist_sum double, dist_n bigint, "
                   "n_late bigint, batch int")


def hourly_stream(spark: SparkSession, source: str, folder: str, max_files: int | None = None,
                  disorder: str | None = None) -> None:
    """Run the hourly-count stream, writing per-batch partial counts per window.

    ``disorder`` is an interval such as ``1 hour``: how far a record's arrival
    time can lie behind the newest one already read.  With it, each window is
    emitted as soon as no record to come can be on time for it.  Without it
    nothing is known of the records to come, and windows are final only when
    the feed has ended: see :func:`end_feed`.

    Lateness is judged by arrival time: a trip is late when its ingest_ts is
    more than two hours after the end of its pickup hour.  That verdict
    depends only on the record, never on batch timing, so partial counts can
    be summed in any grouping.
    """
    use_rocksdb(spark)
    trips = (read_stream(spark, source, TRIPS, max_files).dropDuplicates(["trip_id"])
             .select("pickup_ts", "ingest_ts", "trip_distance"))
    window_start = F.date_trunc("hour", F.col("pickup_ts")).cast("timestamp_ntz")
    deadline = window_start + F.expr(f"INTERVAL {1 + LATENESS_HOURS} HOURS")
    late = F.coalesce(F.col("ingest_ts") > deadline, F.lit(False))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # One pass over the batch: each further one would look up all its ids in the state again.
        windows = (batch.withColumn("window_start", window_start).withColumn("_late", late)
                   .groupBy("window_start")
                   .agg(F.count_if(~F.col("_late")).alias("n"),
                        F.sum(F.when(~F.col("_late"), F.col("trip_distance"))).alias("dist_sum"),
                        F.count(F.when(~F.col("_late"), F.col("trip_distance"))).alias("dist_n"),
                        F.count_if(F.col("_late")).alias("n_late"), F.max("ingest_ts").alias("max_ingest"))).persist()
        write_batch(windows.filter(F.col("window_start").isNotNull()).drop("max_ingest"), f"{folder}/partials", batch_id)
        write_batch(windows.agg(F.max("max_ingest").alias("max_ingest")), f"{folder}/progress", batch_id)
        windows.unpersist()
        if disorder is not None:
            emit_closed(spark, folder, batch_id, disorder)

    run_available(trips, sink, f"{folder}/checkpoint")


def hourly_results(spark: SparkSession, folder: str) -> DataFrame:
    """Windows with their on-time count, mean distance and late count so far."""
    return _sum_partials(read_batches(spark, f"{folder}/partials", HOURLY_PARTIALS))


def _sum_partials(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("window_start")
            .agg(F.sum("n").alias("n"), F.sum("dist_sum").alias("_s"), F.sum("dist_n").alias("_c"),
                 F.sum("n_late").alias("n_late"))
            .select("window_start", F.col("n").cast("long"),
                    F.when(F.col("_c") > 0, F.col("_s") / F.col("_c")).alias("mean_distance"),
                    F.col("n_late").cast("long")))


CLOSED = "window_start timestamp_ntz, n bigint, mean_distance double, n_late bigint, batch int"
LAST_BATCH = 2**31 - 1


def emit_closed(spark: SparkSession, folder: str, batch_id: int, disorder: str) -> None:
    """Write, with batch ``batch_id``, the windows that closed with it.

    Only batches up to ``batch_id`` are read, and windows already emitted by
    an earlier batch are skipped, so a replayed batch writes the same rows.
    """
    upto = F.col("batch") <= batch_id
    latest = (read_batches(spark, f"{folder}/progress", "max_ingest timestamp_ntz, batch int")
              .filter(upto).agg(F.max("max_ingest")).first()[0])
    if latest is None:
        return
    parts = read_batches(spark, f"{folder}/partials", HOURLY_PARTIALS).filter(upto)
    deadline = F.col("window_start") + F.expr(f"INTERVAL {1 + LATENESS_HOURS} HOURS")
    done = (_sum_partials(parts).filter(deadline < F.lit(latest) - F.expr(f"INTERVAL {disorder}"))
            .join(read_batches(spark, f"{folder}/closed", CLOSED).filter(F.col("batch") < batch_id)
                  .select("window_start"), "window_start", "left_anti"))
    write_batch(done, f"{folder}/closed", batch_id)


def end_feed(spark: SparkSession, folder: str) -> None:
    """Emit every window not emitted yet, once the whole feed has been read."""
    emitted = read_batches(spark, f"{folder}/closed", CLOSED).filter(F.col("batch") != LAST_BATCH).select("window_start")
    write_batch(hourly_results(spark, folder).join(emitted, "window_start", "left_anti"), f"{folder}/closed", LAST_BATCH)


def emitted_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every window the stream has emitted as closed, with its figures when it closed."""
    return read_batches(spark, f"{folder}/closed", CLOSED).drop("batch")


def closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows that the newest arrival time lies more than two hours behind.

    In a feed ordered by arrival their on-time figures can no longer change;
    late counts can still grow.
    """
    progress = read_batches(spark, f"{folder}/progress", "max_ingest timestamp_ntz, batch int")
    latest = progress.agg(F.max("max_ingest")).first()[0]
    results = hourly_results(spark, folder)
    if latest is None:
        return results.limit(0)
    deadline = F.col("window_start") + F.expr(f"INTERVAL {1 + LATENESS_HOURS} HOURS")
    return results.filter(deadline < F.lit(latest))


def trips_stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly on-time trip counts, mean distance and late counts from the trip stream."""
    src = table_path(data_dir, "trips")
    folder = job_folder(spark, "trips_stream_hourly", input_signature(spark, src))
    hourly_stream(spark, src, folder)
    end_feed(spark, folder)  # the table is the whole feed
    return emitted_windows(spark, folder)


def trips_stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly windows of the trip stream whose on-time figures are final."""
    src = table_path(data_dir, "trips")
    folder = job_folder(spark, "trips_stream_hourly", input_signature(spark, src))
    hourly_stream(spark, src, folder)
    return closed_windows(spark, folder)
