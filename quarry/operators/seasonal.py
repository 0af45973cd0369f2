"""Hourly demand forecasts from a weekly season, for many places at once.

A place's expected count in an hour of the week is its mean level times the
share that hour has over all places, corrected towards what the place itself
showed in that hour.  The correction is the mean of a Gamma prior around the
expected count after the observed Poisson counts: busy places follow their own
week, quiet ones the common one.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 168  # hours


def forecast_week(events: DataFrame, place: str, at: str, start: datetime, weeks: int = 3, strength: float = 30.0) -> DataFrame:
    """``place, hour_start, forecast``: expected events in each of the 168 hours from ``start``.

    ``events`` has one row per event.  Places are all those with an event
    before ``start``; levels and seasons come from the ``weeks`` before it, and
    a place without events in them is expected to stay without.  Events from
    ``start`` on are ignored.  ``strength`` is how many expected events the
    common season counts for against a place's own.
    """
    begin = F.lit(start).cast("timestamp_ntz")
    since = F.lit(start - timedelta(weeks=weeks)).cast("timestamp_ntz")
    history = events.filter(F.col(at) < begin)
    hour = F.pmod(F.timestamp_diff("HOUR", since, F.col(at)), F.lit(WEEK)).cast("int")
    counts = (history.groupBy(place, F.when(F.col(at) >= since, hour).alias("hour")).agg(F.count(F.lit(1)).alias("n"))).persist()
    recent = counts.filter("hour is not null")

    # 168 rows: how many events of all places fall into each hour of the week.
    common = recent.groupBy("hour").agg(F.sum("n").alias("hour_n"))
    total = recent.agg(F.sum("n")).first()[0] or 1
    season = (events.sparkSession.range(WEEK).select(F.col("id").cast("int").alias("hour")).join(common, "hour", "left")
              .select("hour", (F.coalesce("hour_n", F.lit(0)) / total).alias("share")))
    levels = counts.groupBy(place).agg(F.coalesce(F.sum(F.when(F.col("hour").isNotNull(), F.col("n"))), F.lit(0)).alias("level"))
    grid = levels.select(place, "level", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("hour"))
    own = recent.select(F.col(place).alias("_place"), F.col("hour").alias("_hour"), "n")
    expected = F.col("level") * F.col("share")  # over all the weeks
    return (grid.join(F.broadcast(season), "hour").join(own, F.col(place).eqNullSafe(F.col("_place")) & (F.col("hour") == F.col("_hour")), "left")
            .select(place, (begin + F.make_dt_interval(hours="hour")).alias("hour_start"),
                    (expected / weeks * (strength + F.coalesce("n", F.lit(0))) / (strength + expected)).alias("forecast")))
