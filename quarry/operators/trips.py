"""Trip records: typing, derived columns, data-quality rules and fences.

Every function takes and returns a DataFrame, so a cleaning job reads as a
chain of ``DataFrame.transform`` calls that Catalyst fuses into one or two
whole-stage-codegen spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of the typed trip table: source columns, then the derived ones.
TYPED_COLUMNS = [
    "trip_id", "pickup_ts", "dropoff_ts", "rate_code", "passenger_count",
    "pu_location_id", "trip_distance", "fare_amount", "tip_amount",
    "total_amount", "payment_type", "duration_s", "hour_of_day", "tip_percent",
]

# The nine data-quality rules, in report order: name -> violation predicate.
RULES: dict[str, Callable[[], Column]] = {
    "negative_tip": lambda: F.col("tip_amount") < 0,
    "negative_total": lambda: F.col("total_amount") < 0,
    "negative_fare": lambda: F.col("fare_amount") < 0,
    "negative_distance": lambda: F.col("trip_distance") < 0,
    "negative_duration": lambda: F.col("dropoff_ts") < F.col("pickup_ts"),
    "tip_over_total": lambda: F.col("tip_amount") > F.col("total_amount"),
    "zero_distance": lambda: F.col("trip_distance") == 0,
    "zero_total": lambda: F.col("total_amount") == 0,
    "too_many_passengers": lambda: F.col("passenger_count") > 4,
}


def broken(rule: str) -> Column:
    """Never-NULL flag: true when a row breaks ``rule``; a NULL comparison breaks nothing."""
    return F.coalesce(RULES[rule](), F.lit(False))


# Rules the cleaning removes rows for.  Negative distance and negative
# duration are measured and reported but, by default, not enforced.
ENFORCED_RULES = [
    "negative_tip", "negative_total", "negative_fare", "tip_over_total",
    "zero_distance", "zero_total", "too_many_passengers",
]

FENCE_COLUMNS = ["trip_distance", "tip_amount", "fare_amount", "total_amount"]

# IQR multipliers of the outlier fences, per column.
FENCE_K = {"trip_distance": 5.0, "tip_amount": 5.0, "fare_amount": 10.0, "total_amount": 10.0}


def dedup_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id.  Rows sharing a trip_id are exact copies.

    This is one hash shuffle on trip_id with map-side deduplication; a hot
    id only ever shrinks on the map side.
    """
    return trips.dropDuplicates(["trip_id"])


def with_duration(df: DataFrame, start: str = "pickup_ts", end: str = "dropoff_ts",
                  name: str = "duration_s") -> DataFrame:
    """Whole seconds from ``start`` to ``end``; negative allowed, NULL if either is NULL."""
    return df.withColumn(name, F.timestamp_diff("SECOND", F.col(start), F.col(end)))


def with_hour(df: DataFrame, ts: str = "pickup_ts", name: str = "hour_of_day") -> DataFrame:
    """Hour of the day, 0-23, of ``ts``."""
    return df.withColumn(name, F.hour(F.col(ts)))


def percent_of(part: str, whole: str) -> Column:
    """``part / whole * 100``; NULL when ``whole`` is 0 or NULL."""
    return F.when(F.col(whole) != 0, F.col(part) / F.col(whole) * 100)


def with_percent(df: DataFrame, part: str = "tip_amount", whole: str = "total_amount",
                 name: str = "tip_percent") -> DataFrame:
    """Tip as a percentage of the total (the total, not the fare, is the base)."""
    return df.withColumn(name, percent_of(part, whole))


def typed_trips(trips: DataFrame, distinct: bool = True) -> DataFrame:
    """Trips with duration, pickup hour and tip percentage added; one per trip_id if ``distinct``."""
    return ((dedup_trips(trips) if distinct else trips)
            .transform(with_duration).transform(with_hour).transform(with_percent)
            .select(*TYPED_COLUMNS))


def flag_violations(df: DataFrame, rules: Iterable[str] = RULES) -> DataFrame:
    """Add one never-NULL boolean per rule: true when the row breaks it.

    A comparison with NULL breaks no rule.
    """
    return df.withColumns({r: broken(r) for r in rules})


def breaks_any(rules: Iterable[str] = ENFORCED_RULES) -> Column:
    """True when a row breaks any of ``rules`` (NULL comparisons count as kept)."""
    cond = F.lit(False)
    for r in rules:
        cond = cond | broken(r)
    return cond


def drop_invalid(df: DataFrame, rules: Iterable[str] = ENFORCED_RULES) -> DataFrame:
    """Drop rows breaking any enforced rule.  Rows with NULLs in tested columns survive."""
    return df.filter(~breaks_any(rules))


def invalid_only(df: DataFrame, rules: Iterable[str] = ENFORCED_RULES) -> DataFrame:
    """The complement of :func:`drop_invalid`."""
    return df.filter(breaks_any(rules))


def broken_rules(rules: Iterable[str] = RULES) -> Column:
    """Array of the names of every rule a row breaks, in rule order."""
    tagged = F.array(*[F.when(broken(r), F.lit(r)) for r in rules])
    return F.filter(tagged, lambda x: x.isNotNull())


def iqr_fences(quartiles: Mapping[str, tuple[float, float]],
               k_by_col: Mapping[str, float] = FENCE_K,
               iqr_from: str | None = "trip_distance") -> dict[str, tuple[float, float]]:
    """Fences ``Q1 - k*IQR`` and ``Q3 + k*IQR`` per column.

    ``quartiles`` maps a column to its (Q1, Q3).  With ``iqr_from`` set, that
    column's IQR scales every fence (the analysis this library follows uses the
    distance IQR for all four columns); ``None`` uses each column's own IQR.
    """
    fences = {}
    for c, k in k_by_col.items():
        q1, q3 = quartiles[c]
        src = quartiles[iqr_from] if iqr_from else (q1, q3)
        if None in (q1, q3, *src):  # no values to take quartiles of: nothing lies outside
            fences[c] = (None, None)
            continue
        iqr = src[1] - src[0]
        fences[c] = (q1 - k * iqr, q3 + k * iqr)
    return fences


def outside_fence(c: str, lo: float, hi: float) -> Column:
    """True when column ``c`` lies strictly outside [lo, hi]; NULL counts as inside."""
    return F.coalesce((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi)), F.lit(False))


def drop_outliers(df: DataFrame, fences: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Keep rows whose values all lie within their fences, bounds included."""
    cond = F.lit(False)
    for c, (lo, hi) in fences.items():
        cond = cond | outside_fence(c, lo, hi)
    return df.filter(~cond)


def outlier_columns(fences: Mapping[str, tuple[float, float]]) -> Column:
    """Array of the columns whose value falls strictly outside its fence."""
    tagged = F.array(*[F.when(outside_fence(c, lo, hi), F.lit(c)) for c, (lo, hi) in fences.items()])
    return F.filter(tagged, lambda x: x.isNotNull())


def airport_trips(df: DataFrame, codes: Iterable[int] = (2, 3)) -> DataFrame:
    """Trips at an airport flat rate; a NULL rate code is not one."""
    return df.filter(F.col("rate_code").isin(list(codes)))


def non_cash_trips(df: DataFrame, cash: int = 2) -> DataFrame:
    """Drop cash trips.  A NULL payment type is kept."""
    return df.filter(~F.col("payment_type").eqNullSafe(F.lit(cash)))
