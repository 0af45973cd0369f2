"""Reference SQL (DuckDB dialect) for the trip jobs, over tables named as in a data folder.

Each constant states in plain SQL what the matching job in
:mod:`quarry.plans.trips` returns; the test suite runs both and compares.
"""

# Distinct trips with the derived columns.
TYPED_TRIPS_SQL = """
WITH d AS (
  SELECT DISTINCT trip_id, pickup_ts, dropoff_ts, rate_code, passenger_count, pu_location_id,
         trip_distance, fare_amount, tip_amount, total_amount, payment_type
  FROM trips)
SELECT *, CAST(date_sub('second', pickup_ts, dropoff_ts) AS BIGINT) AS duration_s,
       CAST(hour(pickup_ts) AS INTEGER) AS hour_of_day,
       CASE WHEN total_amount <> 0 THEN tip_amount / total_amount * 100 END AS tip_percent
FROM d
"""

# Per-rule violation flags of every typed trip.
_FLAGS = """
  coalesce(tip_amount < 0, false) AS negative_tip,
  coalesce(total_amount < 0, false) AS negative_total,
  coalesce(fare_amount < 0, false) AS negative_fare,
  coalesce(trip_distance < 0, false) AS negative_distance,
  coalesce(dropoff_ts < pickup_ts, false) AS negative_duration,
  coalesce(tip_amount > total_amount, false) AS tip_over_total,
  coalesce(trip_distance = 0, false) AS zero_distance,
  coalesce(total_amount = 0, false) AS zero_total,
  coalesce(passenger_count > 4, false) AS too_many_passengers"""

_ENFORCED = ("negative_tip OR negative_total OR negative_fare OR tip_over_total OR "
             "zero_distance OR zero_total OR too_many_passengers")

TRIP_RULE_FLAGS_SQL = f"""
WITH t AS ({TYPED_TRIPS_SQL})
SELECT trip_id, {_FLAGS} FROM t
"""

_FLAGGED = f"""
  t AS ({TYPED_TRIPS_SQL}),
  fl AS (SELECT t.*, {_FLAGS} FROM t)"""

TRIP_RULE_COUNTS_SQL = f"""
WITH {_FLAGGED}
SELECT rule, CAST(n AS BIGINT) AS n,
       rule NOT IN ('negative_distance', 'negative_duration') AS enforced
FROM (UNPIVOT (SELECT
    count_if(negative_tip) AS negative_tip, count_if(negative_total) AS negative_total,
    count_if(negative_fare) AS negative_fare, count_if(negative_distance) AS negative_distance,
    count_if(negative_duration) AS negative_duration, count_if(tip_over_total) AS tip_over_total,
    count_if(zero_distance) AS zero_distance, count_if(zero_total) AS zero_total,
    count_if(too_many_passengers) AS too_many_passengers FROM fl)
  ON COLUMNS(*) INTO NAME rule VALUE n)
"""

_TYPED_COLS = ("trip_id, pickup_ts, dropoff_ts, rate_code, passenger_count, pu_location_id, "
               "trip_distance, fare_amount, tip_amount, total_amount, payment_type, duration_s, "
               "hour_of_day, tip_percent")

TRIPS_VALID_SQL = f"""
WITH {_FLAGGED}
SELECT {_TYPED_COLS} FROM fl WHERE NOT ({_ENFORCED})
"""

TRIP_QUARANTINE_SQL = f"""
WITH {_FLAGGED}
SELECT trip_id, list_filter([
    CASE WHEN negative_tip THEN 'negative_tip' END,
    CASE WHEN negative_total THEN 'negative_total' END,
    CASE WHEN negative_fare THEN 'negative_fare' END,
    CASE WHEN negative_distance THEN 'negative_distance' END,
    CASE WHEN negative_duration THEN 'negative_duration' END,
    CASE WHEN tip_over_total THEN 'tip_over_total' END,
    CASE WHEN zero_distance THEN 'zero_distance' END,
    CASE WHEN zero_total THEN 'zero_total' END,
    CASE WHEN too_many_passengers THEN 'too_many_passengers' END], lambda x: x IS NOT NULL) AS rules
FROM fl WHERE {_ENFORCED}
"""

TRIP_NUMERIC_SUMMARY_SQL = f"""
WITH v AS ({TRIPS_VALID_SQL})
SELECT * FROM (
  {" UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, quantile_cont({c}, 0.75) AS q3, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM v"
    for c in ("trip_distance", "tip_amount", "fare_amount", "total_amount"))})
"""

# Fences: Q1 - k*IQR and Q3 + k*IQR, IQR taken from trip_distance for all four.
_FENCES = f"""
  v AS ({TRIPS_VALID_SQL}),
  q AS (SELECT quantile_cont(trip_distance, 0.25) AS d1, quantile_cont(trip_distance, 0.75) AS d3,
               quantile_cont(tip_amount, 0.25) AS t1, quantile_cont(tip_amount, 0.75) AS t3,
               quantile_cont(fare_amount, 0.25) AS f1, quantile_cont(fare_amount, 0.75) AS f3,
               quantile_cont(total_amount, 0.25) AS o1, quantile_cont(total_amount, 0.75) AS o3
        FROM v),
  f AS (SELECT d1 - 5.0 * (d3 - d1) AS dlo, d3 + 5.0 * (d3 - d1) AS dhi,
               t1 - 5.0 * (d3 - d1) AS tlo, t3 + 5.0 * (d3 - d1) AS thi,
               f1 - 10.0 * (d3 - d1) AS flo, f3 + 10.0 * (d3 - d1) AS fhi,
               o1 - 10.0 * (d3 - d1) AS olo, o3 + 10.0 * (d3 - d1) AS ohi FROM q)"""

TRIP_IQR_FENCES_SQL = f"""
WITH {_FENCES}
SELECT 'trip_distance' AS column, dlo AS lo, dhi AS hi FROM f
UNION ALL SELECT 'tip_amount', tlo, thi FROM f
UNION ALL SELECT 'fare_amount', flo, fhi FROM f
UNION ALL SELECT 'total_amount', olo, ohi FROM f
"""

_OUT = {
    "trip_distance": "coalesce(trip_distance < dlo OR trip_distance > dhi, false)",
    "tip_amount": "coalesce(tip_amount < tlo OR tip_amount > thi, false)",
    "fare_amount": "coalesce(fare_amount < flo OR fare_amount > fhi, false)",
    "total_amount": "coalesce(total_amount < olo OR total_amount > ohi, false)",
}

TRIPS_CLEAN_SQL = f"""
WITH {_FENCES}
SELECT v.* FROM v, f WHERE NOT ({" OR ".join(_OUT.values())})
"""

TRIP_OUTLIERS_SQL = f"""
WITH {_FENCES}
SELECT trip_id, list_filter([{", ".join(f"CASE WHEN {e} THEN '{c}' END" for c, e in _OUT.items())}],
                            lambda x: x IS NOT NULL) AS columns
FROM v, f WHERE {" OR ".join(_OUT.values())}
"""

LATE_TRIP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT trip_id, pickup_ts, dropoff_ts, ingest_ts FROM trips),
     x AS (SELECT date_sub('second', coalesce(dropoff_ts, pickup_ts), ingest_ts) AS delay FROM d)
SELECT CASE WHEN delay < 0 THEN 'clock_fault' WHEN delay <= 900 THEN 'on_time'
            WHEN delay <= 3600 THEN 'delayed' WHEN delay <= 86400 THEN 'late'
            ELSE 'very_late' END AS bucket, count(*) AS n
FROM x GROUP BY 1
"""

# Histogram of distance with width 0.1 mile, in integer hundredths of a mile.
DISTANCE_HISTOGRAM_SQL = f"""
WITH c AS ({TRIPS_CLEAN_SQL}),
     v AS (SELECT CAST(round(trip_distance * 100) AS BIGINT) AS x FROM c WHERE trip_distance IS NOT NULL),
     b AS (SELECT CAST(floor(min(x) / 10.0) AS BIGINT) + 1 AS kmin, max(x) AS mx FROM v),
     r AS (SELECT kmin, greatest(kmin, CAST(ceil(mx / 10.0) AS BIGINT)) AS kmax FROM b),
     h AS (SELECT greatest(CAST(ceil(x / 10.0) AS BIGINT), (SELECT kmin FROM r)) AS bin, count(*) AS n
           FROM v GROUP BY 1)
SELECT g.k AS bin, CAST((g.k - 1) * 0.1 AS DOUBLE) AS lo, CAST(g.k * 0.1 AS DOUBLE) AS hi,
       coalesce(h.n, 0) AS n
FROM r, generate_series(r.kmin, r.kmax) AS g(k) LEFT JOIN h ON h.bin = g.k
"""

HOURLY_DISTANCE_STATS_SQL = f"""
WITH c AS ({TRIPS_CLEAN_SQL})
SELECT hour_of_day, count(*) AS n, avg(trip_distance) AS mean_distance,
       median(trip_distance) AS median_distance
FROM c WHERE hour_of_day IS NOT NULL GROUP BY hour_of_day
"""

AIRPORT_PROFILE_SQL = f"""
WITH c AS ({TRIPS_CLEAN_SQL}),
     a AS (SELECT * FROM c WHERE rate_code IN (2, 3)),
     p AS (SELECT payment_type AS v, count(*) AS n FROM a WHERE payment_type IS NOT NULL
           GROUP BY 1 ORDER BY n DESC, v LIMIT 1),
     h AS (SELECT hour_of_day AS v, count(*) AS n FROM a WHERE hour_of_day IS NOT NULL
           GROUP BY 1 ORDER BY n DESC, v LIMIT 1)
SELECT (SELECT count(*) FROM a) AS n, (SELECT avg(total_amount) FROM a) AS mean_total,
       (SELECT avg(trip_distance) FROM a) AS mean_distance,
       (SELECT v FROM p) AS top_payment_type, (SELECT n FROM p) AS top_payment_n,
       (SELECT v FROM h) AS peak_hour, (SELECT n FROM h) AS peak_hour_n
"""

AIRPORT_FREQUENCY_TABLES_SQL = f"""
WITH c AS ({TRIPS_CLEAN_SQL}),
     a AS (SELECT * FROM c WHERE rate_code IN (2, 3))
SELECT 'payment_type' AS dimension, payment_type AS value, count(*) AS n
FROM a WHERE payment_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'hour_of_day', hour_of_day, count(*) FROM a WHERE hour_of_day IS NOT NULL GROUP BY 2
"""

ZONE_DAILY_DEMAND_SQL = f"""
WITH c AS ({TRIPS_CLEAN_SQL}),
     z AS (SELECT DISTINCT ON (location_id) location_id, borough, zone FROM taxi_zones)
SELECT CAST(pickup_ts AS DATE) AS pickup_date, pu_location_id, any_value(z.borough) AS borough,
       any_value(z.zone) AS zone, count(*) AS n_trips, avg(fare_amount) AS mean_fare,
       avg(CASE WHEN total_amount <> 0 THEN tip_amount / total_amount * 100 END) AS mean_tip_percent
FROM c LEFT JOIN z ON z.location_id = c.pu_location_id
GROUP BY 1, 2
"""

# One row per trip with all source columns (copies of a trip are identical).
TRIPS_DEDUP_UPSERT_SQL = "SELECT DISTINCT * FROM trips"

TRIP_REMOVAL_REASONS_SQL = f"""
SELECT trip_id, 'rules' AS stage, rules AS reasons FROM ({TRIP_QUARANTINE_SQL})
UNION ALL
SELECT trip_id, 'fences', columns FROM ({TRIP_OUTLIERS_SQL})
"""

# Hourly windows of distinct trips; a trip is late when it arrives more than two
# hours after its pickup hour ends.
_HOURLY = """
  d AS (SELECT DISTINCT trip_id, pickup_ts, ingest_ts, trip_distance FROM trips WHERE pickup_ts IS NOT NULL),
  w AS (SELECT date_trunc('hour', pickup_ts) AS window_start, trip_distance,
               coalesce(ingest_ts > date_trunc('hour', pickup_ts) + INTERVAL 3 HOUR, false) AS late FROM d),
  h AS (SELECT window_start, count_if(NOT late) AS n,
               avg(CASE WHEN NOT late THEN trip_distance END) AS mean_distance, count_if(late) AS n_late
        FROM w GROUP BY window_start)"""

TRIPS_STREAM_HOURLY_COUNTS_SQL = f"WITH {_HOURLY} SELECT * FROM h"

TRIPS_STREAM_CLOSED_WINDOWS_SQL = f"""WITH {_HOURLY}
SELECT * FROM h WHERE window_start + INTERVAL 3 HOUR < (SELECT max(ingest_ts) FROM trips)"""
