"""Reference SQL (DuckDB dialect) for the exact parts of the tip model."""

from quarry.plans.trips_sql import TRIPS_CLEAN_SQL

TIP_PERCENT_NON_CASH_SQL = f"""
WITH c AS ({TRIPS_CLEAN_SQL})
SELECT trip_id, payment_type, tip_amount, fare_amount, total_amount,
       CASE WHEN total_amount <> 0 THEN tip_amount / total_amount * 100 END AS tip_percent
FROM c WHERE payment_type IS DISTINCT FROM 2
"""

_SPLIT = f"""
  m AS ({TIP_PERCENT_NON_CASH_SQL}),
  o AS (SELECT m.*, row_number() OVER (ORDER BY md5('42:' || CAST(trip_id AS VARCHAR)), trip_id) - 1 AS pos,
               count(*) OVER () AS n FROM m),
  s AS (SELECT o.*, CASE WHEN pos < floor(0.75 * n) THEN 'train' ELSE 'test' END AS split FROM o),
  smp AS (SELECT s.*, CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS rank FROM s
          WHERE split = 'train' AND NOT coalesce(tip_percent > 70, false)
          QUALIFY rank <= 10000)"""

TRIP_TRAIN_TEST_SPLIT_SQL = f"WITH {_SPLIT} SELECT trip_id, split, CAST(pos AS BIGINT) AS pos FROM s"

TRIP_TRAINING_SAMPLE_SQL = f"WITH {_SPLIT} SELECT trip_id, rank FROM smp"

TIP_BASELINE_R2_SQL = f"""
WITH {_SPLIT},
  g AS (SELECT payment_type, avg(tip_percent) AS mu FROM smp GROUP BY payment_type),
  t AS (SELECT s.tip_percent AS y,
               coalesce(g.mu, (SELECT avg(tip_percent) FROM smp)) AS p
        FROM s LEFT JOIN g ON g.payment_type IS NOT DISTINCT FROM s.payment_type
        WHERE s.split = 'test' AND s.tip_percent IS NOT NULL),
  agg AS (SELECT count(*) AS n, sum((y - p) * (y - p)) AS sse,
                 sum((y - (SELECT avg(y) FROM t)) * (y - (SELECT avg(y) FROM t))) AS sst FROM t)
SELECT n, sse, sst, CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2 FROM agg
"""
