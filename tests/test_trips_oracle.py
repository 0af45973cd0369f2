"""Trip jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from quarry.plans import trips as P
from quarry.plans import trips_sql as S
from tests.compare import assert_same

CASES = [
    (P.trips_typed_load, S.TYPED_TRIPS_SQL, 1),
    (P.trip_rule_flags, S.TRIP_RULE_FLAGS_SQL, 1),
    (P.trip_rule_counts, S.TRIP_RULE_COUNTS_SQL, 1),
    (P.trips_valid, S.TRIPS_VALID_SQL, 1),
    (P.trip_quarantine, S.TRIP_QUARANTINE_SQL, 1),
    (P.trip_numeric_summary, S.TRIP_NUMERIC_SUMMARY_SQL, 1),
    (P.trip_iqr_fences, S.TRIP_IQR_FENCES_SQL, 1),
    (P.trips_clean, S.TRIPS_CLEAN_SQL, 1),
    (P.trip_outliers, S.TRIP_OUTLIERS_SQL, 1),
    (P.late_trip_report, S.LATE_TRIP_REPORT_SQL, 1),
    (P.distance_histogram, S.DISTANCE_HISTOGRAM_SQL, 1),
    (P.hourly_distance_stats, S.HOURLY_DISTANCE_STATS_SQL, 1),
    (P.airport_profile, S.AIRPORT_PROFILE_SQL, None),
    (P.airport_frequency_tables, S.AIRPORT_FREQUENCY_TABLES_SQL, 2),
    (P.zone_daily_demand, S.ZONE_DAILY_DEMAND_SQL, 2),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trip_job_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql, key_cols=key)
