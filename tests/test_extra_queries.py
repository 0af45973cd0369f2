"""Queries beyond the core set: removal reasons and stream-derived views."""

import pytest

from quarry.plans import trips as P
from quarry.plans import trips_sql as S
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_removal_reasons_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(P.trip_removal_reasons(spark, data_dir), data_dir, S.TRIP_REMOVAL_REASONS_SQL)


def test_removal_and_clean_cover_every_trip(spark, odd):
    removed = P.trip_removal_reasons(spark, odd).select("trip_id")
    clean = P.trips_clean(spark, odd).select("trip_id")
    total = P.trips_typed_load(spark, odd).count()
    assert removed.count() + clean.count() == total
    assert removed.union(clean).distinct().count() == total
