"""Approximate quartiles and cleaning stay inside their stated error bands."""

import math

import pytest

from quarry.operators import trips as T
from quarry.plans import trips as P


def exact_sorted(spark, data_dir, col):
    vals = [r[0] for r in P.trips_valid(spark, data_dir).select(col).collect() if r[0] is not None]
    return sorted(vals)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_rank_band(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r["column"]: r for r in P.trip_quantiles_approx(spark, data_dir).collect()}
    for col in T.FENCE_COLUMNS:
        vals = exact_sorted(spark, data_dir, col)
        n = len(vals)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            lo = vals[max(0, math.floor((p - 0.001) * (n - 1)))]
            hi = vals[min(n - 1, math.ceil((p + 0.001) * (n - 1)))]
            assert lo <= got[col][name] <= hi, (col, name)


def fences_at(spark, data_dir, q1, q3):
    valid = P.trips_valid(spark, data_dir)
    return P.fences_of(valid, exact=True, probs=(q1, q3))


def inside(row, fences):
    return all(row[c] is None or lo <= row[c] <= hi for c, (lo, hi) in fences.items())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_approx_between_inner_and_outer_fences(spark, request, which):
    data_dir = request.getfixturevalue(which)
    f_in = fences_at(spark, data_dir, 0.251, 0.749)
    f_out = fences_at(spark, data_dir, 0.249, 0.751)
    valid = P.trips_valid(spark, data_dir).collect()
    kept = {r["trip_id"] for r in P.trips_clean_approx(spark, data_dir).select("trip_id").collect()}
    for r in valid:
        if inside(r, f_in):
            assert r["trip_id"] in kept
        if not inside(r, f_out):
            assert r["trip_id"] not in kept


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fences_by_rank_selection(spark, request, which):
    data_dir = request.getfixturevalue(which)
    valid = P.trips_valid(spark, data_dir)
    a = P.fences_of(valid)
    b = P.fences_of(valid, exact="select")
    for c in T.FENCE_COLUMNS:
        assert all(abs(x - y) <= 1e-9 * max(1.0, abs(x)) for x, y in zip(a[c], b[c])), (c, a[c], b[c])
