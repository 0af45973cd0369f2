"""The end-to-end trip report: every section present and consistent with the jobs."""

from quarry.plans import report, tipmodel
from quarry.plans import trips as P


def test_report_sections_and_counts(spark, odd):
    rows = {(r["section"], r["metric"]): r["value"] for r in report.taxi_analysis_report(spark, odd).collect()}
    sections = {s for s, _ in rows}
    assert sections == {"cleaning", "fences", "summary", "histogram", "hourly", "airport", "tip_model"}
    assert rows[("cleaning", "distinct_trips")] == P.trips_typed_load(spark, odd).count()
    assert rows[("cleaning", "rule_valid")] == P.trips_valid(spark, odd).count()
    assert rows[("cleaning", "clean")] == P.trips_clean(spark, odd).count()
    assert rows[("histogram", "rows")] == rows[("cleaning", "clean")]
    fences = {r["column"]: (r["lo"], r["hi"]) for r in P.trip_iqr_fences(spark, odd).collect()}
    assert rows[("fences", "trip_distance.lo")] == fences["trip_distance"][0]
    fit = {r["split"]: r for r in tipmodel.tip_model(spark, odd).collect()}
    assert rows[("tip_model", "test.n")] == fit["test"]["n"]
    assert rows[("tip_model", "test.r2")] > rows[("tip_model", "baseline_test.r2")]
