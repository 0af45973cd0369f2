"""Physical-plan checks: the shapes that would not survive a large cluster."""

import pytest

from quarry.plans import baskets, matrices, report, reviews, tipmodel, trips

JOBS = [
    trips.trips_typed_load, trips.trips_valid, trips.trip_quarantine, trips.trips_clean,
    trips.trip_outliers, trips.distance_histogram, trips.hourly_distance_stats, trips.airport_profile,
    trips.airport_frequency_tables, trips.zone_daily_demand, trips.trip_numeric_summary,
    trips.trip_rule_counts, trips.late_trip_report, trips.trip_removal_reasons,
    matrices.sparse_matmul, matrices.matrix_partial_products, matrices.matrix_canonical,
    baskets.basket_parse, baskets.basket_pair_counts, baskets.top_products, baskets.basket_stats,
    baskets.son_frequent_itemsets, baskets.frequent_itemsets_by_store,
    reviews.nb_train, reviews.nb_classify, reviews.nb_scores, reviews.top_tokens_by_class,
    reviews.hotel_review_sentiment, reviews.review_vocabulary_approx, reviews.nb_holdout_accuracy,
    tipmodel.trip_train_test_split, tipmodel.trip_training_sample, tipmodel.tip_baseline_r2,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pairing_and_no_python(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert not any(node in text for node in PYTHON_NODES)


def bracket_groups(text):
    """Number of top-level [...] groups in a plan line."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def unpartitioned_windows(text):
    """Plan lines of windows without a partition list, with the lines below them."""
    lines = text.splitlines()
    out = []
    for n, line in enumerate(lines):
        body = line.split("Window ", 1)
        if len(body) == 2 and body[1].startswith("[") and bracket_groups(body[1]) == 2:
            out.append((line, "\n".join(lines[n + 1:n + 6])))
    return out


def test_window_check_sees_unpartitioned_windows(spark, sf0001):
    found = unpartitioned_windows(plan_text(baskets.top_products(spark, sf0001)))
    assert found and "TakeOrderedAndProject" in found[0][1]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_unpartitioned_windows_only_over_limits(spark, sf0001, job):
    for line, below in unpartitioned_windows(plan_text(job(spark, sf0001))):
        assert "TakeOrderedAndProject" in below or "Limit" in below, line


def test_python_only_in_kernel_regression(spark, sf0001):
    text = plan_text(tipmodel.tip_svr_predict(spark, sf0001))
    assert "MapInPandas" in text
    assert "CartesianProduct" not in text


def test_report_has_no_pairing(spark, sf0001):
    text = plan_text(report.taxi_analysis_report(spark, sf0001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
