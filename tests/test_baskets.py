"""Basket jobs: SQL checks, brute-force mining checks and small hand-made cases."""

import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.operators import baskets as B
from quarry.operators import itemsets as I
from quarry.operators import rules as R
from quarry.operators.graph import linked_groups
from quarry.plans import baskets as P
from quarry.plans import baskets_sql as S
from tests.compare import assert_same

SQL_CASES = [
    (P.basket_parse, S.BASKET_PARSE_SQL, 1),
    (P.basket_quarantine, S.BASKET_QUARANTINE_SQL, 1),
    (P.basket_stats, S.BASKET_STATS_SQL, 1),
    (P.basket_pair_counts, S.BASKET_PAIR_COUNTS_SQL, 2),
    (P.top_products, S.TOP_PRODUCTS_SQL, 1),
    (P.product_families, S.PRODUCT_FAMILIES_SQL, 1),
]


@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_basket_job_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql, key_cols=key)


def brute_force(baskets, s):
    """Every itemset and its count, by enumerating all subsets (small inputs only)."""
    counts = {}
    for items in baskets:
        for k in range(1, len(items) + 1):
            for sub in combinations(sorted(items), k):
                counts[sub] = counts.get(sub, 0) + 1
    n = len(baskets)
    return {k: v for k, v in counts.items() if v >= s * n}


SMALL = [[1, 2, 3], [1, 2], [1, 3], [2, 3], [1, 2, 3, 4], [5]]


def small_df(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "basket_id long, items array<long>")


@pytest.mark.parametrize("method", ["son", "apriori", "fpgrowth"])
@pytest.mark.parametrize("s,expected", [
    (0.3, {(1,): 4, (2,): 4, (3,): 4, (1, 2): 3, (1, 3): 3, (2, 3): 3, (1, 2, 3): 2}),
    (0.5, {(1,): 4, (2,): 4, (3,): 4, (1, 2): 3, (1, 3): 3, (2, 3): 3}),
    (1.0, {}),
])
def test_small_baskets(spark, method, s, expected):
    got = I.frequent_itemsets(small_df(spark, SMALL), s, method=method).collect()
    assert {tuple(r["items"]): r["freq"] for r in got} == expected
    assert all(r["size"] == len(r["items"]) for r in got)


def test_threshold_in_doubles(spark):
    # 0.07 * 100 is just above 7, so 7 of 100 baskets is not enough;
    # 0.07 * 500 is exactly 35, so 35 of 500 is.
    rows = [[1] if i < 7 else [2] for i in range(100)]
    got = I.frequent_itemsets(small_df(spark, rows), 0.07, method="son").collect()
    assert (1,) not in {tuple(r["items"]) for r in got}
    rows = [[1] if i % 100 < 7 else [2] for i in range(500)]
    got = I.frequent_itemsets(small_df(spark, rows), 0.07, method="son", chunks=5).collect()
    assert (1,) in {tuple(r["items"]) for r in got}


def test_parse_rules(spark):
    lines = [(1, "2,1,1"), (2, " 3, 4 "), (3, "1,2,"), (4, "x12,3"), (5, "   "), (6, None),
             (7, ""), (8, "-5,7"), (9, "99999999999999999999")]
    df = spark.createDataFrame(lines, "basket_id long, line string")
    got = {r["basket_id"]: (r["status"], r["items"]) for r in B.parse_basket_lines(df).collect()}
    assert got[1] == ("valid", [1, 2])
    assert got[2] == ("valid", [3, 4])
    assert got[3][0] == "invalid" and got[4][0] == "invalid" and got[9][0] == "invalid"
    assert got[5][0] == got[6][0] == got[7][0] == "blank"
    assert got[8] == ("valid", [-5, 7])


@pytest.mark.parametrize("chunks", [1, 2, 3, 8])
def test_son_equals_brute_force(spark, sf0001, chunks):
    baskets = P.valid_baskets(spark, sf0001).select("basket_id", "items")
    rows = [r["items"] for r in baskets.collect()]
    small = [r for r in rows if len(r) <= 14]
    df = small_df(spark, small)
    expect = brute_force(small, 0.05)
    got = I.frequent_itemsets(df, 0.05, method="son", chunks=chunks).collect()
    assert {tuple(r["items"]): r["freq"] for r in got} == expect


def test_son_matches_fpgrowth_on_table(spark, sf001):
    baskets = P.valid_baskets(spark, sf001).select("basket_id", "items")
    son = {tuple(r["items"]): r["freq"] for r in I.frequent_itemsets(baskets, 0.01, "son").collect()}
    fp = {tuple(r["items"]): r["freq"] for r in I.frequent_itemsets(baskets, 0.01, "fpgrowth").collect()}
    assert son == fp and len(son) > 0


def test_son_pipeline_consistency(spark, sf0001):
    s = 0.08
    local = P.son_local_itemsets(spark, sf0001, s).collect()
    cands = {tuple(r["items"]) for r in P.son_candidates(spark, sf0001, s).collect()}
    assert cands == {tuple(r["items"]) for r in local}
    for c in cands:
        for k in range(1, len(c)):
            assert all(sub in cands for sub in combinations(c, k))
    support = {tuple(r["items"]): r["freq"] for r in P.itemset_support(spark, sf0001, s).collect()}
    assert set(support) == cands
    contain = P.itemset_containment(spark, sf0001, s).groupBy("items").count().collect()
    assert {tuple(r["items"]): r["count"] for r in contain} == support
    n = P.valid_baskets(spark, sf0001).count()
    freq = {tuple(r["items"]): r["freq"] for r in P.son_frequent_itemsets(spark, sf0001, s).collect()}
    assert freq == {k: v for k, v in support.items() if v >= s * n}


def test_by_store_matches_per_store_brute_force(spark, sf001):
    got = P.frequent_itemsets_by_store(spark, sf001).collect()
    baskets = P.valid_baskets(spark, sf001).select("store_id", "items").collect()
    per_store = {}
    for r in baskets:
        per_store.setdefault(r["store_id"], []).append(r["items"])
    store = 17
    rows = per_store[store]
    counts = {}
    for items in rows:
        for k in (1, 2):
            for sub in combinations(items, k):
                counts[sub] = counts.get(sub, 0) + 1
    expect = {k: v for k, v in counts.items() if v >= 0.02 * len(rows) and v >= 5}
    mine = {tuple(r["items"]): r["freq"] for r in got if r["store_id"] == store and len(r["items"]) <= 2}
    assert mine == expect


def test_product_counts_approx_bounds(spark, sf001):
    baskets = P.valid_baskets(spark, sf001)
    n = baskets.count()
    exact = {r["item"]: r["n"] for r in B.item_occurrences(baskets).groupBy("item")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["item"]: r["est_n"] for r in P.product_counts_approx(spark, sf001).collect()}
    for item, c in exact.items():
        if c >= 0.006 * n:
            assert item in got
        if c < 0.004 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.001 * n


MINING_SQL = [
    (P.son_frequent_itemsets, S.SON_FREQUENT_ITEMSETS_SQL),
    (P.son_local_itemsets, S.SON_LOCAL_ITEMSETS_SQL),
    (P.son_candidates, S.SON_CANDIDATES_SQL),
    (P.itemset_support, S.ITEMSET_SUPPORT_SQL),
    (P.itemset_containment, S.ITEMSET_CONTAINMENT_SQL),
    (P.frequent_itemsets_by_store, S.FREQUENT_ITEMSETS_BY_STORE_SQL),
    (P.basket_rules, S.BASKET_RULES_SQL),
    (P.basket_recommendations, S.BASKET_RECOMMENDATIONS_SQL),
    (P.son_local_itemsets_by_size, S.SON_LOCAL_ITEMSETS_BY_SIZE_SQL),
]


@pytest.mark.parametrize("job,sql", MINING_SQL, ids=[c[0].__name__ for c in MINING_SQL])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mining_matches_recursive_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_long_line_parses(spark):
    line = ",".join(str(10_000 + i % 7) for i in range(200_000))
    df = spark.createDataFrame([(1, line), (2, line + ",x")], "basket_id long, line string")
    got = {r["basket_id"]: (r["status"], r["items"]) for r in B.parse_basket_lines(df).collect()}
    assert got == {1: ("valid", [10_000 + i for i in range(7)]), 2: ("invalid", None)}


@pytest.mark.parametrize("least", [0.0, 0.7])
def test_rules_and_recommendations_equal_brute_force(spark, least):
    import random
    pick = random.Random(3)
    rows = [sorted(pick.sample(range(8), pick.randrange(1, 7))) for _ in range(60)] + [[7], [7], []]
    n, counts = len(rows), brute_force(rows, 0.1)
    expected = {}
    for z, freq in counts.items():
        for size in range(1, len(z)):
            for x in combinations(z, size):
                y = tuple(i for i in z if i not in x)
                if freq / counts[x] >= least:
                    expected[x, y] = (freq, freq / counts[x], freq / counts[x] / (counts[y] / n))
    df = small_df(spark, rows)
    rules = R.association_rules(I.apriori(df, 0.1), n, least)
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): tuple(r)[2:] for r in rules.collect()}
    assert got == expected and len(got) > 20

    best = []
    for basket, items in enumerate(rows):
        scores = {}
        for (x, y), (_, confidence, _) in expected.items():
            if len(y) == 1 and set(x) <= set(items) and y[0] not in items:
                scores[y[0]] = max(confidence, scores.get(y[0], 0))
        ranked = sorted((-c, item) for item, c in scores.items())[:3]
        best += [(basket, i + 1, item, -c) for i, (c, item) in enumerate(ranked)]
    assert sorted(tuple(r) for r in R.recommend(df, rules, 3).collect()) == best


def test_too_low_support_is_reported_not_mined(spark, sf0001):
    rows = P.son_local_itemsets_by_size(spark, sf0001, s=0.001).collect()
    assert sorted(tuple(r) for r in rows) == [(c, None, None) for c in range(4)]


def test_sketch_with_few_counters_keeps_heavy_products(spark, sf001):
    exact = {r["item"]: r["n"] for r in P.product_counts(spark, sf001).collect()}
    got = {r["item"]: r["est_n"] for r in P.product_counts_approx(spark, sf001, report=0.05, tracked=1500).collect()}
    n = P.valid_baskets(spark, sf001).count()
    assert {i for i, c in exact.items() if c >= 0.06 * n} <= set(got)


def test_linked_groups(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 7), (200, 201), (300, 300)] + [(500, i) for i in range(501, 700)] + [(8, 7)]
    found = {r["node"]: r["first"] for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 0, 200: 200, 201: 200, 300: 300, **{i: 500 for i in range(500, 700)}}
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_mining_writes_few_bytes_for_each_itemset_of_a_basket(spark):
    # Made-up baskets: each of the 255 itemsets of eight products is frequent.
    baskets = spark.range(2000).select(F.col("id").alias("basket_id"), F.expr("sequence(10000000001, 10000000008)").alias("items"))
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    written = lambda: sum(os.path.getsize(f"{d}/{f}") for d, _, files in os.walk(root) for f in files)
    before = written()
    itemsets, rows = I.mine(baskets, 100, keep_rows=True)
    assert itemsets.count() == 255 and rows.distinct().count() == 255 * 2000
    assert written() - before < 10 * 255 * 2000


def test_recommendation_tasks_hold_a_bounded_number_of_baskets(spark, monkeypatch):
    monkeypatch.setattr(R, "BASKETS_PER_TASK", 10)
    # Made-up baskets: products 1 and 2 are often bought together.
    df = small_df(spark, [[1, 2], [1], [2, 3], [1, 2, 3]] * 100)
    found = R.recommend(df, R.association_rules(I.apriori(df, 0.1), 400))
    assert found.rdd.getNumPartitions() >= 40
    assert found.groupBy("basket_id").count().count() == 300
