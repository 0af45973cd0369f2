"""Matrix jobs against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import matrix as M
from quarry.plans import matrices as P
from quarry.plans import matrices_sql as S
from tests.compare import assert_same

CASES = [
    (P.matrix_cells, S.MATRIX_CELLS_SQL, 1),
    (P.matrix_line_quarantine, S.MATRIX_LINE_QUARANTINE_SQL, 1),
    (P.matrix_canonical, S.MATRIX_CANONICAL_SQL, 3),
    (P.matrix_partial_products, S.MATRIX_PARTIAL_PRODUCTS_SQL, 2),
    (P.sparse_matmul, S.SPARSE_MATMUL_SQL, 2),
    (P.sparse_matmul_staged, S.SPARSE_MATMUL_SQL, 2),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matrix_job_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql, key_cols=key)


def test_heavy_inner_index_spreads_over_tasks(spark):
    a = spark.createDataFrame([(i, i % 3 if i % 2 else 7, i) for i in range(4000)], "i long, j long, v long")
    b = spark.createDataFrame([(7, j, j) for j in range(60)] + [(1, 5, 2)], "i long, j long, v long")
    cells = lambda df: sorted(map(tuple, df.collect()))
    products = M.partial_products(a, b, pairs_per_part=10_000)
    assert cells(products) == cells(M.partial_products(a, b, broadcast_b=True))
    left, right = M.split_heavy_keys(a.select("i", F.col("j").alias("k")), b.select(F.col("i").alias("k"), "j"), 10_000, cells=25)
    parts = left.filter("k = 7").groupBy("pa", "pb").count().collect()
    assert len({r["pa"] for r in parts}) == 5 and len({r["pb"] for r in parts}) == 3
    assert max(r["count"] for r in parts) < 2 * 2000 / 5 and left.filter("k <> 7").select("pa", "pb").distinct().count() == 1
    met = left.join(right, ["k", "pa", "pb"])
    assert met.count() == met.select("i", "k", "j").distinct().count() == 2000 * 60 + a.filter("j = 1").count()


def test_canonical_sums_beyond_64_bits_on_the_way(spark):
    top = 2**63 - 1
    cells = spark.createDataFrame([(0, 0, top), (0, 0, top), (0, 0, -top)], "i long, j long, v long").coalesce(1)
    assert [tuple(r) for r in M.canonical(cells).collect()] == [(0, 0, top)]
