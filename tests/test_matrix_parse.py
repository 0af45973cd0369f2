"""Matrix line parsing on hand-made odd lines, and the product on a tiny example."""

from quarry.operators import matrix as M

LINES = [
    (1, "A", " 12, 5 ,-3 "), (2, "A", "1,2,3,note"), (3, "A", "1;2;3"), (4, "A", "0x1F,1,1"),
    (5, "A", "--4,1,1"), (6, "A", "1,3e2,1"), (7, "A", "1,1,NaN"), (8, "A", ""), (9, "A", None),
    (10, "A", " \t "), (11, "A", "9223372036854775807,0,1"), (12, "A", "9223372036854775808,0,1"),
    (13, "A", "1,2"), (14, "A", "1,,3"), (15, "A", "\t7\t,8,9"), (16, "A", "1,2,3,"),
]


def test_reasons_and_values(spark):
    df = spark.createDataFrame(LINES, "line_id long, matrix string, line string")
    got = {r["line_id"]: (r["reason"], r["i"], r["j"], r["v"]) for r in M.parse_matrix_lines(df).collect()}
    assert got[1] == (None, 12, 5, -3)
    assert got[2] == (None, 1, 2, 3)
    assert got[3][0] == "too_few_fields"
    for k in (4, 5, 6, 7, 12, 14):
        assert got[k][0] == "not_integer", k
    for k in (8, 9, 10):
        assert got[k][0] == "blank", k
    assert got[11] == (None, 9223372036854775807, 0, 1)
    assert got[13][0] == "too_few_fields"
    assert got[15] == (None, 7, 8, 9)
    assert got[16] == (None, 1, 2, 3)


def test_tiny_product(spark):
    a = spark.createDataFrame([(0, 0, 1), (0, 1, 2), (1, 0, 3), (2, 5, 9)], "i long, j long, v long")
    b = spark.createDataFrame([(0, 0, 4), (0, 1, 2), (1, 0, 5), (1, 1, -1)], "i long, j long, v long")
    got = sorted(tuple(r) for r in M.matmul(a, b).collect())
    assert got == [(0, 0, 14), (0, 1, 0), (1, 0, 12), (1, 1, 6)]
    a2 = a.unionByName(spark.createDataFrame([(0, 0, 1)], "i long, j long, v long"))
    got = {(r["i"], r["j"]): r["v"] for r in M.matmul(a2, b, broadcast_b=True).collect()}
    assert got[(0, 0)] == 18 and got[(0, 1)] == 2


def test_staged_product_resumes_after_phase_one(spark, tmp_out):
    from quarry.plans.matrices import staged_matmul

    a = spark.createDataFrame([(0, 0, 1), (0, 1, 2)], "i long, j long, v long")
    b = spark.createDataFrame([(0, 0, 4), (1, 0, 5)], "i long, j long, v long")
    folder = f"{tmp_out}/staged"
    # Phase one already committed, with partials that differ from a fresh run:
    # the product must come from them, so phase one is skipped and phase two
    # reads only the folder.
    spark.createDataFrame([(0, 0, 100), (0, 0, 1), (5, 5, 7)], "i long, j long, v long") \
        .write.parquet(f"{folder}/partials")
    got = sorted(tuple(r) for r in staged_matmul(spark, a, b, folder).collect())
    assert got == [(0, 0, 101), (5, 5, 7)]
    # A second run finds both phases done and returns the same product.
    assert sorted(tuple(r) for r in staged_matmul(spark, a, b, folder).collect()) == got
    fresh = sorted(tuple(r) for r in staged_matmul(spark, a, b, f"{tmp_out}/fresh").collect())
    assert fresh == [(0, 0, 14)]


def test_product_overflow_raises_instead_of_wrapping(spark):
    import pytest
    from pyspark.errors import ArithmeticException

    big = 2 ** 62
    a = spark.createDataFrame([(0, 0, big)], "i long, j long, v long")
    b = spark.createDataFrame([(0, 0, 4)], "i long, j long, v long")
    with pytest.raises(ArithmeticException):
        M.matmul(a, b).collect()
