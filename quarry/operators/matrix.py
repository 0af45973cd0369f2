"""Sparse integer matrices: parsing, canonical form and products.

A matrix is a DataFrame of cells ``(i, j, v)``.  The product
``C[i,j] = sum_k A[i,k] * B[k,j]`` is one equi-join on the inner index and
one partially aggregated sum, so the shuffle volume is the input plus the
pre-combined partial products; nothing is ever paired as a cartesian
product.  Sums are exact 64-bit integers (ANSI arithmetic raises on
overflow rather than wrapping).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.parsing import INTEGER_PATTERN

# Characters stripped around each field of a matrix line.
FIELD_PAD = " \t"


def parse_matrix_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``i, j, v`` and ``reason`` to raw ``row,col,value`` lines.

    A line is valid when it has at least three comma-separated fields and
    each of the first three, with spaces and tabs stripped, is a 64-bit
    base-10 integer; later fields are ignored.  ``reason`` is NULL for a
    valid line, else ``blank``, ``too_few_fields`` or ``not_integer``.

    The line is split once (at most four parts: three fields and the rest)
    and the fields are trimmed without regular expressions; the parsed
    values are kept as columns so no expression is evaluated twice.
    """
    line = F.col(line_col)
    parts = F.split(line, ",", 4)
    trimmed = lines.select("*", *[F.trim(F.get(parts, n), F.lit(FIELD_PAD)).alias(f"_s{n}") for n in range(3)],
                           F.size(parts).alias("_n"))
    values = trimmed.select("*", *[F.when(F.col(f"_s{n}").rlike(INTEGER_PATTERN),
                                          F.col(f"_s{n}").try_cast("long")).alias(f"_v{n}") for n in range(3)])
    reason = (F.when(line.isNull() | (F.trim(line, F.lit(FIELD_PAD)) == ""), "blank")
              .when(F.col("_n") < 3, "too_few_fields")
              .when(F.col("_v0").isNull() | F.col("_v1").isNull() | F.col("_v2").isNull(), "not_integer"))
    out = values.withColumn("reason", reason)
    return (out.withColumns({name: F.when(F.col("reason").isNull(), F.col(f"_v{n}"))
                             for n, name in enumerate(["i", "j", "v"])})
            .drop("_s0", "_s1", "_s2", "_n", "_v0", "_v1", "_v2"))


def valid_cells(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_matrix_lines` that parsed."""
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_matrix_lines` that did not parse, with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).drop("i", "j", "v")


def canonical(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One cell per coordinate, summing repeated entries (a zero sum is kept).

    Only a total beyond 64 bits overflows, whatever its parts add up to on the way.
    """
    return cells.groupBy(*by, "i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).cast("long").alias("v"))


# Pairs of cells that one task should multiply for a single inner index.
PAIRS_PER_PART = 1 << 24
# Cells of B that one part of a heavy inner index may hold.
CELLS_PER_PART = 1 << 12
# Heavy inner indexes are shipped to every task while there are at most this many.
BROADCAST_KEYS = 1_000_000


def split_heavy_keys(a: DataFrame, b: DataFrame, pairs: int = PAIRS_PER_PART,
                     cells: int = CELLS_PER_PART) -> tuple[DataFrame, DataFrame]:
    """Add ``pa`` and ``pb`` to both sides, so that a join on ``k, pa, pb`` spreads heavy inner indexes.

    The A cells of an index with too many pairs are dealt into parts, and so
    are its B cells when they are many; each part of one side meets each part
    of the other once.  All other indexes stay whole.
    """
    n_a = a.groupBy("k").agg(F.count(F.lit(1)).alias("n_a"))
    n_b = b.groupBy("k").agg(F.count(F.lit(1)).alias("n_b"))
    parts_b = F.ceil(F.col("n_b") / cells)
    parts_a = F.ceil(F.col("n_a") * F.least("n_b", F.lit(cells)) / pairs)
    heavy = (n_a.join(n_b, "k").filter(F.col("n_a").cast("double") * F.col("n_b") > pairs)
             .select("k", parts_a.cast("int").alias("_parts_a"), parts_b.cast("int").alias("_parts_b")).persist())
    if heavy.count() <= BROADCAST_KEYS:
        heavy = F.broadcast(heavy)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        own_parts, other_parts = (F.coalesce(F.col(f"_parts_{p}"), F.lit(1)) for p in (own, other))
        return (side.join(heavy, "k", "left")
                .withColumns({f"p{own}": F.pmod(F.xxhash64(*side.columns), own_parts).cast("int"),
                              f"p{other}": F.explode(F.sequence(F.lit(0), other_parts - 1))})
                .drop("_parts_a", "_parts_b"))

    return dealt(a, "a", "b"), dealt(b, "b", "a")


def partial_products(a: DataFrame, b: DataFrame, broadcast_b: bool = False,
                     keep_ids: str | None = None, pairs_per_part: int = PAIRS_PER_PART,
                     hint: str | None = None) -> DataFrame:
    """Every product of an A cell and a B cell sharing the inner index.

    Output ``(i, k, j, v)``; with ``keep_ids`` naming an id column present on
    both sides, also ``a_<id>`` and ``b_<id>``.  The join is an equi-join on
    k, where an index with more than ``pairs_per_part`` products is dealt to
    several tasks; ``broadcast_b`` ships B to every task instead, which the
    caller enables only after checking B's size.  ``hint`` (``merge``,
    ``shuffle_hash``) forces a join strategy when the caller knows better than
    the planner.
    """
    left = a.select(*([F.col(keep_ids).alias(f"a_{keep_ids}")] if keep_ids else []),
                    F.col("i"), F.col("j").alias("k"), F.col("v").alias("av"))
    right = b.select(*([F.col(keep_ids).alias(f"b_{keep_ids}")] if keep_ids else []),
                     F.col("i").alias("k"), F.col("j"), F.col("v").alias("bv"))
    keys = ["k"]
    if broadcast_b:
        right = F.broadcast(right)
    else:
        left, right = split_heavy_keys(left, right, pairs_per_part)
        right = right.hint(hint) if hint else right
        keys += ["pa", "pb"]
    ids = [f"a_{keep_ids}", f"b_{keep_ids}"] if keep_ids else []
    return (left.join(right, keys)
            .select(*ids, "i", "k", "j", (F.col("av") * F.col("bv")).alias("v")))


def sum_cells(products: DataFrame) -> DataFrame:
    """Sum partial products sharing a coordinate (map-side combined first).

    Sums are kept wide, so only a total beyond 64 bits overflows, in whatever order its parts are added.
    """
    return products.groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).cast("long").alias("v"))


def matmul(a: DataFrame, b: DataFrame, broadcast_b: bool = False, hint: str | None = None) -> DataFrame:
    """Sparse product of two cell DataFrames ``(i, j, v)``.

    A cell exists when at least one pair of cells meets on the inner index,
    even if its sum is 0; coordinates without a pair are absent.
    ``broadcast_b`` and ``hint`` are those of :func:`partial_products`.
    """
    return sum_cells(partial_products(a, b, broadcast_b, hint=hint))


def format_cells(cells: DataFrame) -> DataFrame:
    """Cells as text lines ``i,j<TAB>v``."""
    return cells.select(F.format_string("%d,%d\t%d", "i", "j", "v").alias("value"))
