"""Frequent itemset mining as level-wise DataFrame jobs.

Baskets are ``(basket_id, items)`` with items sorted and distinct, plus any
grouping columns (a chunk, a store).  Level k carries one row per basket and
frequent k-itemset it contains, together with the basket's frequent items
that sort after the itemset's last item.  Level k+1 extends each row by one
of those items, counts the extensions with a map-side-combined aggregate,
keeps the frequent ones and carries their rows forward.  Rows name their
itemset by a number, so counting and joining never handle item lists.  No
basket ever enumerates subsets that contain an infrequent part, no row pairs
two baskets, and each level is written to the shared folder so that lineage
stays one level deep.

Two-pass SON (Savasere, Omiecinski and Navathe, 1995) runs the same loop
twice: once per chunk with a chunk-scaled threshold, then once globally,
restricted to the union of the chunks' itemsets, to count them exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.baskets import with_chunk
from quarry.session import checkpointed, stored

# Relative slack on chunk thresholds, so that chunking can never lose an
# itemset that is frequent overall to floating-point rounding.
CHUNK_SLACK = 1e-9


#: Most itemsets of a level that are sent to every task; more are joined by a shuffle.
SENT_ITEMSETS = 200_000


def _numbered(level: DataFrame) -> tuple[DataFrame, int]:
    """``level`` written down with a number ``node`` for each itemset, and how many there are."""
    level = checkpointed(level.withColumn("node", F.monotonically_increasing_id()))
    size = level.count()
    return (F.broadcast(level) if size <= SENT_ITEMSETS else level), size


def mine(baskets: DataFrame, min_count, groups: Sequence[str] = (),
         candidates: DataFrame | None = None, keep_rows: bool = False,
         max_size: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Level-wise mining; returns ``(itemsets, rows)``.

    ``itemsets`` has ``*groups, items, freq`` for every itemset whose count
    within its group reaches ``min_count`` (a number, or a DataFrame of
    ``*groups, min_count``).  With ``candidates`` (a DataFrame of ``items``
    closed under subsets), the threshold is ignored and every candidate
    found in some basket is counted exactly instead.  With ``keep_rows``,
    ``rows`` has one ``*groups, basket_id, items`` row per basket and
    counted itemset it contains (the containment join).
    """
    groups = list(groups)
    by_group = isinstance(min_count, DataFrame)
    if by_group and not groups:
        raise ValueError("a threshold table needs grouping columns; pass a number instead")
    bound = ["min_count"] if by_group else []
    enough = F.lit(True) if candidates is not None else F.col("freq") >= (F.col("min_count") if by_group else F.lit(float(min_count)))

    occ = baskets.select(*groups, "basket_id", F.explode("items").alias("item"))
    counts = occ.groupBy(*groups, "item").agg(F.count(F.lit(1)).alias("freq"))
    if candidates is not None:
        singles = candidates.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"))
        counts = counts.join(singles, "item", "left_semi")
    elif by_group:
        counts = counts.join(min_count, groups)
    level, n = _numbered(counts.filter(enough).select(*groups, *bound, "item", F.array("item").alias("items"), "freq"))
    found = [level.select(*groups, "items", "freq")]
    named = lambda rows, level: rows.select("basket_id", "node").join(level, "node").select(*groups, "basket_id", "items")
    if not n:
        return found[0], (found[0].select(*groups, F.lit(None).cast("long").alias("basket_id"), "items") if keep_rows else None)

    # Each basket reduced to its frequent items, sorted: the only items any
    # larger frequent itemset can use.
    rows = stored(occ.join(level.select(*groups, "item", "node"), [*groups, "item"])
                  .groupBy(*groups, "basket_id").agg(F.array_sort(F.collect_list(F.struct("item", "node"))).alias("held"))
                  .select("basket_id", F.col("held.item").alias("all"), F.posexplode("held").alias("p", "one"))
                  .select("basket_id", "one.node", F.slice("all", F.col("p") + 2, F.size("all")).alias("rest")))
    occurrences = [named(rows, level)]

    size = 1
    while max_size is None or size < max_size:
        size += 1
        ext = (rows.filter(F.size("rest") > 0).select("basket_id", F.col("node").alias("parent"), "rest", F.posexplode("rest").alias("p", "item"))
               .select("basket_id", "parent", "item", F.slice("rest", F.col("p") + 2, F.size("rest")).alias("rest")))
        parents = level.select(*groups, *bound, F.col("node").alias("parent"), F.col("items").alias("start"))
        if candidates is not None:
            # What may follow is known, so the rows are extended first and counted once they are few.
            wanted = (candidates.filter(F.size("items") == size)
                      .select("items", F.slice("items", 1, size - 1).alias("start"), F.col("items")[size - 1].alias("item")))
            level, n = _numbered(parents.join(wanted, "start").drop("start"))
        else:
            counts = ext.groupBy("parent", "item").agg(F.count(F.lit(1)).alias("freq"))
            counts = counts if by_group else counts.filter(enough)
            level, n = _numbered(counts.join(parents, "parent").filter(enough)
                                 .select(*groups, *bound, "parent", "item", F.concat("start", F.array("item")).alias("items"), "freq"))
        if not n:
            break
        rows = stored(ext.join(level.select("parent", "item", "node"), ["parent", "item"]).select("basket_id", "node", "rest"))
        counted = level
        if candidates is not None:
            counted = rows.groupBy("node").agg(F.count(F.lit(1)).alias("freq")).join(level, "node")
        found.append(counted.select(*groups, "items", "freq"))
        occurrences.append(named(rows, level))
    return reduce(DataFrame.unionByName, found), reduce(DataFrame.unionByName, occurrences) if keep_rows else None


def support_threshold(n: int, s: float) -> float:
    """Minimum count ``s * n`` in doubles; an itemset is frequent at or above it."""
    return float(s) * float(n)


def materialize(baskets: DataFrame) -> DataFrame:
    """Checkpoint the baskets once: every level re-reads them, never re-parses."""
    return checkpointed(baskets)


def apriori(baskets: DataFrame, s: float) -> DataFrame:
    """Every itemset contained in at least ``s * n`` of the n baskets."""
    baskets = materialize(baskets)
    n = baskets.count()
    return mine(baskets, support_threshold(n, s))[0]


def chunk_thresholds(chunked: DataFrame, s: float) -> DataFrame:
    """Per chunk c: ``s * n_c`` loosened by a relative 1e-9 (local SON threshold)."""
    return chunked.groupBy("chunk").agg(
        (F.lit(float(s)) * F.count(F.lit(1)).cast("double") * F.lit(1 - CHUNK_SLACK)).alias("min_count"))


def son_local(baskets: DataFrame, s: float, chunks: int = 4) -> DataFrame:
    """SON pass 1: ``chunk, items, freq`` of itemsets frequent within their chunk."""
    chunked = with_chunk(baskets, chunks)
    return mine(chunked, chunk_thresholds(chunked, s), groups=["chunk"])[0]


def son_candidates(local: DataFrame) -> DataFrame:
    """Distinct union of the chunks' frequent itemsets (closed under subsets)."""
    return local.select("items").distinct()


def itemset_support(baskets: DataFrame, candidates: DataFrame,
                    keep_rows: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """SON pass 2: exact global count of every candidate found in a basket."""
    return mine(baskets, None, candidates=candidates, keep_rows=keep_rows)


def son(baskets: DataFrame, s: float, chunks: int = 4) -> DataFrame:
    """Two-pass SON mining; the same rows as :func:`apriori`, whatever ``chunks`` is.

    Choose ``chunks`` so that each chunk's share of the threshold is above 1:
    below, every subset of every basket is locally frequent in the first pass.
    """
    baskets = materialize(baskets)
    n = baskets.count()
    cands = checkpointed(son_candidates(son_local(baskets, s, chunks)))
    counted, _ = itemset_support(baskets, cands)
    return counted.filter(F.col("freq") >= F.lit(support_threshold(n, s)))


def fpgrowth(baskets: DataFrame, s: float) -> DataFrame:
    """MLlib's parallel FP-growth, items sorted for comparison with the others."""
    from pyspark.ml.fpm import FPGrowth

    model = FPGrowth(itemsCol="items", minSupport=float(s), minConfidence=1.0).fit(
        baskets.select("items"))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def frequent_itemsets(baskets: DataFrame, s: float, method: str = "son", chunks: int = 4) -> DataFrame:
    """Every frequent itemset of any size with its count and size.

    ``method`` is ``son`` (two passes over chunks), ``apriori`` (one global
    level-wise pass) or ``fpgrowth`` (MLlib); all three return the same rows.
    """
    if method == "son":
        found = son(baskets, s, chunks)
    elif method == "apriori":
        found = apriori(baskets, s)
    elif method == "fpgrowth":
        found = fpgrowth(baskets, s)
    else:
        raise ValueError(f"unknown method {method!r}")
    return found.select("items", F.col("freq").cast("long"), F.size("items").alias("size"))


def by_group(baskets: DataFrame, group: str, s: float, min_count: int = 0) -> DataFrame:
    """Itemsets frequent within each group: count >= s*n_g and >= ``min_count``."""
    baskets = materialize(baskets)
    thresholds = baskets.groupBy(group).agg(
        F.greatest(F.lit(float(s)) * F.count(F.lit(1)).cast("double"),
                   F.lit(float(min_count))).alias("min_count"))
    return mine(baskets, thresholds, groups=[group])[0]


def itemset_text(items: Column) -> Column:
    """Items comma-joined, the line format of an itemset file."""
    return F.array_join(items, ",")
