"""Basket jobs: parsing, statistics, product counts and frequent itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import baskets as B
from quarry.operators import itemsets as I
from quarry.operators import rules as R
from quarry.operators.graph import linked_groups
from quarry.session import checkpointed
from quarry.sources.tables import read_table

DEFAULT_SUPPORT = 0.01


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct basket lines with their parse status and items."""
    return B.parse_basket_lines(B.distinct_baskets(read_table(spark, data_dir, "basket_lines")))


def valid_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid basket: ``basket_id, store_id, placed_ts, items``."""
    return (parsed(spark, data_dir).filter(F.col("status") == "valid")
            .select("basket_id", "store_id", "placed_ts", "items"))


def basket_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean baskets with sorted, distinct items (blank and invalid lines left out)."""
    return valid_baskets(spark, data_dir)


def basket_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are neither blank nor parsable, kept aside with their raw text."""
    return (parsed(spark, data_dir).filter(F.col("status") == "invalid")
            .select("basket_id", "store_id", "line"))


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid baskets and the longest basket per chunk (basket_id mod 4), plus overall."""
    chunked = B.with_chunk(valid_baskets(spark, data_dir))
    return (chunked.rollup("chunk")
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.size("items")).alias("max_len")))


def son_local_itemsets(spark: SparkSession, data_dir: str, s: float = DEFAULT_SUPPORT) -> DataFrame:
    """SON pass 1: itemsets frequent within each chunk, with their chunk counts."""
    return I.son_local(valid_baskets(spark, data_dir), s).select("chunk", "items", "freq")


def son_candidates(spark: SparkSession, data_dir: str, s: float = DEFAULT_SUPPORT) -> DataFrame:
    """Union of all chunks' locally frequent itemsets: the recount candidates."""
    return I.son_candidates(I.son_local(valid_baskets(spark, data_dir), s))


def _candidates(spark: SparkSession, data_dir: str, s: float) -> tuple[DataFrame, DataFrame]:
    baskets = valid_baskets(spark, data_dir).select("basket_id", "items")
    baskets = I.materialize(baskets)
    return baskets, checkpointed(I.son_candidates(I.son_local(baskets, s)))


def itemset_support(spark: SparkSession, data_dir: str, s: float = DEFAULT_SUPPORT) -> DataFrame:
    """SON pass 2: the exact global basket count of every candidate."""
    baskets, cands = _candidates(spark, data_dir, s)
    return I.itemset_support(baskets, cands)[0].select("items", "freq")


def itemset_containment(spark: SparkSession, data_dir: str, s: float = DEFAULT_SUPPORT) -> DataFrame:
    """Which candidates each valid basket contains (a set-containment join)."""
    baskets, cands = _candidates(spark, data_dir, s)
    return I.itemset_support(baskets, cands, keep_rows=True)[1].select("basket_id", "items")


def son_frequent_itemsets(spark: SparkSession, data_dir: str, s: float = DEFAULT_SUPPORT,
                          method: str = "apriori") -> DataFrame:
    """All frequent itemsets of any size at support ratio ``s``.

    SON splits the baskets into chunks so that each chunk's mining fits in one
    worker's memory, then recounts the union of the chunks' results.  The
    level-wise DataFrame miner already keeps every task bounded, so by default
    it runs once over all baskets (SON with a single chunk, where the recount
    is unnecessary); ``method="son"`` runs the two passes over four chunks and
    returns the same rows, as do ``fpgrowth`` and any chunk count.
    """
    baskets = valid_baskets(spark, data_dir).select("basket_id", "items")
    return I.frequent_itemsets(baskets, s, method=method)


def basket_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets containing each pair of distinct products bought together."""
    return (B.pairs(valid_baskets(spark, data_dir)).groupBy("item_a", "item_b")
            .agg(F.count(F.lit(1)).alias("n")))


def frequent_itemsets_by_store(spark: SparkSession, data_dir: str, s: float = 0.02,
                               m: int = 5) -> DataFrame:
    """Itemsets frequent within each store: count >= s*n_store and >= m."""
    baskets = valid_baskets(spark, data_dir).select("store_id", "basket_id", "items")
    return I.by_group(baskets, "store_id", s, m).select("store_id", "items", "freq")


def product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets containing each product (map-side combined count)."""
    return (B.item_occurrences(valid_baskets(spark, data_dir)).groupBy("item")
            .agg(F.count(F.lit(1)).alias("n")))


def top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k products in most baskets; ties go to the smaller product id.

    ``orderBy().limit(k)`` runs as a distributed top-k (each task keeps k
    rows), so the final ranking window sees at most k rows.
    """
    top = product_counts(spark, data_dir).orderBy(F.desc("n"), F.asc("item")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("item"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item", "n")


def product_counts_approx(spark: SparkSession, data_dir: str, report: float = 0.005, tracked: int = 1_000_000) -> DataFrame:
    """Heavy-hitter products: those in at least ``report`` of all baskets, with estimated counts.

    One pass over the baskets feeds a frequent-items sketch of at most
    ``tracked`` counters, whatever the number of products.  Estimates are off by
    at most 3.5 / (4/3 * tracked) of all item occurrences: under 0.001 of the
    baskets while they hold 380 items on average.  Products are exact while
    there are fewer than ``tracked``.
    """
    seen = valid_baskets(spark, data_dir).select(F.posexplode("items").alias("p", "item")).agg(
        F.count_if(F.col("p") == 0).alias("n"), F.expr(f"approx_top_k(item, {min(tracked, 100_000)}, {tracked})").alias("top"))
    return (seen.select("n", F.inline("top")).filter(F.col("count") >= F.lit(report) * F.col("n"))
            .select("item", F.col("count").cast("double").alias("est_n")))


def basket_rules(spark: SparkSession, data_dir: str, s: float = DEFAULT_SUPPORT, c: float = 0.0) -> DataFrame:
    """Association rules between products bought together, with confidence and lift."""
    baskets = I.materialize(valid_baskets(spark, data_dir).select("basket_id", "items"))
    return R.association_rules(I.apriori(baskets, s), baskets.count(), c)


def basket_recommendations(spark: SparkSession, data_dir: str, s: float = DEFAULT_SUPPORT, k: int = 5) -> DataFrame:
    """The products each basket lacks that its other products most strongly suggest."""
    baskets = I.materialize(valid_baskets(spark, data_dir).select("basket_id", "items"))
    rules = checkpointed(R.association_rules(I.apriori(baskets, s), baskets.count()))
    return R.recommend(baskets, rules, k)


def son_local_itemsets_by_size(spark: SparkSession, data_dir: str, s: float = DEFAULT_SUPPORT, chunks: int = 4) -> DataFrame:
    """How many itemsets of each size are frequent in each chunk, to tune the support ratio before mining.

    A chunk whose threshold is one basket or less would find every subset of
    every basket; it is not mined and gives one row without size and count.
    """
    chunked = I.materialize(B.with_chunk(valid_baskets(spark, data_dir).select("basket_id", "items"), chunks))
    thresholds = checkpointed(I.chunk_thresholds(chunked, s))
    usable = thresholds.filter(F.col("min_count") > 1)
    mined = I.mine(chunked.join(usable.select("chunk"), "chunk", "left_semi"), usable, groups=["chunk"])[0]
    sizes = mined.groupBy("chunk", F.size("items").alias("size")).agg(F.count("*").alias("n"))
    too_low = thresholds.filter(F.col("min_count") <= 1).select("chunk", F.lit(None).cast("int").alias("size"), F.lit(None).cast("long").alias("n"))
    return sizes.unionByName(too_low)


def product_families(spark: SparkSession, data_dir: str, s: float = DEFAULT_SUPPORT, c: float = 0.5) -> DataFrame:
    """Products that are regularly bought together, as families named by their smallest product.

    Two products are linked when at least ``s`` of all baskets hold both, and at
    least ``c`` of the baskets with the commoner one do.
    """
    baskets = I.materialize(valid_baskets(spark, data_dir).select("basket_id", "items"))
    found = checkpointed(I.mine(baskets, I.support_threshold(baskets.count(), s), max_size=2)[0])
    count = lambda side: found.filter(F.size("items") == 1).select(F.col("items")[0].alias(side), F.col("freq").alias(f"n_{side}"))
    pairs = found.filter(F.size("items") == 2).select(F.col("items")[0].alias("a"), F.col("items")[1].alias("b"), "freq")
    links = pairs.join(count("a"), "a").join(count("b"), "b").filter(F.col("freq") >= F.lit(float(c)) * F.greatest("n_a", "n_b"))
    families = linked_groups(links.select("a", "b"))
    sizes = families.groupBy(F.col("first").alias("family")).agg(F.count("*").cast("int").alias("size"))
    return families.join(sizes, F.col("first") == F.col("family")).select(F.col("node").alias("item"), "family", "size")
