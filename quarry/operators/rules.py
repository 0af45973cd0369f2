"""Association rules from frequent itemsets, and recommendations that follow from them.

Every subset of a frequent itemset is frequent, so the itemsets with their
counts hold all that a rule's confidence and lift need: rules are a join of the
itemset table with itself, and the baskets are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed

#: Baskets whose suggestions one task ranks at once.
BASKETS_PER_TASK = 20_000
#: Most antecedents that are sent to every task; more are joined by a shuffle.
SENT_RULES = 100_000


def association_rules(itemsets: DataFrame, n: int, min_confidence: float = 0.0) -> DataFrame:
    """``antecedent, consequent, freq, confidence, lift`` for every split of a frequent itemset in two.

    ``itemsets`` has sorted ``items`` and their ``freq`` and holds every subset
    of its itemsets; ``n`` is the number of baskets.  Each unordered split is
    looked up once and gives its rule in both directions.
    """
    # Bit i of the mask puts item i on the left; without the last item's bit, no split comes twice.
    one = F.lit(1).cast("long")
    masks = F.sequence(one, F.call_function("shiftleft", one, F.size("items") - 1) - 1)
    sides = (itemsets.filter(F.size("items") > 1).select("items", "freq", F.explode(masks).alias("mask"))
             .select("freq", F.filter("items", lambda x, i: F.getbit("mask", i) == 1).alias("left"),
                     F.filter("items", lambda x, i: F.getbit("mask", i) == 0).alias("right")))
    counts = lambda side: itemsets.select(F.col("items").alias(side), F.col("freq").alias(f"n_{side}"))
    split = sides.join(counts("left"), "left").join(counts("right"), "right")

    def rule(a: str, b: str):
        confidence = F.col("freq") / F.col(f"n_{a}")
        return F.struct(F.col(a).alias("antecedent"), F.col(b).alias("consequent"), F.col("freq"), confidence.alias("confidence"),
                        (confidence / (F.col(f"n_{b}") / F.lit(n))).alias("lift"))

    return (split.select(F.inline(F.array(rule("left", "right"), rule("right", "left"))))
            .filter(F.col("confidence") >= F.lit(float(min_confidence))))


def recommend(baskets: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """``basket_id, rank, item, score``: the k items each basket lacks that rules suggest most strongly.

    Uses the rules with a single item as consequent.  An item's score is the
    largest confidence among the rules that apply to the basket; equal scores go
    to the smaller item.  Rules are indexed by the item of their antecedent that
    the fewest antecedents hold, so a basket meets only rules it shares that item with, and
    the antecedent is then checked in full.  A task ranks the suggestions of about
    ``BASKETS_PER_TASK`` baskets, however many there are.
    """
    parts = max(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-baskets.count() // BASKETS_PER_TASK))
    single = rules.filter(F.size("consequent") == 1)
    suggested = single.groupBy("antecedent").agg(F.collect_list(F.struct(F.col("consequent")[0].alias("item"), "confidence")).alias("suggested"))
    held = suggested.select("antecedent", F.explode("antecedent").alias("key"))
    rarity = held.groupBy("key").agg(F.count("*").alias("uses"))
    keys = held.join(rarity, "key").groupBy("antecedent").agg(F.min_by("key", F.struct("uses", "key")).alias("key"))
    index = checkpointed(suggested.join(keys, "antecedent"))
    if index.count() <= SENT_RULES:
        index = F.broadcast(index)

    applying = (baskets.repartition(parts, "basket_id").select("basket_id", "items", F.explode("items").alias("key")).join(index, "key")
                .filter(F.size(F.array_except("antecedent", "items")) == 0)
                .select("basket_id", "items", F.inline("suggested"))
                .filter(~F.array_contains("items", F.col("item"))))
    scores = applying.groupBy("basket_id", "item").agg(F.max("confidence").alias("score"))
    order = Window.partitionBy("basket_id").orderBy(F.desc("score"), "item")
    return (scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("basket_id", "rank", "item", "score"))
