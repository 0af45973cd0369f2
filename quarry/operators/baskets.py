"""Shopping baskets: parsing raw comma-separated product lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.parsing import fields, is_blank


# A valid line: comma-separated base-10 integers, each with optional spaces
# around it.  One regex per line keeps validation inside generated code; the
# possessive group never backtracks, so lines of any length need no deep stack.
VALID_LINE = r"^ *-?[0-9]+ *(?:, *-?[0-9]+ *)*+\z"
# A run of 19 or more digits may not fit in 64 bits; only such lines pay
# for a per-field check.
LONG_RUN = r"[0-9]{19}"


def parse_basket_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status`` (``valid``, ``blank`` or ``invalid``) and ``items``.

    A NULL, empty or all-space line is blank.  Otherwise the line splits at
    commas; when every field, spaces stripped, is a 64-bit base-10 integer the
    basket's items are the distinct integers sorted ascending.  Anything else
    (a trailing comma, ``x12``) is invalid.
    """
    line = F.col(line_col)
    f = fields(F.regexp_replace(line, " ", ""))
    fits = F.forall(f, lambda x: x.try_cast("long").isNotNull())
    ok = line.rlike(VALID_LINE) & (~line.rlike(LONG_RUN) | fits)
    status = F.when(is_blank(line), "blank").when(ok, "valid").otherwise("invalid")
    items = F.array_sort(F.array_distinct(f.cast("array<bigint>")))
    return (lines.withColumn("status", status)
            .withColumn("items", F.when(F.col("status") == "valid", items)))


def distinct_baskets(lines: DataFrame) -> DataFrame:
    """One row per basket_id; rows sharing a basket_id are exact copies."""
    return lines.dropDuplicates(["basket_id"])


def with_chunk(baskets: DataFrame, chunks: int = 4) -> DataFrame:
    """Chunk of a basket = basket_id mod ``chunks``: stable, independent of file layout."""
    return baskets.withColumn("chunk", F.pmod(F.col("basket_id"), F.lit(chunks)).cast("int"))


def item_occurrences(baskets: DataFrame, *keep: str) -> DataFrame:
    """One row per (basket, item)."""
    return baskets.select(*keep, "basket_id", F.explode("items").alias("item"))


def pairs(baskets: DataFrame) -> DataFrame:
    """Every unordered pair ``item_a < item_b`` of each basket, one row per basket and pair.

    Items are sorted and distinct, so pairing each item with the ones after
    it enumerates each pair once.
    """
    first = baskets.select("basket_id", "items", F.posexplode("items").alias("p", "item_a"))
    return first.select("basket_id", "item_a",
                        F.explode(F.slice("items", F.col("p") + 2, F.size("items"))).alias("item_b"))


def subsets(baskets: DataFrame, k: int) -> DataFrame:
    """Every k-item subset of each basket: ``basket_id, items`` (sorted).

    Built in k rounds, each extending a subset by one later item of its
    basket, so every subset appears once.  A basket of n items yields
    C(n, k) rows: use small k, or let the frequent-itemset miner prune.
    """
    rows = baskets.select("basket_id", F.array().cast("array<bigint>").alias("items"),
                          F.col("items").alias("rest"))
    for _ in range(k):
        rows = (rows.select("basket_id", "items", "rest", F.posexplode("rest").alias("p", "item"))
                .select("basket_id", F.concat("items", F.array("item")).alias("items"),
                        F.slice("rest", F.col("p") + 2, F.size("rest")).alias("rest")))
    return rows.select("basket_id", "items")
