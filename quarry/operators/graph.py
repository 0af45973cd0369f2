"""Connected groups of nodes that are linked in pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the smallest node it is linked with through any chain of ``links`` (``a``, ``b``).

    Each round a node takes the smallest label among itself and its neighbours,
    then the label of that label, so chains shorten by more than half a round.
    """
    both = checkpointed(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("first")))
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("of")).agg(F.min("first").alias("near")))
        nearer = labels.join(near, F.col("node") == F.col("of")).select("node", F.col("first").alias("old"), F.least("first", "near").alias("to"))
        jump = labels.select(F.col("node").alias("via"), F.col("first").alias("beyond"))
        after = checkpointed(nearer.join(jump, F.col("to") == F.col("via")).select("node", "old", F.least("to", "beyond").alias("first")))
        labels = after.drop("old")
        if after.filter("old <> first").isEmpty():
            return labels
