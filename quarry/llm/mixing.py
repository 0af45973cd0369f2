"""Mix overlapping sources to target weights.

Documents are counted by membership pattern: the set of sources that hold them.
A minimum-cost flow routes the patterns' words to the sources' quotas, where a
first use of a word is free, a second costs more and a third more still.  Then
documents are selected in a seeded random order until each pattern has given
what the flow asks of it.  Only totals by pattern reach the calling process.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table, settled, wrapped
from quarry.llm.line_frequency import words_of

REPEATS = 3
_BITS = 8  # of the random order, settled in each pass over the documents that are still open
_SOURCES = "array<string>"


def target_words(sizes: Mapping[str | None, int], most: int = REPEATS) -> dict[str | None, float]:
    """Words wanted from each source: weights 1, 2, 3, repeating in order of name, null last.

    The targets share all words.  None exceeds ``most`` times its source; the
    excess goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    targets, free, rest = {}, list(names), float(sum(sizes.values()))
    while free:
        share = rest / sum(weights[s] for s in free)
        full = [s for s in free if weights[s] * share > most * sizes[s]]
        if not full:
            return targets | {s: weights[s] * share for s in free}
        for s in full:
            targets[s] = float(most * sizes[s])
            rest -= targets[s]
        free = [s for s in free if s not in targets]
    return targets


def route(patterns: Mapping[str, tuple[int, Sequence]], quotas: Mapping, most: int = REPEATS) -> dict[str, dict]:
    """Words that each pattern gives to each source, at the least cost of repetition.

    ``patterns`` maps a key to its words and sources.  Costs depend only on how
    often a pattern is used, so filling one use after the other, with rerouting,
    is optimal.
    """
    flow: dict[str, dict] = {p: dict.fromkeys(sources, 0) for p, (_, sources) in patterns.items()}
    holders = defaultdict(list)
    for p, (_, sources) in patterns.items():
        for s in sources:
            holders[s].append(p)
    open_quota = {s: int(round(q)) for s, q in quotas.items()}
    for _ in range(most):
        for start, (size, _) in patterns.items():
            left = size
            while left > 0:
                came, queue, end = {("p", start): None}, deque([("p", start)]), None
                while queue and end is None:
                    kind, at = node = queue.popleft()
                    for step in ((("s", s) for s in patterns[at][1]) if kind == "p" else
                                 (("p", p) for p in holders[at] if flow[p][at] > 0)):
                        if step not in came:
                            came[step] = node
                            queue.append(step)
                            if step[0] == "s" and open_quota.get(step[1], 0) > 0:
                                end = step
                                break
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                given = min([left, open_quota[end[1]], *(flow[b[1]][a[1]] for a, b in zip(path, path[1:]) if a[0] == "s")])
                for a, b in zip(path, path[1:]):
                    if a[0] == "p":
                        flow[a[1]][b[1]] += given
                    else:
                        flow[b[1]][a[1]] -= given
                open_quota[end[1]] -= given
                left -= given
    return flow


def _cuts(docs: DataFrame, wanted: list[tuple[str, int]]) -> dict[tuple[str, int], int]:
    """For each pattern and number of words, the draw below which documents hold about so many words."""
    spark = docs.sparkSession
    at = {w: (0, w[1]) for w in wanted}  # settled leading bits of the draw, words still to find behind them
    for bits in range(_BITS, 33, _BITS):
        opened = sorted({(p, at[p, n][0]) for p, n in wanted})
        keys = spark.createDataFrame(opened, "open_pattern string, open_at long")
        keys = F.broadcast(keys) if len(opened) <= 100_000 else keys
        sums = defaultdict(dict)
        for r in (docs.join(keys, (F.col("pattern") == F.col("open_pattern")) & (F.shiftright("draw", 32 - bits + _BITS) == F.col("open_at")))
                  .groupBy("pattern", F.shiftright("draw", 32 - bits).alias("bin")).agg(F.sum("size").alias("words")).collect()):
            sums[r["pattern"], r["bin"] >> _BITS][r["bin"]] = r["words"]
        for key in wanted:
            lead, left = at[key]
            place = (lead + 1 << _BITS) - 1
            for where, words in sorted(sums[key[0], lead].items()):
                if words > left:
                    place = where
                    break
                left -= words
            at[key] = place, left
            if bits == 32 and 2 * left > sums[key[0], lead].get(place, 0) > 0:
                at[key] = place + 1, 0  # nearer with this document than without
    return {key: place for key, (place, _) in at.items()}


def mix_sources(docs: DataFrame, quotas: Mapping, seed: int = 1, most: int = REPEATS) -> DataFrame:
    """How often the mix takes each document, and for which sources.

    ``docs`` has ``doc_id``, ``sources`` (array of the sources that hold the
    document; may hold a null name) and ``size`` in words.  Returns these with
    ``times``, one count for each entry of the sorted ``sources``.  Documents
    without words, or without sources, are never taken.  Rows that repeat a
    ``doc_id`` are taken alike.
    """
    spark = docs.sparkSession
    sources = F.sort_array(F.array_distinct(F.coalesce("sources", F.array().cast(_SOURCES))))
    rows = settled(docs.select("doc_id", sources.alias("sources"), F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                               F.to_json(sources).alias("pattern"),
                               F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**32)).alias("draw")))
    patterns = {r["pattern"]: (r["words"], r["sources"]) for r in rows.groupBy("pattern").agg(
        F.sum("size").alias("words"), F.first("sources").alias("sources")).orderBy("pattern").collect() if r["words"]}
    ends = {}
    for p, given in route(patterns, quotas, most).items():
        total, ends[p] = 0, []
        for s in patterns[p][1]:
            total += given[s]
            ends[p].append(divmod(total, patterns[p][0]))
    cuts = _cuts(rows, sorted({(p, rest) for p, found in ends.items() for _, rest in found if rest}))
    table = spark.createDataFrame([(p, [(full, cuts.get((p, rest), 0)) for full, rest in found]) for p, found in ends.items()],
                                  "for_pattern string, ends array<struct<full:long,cut:long>>")
    table = F.broadcast(table) if len(ends) <= 100_000 else table
    upto = F.transform("ends", lambda e: e["full"] + (F.col("draw") < e["cut"]).cast("long"))
    return (rows.join(table, F.col("pattern") == F.col("for_pattern"), "left").withColumn("upto", upto)
            .select("doc_id", "sources", "size", F.when(F.col("size") > 0, F.coalesce(
                F.transform("upto", lambda n, i: n - F.when(i > 0, F.get("upto", i - 1)).otherwise(0)),
                F.array().cast("array<long>"))).otherwise(F.array().cast("array<long>")).alias("times")))


def mixed(docs: DataFrame) -> tuple[DataFrame, dict, dict]:
    """Take documents of single sources to their target weights; also return the sources' sizes and targets."""
    rows = settled(docs.select("doc_id", F.array("source").alias("sources"), F.size(words_of(F.col("text"))).cast("long").alias("size")))
    sizes = {r["source"]: r["words"] for r in
             rows.groupBy(F.get("sources", 0).alias("source")).agg(F.sum("size").alias("words")).collect()}
    targets = target_words(sizes)
    taken = mix_sources(rows, targets).select("doc_id", F.get("sources", 0).alias("source"), "size",
                                              F.aggregate("times", F.lit(0).cast("long"), lambda a, x: a + x).alias("times"))
    return taken, sizes, targets


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    taken, sizes, targets = mixed(read_table(spark, data_dir, "documents"))
    table = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "name string, source_size long, target double")
    table = F.broadcast(table) if len(sizes) <= 100_000 else table
    return taken.join(table, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def remix(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with unchanged columns."""
    taken = mixed(docs)[0].groupBy(F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source")).agg(F.max("times").alias("times"))
    return (wrapped(docs).join(taken, F.col("row.doc_id").eqNullSafe(F.col("taken_id")) & F.col("row.source").eqNullSafe(F.col("taken_source")))
            .filter("times > 0").select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))).select("row.*"))
