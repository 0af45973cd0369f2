"""Quality rules from repeated words and from lines that many documents share.

Everything runs as DataFrame expressions.  A line is boilerplate on a host when
more documents of that host hold it than the limits allow.  A document that
loses most of its words with those lines is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import SPACES, read_table, settled, wrapped


def words_of(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def line_key(line: Column) -> Column:
    """A hash of the line without regard to case, digits' values and width of gaps."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), r"[0-9]", "0"), SPACES, " "))


def _repeated_words(words: Column, width: int) -> Column:
    """How many words lie in runs of ``width`` words that the array holds twice or more."""
    n = F.size(words)
    runs = F.transform(F.sequence(F.lit(1), n - (width - 1)), lambda i: F.xxhash64(F.slice(words, i, width)))

    def once(value: Column, use) -> Column:
        # A lambda's argument is computed once; an expression inside a lambda, for each element.
        return F.element_at(F.transform(F.array(value), use), 1)

    def repeated(placed: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(placed, i)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(placed, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, i - 1))), lambda x: x["i"]))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Each run counts from the end of the one before, or in full.
        return F.aggregate(once(placed, repeated), F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-width).alias("last")),
                           lambda a, i: F.struct((a["sum"] + F.least(F.lit(width), i - a["last"])).alias("sum"), i.alias("last")),
                           lambda a: a["sum"])

    return F.when(n < width, F.lit(0)).otherwise(
        once(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(covered(r)))).cast("long")


def text_facts(docs: DataFrame, width: int = 8) -> DataFrame:
    """Counts of words, symbols and repetitions for each document, and its distinct lines.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``lines`` holds the key and number of words of every different line that
    has a word, with how often it occurs.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select("doc_id", "source", text.alias("text"), words_of(F.col("text")).alias("words"), lines.alias("all_lines"))
    return rows.select(
        "doc_id", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("all_lines") - F.size(F.array_distinct("all_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words"), width).alias("n_repeat_words"),
        F.transform("all_lines", lambda line: F.struct(line_key(line).alias("key"), F.size(words_of(line)).alias("words"))).alias("lines"))


def frequent_lines(facts: DataFrame, least: int, share: float) -> DataFrame:
    """Lines held by more than ``least`` documents of a host and by more than ``share`` of them."""
    # Distinct within each document before anything is shuffled, so that a count of rows is a count of documents.
    held = facts.select("source", F.explode(F.array_distinct(F.transform("lines", lambda x: x["key"]))).alias("key"))
    sizes = facts.groupBy("source").agg(F.count("*").alias("host_docs"))
    return (held.groupBy("source", "key").agg(F.count("*").alias("n_docs")).filter(F.col("n_docs") > least)
            .join(sizes.withColumnRenamed("source", "host"), F.col("source").eqNullSafe(F.col("host")))
            .filter(F.col("n_docs") > share * F.col("host_docs")).select("source", "key", "n_docs"))


def judge_lines(facts: DataFrame, least: int = 20, share: float = 0.001, least_left: float = 0.3) -> DataFrame:
    """Words that each document loses with its host's frequent lines, and whether it is depleted.

    Returns ``doc_id``, ``lost_words``, ``frequent_keys`` and ``depleted``: true
    when less than ``least_left`` of the words remain.  Documents that lose no
    line are left out.  Rows that repeat an id are judged together, by the words of all of them.
    """
    often = frequent_lines(facts, least, share).withColumnRenamed("source", "host").drop("n_docs")
    lines = facts.select("doc_id", "source", F.explode("lines").alias("line")).select("*", "line.key", "line.words")
    words = facts.groupBy(F.col("doc_id").alias("of_id")).agg(F.sum("n_words").alias("of"))
    lost = (lines.join(often.withColumnRenamed("key", "often"), (F.col("key") == F.col("often")) & F.col("source").eqNullSafe(F.col("host")))
            .groupBy("doc_id").agg(F.sum("words").alias("lost_words"), F.collect_set("key").alias("frequent_keys")))
    return (lost.join(words, F.col("doc_id") == F.col("of_id"))
            .select("doc_id", "lost_words", "frequent_keys",
                    (F.col("of") - F.col("lost_words") < least_left * F.col("of")).alias("depleted")))


def remove_frequent_lines(docs: DataFrame, **limits: float) -> DataFrame:
    """Documents without their host's frequent lines; depleted documents are dropped.

    A document that loses no line keeps its text unchanged, null included.
    """
    judged = judge_lines(settled(text_facts(docs)), **limits).withColumnRenamed("doc_id", "judged_id")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda line: ~F.array_contains("frequent_keys", line_key(line))), "\n")
    text = F.when(F.col("frequent_keys").isNull(), F.col("row.text")).otherwise(kept)
    return (wrapped(docs).join(judged, F.col("row.doc_id") == F.col("judged_id"), "left").filter(~F.coalesce("depleted", F.lit(False)))
            .select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns)))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept.

    A document fails on its own with fewer than 20 words, or with over 30% of
    its words in repeated runs of eight; it is also dropped when boilerplate
    lines of its source make up most of it.
    """
    facts = settled(text_facts(read_table(spark, data_dir, "documents")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (facts.drop("lines", "source").join(judge_lines(facts).select("doc_id", "depleted", "lost_words"), "doc_id", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & ~F.coalesce("depleted", F.lit(False))).alias("kept"),
                    F.coalesce("lost_words", F.lit(0)).alias("boilerplate_words")))
