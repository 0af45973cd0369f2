"""Two-headed multinomial Naive Bayes over labelled text, as DataFrame jobs.

Heads and classes: veracity (deceptive, truthful) and sentiment (negative,
positive).  One tokenization feeds both heads: token occurrences are counted
once per token with four conditional counters, so training is a single
map-side-combined aggregation keyed by token.  Scoring pre-counts each
document's tokens, joins them to the vocabulary on token and sums
log-likelihoods per document; adaptive execution broadcasts the vocabulary
when it is small and splits a hot token's join partition when it is not.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import REVIEW_STOP_WORDS, tokens
from quarry.session import checkpointed

# Heads and their two classes: (marked, other).  A raw label is the marked
# class only when it equals it exactly; anything else (case, spaces, NULL) is
# the other class, which also wins ties when scoring.
HEADS = {"veracity": ("deceptive", "truthful"), "sentiment": ("negative", "positive")}


def classes(heads: dict = HEADS) -> list[tuple[str, str]]:
    """(head, class) pairs in head order, marked class first."""
    return [(h, c) for h, cs in heads.items() for c in cs]


CLASSES = classes()


def binarize(raw: Column, marked: str, other: str) -> Column:
    """``marked`` only for the exact raw value ``marked``, else ``other``."""
    return F.when(raw == F.lit(marked), F.lit(marked)).otherwise(F.lit(other))


def binarize_labels(labels: DataFrame, heads: dict = HEADS) -> DataFrame:
    """Map each head's raw label strings onto its two classes."""
    return labels.withColumns({h: binarize(F.col(h), *cs) for h, cs in heads.items()})


def keep_last(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the largest ``order``.

    A partially aggregated ``max_by`` — no sort, and a repeated key only
    shrinks on the map side.
    """
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_last"))
            .select(key, *[F.col(f"_last.{c}").alias(c) for c in others]))


def class_priors(label_lines: DataFrame, heads: dict = HEADS) -> DataFrame:
    """``head, label, prior``: share of label lines in each class, unsmoothed.

    Every line counts, repeated ids included.  All four rows appear, with
    prior 0 for an empty class.
    """
    agg = label_lines.agg(F.count(F.lit(1)).alias("_n"),
                          *[F.count_if(F.col(h) == c).alias(f"{h}__{c}") for h, c in classes(heads)])
    rows = [F.struct(F.lit(h).alias("head"), F.lit(c).alias("label"),
                     (F.col(f"{h}__{c}") / F.col("_n")).alias("prior")) for h, c in classes(heads)]
    return agg.select(F.inline(F.array(*rows)))


def token_rows(docs: DataFrame, keep: Iterable[str], lowercase: bool,
               stop_words: Iterable[str] | None = None, with_pos: bool = False) -> DataFrame:
    """One row per token occurrence of ``docs.text``, with the ``keep`` columns."""
    keep = list(keep)
    if with_pos:
        out = docs.select(*keep, F.posexplode(tokens(F.col("text"))).alias("pos", "token"))
    else:
        out = docs.select(*keep, F.explode(tokens(F.col("text"))).alias("token"))
    if lowercase:
        out = out.withColumn("token", F.lower("token"))
    if stop_words is not None:
        out = out.filter(~F.col("token").isin(sorted(set(stop_words))))
    return out


def vocabulary_counts(training: DataFrame, stop_words: Iterable[str] = REVIEW_STOP_WORDS,
                      heads: dict = HEADS) -> DataFrame:
    """``token, n_<class>...``: occurrences of each lower-cased training token per class.

    ``training`` has ``text`` and the binarized heads.  One aggregation keyed
    by token fills all four counters.
    """
    occ = token_rows(training, list(heads), lowercase=True, stop_words=stop_words)
    return occ.groupBy("token").agg(
        *[F.count_if(F.col(h) == c).alias(f"n_{c}") for h, c in classes(heads)])


def term_counts(vocab: DataFrame, heads: dict = HEADS) -> DataFrame:
    """Long form of :func:`vocabulary_counts`: ``head, label, token, n`` with n >= 1."""
    rows = [F.struct(F.lit(h).alias("head"), F.lit(c).alias("label"), F.col("token"),
                     F.col(f"n_{c}").alias("n")) for h, c in classes(heads)]
    return vocab.select(F.inline(F.array(*rows))).filter(F.col("n") >= 1)


def class_totals(vocab: DataFrame, heads: dict = HEADS) -> dict:
    """Token total per class and vocabulary size V, in one pass."""
    cls = classes(heads)
    row = vocab.agg(F.count(F.lit(1)).alias("V"),
                    *[F.coalesce(F.sum(f"n_{c}"), F.lit(0)).alias(c) for _, c in cls]).first()
    return {"V": int(row["V"]), **{c: int(row[c]) for _, c in cls}}


@dataclass
class NaiveBayesModel:
    """Priors (four plain probabilities) and per-token log2 likelihoods.

    ``likelihoods`` is ``token, lp_deceptive, lp_truthful, lp_negative,
    lp_positive``: one row per vocabulary token.
    """

    priors: dict
    likelihoods: DataFrame
    heads: dict = None

    def __post_init__(self):
        if self.heads is None:
            self.heads = HEADS

    def long(self) -> DataFrame:
        """``head, label, token, log2_p`` for every class and vocabulary token."""
        rows = [F.struct(F.lit(h).alias("head"), F.lit(c).alias("label"), F.col("token"),
                         F.col(f"lp_{c}").alias("log2_p")) for h, c in classes(self.heads)]
        return self.likelihoods.select(F.inline(F.array(*rows)))


def smoothed_likelihoods(vocab: DataFrame, totals: dict, alpha: float = 1.0,
                         heads: dict = HEADS) -> DataFrame:
    """``log2(n + alpha) - log2(N + alpha * V)`` for every token and class, zeros included."""
    V = totals["V"]
    return vocab.select("token", *[
        (F.log2(F.col(f"n_{c}") + F.lit(alpha)) - F.lit(math.log2(totals[c] + alpha * V))).alias(f"lp_{c}")
        for _, c in classes(heads)])


def priors_dict(priors: DataFrame) -> dict:
    """The four priors of :func:`class_priors` as ``{class: prior}`` (four numbers)."""
    return {r["label"]: r["prior"] for r in priors.collect()}


def train(training: DataFrame, prior_lines: DataFrame,
          stop_words: Iterable[str] = REVIEW_STOP_WORDS, alpha: float = 1.0,
          heads: dict = HEADS) -> NaiveBayesModel:
    """Fit every head from one tokenization.

    ``training``: text plus binarized heads, one row per document;
    ``prior_lines``: the binarized label lines the priors count.
    """
    # Written once: the totals, the likelihoods and each scoring job's word filter read it again.
    vocab = checkpointed(vocabulary_counts(training, stop_words, heads))
    totals = class_totals(vocab, heads)
    return NaiveBayesModel(priors_dict(class_priors(prior_lines, heads)),
                           smoothed_likelihoods(vocab, totals, alpha, heads), heads)


FILTER_WORDS = 1 << 17


def drop_unknown(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Rows whose ``token`` may be in ``vocabulary``; nearly all others are dropped without a shuffle.

    The vocabulary becomes a Bloom filter of ``FILTER_WORDS`` 64-bit words, at most
    2 MB however many tokens it has: a token's hash picks one word and three of
    its bits.
    """
    h = F.xxhash64("token")
    bit = lambda shift: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, shift).bitwiseAND(F.lit(63)).cast("int"))
    bits = bit(20).bitwiseOR(bit(30)).bitwiseOR(bit(40))
    word = F.pmod(h, F.lit(FILTER_WORDS)).cast("int")
    known = vocabulary.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_known"))
    return (rows.withColumns({"_word": word, "_bits": bits}).join(F.broadcast(known), "_word")
            .filter(F.col("_known").bitwiseAND(F.col("_bits")) == F.col("_bits")).select(rows.columns))


def _log2_prior(p: float | None) -> Column:
    return F.lit(math.log2(p) if p else None).cast("double")


def scores_wide(docs: DataFrame, model: NaiveBayesModel, key: str = "review_id",
                lowercase: bool = False) -> DataFrame:
    """``key, s_<class>...``: log2 prior plus the log-likelihood of each known token.

    Unknown tokens are skipped; a document without a known token keeps the
    prior alone; a class with prior 0 scores NULL.
    """
    counted = (drop_unknown(token_rows(docs, [key], lowercase=lowercase), model.likelihoods)
               .groupBy(key, "token").agg(F.count(F.lit(1)).alias("_c")))
    cls = classes(model.heads)
    sums = (counted.join(model.likelihoods, "token")
            .groupBy(key).agg(*[F.sum(F.col("_c") * F.col(f"lp_{c}")).alias(f"_sum_{c}")
                               for _, c in cls]))
    return (docs.select(key).join(sums, key, "left")
            .select(key, *[(_log2_prior(model.priors.get(c)) + F.coalesce(F.col(f"_sum_{c}"), F.lit(0.0)))
                           .alias(f"s_{c}") for _, c in cls]))


def _pick(first: str, second: str) -> Column:
    a, b = F.round(F.col(f"s_{first}"), 9), F.round(F.col(f"s_{second}"), 9)
    wins = (a.isNotNull() & b.isNull()) | F.coalesce(a > b, F.lit(False))
    return F.when(wins, F.lit(first)).otherwise(F.lit(second))


def decide(wide: DataFrame, key: str = "review_id", heads: dict = HEADS) -> DataFrame:
    """The label per head: the marked class only when its score, rounded to 9
    decimals, is strictly higher; ties go to the other class (by default
    truthful and positive)."""
    return wide.select(key, *[_pick(*cs).alias(h) for h, cs in heads.items()])


def scores_long(wide: DataFrame, key: str = "review_id", heads: dict = HEADS) -> DataFrame:
    """``key, head, label, score``: one row per document and class."""
    rows = [F.struct(F.lit(h).alias("head"), F.lit(c).alias("label"), F.col(f"s_{c}").alias("score"))
            for h, c in classes(heads)]
    return wide.select(key, F.inline(F.array(*rows)))


def classify(docs: DataFrame, model: NaiveBayesModel, key: str = "review_id",
             lowercase: bool = False) -> DataFrame:
    """Label every document of ``docs`` (``key, text``) on every head of the model."""
    return decide(scores_wide(docs, model, key, lowercase), key, model.heads)


def cross_scores(labelled: DataFrame, folds: int = 5, key: str = "review_id", alpha: float = 1.0,
                 stop_words: Iterable[str] = REVIEW_STOP_WORDS, heads: dict = HEADS) -> DataFrame:
    """``key, s_<class>...`` of each labelled document, by a model trained on the other folds only.

    ``labelled`` has ``key``, ``text``, the binarized heads and ``fold`` (0 to
    ``folds`` - 1).  Priors are the shares of the training documents.  All models
    come from one count of tokens by fold: a fold's model has the totals less
    its own.  A fold whose other folds are empty gives no rows.
    """
    cls = [c for _, c in classes(heads)]
    head_of = {c: h for h, c in classes(heads)}
    every = F.sequence(F.lit(0), F.lit(folds - 1))

    def others(rows: DataFrame, by: list[str]) -> DataFrame:
        """For each fold and ``by``: how often each class occurs outside the fold."""
        within = lambda c, f: F.count_if((F.col(head_of[c]) == c) & (F.col("fold") == f))
        counts = rows.groupBy(*by).agg(*[F.array(*[within(c, f) for f in range(folds)]).alias(c) for c in cls])
        total = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda a, x: a + x)
        return (counts.select("*", F.explode(every).alias("fold"))
                .select(*by, "fold", *[(total(c) - F.get(F.col(c), F.col("fold"))).alias(f"n_{c}") for c in cls])
                .filter(F.col(f"n_{cls[0]}") + F.col(f"n_{cls[1]}") > 0))

    documents = others(labelled, []).select("fold", *[
        F.log2(F.nullif(F.col(f"n_{c}") / sum(F.col(f"n_{o}") for o in heads[head_of[c]]), F.lit(0.0))).alias(f"prior_{c}") for c in cls])
    words = checkpointed(others(token_rows(labelled, ["fold", *heads], lowercase=True, stop_words=stop_words), ["token"]))
    totals = words.groupBy("fold").agg(F.count("*").alias("_v"), *[F.sum(f"n_{c}").alias(f"_t_{c}") for c in cls])  # one row a fold
    model = words.join(F.broadcast(totals), "fold").select("fold", "token", *[
        (F.log2(F.col(f"n_{c}") + alpha) - F.log2(F.col(f"_t_{c}") + alpha * F.col("_v"))).alias(f"lp_{c}") for c in cls])
    seen = drop_unknown(token_rows(labelled, [key, "fold"], lowercase=False), words)
    sums = (seen.groupBy(key, "fold", "token").agg(F.count(F.lit(1)).alias("_c")).join(model, ["fold", "token"])
            .groupBy(key).agg(*[F.sum(F.col("_c") * F.col(f"lp_{c}")).alias(f"_sum_{c}") for c in cls]))
    return (labelled.select(key, "fold").join(F.broadcast(documents), "fold").join(sums, key, "left")
            .select(key, *[(F.col(f"prior_{c}") + F.coalesce(F.col(f"_sum_{c}"), F.lit(0.0))).alias(f"s_{c}") for c in cls]))
