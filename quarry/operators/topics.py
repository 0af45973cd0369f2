"""Topics of texts: groups of words that occur together, by probabilistic latent semantic analysis.

Each text is a mixture of topics and each topic a distribution over words.
Expectation maximization alternates between the two as joins and sums over the
table of word counts.  That table is cached by text and only read; a round
writes no more than a row for each word.  Texts never gather on one machine,
and the vocabulary goes to every task only while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed, shared_root

#: Most words whose probabilities are sent to every task; more are joined by a shuffle.
SENT_WORDS = 300_000
#: Rounds after which the shares of the texts are written down.
WRITTEN_EVERY = 5


def _uneven(key: str, topic: int) -> Column:
    """A reproducible start between 0.5 and 1.5 that differs for each key and topic."""
    return 0.5 + F.pmod(F.xxhash64(F.lit(topic), key), F.lit(10_007)) / 10_007


def _shares(weights: list[str], names: list[str]) -> list[Column]:
    total = sum((F.col(w) for w in weights[1:]), F.col(weights[0]))
    return [(F.col(w) / total).alias(n) for w, n in zip(weights, names)]


def _expected(counts: DataFrame, words: DataFrame, texts: DataFrame, key: str, names: tuple) -> DataFrame:
    """``counts`` with each count dealt to the topics by their probability."""
    p, t, w = names
    joint = [F.col(a) * F.col(b) for a, b in zip(p, t)]
    return (counts.join(texts.hint("merge"), key).join(words, "token").withColumn("_z", sum(joint[1:], joint[0]))
            .select(key, "token", *[(F.col("n") * j / F.col("_z")).alias(c) for j, c in zip(joint, w)]))


def _by_text(counts: DataFrame, key: str) -> DataFrame:
    """``counts`` cached with each text's words together, so that no round has to shuffle them again."""
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counts.select(key, "token", "n").filter(F.col(key).isNotNull()).repartition(parts, key).sortWithinPartitions(key).persist()


def _small(words: DataFrame, size: int) -> DataFrame:
    """``words``, sent to every task while they are few enough."""
    return F.broadcast(words) if size <= SENT_WORDS else words


class _Shares:
    """The topic shares of each text, cached for the next round in place of the last one's."""

    def __init__(self, counts: DataFrame, key: str, names: tuple):
        self.counts, self.key, self.names, self.cached = counts, key, names, []
        k = len(names[1])
        self.now = counts.select(key).distinct().select(key, *[F.lit(1.0 / k).alias(c) for c in names[1]])

    def step(self, words: DataFrame) -> None:
        """Fit the shares to ``words``; every few rounds they are written down, which keeps the plan short."""
        _, t, w = self.names
        dealt = _expected(self.counts, words, self.now, self.key, self.names)
        self.now = dealt.groupBy(self.key).agg(*[F.sum(c).alias(c) for c in w]).select(self.key, *_shares(w, t)).persist()
        self.cached.append(self.now)
        if len(self.cached) == WRITTEN_EVERY:
            self.write()

    def write(self) -> DataFrame:
        self.now = self.now.checkpoint()
        for old in self.cached:
            old.unpersist()
        self.cached = []
        return self.now


def fit_topics(counts: DataFrame, key: str, k: int = 5, rounds: int = 30, smoothing: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Topics of ``counts`` (``key``, ``token``, ``n``) and the topic shares of each text.

    Returns ``token, p0, p1, ...`` (each topic's probabilities sum to 1, none is
    0) and ``key, t0, t1, ...`` (each text's shares sum to 1).  ``smoothing`` is
    added to every expected count of a word in a topic, spread by how common the
    word is.
    """
    shared_root(counts.sparkSession)
    names = p, t, w = tuple([f"{c}{i}" for i in range(k)] for c in "ptw")
    counts = _by_text(counts, key)
    common = checkpointed(counts.groupBy("token").agg(F.sum("n").alias("n")))
    size, total = common.agg(F.count("*"), F.sum("n")).first()
    total = total or 1
    common = common.select("token", (F.col("n") / total).alias("share"))
    words = common.select("token", *[(F.col("share") * _uneven("token", i)).alias(p[i]) for i in range(k)])
    weight, texts = smoothing * total / k, _Shares(counts, key, names)
    for _ in range(rounds):
        known = _small(words, size)
        found = checkpointed(_expected(counts, known, texts.now, key, names).groupBy("token").agg(*[F.sum(c).alias(c) for c in w]))
        texts.step(known)
        sums = found.agg(*[F.sum(c).alias(c) for c in w]).first()
        words = (found.join(common, "token")
                 .select("token", *[((F.col(a) + weight * F.col("share")) / ((sums[a] or 0.0) + weight)).alias(b) for a, b in zip(w, p)]))
    shares = texts.write()
    counts.unpersist()
    return words, shares


def topic_shares(counts: DataFrame, words: DataFrame, key: str, k: int = 5, rounds: int = 10) -> DataFrame:
    """``key, t0, t1, ...``: the mixture of given topics that makes each text's known words likeliest."""
    shared_root(counts.sparkSession)
    names = tuple([f"{c}{i}" for i in range(k)] for c in "ptw")
    words = _small(words, words.count())
    counts = _by_text(counts.join(words.select("token"), "token", "left_semi"), key)
    texts = _Shares(counts, key, names)
    for _ in range(rounds):
        texts.step(words)
    shares = texts.write()
    counts.unpersist()
    return shares
