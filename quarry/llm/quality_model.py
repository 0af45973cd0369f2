"""A learned quality score of documents from statistics of their whole texts.

Random Fourier features approximate a Gaussian kernel over the statistics.  Each
partition sums its share of the normal equations of a ridge regression, so only
matrices of fixed size reach the calling process.  Isotonic regression on other
labelled documents turns the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import by_slices, read_table, settled, wrapped
from quarry.llm.textarrays import shingle_hashes, text_bytes, word_hashes

_KINDS = np.zeros(256, np.int64)  # 0 other, then lower, upper, digit, blank, line break, stop, mark, non-ASCII
for _i, _chars in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:", b"!?", b"#*$%&|<>", range(128, 256))):
    _KINDS[list(_chars)] = _i + 1
_N_KINDS = 10
_BREAKS = np.zeros(256, bool)
_BREAKS[10] = True


def _distinct(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of different values in each range."""
    return np.array([len(np.unique(values[a:b])) for a, b in zip(bounds[:-1], bounds[1:])], float)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; a null or empty text has zeros."""
    raw, ends = text_bytes(texts)
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(ends))
    kinds = np.bincount(owner * _N_KINDS + _KINDS[raw], minlength=n * _N_KINDS).reshape(n, _N_KINDS)
    del owner
    size = np.maximum(np.diff(ends), 1)
    words, at = word_hashes(texts, lower=True)
    lines, line_at = word_hashes(texts, spaces=_BREAKS)
    runs = np.concatenate((shingle_hashes(words, 3), np.zeros(min(2, len(words)), np.uint64)))
    n_words, n_lines = np.diff(at), np.diff(line_at)
    some, rows = np.maximum(n_words, 1), np.maximum(n_lines, 1)
    return np.column_stack((
        kinds / size[:, None], np.log1p(n_words), np.log1p(n_lines), np.log1p(size / some), np.log1p(n_words / rows),
        _distinct(words, at) / some, _distinct(runs, at) / some, _distinct(lines, line_at) / rows))


def statistics_column(text: Column) -> Column:
    """``text_statistics`` as a column."""
    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.list_(pa.float64()))
        values = by_slices(texts, text_statistics)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))

    return statistics(text)


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random frequencies, ridge coefficients and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    coefficients: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack((waves, np.ones(len(scaled))))

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.coefficients

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        return np.interp(self.raw(statistics), self.knots, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def fit_quality(labelled: DataFrame, features: int = 256, width: float = 4.0, ridge: float = 1e-3,
                steps: int = 200, parts: int = 32, seed: int = 7) -> QualityModel:
    """Fit on rows of ``doc_id``, ``statistics`` and ``quality`` (0 or 1).

    Four fifths of the documents fit the ridge, the others its calibration.
    At most ``parts`` partial sums are collected.  Without usable rows every
    score is one half.
    """
    rows = settled(labelled.filter(F.col("quality").isin(0, 1)).select(
        "statistics", F.col("quality").cast("double").alias("quality"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates")).coalesce(parts))
    k = _N_KINDS + 7
    sums = rows.agg(F.count("*"), *(f(F.get("statistics", i)) for i in range(k) for f in (F.avg, F.stddev_pop))).first()
    if not sums[0]:
        zero = np.zeros(1)
        return QualityModel(np.zeros(k), np.ones(k), np.zeros((k, 1)), zero, np.zeros(2), zero, zero + 0.5)
    random = np.random.default_rng(seed)
    scale = np.array(sums[2::2])
    model = QualityModel(np.array(sums[1::2]), np.where(scale > 1e-9, scale, 1.0), random.normal(0, 1 / width, (k, features)),
                         random.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(1), np.zeros(1))

    def unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.asarray(batch.column("statistics").flatten()).reshape(-1, k), np.asarray(batch.column("quality"))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            if batch.num_rows:
                statistics, quality = unpacked(batch)
                x = model.features(statistics)
                total += x.T @ np.column_stack((x, quality))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    total = sum(np.frombuffer(r.sums).reshape(features + 1, -1) for r in
                rows.filter(~F.col("calibrates")).mapInArrow(equations, "sums binary").toLocalIterator())
    n = max(total[-1, -2], 1)
    coefficients = np.linalg.solve(total[:, :-1] / n + ridge * np.eye(features + 1) / features, total[:, -1] / n)
    fitted = QualityModel(**(vars(model) | {"coefficients": coefficients}))

    def steps_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                statistics, quality = unpacked(batch)
                at = np.clip(np.floor(fitted.raw(statistics) * steps), -steps, 2 * steps).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(quality)], ["step", "quality"])

    found = (rows.filter("calibrates").mapInArrow(steps_of, "step long, quality double")
             .groupBy("step").agg(F.avg("quality").alias("mean"), F.count("*").alias("n")).orderBy("step").collect())
    if not found:
        return QualityModel(**(vars(fitted) | {"knots": np.array([0.0, 1.0]), "levels": np.array([0.0, 1.0])}))
    levels = isotonic(np.array([r["mean"] for r in found]), np.array([r["n"] for r in found], float))
    return QualityModel(**(vars(fitted) | {"knots": (np.array([r["step"] for r in found]) + 0.5) / steps, "levels": levels}))


def score_column(model: QualityModel, statistics: Column) -> Column:
    """The model's score of a column of statistics."""
    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        if not len(values):
            return pa.array([], pa.float64())
        return pa.array(model.score(np.asarray(values.flatten()).reshape(len(values), -1)))

    return score(statistics)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: about one in three."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; labels of held-out documents are not used.

    ``labels`` has ``doc_id`` and ``quality``.  A document with several labels
    counts with each.  Null and empty texts are scored like any other.
    """
    facts = settled(docs.select("doc_id", statistics_column(F.col("text")).alias("statistics")))
    known = labels.select("doc_id", "quality").filter(~held_out(F.col("doc_id")))
    model = fit_quality(facts.join(known, "doc_id"))
    return facts.select("doc_id", score_column(model, F.col("statistics")).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    scored = scored_statistics(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose document scores ``least`` or more, unchanged.

    Of rows that share a ``doc_id`` all are kept if the best one is good enough.
    """
    poor = (scored_statistics(docs, labels).groupBy("doc_id").agg(F.max("score").alias("score"))
            .filter(F.col("score") < least).select(F.col("doc_id").alias("poor_id")))
    return wrapped(docs).join(poor, F.col("row.doc_id").eqNullSafe(F.col("poor_id")), "left_anti").select("row.*")
