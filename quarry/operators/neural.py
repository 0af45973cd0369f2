"""A feed-forward network that labels texts on several two-class heads at once.

Words are hashed into a fixed number of features, so no vocabulary is built or
shipped, and a text is kept as the short list of its features.  One network
serves all heads: its output units stand for the combinations of their classes,
and a head's answer sums the combinations with each class.  Each pass adds up
the gradients of all partitions, and the driver holds only the network's
weights, which it moves by the limited-memory BFGS method.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import REVIEW_STOP_WORDS, tokens
from quarry.operators.svr import SUMS, added_up

Heads = Mapping[str, tuple[str, str]]


@dataclass
class Network:
    """Weights of one layer of sigmoid units and a softmax layer over rescaled features."""

    scale: np.ndarray  # weight of each feature: the rarer, the larger
    hidden: int
    outputs: int
    weights: np.ndarray

    def layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both layers' matrices; the last row of each is added whatever the input."""
        cut = (len(self.scale) + 1) * self.hidden
        return weights[:cut].reshape(-1, self.hidden), weights[cut:].reshape(-1, self.outputs)

    def forward(self, cells: pd.Series, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The row, feature and value of every feature held, the hidden units and the outputs' probabilities."""
        n = len(cells)
        row = np.repeat(np.arange(n), [len(c) for c in cells])
        cell = np.concatenate([*cells, np.empty(0, np.int32)]).astype(np.int64)
        value = self.scale[cell]
        value = value / np.sqrt(np.maximum(np.bincount(row, value**2, n), 1e-12))[row]
        first, second = self.layers(weights)
        sums = np.stack([np.bincount(row, value * first[cell, j], n) for j in range(self.hidden)], axis=1)
        units = 1 / (1 + np.exp(-np.clip(sums + first[-1], -500, 500)))
        out = units @ second[:-1] + second[-1]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return row, cell, value, units, out / out.sum(axis=1, keepdims=True)

    def slope(self, cells: pd.Series, labels: np.ndarray) -> tuple[np.ndarray, float]:
        """Gradient of the summed log loss of these rows, and the loss."""
        row, cell, value, units, chance = self.forward(cells, self.weights)
        at = np.arange(len(labels)), labels
        loss = -np.log(np.maximum(chance[at], 1e-300)).sum()
        chance[at] -= 1
        back = chance @ self.layers(self.weights)[1][:-1].T * units * (1 - units)
        first = np.stack([np.bincount(cell, value * back[row, j], len(self.scale)) for j in range(self.hidden)], axis=1)
        return np.concatenate([x.ravel() for x in (first, back.sum(axis=0), units.T @ chance, chance.sum(axis=0))]), float(loss)


def _cells(features: int) -> Column:
    """The distinct features of ``text``: its lower-cased tokens without stop words, hashed; none for NULL."""
    words = F.array_except(F.transform(tokens(F.col("text")), F.lower), F.array(*map(F.lit, sorted(set(REVIEW_STOP_WORDS)))))
    return F.array_distinct(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(features)).cast("int")))


def _descend(start: np.ndarray, slope: Callable[[np.ndarray], tuple[np.ndarray, float]], passes: int, memory: int = 10) -> np.ndarray:
    """Lower the loss by ``passes`` steps of limited-memory BFGS (Liu and Nocedal, 1989)."""
    at, (gradient, loss), steps = start, slope(start), []
    for _ in range(passes):
        way, parts = gradient.copy(), []
        for s, y in reversed(steps):
            parts.append(s @ way / (s @ y))
            way -= parts[-1] * y
        way *= steps[-1][0] @ steps[-1][1] / (steps[-1][1] @ steps[-1][1]) if steps else 1 / max(np.linalg.norm(gradient), 1e-12)
        for (s, y), part in zip(steps, reversed(parts)):
            way += s * (part - y @ way / (s @ y))
        size = 1.0
        while True:
            to = at - size * way
            new_gradient, new_loss = slope(to)
            if new_loss <= loss - 1e-4 * size * (gradient @ way):
                break
            size /= 2
            if size < 1e-3:
                return at
        s, y = to - at, new_gradient - gradient
        if s @ y > 1e-12:
            steps = [*steps, (s, y)][-memory:]
        done = loss - new_loss <= 1e-6 * loss
        at, gradient, loss = to, new_gradient, new_loss
        if done:
            break
    return at


def train(docs: DataFrame, heads: Heads, features: int = 4096, hidden: int = 16, passes: int = 20, seed: int = 7) -> Network:
    """Fit the network on ``text`` and one label column per head."""
    label = F.lit(0)
    for head, (first, _) in heads.items():
        label = label * 2 + F.when(F.col(head) == first, 0).otherwise(1)
    rows = docs.select(_cells(features).alias("cells"), label.alias("label")).persist()
    try:
        sizes = rows.groupBy(F.spark_partition_id().alias("part")).count().collect()
        n, parts = sum(r["count"] for r in sizes), len(sizes)
        held = np.zeros(features)
        for cell, count in rows.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect():
            held[cell] = count
        scale = np.where(held >= 2, np.log((n + 1) / (held + 1)), 0.0)
        outputs = 2 ** len(heads)
        # Small weights at first: the more inputs a unit has, the smaller.
        inputs = np.repeat([features, hidden], [(features + 1) * hidden, (hidden + 1) * outputs])
        start = np.random.default_rng(seed).uniform(-2.4, 2.4, len(inputs)) / inputs
        return Network(scale, hidden, outputs, _descend(start, lambda w: _mean_slope(rows, Network(scale, hidden, outputs, w), n, parts), passes) if n else start)
    finally:
        rows.unpersist()


def _mean_slope(rows: DataFrame, network: Network, n: int, parts: int) -> tuple[np.ndarray, float]:
    def run(batches):
        total = None
        for pdf in batches:
            if len(pdf):
                found = network.slope(pdf["cells"], pdf["label"].to_numpy())
                total = found if total is None else (total[0] + found[0], total[1] + found[1])
        if total is not None:
            yield pd.DataFrame({"g": [total[0]], "h": [np.zeros(0)], "loss": [total[1]]})

    sums = added_up(rows.mapInPandas(run, SUMS), parts).select("g", "loss").toPandas()
    return np.sum(np.stack(sums["g"]), axis=0) / n, sums["loss"].sum() / n


def classify(docs: DataFrame, model: Network, heads: Heads, key: str = "review_id") -> DataFrame:
    """``key`` and the likelier class of each head for every row of ``docs``; ties go to the second class."""
    @F.pandas_udf("array<double>")
    def chances(cells: pd.Series) -> pd.Series:
        return pd.Series(list(model.forward(cells, model.weights)[-1]))

    scored = docs.select(key, chances(_cells(len(model.scale))).alias("p"))
    combinations = list(product(range(2), repeat=len(heads)))

    def chance(head: int):
        return sum((F.col("p")[i] for i, classes in enumerate(combinations) if classes[head] == 0), F.lit(0.0))

    return scored.select(key, *[F.when(chance(i) > 0.5, first).otherwise(second).alias(head)
                                for i, (head, (first, second)) in enumerate(heads.items())])
