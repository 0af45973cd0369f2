"""Kernel ε-support-vector regression on Spark with a Nyström feature map.

The exact kernel machine needs the n×n Gram matrix.  Here m landmark rows L
define features ``z(x) = [K(x, L) U Λ^-1/2, 1]`` (Williams and Seeger, 2001)
with the RBF kernel ``K(x, y) = exp(-γ|x - y|²)``, and the ε-insensitive
objective ``½|w|² + C Σ max(|y - z·w| - ε, 0)`` (Smola and Schölkopf, 2004;
the intercept unpenalized) is minimized by iteratively reweighted least
squares.  Each iteration is one Spark pass: every task builds the partial
Gram matrix ``Σ (a+b) z zᵀ`` and vector ``Σ (a(y-ε) + b(y+ε)) z`` of its
rows with NumPy, tasks add those up in groups until few are left, and the
driver solves an (m+1)-square system.  Driver state is O(m²) numbers whatever
the number of rows and partitions.

Features and target are standardized with the fitting rows' mean and sample
standard deviation (a constant column is left unscaled), and predictions
are returned in the target's units.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EIGEN_FLOOR = 1e-8
# Partial matrices that one task adds up, and that the driver receives at most.
FAN_IN = 32
WEIGHT_FLOOR = 1e-6


@dataclass
class SVRModel:
    """Everything needed to predict: scaler, landmarks, feature map and weights."""

    features: list
    target: str
    mean: np.ndarray
    scale: np.ndarray
    y_mean: float
    y_scale: float
    gamma: float
    landmarks: np.ndarray
    transform: np.ndarray
    weights: np.ndarray
    iterations: int

    def feature_map(self, x_std: np.ndarray) -> np.ndarray:
        """Nyström features plus a constant column for standardized inputs."""
        d2 = ((x_std[:, None, :] - self.landmarks[None, :, :]) ** 2).sum(axis=2)
        k = np.exp(-self.gamma * d2)
        z = k @ self.transform
        return np.hstack([z, np.ones((x_std.shape[0], 1))])

    def predict_array(self, x: np.ndarray) -> np.ndarray:
        """Predictions in target units for raw feature rows."""
        z = self.feature_map((x - self.mean) / self.scale)
        return z @ self.weights * self.y_scale + self.y_mean


def _scaler(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                 *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    mean = np.array([row[f"m_{c}"] for c in cols], dtype=float)
    sd = np.array([row[f"s_{c}"] or 0.0 for c in cols], dtype=float)
    # A constant column is centered but not scaled.
    return mean, np.where(sd > 0, sd, 1.0)


def complete_rows(df: DataFrame, features: Sequence[str], target: str | None) -> DataFrame:
    """Rows with every feature (and the target) non-NULL."""
    cols = list(features) + ([target] if target else [])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


SUMS = "g array<double>, h array<double>, loss double"


def added_up(parts: DataFrame, n: int) -> DataFrame:
    """At most ``FAN_IN`` rows with the sums of the ``n`` rows of ``parts``, one for each task of the last step."""
    def add(batches):
        total = None
        for pdf in batches:
            for g, h, loss in zip(pdf["g"], pdf["h"], pdf["loss"]):
                total = (g, h, loss) if total is None else (total[0] + g, total[1] + h, total[2] + loss)
        if total is not None:
            yield pd.DataFrame({"g": [total[0]], "h": [total[1]], "loss": [total[2]]})

    while n > FAN_IN:
        n = -(-n // FAN_IN)
        parts = parts.repartition(n).mapInPandas(add, SUMS)
    return parts


def fit(df: DataFrame, features: Sequence[str], target: str, cost: float = 1.0,
        epsilon: float = 0.1, gamma: float | None = None, landmarks: int = 256, seed: int = 42,
        max_iter: int = 40, tol: float = 1e-2) -> SVRModel:
    """Fit ε-SVR with an RBF kernel; ``gamma`` defaults to 1 / number of features."""
    features = list(features)
    rows = complete_rows(df, features, target).select(*features, target).persist()
    try:
        return _fit(rows, features, target, cost, epsilon, gamma, landmarks, seed, max_iter, tol)
    finally:
        rows.unpersist()


def _fit(rows, features, target, cost, epsilon, gamma, m, seed, max_iter, tol) -> SVRModel:
    gamma = gamma if gamma is not None else 1.0 / len(features)
    mean, scale = _scaler(rows, features)
    ym, ys = _scaler(rows, [target])
    y_mean, y_scale = float(ym[0]), float(ys[0])

    # Landmarks: m distinct standardized rows, chosen by a seeded hash.
    std_cols = [((F.col(c) - float(mu)) / float(sd)).alias(c) for c, mu, sd in zip(features, mean, scale)]
    distinct = rows.select(*std_cols).distinct()
    picked = (distinct.orderBy(F.xxhash64(F.lit(seed), *features), *features).limit(m)
              .collect())
    L = np.array([[r[c] for c in features] for r in picked], dtype=float)
    d2 = ((L[:, None, :] - L[None, :, :]) ** 2).sum(axis=2)
    lam, U = np.linalg.eigh(np.exp(-gamma * d2))
    keep = lam > EIGEN_FLOOR * lam.max()
    T = U[:, keep] / np.sqrt(lam[keep])
    model = SVRModel(features, target, mean, scale, y_mean, y_scale, gamma, L, T,
                     np.zeros(T.shape[1] + 1), 0)
    k = T.shape[1] + 1
    sc = rows.sparkSession.sparkContext
    n_parts = rows.select(F.spark_partition_id()).distinct().count()
    state = sc.broadcast((model.mean, model.scale, model.landmarks, model.transform, gamma, y_mean, y_scale))

    def partial_sums(weights: np.ndarray | None):
        bw = sc.broadcast(weights)

        def run(batches):
            mu, s, lm, tr, g, yy, yss = state.value
            w = bw.value
            G = np.zeros((k, k))
            h = np.zeros(k)
            loss = 0.0
            for pdf in batches:
                x = (pdf[features].to_numpy(dtype=float) - mu) / s
                y = (pdf[target].to_numpy(dtype=float) - yy) / yss
                dd = ((x[:, None, :] - lm[None, :, :]) ** 2).sum(axis=2)
                z = np.hstack([np.exp(-g * dd) @ tr, np.ones((x.shape[0], 1))])
                if w is None:
                    # Start from the ridge solution: unit weights on every row.
                    G += z.T @ z
                    h += z.T @ y
                    continue
                r = y - z @ w
                loss += float(np.maximum(np.abs(r) - epsilon, 0.0).sum())
                a = 1.0 / (2.0 * np.maximum(np.abs(r - epsilon), WEIGHT_FLOOR))
                b = 1.0 / (2.0 * np.maximum(np.abs(r + epsilon), WEIGHT_FLOOR))
                G += z.T @ (z * (a + b)[:, None])
                h += z.T @ (a * (y - epsilon) + b * (y + epsilon))
            yield pd.DataFrame({"g": [G.ravel().tolist()], "h": [h.tolist()], "loss": [loss]})

        parts = added_up(rows.mapInPandas(run, SUMS), n_parts).collect()
        bw.unpersist()
        G = sum(np.array(p["g"]).reshape(k, k) for p in parts)
        h = sum(np.array(p["h"]) for p in parts)
        return G, h, sum(p["loss"] for p in parts)

    reg = np.eye(k) / cost
    reg[-1, -1] = 0.0
    G, h, _ = partial_sums(None)
    w = np.linalg.solve(reg + G, h)
    best_w, best_obj, it = w, np.inf, 0
    for it in range(1, max_iter + 1):
        # One pass gives the objective at w and the system for the next w.
        G, h, loss = partial_sums(w)
        obj = 0.5 * float(w[:-1] @ w[:-1]) + cost * loss
        improved = best_obj - obj
        if obj < best_obj:
            best_w, best_obj = w, obj
        if improved <= tol * obj:
            break
        w = np.linalg.solve(reg + G, h)
    w = best_w
    state.unpersist()
    model.weights = w
    model.iterations = it
    return model


def predict(df: DataFrame, model: SVRModel, name: str = "prediction") -> DataFrame:
    """Add ``name``: the prediction for each row (NULL when a feature is NULL).

    A vectorized pass over Arrow batches; the model travels once per
    executor as a broadcast, and no shuffle is needed.
    """
    sc = df.sparkSession.sparkContext
    bm = sc.broadcast(model)
    feats = model.features
    schema = T.StructType([*df.schema.fields, T.StructField(name, T.DoubleType())])

    def run(batches):
        mdl = bm.value
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            ok = ~np.isnan(x).any(axis=1)
            out = np.full(len(pdf), np.nan)
            if ok.any():
                out[ok] = mdl.predict_array(x[ok])
            pdf[name] = pd.Series(out).where(ok, None)
            yield pdf

    return df.mapInPandas(run, schema)


def linear_fit(df: DataFrame, features: Sequence[str], target: str) -> np.ndarray:
    """Ordinary least squares with intercept, from one pass of partial sums."""
    feats = list(features)
    rows = complete_rows(df, feats, target)
    cols = feats + ["_one"]
    rows = rows.withColumn("_one", F.lit(1.0))
    sums = rows.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}__{b}") for a in cols for b in cols],
                    *[F.sum(F.col(a) * F.col(target)).alias(f"{a}__y") for a in cols]).first()
    A = np.array([[sums[f"{a}__{b}"] for b in cols] for a in cols], dtype=float)
    v = np.array([sums[f"{a}__y"] for a in cols], dtype=float)
    return np.linalg.lstsq(A, v, rcond=None)[0]


def linear_predict(df: DataFrame, features: Sequence[str], beta: np.ndarray,
                   name: str = "prediction") -> DataFrame:
    """Add the linear prediction ``x·beta[:-1] + beta[-1]`` as a column expression."""
    expr = F.lit(float(beta[-1]))
    for c, b in zip(features, beta[:-1]):
        expr = expr + F.col(c).cast("double") * F.lit(float(b))
    return df.withColumn(name, expr)
