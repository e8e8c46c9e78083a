"""Linear support vector machines on hashed features, and size-limited sampling of training data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    log2,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tagloom.llm.ragged import RaggedArray

_TOLERANCE = 0.02
_MAX_EPOCHS = 120
_EPOCHS_BETWEEN_FULL_PASSES = 8


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled rows and total bytes of untruncated text in a training sample."""

    rows: int = 20_000
    text_bytes: int = 32 * 1024 * 1024


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in CSR layout: feature indices per vector and one flat array of values."""

    features: RaggedArray
    values: np.ndarray

    @classmethod
    def of_unit_length(cls, features: RaggedArray, values: np.ndarray) -> SparseVectors:
        """Build L2-normalized vectors. Zero vectors are left unchanged."""
        norms = np.sqrt(features.holding(values * values).sums())
        return cls(
            features, values / np.repeat(np.maximum(norms, 1e-12), features.lengths)
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each vector's signed margin under a linear model. The last weight is the bias."""
        products = weights.take(self.features.values) * self.values
        return self.features.holding(products).sums().astype(np.float64) + weights[-1]

    def take(self, indices: np.ndarray) -> SparseVectors:
        """Return the vectors at the given indices."""
        values = self.features.holding(self.values).take(indices).values
        return SparseVectors(self.features.take(indices), values)


def sample_per_stratum(examples: DataFrame, limits: SampleLimits) -> DataFrame:
    """Deterministically sample ``doc_id, text, stratum`` rows, applying ``limits`` per stratum.

    Each row is hashed to a level, with higher levels exponentially rarer. A histogram of a few
    thousand levels then gives the lowest level that keeps the sample within the limits, regardless
    of table size. The caller must ensure that the number of strata is small.
    """
    uniform = (shiftrightunsigned(xxhash64("doc_id", "text"), 11) + 1) / 2.0**53
    candidates = examples.withColumns(
        {"level": floor(-64 * log2(uniform)), "n_bytes": octet_length("text")}
    ).where(col("n_bytes") <= limits.text_bytes // 2)

    level_window = Window.partitionBy("stratum").orderBy(desc("level"))
    within_limits = (F.sum("n_rows").over(level_window) <= limits.rows) & (
        F.sum("n_bytes").over(level_window) <= limits.text_bytes
    )
    thresholds = (
        candidates.groupBy("stratum", "level")
        .agg(count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes"))
        .withColumn("fits", within_limits)
        .groupBy("stratum")
        .agg(F.min(when(col("fits"), col("level"))).alias("lowest"))
    )
    sampled = candidates.join(broadcast(thresholds), "stratum").where("level >= lowest")
    return sampled.select(*examples.columns)


def fit_linear_svm(
    vectors: SparseVectors, labels: np.ndarray, n_features: int, cost: float
) -> np.ndarray:
    """Fit a linear SVM to labels of +1 or -1 and return its weights, with the bias last.

    Minimizes ``|w|^2 / 2 + cost * sum(max(0, 1 - label * margin))`` by dual coordinate descent
    (Hsieh et al., ICML 2008): each step solves exactly for one example's dual variable. Between
    full passes, only the active set is visited.
    """
    weights, bias = np.zeros(n_features), 0.0
    values = vectors.features.holding(vectors.values)
    hessian_diag = (values.holding(values.values**2).sums() + 1.0).tolist()
    alphas = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    active: list[int] = []
    for epoch in range(_MAX_EPOCHS):
        is_full_pass = epoch % _EPOCHS_BETWEEN_FULL_PASSES == 0
        order = rng.permutation(len(labels) if is_full_pass else active).tolist()
        active, max_violation = [], 0.0
        for index in order:
            features = vectors.features[index]
            row = values[index]
            label = float(labels[index])
            gradient = label * (float(weights[features] @ row) + bias) - 1
            alpha = min(max(alphas[index] - gradient / hessian_diag[index], 0.0), cost)
            step = label * (alpha - alphas[index])
            if step:
                weights[features] += step * row
                bias += step
                alphas[index] = alpha
                active.append(index)
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            if is_full_pass:
                break
            active = []
    return np.append(weights, bias).astype(np.float32)


def margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    """Map margins to a logistic scale: 0.5 on the decision boundary and 0.95 at a margin of 1."""
    return 0.5 + 0.5 * np.tanh(1.5 * margins)
