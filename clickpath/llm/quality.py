"""Text quality classifier: a support vector machine on naive Bayes features.

A text is represented by which character n-grams occur in it. Each n-gram indicator is
scaled by its class log-count ratio, and a linear model with hinge loss is fitted to
the scaled indicators by dual coordinate descent. Character n-grams see layout debris,
shouting and markup as well as words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.samples import labelled_sample

ORDERS = (1, 2, 3, 4)
FEATURES = 1 << 17
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 1 << 20


def ngram_features(text: bytes | None) -> np.ndarray:
    """Sorted hashed numbers of the byte n-grams that occur in a UTF-8 text.

    A long text is read piece by piece, with an overlap, so memory stays bounded.
    """
    raw = np.frombuffer(text or b"", np.uint8)
    seen = np.zeros(FEATURES, dtype=bool)
    for at in range(0, len(raw), _PIECE):
        piece = raw[at : at + _PIECE + max(ORDERS) - 1].astype(np.uint64)
        code = np.zeros(len(piece), np.uint64)
        for n in range(1, max(ORDERS) + 1):
            code = (code[: len(piece) - n + 1] << np.uint64(8)) | piece[n - 1 :]
            if n in ORDERS and len(code):
                seen[((code + np.uint64(n << 40)) * _FACTOR) >> np.uint64(64 - 17)] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass(frozen=True)
class LinearModel:
    """Weights for n-gram indicators; scores above one half speak for label 1."""

    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum()) + self.bias

    def score(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(2 * self.margin(ngram_features(text)), -30, 30))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log of how much more often each feature occurs in texts of label 1 than of label 0."""
    counts = np.full((2, FEATURES), smoothing)
    for features, label in zip(rows, labels):
        counts[label, features] += 1
    counts /= (np.bincount(labels, minlength=2) + 2 * smoothing)[:, None]
    return np.log(counts[1] / counts[0])


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, penalty: float = 1.0, passes: int = 20, seed: int = 0) -> LinearModel:
    """Minimise the squared hinge loss over scaled indicators by dual coordinate descent.

    Both labels weigh the same in the fit, however many texts each has.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    share = np.bincount(labels, minlength=2) / max(len(labels), 1)
    slack = 1 / (2 * penalty * np.where(labels == 1, 0.5 / max(share[1], 1e-9), 0.5 / max(share[0], 1e-9)))
    squares = np.array([float(scale[f] @ scale[f]) + 1.0 for f in rows])
    weights, bias, duals = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            own = scale[rows[i]]
            margin = signs[i] * (float(weights[rows[i]] @ own) + bias)
            gap = (margin - 1 + slack[i] * duals[i]) / (squares[i] + slack[i])
            new = max(duals[i] - gap, 0.0)
            step = (new - duals[i]) * signs[i]
            if step:
                weights[rows[i]] += step * own
                bias += step
                duals[i] = new
                moved = max(moved, abs(step) * squares[i])
        if moved < 1e-3:
            break
    return LinearModel((weights * scale).astype(np.float32), bias)


def fit_quality_model(docs: DataFrame, labels: DataFrame, *, label_col: str = "quality", sample_size: int = 6000, id_col: str = "doc_id", text_col: str = "text") -> LinearModel:
    """Fit the classifier on at most ``sample_size`` labelled documents.

    Executors turn the sampled texts into feature numbers; only those reach the driver.
    Without any labelled text the model scores everything 0.5.
    """
    sample = labelled_sample(docs, labels, label_col, sample_size, id_col=id_col, text_col=text_col)

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([ngram_features(t.as_py()) for t in texts], type=pa.list_(pa.int32()))

    table = sample.select("label", features(F.col("text").cast("binary")).alias("f")).toArrow()
    targets = table["label"].to_numpy().astype(np.int64)
    rows = [r.values.to_numpy() for chunk in table["f"].chunks for r in chunk]
    if len(set(targets.tolist())) < 2:
        return LinearModel(np.zeros(FEATURES, np.float32), 0.0)
    return fit_hinge(rows, log_count_ratios(rows, targets), targets)


def quality_score(text: Column | str, model: LinearModel) -> Column:
    """Score from 0 to 1 for each text; null counts as empty and gets the score of no n-grams."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score((F.col(text) if isinstance(text, str) else text).cast("binary"))
