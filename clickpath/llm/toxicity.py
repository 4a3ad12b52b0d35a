"""Toxicity classifier: a factorization machine over hashed terms.

Besides a weight for each term the model learns a short vector for it; the product of
two vectors scores the pair. A group mention next to an insult can so count for more
than the two alone, which a sum of term weights cannot express. Training sees every
term but the rarest, also those that say nothing by themselves; weights and vectors that
do not help shrink to zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from clickpath.llm.samples import labelled_sample

SLOT_BITS = 20
FACTORS = 8
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def term_slots(text: str | None) -> np.ndarray:
    """Sorted slots of the distinct lower-case words of a text."""
    words = set((text or "").lower().encode("utf-8", "replace").translate(_PLAIN).split())
    slots = np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words)) >> np.uint32(32 - SLOT_BITS)
    return np.unique(slots).astype(np.int32)


@dataclass(frozen=True)
class FactorModel:
    """A factorization machine over the terms that kept a weight or a vector in training."""

    number: np.ndarray  # per slot its row in the arrays below, or -1
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def margin(self, slots: np.ndarray) -> float:
        rows = self.number[slots]
        rows = rows[rows >= 0]
        v = self.vectors[rows]
        pairs = v.sum(axis=0) ** 2 - (v * v).sum(axis=0)
        return float(self.bias + self.weights[rows].sum() + pair_scale(slots) * pairs.sum())

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(term_slots(text)), -30, 30))))


def pair_scale(slots: np.ndarray) -> float:
    """Factor of the pairs' sum, so that the many chance pairs of a long text do not outweigh its terms."""
    return 0.5 / max(len(slots), 1) ** 0.5


def fit_factors(
    rows: list[np.ndarray],
    labels: np.ndarray,
    passes: int = 8,
    rate: float = 0.1,
    least_docs: int = 3,
    weight_cut: float = 0.05,
    vector_cut: float = 0.02,
    seed: int = 0,
) -> FactorModel:
    """Fit by adaptive gradient steps on the logistic loss, over all terms in at least ``least_docs`` texts.

    After each pass every weight moves towards zero by ``weight_cut`` and every vector gets
    shorter by ``vector_cut``, so only terms and pairs that keep helping stay.
    """
    terms = np.flatnonzero(np.bincount(np.concatenate(rows), minlength=1 << SLOT_BITS) >= least_docs)
    number = np.full(1 << SLOT_BITS, -1, np.int32)
    number[terms] = np.arange(len(terms))
    random = np.random.default_rng(seed)
    weights, vectors = np.zeros(len(terms)), random.normal(0, 0.02, (len(terms), FACTORS))
    # Sums that start at 10 keep the first steps of rare terms small.
    weight_sum, vector_sum, bias, bias_sum = np.full(len(terms), 10.0), np.full(vectors.shape, 10.0), 0.0, 1e-6
    known = [n[n >= 0] for n in (number[r] for r in rows)]
    scales = [pair_scale(r) for r in rows]
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            own, scale = known[i], scales[i]
            v = vectors[own]
            total = v.sum(axis=0)
            margin = bias + weights[own].sum() + scale * (total**2 - (v * v).sum(axis=0)).sum()
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i]
            bias_sum += error**2
            bias -= rate * error / np.sqrt(bias_sum)
            if len(own):
                weight_sum[own] += error**2
                weights[own] -= rate * error / np.sqrt(weight_sum[own])
                step = 2 * scale * error * (total - v)
                vector_sum[own] += step**2
                vectors[own] -= rate * step / np.sqrt(vector_sum[own])
        weights = np.sign(weights) * np.maximum(np.abs(weights) - weight_cut, 0)
        vectors *= np.maximum(1 - vector_cut / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), 0)
    kept = np.flatnonzero((weights != 0) | vectors.any(axis=1))
    number[terms] = -1
    number[terms[kept]] = np.arange(len(kept))
    return FactorModel(number, weights[kept].astype(np.float32), vectors[kept].astype(np.float32), float(bias))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, *, label_col: str = "toxic", sample_size: int = 8000, id_col: str = "doc_id", text_col: str = "text") -> FactorModel:
    """Fit the classifier on at most ``sample_size`` labelled documents.

    Executors turn the sampled texts into term slots; only those reach the driver.
    Without labels of both kinds the model scores everything 0.5.
    """
    sample = labelled_sample(docs, labels, label_col, sample_size, id_col=id_col, text_col=text_col)

    @F.arrow_udf("array<int>")
    def slots(texts: pa.Array) -> pa.Array:
        return pa.array([term_slots(t.as_py()) for t in texts], type=pa.list_(pa.int32()))

    table = sample.select("label", slots("text").alias("f")).toArrow()
    targets = table["label"].to_numpy().astype(np.int64)
    rows = [r.values.to_numpy() for chunk in table["f"].chunks for r in chunk]
    if len(set(targets.tolist())) < 2:
        return FactorModel(np.full(1 << SLOT_BITS, -1, np.int32), np.zeros(0), np.zeros((0, FACTORS)), 0.0)
    return fit_factors(rows, targets)


def toxicity_score(text: Column | str, model: FactorModel) -> Column:
    """Score from 0 to 1 for each text; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(F.col(text) if isinstance(text, str) else text)
