"""Toxicity scores from an FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Every coordinate has its own learning rate, and L1 regularization leaves most
weights at exactly zero, so the fitted model is a short list of (feature,
weight) pairs that is cheap to broadcast: at most ``2**FEATURE_BITS`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.hashing import NOT_ALPHANUMERIC, WordHasher, mix, small_batches

FEATURE_BITS = 20


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature): single words, neighbouring pairs and pairs with one word between, with repeats."""
    first, words = WordHasher(lower=True, separators=NOT_ALPHANUMERIC)(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    who, what = [text], [words]
    for gap in (1, 2):
        same = text[:-gap] == text[gap:]
        who.append(text[:-gap][same])
        what.append(mix(words[:-gap] * np.uint64(3) + words[gap:] + np.uint64(gap))[same])
    return np.concatenate(who), (np.concatenate(what) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


@dataclass
class SparseLogistic:
    """Weights of the features that kept one, and the intercept."""

    feature: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        dense = np.zeros(1 << FEATURE_BITS)
        dense[self.feature] = self.weight
        text, feature = features(texts)
        used = dense[feature] != 0
        pairs = np.unique(text[used] << FEATURE_BITS | feature[used])  # presence, not frequency
        z = self.bias + np.bincount(pairs >> FEATURE_BITS, dense[pairs & ((1 << FEATURE_BITS) - 1)], len(texts))
        return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit_ftrl(rows: list[tuple[np.ndarray, int]], epochs: int = 6, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 15.0, l2: float = 0.1) -> SparseLogistic:
    """Fit to (distinct features, 0/1 label) rows, visited in the given order in every epoch."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        zs = z[at]
        shrink = np.where(at == size, 0.0, l1)  # the intercept, the last coordinate, is not regularized
        return np.where(np.abs(zs) <= shrink, 0.0, -(zs - np.sign(zs) * shrink) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for found, label in rows:
            at = np.append(found, size)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(np.arange(size + 1))
    kept = np.flatnonzero(w[:size])
    return SparseLogistic(kept.astype(np.int32), w[kept], float(w[size]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> SparseLogistic:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Rows without a label, an id or a text are not used.  With no usable row
    every document scores 0.5.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
              .withColumn("at", F.xxhash64("id")).orderBy("at", "id").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            text, feature = features(batch.column("text"))
            pairs = np.unique(text << FEATURE_BITS | feature)
            cuts = np.searchsorted(pairs >> FEATURE_BITS, np.arange(batch.num_rows))
            rows = np.split((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32), cuts[1:])
            yield pa.record_batch({"at": batch.column("at"), "label": batch.column("label"),
                                   "features": pa.array([r.tobytes() for r in rows], pa.binary())})

    # the few rows found in many partitions arrive in eight portions, not in a job for each partition
    rows = texts.join(F.broadcast(chosen), "id").mapInArrow(found, "at long, label int, features binary").repartition(8).toLocalIterator()
    held = sorted((r["at"], r["label"], r["features"]) for r in rows)
    return fit_ftrl([(np.frombuffer(f, np.int32), label) for _, label, f in held])


def score_toxicity(docs: DataFrame, model: SparseLogistic, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """All rows and columns of ``docs`` plus ``score_col``, the probability that the text is toxic.

    Whole texts are read.  Null and empty texts get the intercept's
    probability.  An input column named ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = small_batches([pa.record_batch({"text": column})], "text")
            yield pa.array(np.concatenate([np.zeros(0), *[shared.value.score(part.column("text")) for part in parts]]))

    return docs.withColumn(score_col, scored(F.col(text_col).cast("string")))
