"""Document quality from supervised subword embeddings.

Hashed words and character groups each have a learned vector; a document is
the mean of its vectors, and a softmax layer turns the mean into the
probability of each label.  Vectors and layer are fitted together by
stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.hashing import gram_counts
from gridcast.llm.labelled import sample_vectors


def gram_shares(texts: list[str | None]) -> np.ndarray:
    """Gram counts as shares: words and character groups each add up to one half; NULL counts as empty."""
    counts = gram_counts([t or "" for t in texts])
    half = counts.shape[1] // 2
    out = np.empty_like(counts)
    for part in (slice(0, half), slice(half, None)):
        out[:, part] = counts[:, part] / np.maximum(2 * counts[:, part].sum(axis=1, keepdims=True), 1)
    return out


@dataclass
class SubwordModel:
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray
    labels: list[str]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, size: int = 16, epochs: int = 30, rate: float = 8.0, seed: int = 0) -> "SubwordModel":
        names = sorted(set(labels))
        truth = (labels[:, None] == np.array(names, dtype=object)).astype(np.float32)
        random = np.random.default_rng(seed)
        vectors = random.uniform(-1 / size, 1 / size, (rows.shape[1], size)).astype(np.float32)
        layer = random.uniform(-1, 1, (size, len(names))).astype(np.float32)
        bias = np.zeros(len(names), dtype=np.float32)
        steps = 0
        weight = 1 / (len(names) * np.maximum(truth.mean(axis=0), 1e-9))
        total = epochs * -(-len(rows) // 32)
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for at in range(0, len(rows), 32):
                batch = order[at : at + 32]
                now = rate * (1 - steps / total)
                part = rows[batch].astype(np.float32)
                mean = part @ vectors
                error = (truth[batch] - _softmax(mean @ layer + bias)) * (truth[batch] @ weight)[:, None] / len(batch)
                back = error @ layer.T
                layer += 0.1 * now * mean.T @ error
                bias += 0.02 * now * error.sum(axis=0)
                vectors += 20 * now * (part.T @ back)
                steps += 1
        return cls(vectors, layer, bias, names)

    def probability(self, texts: list[str | None], label: str) -> np.ndarray:
        """The probability of ``label`` for each whole text; NULL counts as empty."""
        found = _softmax(gram_shares(texts) @ (self.vectors @ self.layer) + self.bias)
        return found[:, self.labels.index(label)].astype(float) if label in self.labels else np.zeros(len(texts))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> SubwordModel | None:
    """Learn from up to ``per_label`` documents (``doc_id, text``) of each of the ``labels`` (``doc_id, label``); None if there are none."""
    rows, names = sample_vectors(docs, labels, per_label, gram_shares)
    return SubwordModel.fit(rows, names) if len(names) else None


def score(docs: DataFrame, model: SubwordModel | None, label: str = "1", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the probability of ``label``.

    NULL and empty texts get the score of a text without words.  Without a
    model every score is 0.5.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                scores = np.full(len(part), 0.5) if model is None else model.probability(part["text"].tolist(), label)
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": scores})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        predict, "doc_id long, score double"
    )


def accepted(docs: DataFrame, model: SubwordModel | None, min_score: float, label: str = "1", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is at least ``min_score``; one pass and no shuffle."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                scores = model.probability(part.column(text_at).to_pylist(), label)
                yield part.filter(pa.array(scores >= min_score))

    text_at = docs.columns.index(text_col)
    return docs if model is None else docs.mapInArrow(keep, docs.schema)
