"""Language identification in two steps: the language's family, then the language within it.

Both steps use one-versus-one linear support vector machines on hashed words
and character groups, so the machines that part close languages learn only
from those languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.hashing import gram_counts
from gridcast.llm.labelled import sample_vectors

UNDETERMINED = "und"
# Families by ISO 639-1 code; a language in none of them is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Square roots of gram counts in lower case, at unit length, so long texts weigh as much as short ones."""
    roots = np.sqrt(gram_counts([(t or "").lower() for t in texts]))
    return roots / np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1e-9)


def fit_machine(rows: np.ndarray, positive: np.ndarray, epochs: int = 12, penalty: float = 1e-4, seed: int = 0) -> np.ndarray:
    """Weights (last: bias) of a linear support vector machine, fitted by stochastic subgradient steps."""
    random, weights, mean, step = np.random.default_rng(seed), np.zeros(rows.shape[1] + 1), np.zeros(rows.shape[1] + 1), 0
    signs = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(positive.mean(), 1e-9), 0.5 / max(1 - positive.mean(), 1e-9))
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(rows), 32):
            batch, step = order[at : at + 32], step + 1
            part = rows[batch].astype(np.float32)
            rate = 1 / (penalty * (step + 1000))
            wrong = signs[batch] * (part @ weights[:-1] + weights[-1]) < 1
            push = signs[batch] * share[batch] * wrong / len(batch)
            weights[:-1] += rate * (push @ part - penalty * weights[:-1])
            weights[-1] += rate * push.sum() * 0.1
            mean += (weights - mean) / step
    return mean


@dataclass
class Chooser:
    """One machine for each pair of names; the name that wins most pairs is chosen."""

    names: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> "Chooser":
        names = sorted(set(labels))
        fitted = []
        for a, b in combinations(names, 2):
            both = (labels == a) | (labels == b)
            fitted.append(fit_machine(rows[both], labels[both] == a))
        return cls(names, np.array(fitted).reshape(len(fitted), rows.shape[1] + 1).astype(np.float32))

    def choose(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each row's name in ``names``, and a confidence from 0 to 1."""
        votes = np.zeros((len(rows), len(self.names)))
        closest = np.full((len(rows), len(self.names)), np.inf)
        margins = rows @ self.weights[:, :-1].T + self.weights[:, -1]
        for k, (a, b) in enumerate(combinations(range(len(self.names)), 2)):
            for name, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                votes[:, name] += (margin > 0) + 0.5 * np.tanh(margin) / len(self.names)
                closest[:, name] = np.minimum(closest[:, name], margin)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-np.clip(2 * closest[np.arange(len(rows)), best], -50, 50)))


@dataclass
class LanguageModel:
    families: Chooser
    languages: dict[str, Chooser]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> "LanguageModel":
        family = np.array([FAMILY_OF.get(x, x) for x in labels], dtype=object)
        return cls(Chooser.fit(rows, family), {f: Chooser.fit(rows[family == f], labels[family == f]) for f in set(family)})

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        rows = text_vectors(texts)
        names, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
        if not self.families.names:
            return list(names), scores
        family, sure = self.families.choose(rows)
        for k, name in enumerate(self.families.names):
            own = np.flatnonzero(lettered & (family == k))
            if len(own):
                chooser = self.languages[name]
                language, surer = chooser.choose(rows[own])
                names[own] = np.array(chooser.names, dtype=object)[language]
                scores[own] = sure[own] * surer
        return list(names), scores


def fit_languages(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Learn from up to ``per_language`` documents (``doc_id, text, label``) of each language."""
    rows, labels = sample_vectors(labelled, labelled, per_language, text_vectors)
    if not len(labels):
        return LanguageModel(Chooser([], np.zeros((0, 1), dtype=np.float32)), {})
    return LanguageModel.fit(rows, labels)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from its whole text.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if the model learned no language.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                names, scores = model.predict(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": names, "score": scores})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        predict, "doc_id long, lang_pred string, score double"
    )
