"""Document quality by nearest-neighbour voting in a latent semantic space.

A text's terms are what it is written with and how. The first are the trigrams of its
letters and blanks, hashed to a fixed number of terms; they tell words, and languages,
from random letters. The others are the trigrams of its character classes (lower case,
upper case, digit, blank, line break, punctuation, symbol, other script) and the
repetition of a word right after itself. A singular value decomposition of labelled
texts turns term frequencies into short latent vectors. The labelled vectors are broadcast, each
document is compared with all of them by blocked cosine products, and its
nearest neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most labelled texts that the model is fitted on; it bounds what is broadcast.
MAX_LABELLED = 4096
DIMENSIONS = 64
NEIGHBOURS = 15

_LOWER, _UPPER, _DIGIT, _BLANK, _BREAK, _PUNCTUATION, _SYMBOL, _OTHER = range(8)


def _character_classes() -> np.ndarray:
    table = np.full(256, _OTHER, dtype=np.int64)
    table[:128] = _SYMBOL
    for characters, kind in (("abcdefghijklmnopqrstuvwxyz", _LOWER), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER),
                             ("0123456789", _DIGIT), (" \t", _BLANK), ("\n\r", _BREAK), (".,;:?!'\"()-", _PUNCTUATION)):
        table[[ord(c) for c in characters]] = kind
    return table


_CLASSES = _character_classes()
_STYLE_TERMS = 8 ** 3 + 1
_LETTER_BITS = 11
TERMS = _STYLE_TERMS + (1 << _LETTER_BITS)
_PART = 1 << 20
#: Added to a text's words, so that one doubled word in a short text counts little.
_USUAL_WORDS = 32


def term_vector(text: str | None) -> np.ndarray:
    """Square roots of a text's relative term frequencies; all zero for an empty text."""
    data = (text or "").encode()
    style, letters = np.zeros(_STYLE_TERMS), np.zeros(1 << _LETTER_BITS)
    for start in range(0, len(data), _PART):
        part = data[start:start + _PART + 2]
        kinds = _CLASSES[np.frombuffer(part, dtype=np.uint8)]
        style[:-1] += np.bincount(kinds[:-2] * 64 + kinds[1:-1] * 8 + kinds[2:], minlength=_STYLE_TERMS - 1)
        codes = np.frombuffer(part.lower(), dtype=np.uint8).astype(np.uint32)
        trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - _LETTER_BITS)
        letters += np.bincount(trigrams, minlength=len(letters))
    words = data.split()
    counts = np.concatenate([style, letters]) / max(1, len(data) - 2)
    counts[_STYLE_TERMS - 1] = sum(map(eq, words, words[1:])) / (len(words) + _USUAL_WORDS)
    return np.sqrt(counts).astype(np.float32)


@dataclass
class QualityModel:
    """Latent vectors of labelled texts, with the projection that made them."""

    mean: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, terms: np.ndarray) -> np.ndarray:
        latent = (terms - self.mean) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each row's nearest labelled texts."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        near = self.embed(terms) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        chosen = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(near, chosen, axis=1), 1e-6).astype(np.float64)
        return np.clip((weights * self.labels[chosen]).sum(axis=1) / weights.sum(axis=1), 0.0, 1.0)


def _latent_directions(terms: np.ndarray) -> np.ndarray:
    """The directions of the largest singular values, found by repeated multiplication of random ones."""
    directions = np.random.default_rng(0).normal(size=(terms.shape[1], DIMENSIONS + 10)).astype(np.float32)
    for _ in range(4):
        directions, _ = np.linalg.qr(terms.T @ (terms @ directions))
    _, _, rows = np.linalg.svd(terms @ directions, full_matrices=False)
    return directions @ rows[:DIMENSIONS].T


def _fitted(terms: np.ndarray, labels: np.ndarray) -> QualityModel:
    mean = terms.mean(axis=0) if len(terms) else np.zeros(TERMS, np.float32)
    model = QualityModel(mean, _latent_directions(terms - mean), np.empty((0, 0)), labels)
    model.vectors = model.embed(terms)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on the texts of `docs` (doc_id, text) that `labels` (doc_id, quality 0 or 1) marks.

    At most `max_labelled` labelled rows are used, chosen by a hash of doc_id.
    Rows without a label are left out; without any labelled text the model
    scores every document 0.5.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(max_labelled))

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: term_vector(t).tobytes())

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
            .select("labelled_id", terms("text").alias("terms"), "label").toPandas()
            .sort_values("labelled_id", kind="stable"))
    matrix = np.frombuffer(b"".join(rows["terms"]), np.float32).reshape(-1, TERMS)
    return _fitted(matrix, rows["label"].to_numpy(dtype=np.float64))


def quality_score(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """Column with the score of each whole text, 0 to 1; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series(dtype="float64")
        return pd.Series(shared.value.scores(np.stack([term_vector(t) for t in texts])))

    return score(F.col(text))
