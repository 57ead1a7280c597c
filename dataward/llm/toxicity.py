"""Toxicity by a chain of linear classifiers over word features.

Categories are predicted one after the other. Each model sees which words a text
has and the probabilities of the categories before it, as they often go
together. While training, those probabilities come from models that did not see
the row (out-of-fold), so that later models learn how far to trust them.

A bounded sample of labelled rows is trained on with numpy; every text is then
scored whole, in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from dataward.llm.words import ALPHANUMERIC, LOWER, text_chunks, word_hashes, word_spans

FEATURE_BITS = 16
FOLDS = 3
STEPS, RATE, SHRINK = 150, 0.1, 1e-4
# How many standard deviations a word's labels must be off the average for the word to count.
MIN_DEVIATION = 4
# About so many labelled rows are trained on, chosen by hash.
TRAINING_ROWS = 10_000
TOXIC = 0.35

_LETTERS = ALPHANUMERIC.copy()
_LETTERS[48:58] = False


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row, feature)`` pairs: which hashed words each text has, each once."""
    rows, features = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, end, data, offsets in text_chunks(texts):
        data = LOWER[data]
        starts, ends, before = word_spans(data, offsets, _LETTERS)
        row = np.repeat(np.arange(first, end), np.diff(before))
        feature = (word_hashes(data, starts, ends) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        both = np.unique(row << FEATURE_BITS | feature)
        rows.append(both >> FEATURE_BITS)
        features.append(both & (1 << FEATURE_BITS) - 1)
    return np.concatenate(rows), np.concatenate(features)


@dataclass
class LinearModel:
    """Weights of words, of earlier categories' probabilities, and a constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float

    def predict(self, rows: np.ndarray, features: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        score = np.bincount(rows, self.words[features], len(earlier)) + earlier @ self.earlier + self.constant
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def telling_words(rows: np.ndarray, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Which words occur with the label clearly more or less often than average.
    The many rare words would otherwise be learned by heart."""
    share, size = labels.mean() if len(labels) else 0.0, 1 << FEATURE_BITS
    count, found = np.bincount(features, minlength=size), np.bincount(features, labels[rows], size)
    return np.abs(found - count * share) > MIN_DEVIATION * np.sqrt(count * share * (1 - share))


def fit_linear(rows: np.ndarray, features: np.ndarray, earlier: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Logistic regression by gradient steps of adaptive size (Adam). Labels
    that name no case, or none at all, make a model that finds none."""
    n, size = len(labels), 1 << FEATURE_BITS
    if not labels.any():
        return LinearModel(np.zeros(size), np.zeros(earlier.shape[1]), -30.0)
    told = telling_words(rows, features, labels)[features]
    rows, features = rows[told], features[told]
    weights, mean, square = (np.zeros(size + earlier.shape[1] + 1) for _ in range(3))
    for step in range(1, STEPS + 1):
        model = LinearModel(weights[:size], weights[size:-1], weights[-1])
        wrong = (model.predict(rows, features, earlier) - labels) / max(n, 1)
        slope = np.concatenate([np.bincount(features, wrong[rows], size), earlier.T @ wrong, [wrong.sum()]]) + SHRINK * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights = weights - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return LinearModel(weights[:size], weights[size:-1], weights[-1])


def fit_chain(labelled: DataFrame, categories: list[str]) -> list[LinearModel]:
    """A model per category, in order, from ``text`` and a 0/1 column per
    category. Rows with a null label are left out. The words' numbers are
    collected, not the texts: pass a bounded sample of rows."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def words(texts: pa.Array) -> pa.Array:
        row, feature = word_features(texts)
        borders = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(borders, pa.array(feature.astype(np.int32)))

    rows = labelled.dropna(subset=categories).select(F.xxhash64("text").alias("order"), words(F.col("text")).alias("words"), *categories).toArrow()
    # The same folds again, in whatever order the rows come.
    rows = rows.sort_by([(c, "ascending") for c in ("order", *categories)]).combine_chunks()
    n, lists = len(rows), rows["words"].combine_chunks()
    row = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
    feature = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    fold = np.arange(n) % FOLDS
    earlier, models = np.zeros((n, 0)), []
    for category in categories:
        labels = rows[category].to_numpy().astype(float)
        models.append(fit_linear(row, feature, earlier, labels))
        unseen = np.zeros(n)
        for k in range(FOLDS if category != categories[-1] else 0):
            inside = np.flatnonzero(fold != k)
            place = np.full(n, -1)
            place[inside] = np.arange(len(inside))
            used = place[row] >= 0
            model = fit_linear(place[row[used]], feature[used], earlier[inside], labels[inside])
            unseen = np.where(fold == k, model.predict(row, feature, earlier), unseen)
        earlier = np.column_stack([earlier, unseen])
    return models


def predict_chain(docs: DataFrame, models: list[LinearModel]) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (all its columns) and
    ``probabilities``, one for each category. Null texts have no words."""
    known = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        rows, features = word_features(texts)
        found = np.zeros((len(texts), 0))
        for model in known.value:
            found = np.column_stack([found, model.predict(rows, features, found)])
        return pa.array(list(found), pa.list_(pa.float64()))

    return docs.select(F.struct(*docs.columns).alias("doc"), predict(F.col("text")).alias("probabilities"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality and of toxicity for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality", "toxic")
    part = min(1.0, TRAINING_ROWS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < part * 1_000_000)
    # Bounded by TRAINING_ROWS, whatever the corpus's size.
    models = fit_chain(docs.join(F.broadcast(chosen), "doc_id"), ["quality", "toxic"])
    found = predict_chain(docs, models)
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        F.col("probabilities")[0].alias("p_quality"),
        F.col("probabilities")[1].alias("p_toxic"),
        (F.col("probabilities")[1] >= TOXIC).alias("toxic"),
    )
