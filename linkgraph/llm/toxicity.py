"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic documents are the positive examples; all other text is unlabelled, as it
holds toxic documents that nobody has marked. The training risk corrects for them with the
share of toxic documents (the class prior) and never falls below zero (Kiryo et al., 2017).
Features are words and their byte n-grams, hashed, so unseen forms of a known insult count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.scorers import Matrix, chosen_features, descend, sigmoid
from linkgraph.llm.texts import column_function, letter_words

BITS = 22
NGRAM = 5
#: Documents that the classifier is fitted on, at most: confirmed toxic ones, and unlabelled ones.
POSITIVES, UNLABELLED = 1500, 4500
FEATURES = 300


def word_features(word: bytes) -> list[int]:
    """Hashes of a word and of its n-grams, a mark standing for the word's start."""
    marked = b"^" + word
    grams = {marked + b"$", *(marked[i : i + NGRAM] for i in range(max(1, len(marked) - NGRAM + 1)))}
    return [xxhash.xxh32_intdigest(g) >> (32 - BITS) for g in grams]


@dataclass
class ToxicityModel:
    """Weights of hashed features, and what the words seen so far have of them."""

    weights: dict[int, float]
    intercept: float
    known: dict[bytes, tuple[int, ...]] = field(default_factory=dict)

    MOST = 400_000

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def of_word(self, word: bytes) -> tuple[int, ...]:
        if len(self.known) >= self.MOST:
            self.known.clear()
        found = self.known[word] = tuple(f for f in word_features(word) if f in self.weights)
        return found

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic; that of a text without words is the intercept's."""
        known, present = self.known, set()
        for word in set(letter_words(text)):
            found = known.get(word)
            present.update(self.of_word(word) if found is None else found)
        return float(sigmoid(self.intercept + sum(self.weights[f] for f in sorted(present))))


def fit_positive_unlabelled(positives: Matrix, unlabelled: Matrix, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative risk with logistic loss."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        p, u = positives.scores(weights), unlabelled.scores(weights)
        as_negative = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        negative = unlabelled.gradient(sigmoid(u)) / len(u) - prior * positives.gradient(sigmoid(p)) / len(p)
        if as_negative < 0:  # the unlabelled part is overfitted: step back from it
            return -negative
        return negative - prior * positives.gradient(sigmoid(-p)) / len(p)

    return descend(gradient, positives.n_columns + 1)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED, features: int = FEATURES
) -> ToxicityModel:
    """Fit on ``docs (doc_id, text)`` and the confirmed toxic ones in ``labels (doc_id, toxic)``.

    The class prior is the toxic share of labelled documents. The sample is bounded by
    ``positives`` and ``unlabelled`` documents, taken by a hash of their id. Without any
    toxic label every score is the prior, zero.
    """
    marks = docs.select("doc_id").join(labels.select("doc_id", "toxic").dropna(), "doc_id")
    prior = marks.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not prior:
        return ToxicityModel({}, -50.0)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    toxic = marks.filter("toxic = 1").select("doc_id").distinct().orderBy(*order).limit(positives)
    rest = docs.select("doc_id").distinct().orderBy(*order).limit(unlabelled)
    sample = toxic.withColumn("positive", F.lit(True)).unionByName(rest.withColumn("positive", F.lit(False)))
    hashed = column_function(
        lambda: lambda t: sorted({f for w in set(letter_words(t)) for f in word_features(w)}), "array<int>", pa.list_(pa.int32())
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "positive", hashed("text").alias("features"))
    found = sorted(((r[0], r[1], np.array(r[2], np.int32)) for r in rows.toLocalIterator()), key=lambda r: r[:2])
    names = chosen_features([r[2] for r in found], np.array([float(r[1]) for r in found]), features)
    parts = [Matrix.of([r[2] for r in found if r[1] == p], names) for p in (True, False)]
    weights = fit_positive_unlabelled(*parts, float(prior))
    return ToxicityModel(dict(zip(names.tolist(), weights[:-1].tolist())), float(weights[-1]))


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    return column_function(lambda: model.score, "double", pa.float64())(text)
