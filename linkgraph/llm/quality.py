"""Quality scores from weak labels.

Several overlapping heuristics each call a text sound or junk, or abstain. How often each of
them is right isn't known; expectation-maximisation estimates it from their agreement over
the whole corpus. The posterior labels then train a linear scorer on hashed features, which
judges every text, those that all heuristics abstain from too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.scorers import Matrix, chosen_features, descend, sigmoid
from linkgraph.llm.texts import column_function

#: Documents that the scorer is fitted on, at most; taken by a hash of their id.
SAMPLE = 6000
FEATURES = 300
#: Heuristics abstain from texts of fewer words.
FEWEST_WORDS = 8


@dataclass
class Counted:
    """What the heuristics look at: words in a row, different words, characters by kind."""

    text: str
    words: list[str]

    def share(self, matches: Callable[[str], bool]) -> float:
        return sum(map(matches, self.words)) / len(self.words)


def _repeats(t: Counted) -> float:
    return sum(a == b for a, b in pairwise(t.words)) / len(t.words)


def _no_letters(t: Counted) -> float:
    return t.share(lambda w: not any(map(str.isalpha, w)))


def _odd_signs(t: Counted) -> float:
    return sum(map(t.text.count, "#$%&*+<=>@\\^_`{|}~!")) / len(t.words)


def _capitals(t: Counted) -> float:
    return t.share(str.isupper)


def _unlike_prose(t: Counted) -> float:
    """Prose repeats its common words, but not only those."""
    different = len(set(t.words)) / len(t.words)
    return 1.0 if different < 0.2 else 0.0


#: Each heuristic's measure, and from which value on it calls a text junk.
HEURISTICS: list[tuple[Callable[[Counted], float], float]] = [
    (_repeats, 0.1),
    (_no_letters, 0.2),
    (_odd_signs, 0.3),
    (_capitals, 0.5),
    (_unlike_prose, 0.5),
]


def votes(text: str | None) -> str:
    """A character for each heuristic: ``j`` for junk, ``s`` for sound, ``-`` for no opinion."""
    words = (text or "").split()
    if len(words) < FEWEST_WORDS:
        return "-" * len(HEURISTICS)
    counted = Counted(text or "", words)
    return "".join("j" if measure(counted) >= least else "s" for measure, least in HEURISTICS)


def junk_posteriors(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability of junk for each pattern of votes, by expectation-maximisation over how often each occurs.

    The heuristics' rates of calling junk and sound texts junk are estimated along with the share of junk.
    """
    if not patterns:
        return {}
    names, n = list(patterns), np.array(list(patterns.values()), float)
    junk = np.array([[c == "j" for c in p] for p in names], float).reshape(len(names), -1)
    said = np.array([[c != "-" for c in p] for p in names], float).reshape(len(names), -1)
    posterior = np.clip(junk.max(axis=1, initial=0), 0.05, 0.9)
    for _ in range(rounds):
        share, rates = np.sum(n * posterior) / max(n.sum(), 1), []
        for weight in (n * posterior, n * (1 - posterior)):
            rates.append((weight @ (junk * said) + 0.5) / (weight @ said + 1))
        odds = np.log(share + 1e-9) - np.log(1 - share + 1e-9)
        odds = odds + junk @ np.log(rates[0] / rates[1]) + (said - junk) @ np.log((1 - rates[0]) / (1 - rates[1]))
        posterior = sigmoid(odds)
    return dict(zip(names, posterior.tolist()))


class Shapes(dict):
    """The shape of a word: letters and digits by kind, runs as one character, signs as they are."""

    MOST = 300_000
    #: Longer words, such as paragraphs in scripts without spaces, seldom come again and are not kept.
    LONGEST = 40

    def __missing__(self, word: str) -> str:
        kinds = ["A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word]
        shape = "".join(c for i, c in enumerate(kinds) if i == 0 or c != kinds[i - 1])
        if len(word) <= self.LONGEST:
            if len(self) >= self.MOST:
                self.clear()
            self[word] = shape
        return shape


def shape_features(text: str | None, shapes: Shapes) -> list[int]:
    """Hashes of each word shape, and of immediate repetition, with the power of two of its share in the text."""
    words = (text or "").split()
    counts = Counter(map(shapes.__getitem__, words))
    counts["again"] = sum(a == b for a, b in pairwise(words))
    parts = [f"{s} {int(-np.log2(c / len(words)))}" for s, c in counts.items() if c]
    return sorted({xxhash.xxh32_intdigest(p.encode(errors="replace")) >> 8 for p in parts})


@dataclass
class QualityModel:
    weights: dict[int, float]
    intercept: float
    shapes: Shapes = field(default_factory=Shapes)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"shapes": Shapes()}

    def score(self, text: str | None) -> float:
        """The probability that a text is sound; zero without words."""
        if not (text or "").split():
            return 0.0
        junk = self.intercept + sum(self.weights.get(f, 0.0) for f in shape_features(text, self.shapes))
        return float(sigmoid(-junk))


def learn_quality(docs: DataFrame, sample: int = SAMPLE, features: int = FEATURES) -> QualityModel:
    """Fit on ``docs (doc_id, text)``: votes are counted over all of them, the scorer sees at most ``sample``.

    Without any documents to learn from, every text with words scores one half.
    """
    vote = column_function(lambda: votes, "string", pa.string())
    patterns = {r[0]: r[1] for r in docs.select(vote("text").alias("votes")).groupBy("votes").count().collect()}
    junk = junk_posteriors(patterns)
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def prepare():
        shapes = Shapes()
        return lambda text: shape_features(text, shapes)

    hashed = column_function(prepare, "array<int>", pa.list_(pa.int32()))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", vote("text").alias("votes"), hashed("text").alias("features"))
    found = sorted((r for r in rows.toLocalIterator() if "j" in r.votes or "s" in r.votes), key=lambda r: r.doc_id)
    target = np.array([junk[r.votes] for r in found])
    names = chosen_features([r.features for r in found], target, features)
    matrix = Matrix.of([r.features for r in found], names)

    def gradient(weights: np.ndarray) -> np.ndarray:
        return matrix.gradient(sigmoid(matrix.scores(weights)) - target) / max(len(found), 1)

    weights = descend(gradient, len(names) + 1)
    return QualityModel(dict(zip(names.tolist(), weights[:-1].tolist())), float(weights[-1]))


def quality_column(text: Column, model: QualityModel) -> Column:
    return column_function(lambda: model.score, "double", pa.float64())(text)
