"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary. A word's
likelihood in a language is the sum over all ways to cut the word into pieces, which a
forward pass computes; no segmentation is preferred. The text's likelihood is the product
over its words. Piece probabilities are learnt by expectation-maximisation from labelled
documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.texts import column_function, letter_words, word_table

#: Labelled documents that a language is learnt from, at most; chosen by a hash of their id.
SAMPLE = 400
ROUNDS = 4
#: No piece spans more letters; longer words are cut into parts of this length.
LONGEST = 32
#: Keeps products of rare pieces' probabilities, over as many characters, within floating-point range.
SCALE = 1e5
UNKNOWN = "und"
TEXTS_AT_ONCE = 500
WORDS_AT_ONCE = 10_000


def vocabulary(model: bytes) -> dict[str, int]:
    """The lower-case pieces of a sentencepiece model, which is given as its file's bytes."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()) if not processor.is_byte(i))
    return {p: i for i, p in enumerate(sorted({p for p in pieces if p == p.lower()}))}


def piece_finder(pieces: dict[str, int]) -> ahocorasick.Automaton:
    """Finds all pieces in a text at once; each gives its length times the number of pieces, plus its own number."""
    finder = ahocorasick.Automaton()
    for piece, number in pieces.items():
        finder.add_word(piece, len(piece) * len(pieces) + number)
    finder.make_automaton()
    return finder


@dataclass
class Cuts:
    """Every place in some words where a piece fits; single characters outside the vocabulary count as one extra piece."""

    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(words: list[str], finder: ahocorasick.Automaton, unknown: int) -> Cuts:
        """``finder`` comes from :func:`piece_finder`; ``unknown`` is the number of the extra piece."""
        text, lengths = "".join(f"{w}\n" for w in words), np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        last, found = np.fromiter(chain.from_iterable(finder.iter(text)), np.int64).reshape(-1, 2).T
        length, piece = np.divmod(found, unknown)
        alone = np.ones(len(text), bool)  # characters that aren't pieces by themselves
        alone[last[length == 1]] = alone[starts + lengths] = False
        extra = np.flatnonzero(alone)
        last = np.concatenate((last, extra))
        word = np.searchsorted(starts, last, side="right") - 1
        end = last + 1 - starts[word]
        start = end - np.concatenate((length, np.ones_like(extra)))
        piece = np.concatenate((piece, np.full_like(extra, unknown)))
        return Cuts(*(c.astype(np.int32) for c in (word, start, end, piece)), lengths)

    def weights(self, share: np.ndarray) -> np.ndarray:
        """The probability of each place's piece, times ``SCALE`` for each of its characters."""
        return share[self.piece] * SCALE ** (self.end - self.start)

    def forward(self, weights: np.ndarray, backward: bool = False) -> np.ndarray:
        """For each word and position, the summed probability of all ways to reach it from the start, or else from the end."""
        n, most = len(self.lengths), int(self.lengths.max(initial=0))
        sums = np.zeros((n, most + 1))
        sums[np.arange(n), self.lengths if backward else 0] = 1
        source, target = (self.end, self.start) if backward else (self.start, self.end)
        order = np.argsort(target, kind="stable")
        edges = np.searchsorted(target[order], np.arange(most + 2))
        for at in range(most - 1, -1, -1) if backward else range(1, most + 1):
            cuts = order[edges[at] : edges[at + 1]]
            came = sums[self.word[cuts], source[cuts]] * weights[cuts]
            sums[:, at] += np.bincount(self.word[cuts], came, minlength=n)
        return sums

    def log_likelihoods(self, share: np.ndarray) -> np.ndarray:
        """The logarithm of each word's probability, given those of the pieces."""
        scaled = self.forward(self.weights(share))[np.arange(len(self.lengths)), self.lengths]
        return np.log(scaled) - self.lengths * np.log(SCALE)


def parts(word: bytes) -> list[str]:
    """A word with the mark that pieces have at a word's start, cut where it is longer than any word of a language."""
    marked = "▁" + word.decode(errors="replace")
    return [marked[i : i + LONGEST] for i in range(0, len(marked), LONGEST)]


def piece_probabilities(counts: dict[str, int], pieces: dict[str, int], rounds: int = ROUNDS) -> np.ndarray:
    """Expectation-maximisation over the segmentations of counted word parts; every piece keeps a small share."""
    cuts, repeats = Cuts.of(list(counts), piece_finder(pieces), len(pieces)), np.array(list(counts.values()), float)
    share = np.full(len(pieces) + 1, 1 / (len(pieces) + 1))
    for _ in range(rounds):
        weights = cuts.weights(share)  # the scale cancels out below
        before, after = cuts.forward(weights), cuts.forward(weights, backward=True)
        whole = before[np.arange(len(repeats)), cuts.lengths]
        used = before[cuts.word, cuts.start] * weights * after[cuts.word, cuts.end] / whole[cuts.word]
        expected = np.bincount(cuts.piece, used * repeats[cuts.word], minlength=len(share)) + 0.01
        share = expected / expected.sum()
    return share


class WordScores:
    """The logarithmic likelihoods, by language, of words seen so far."""

    MOST = 400_000

    def __init__(self, model: str) -> None:
        self.model = model
        self.place: dict[bytes, int] = {}
        self.scores: np.ndarray | None = None

    def add(self, words: list[bytes], scores: np.ndarray) -> None:
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.scores = scores if self.scores is None else np.concatenate([self.scores, scores])


@dataclass
class LanguageModel:
    """Languages, the vocabulary, and the probability of each piece in each language."""

    languages: list[str]
    pieces: dict[str, int]
    shares: np.ndarray

    @cached_property
    def name(self) -> str:
        return hashlib.sha256(self.shares.tobytes()).hexdigest()

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        return piece_finder(self.pieces)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        cut = [parts(w) for w in words]
        cuts = Cuts.of([p for ps in cut for p in ps], self.finder, len(self.pieces))
        scores = [cuts.log_likelihoods(share) for share in self.shares]
        owner = np.repeat(np.arange(len(words)), [len(ps) for ps in cut])
        return np.stack([np.bincount(owner, s, minlength=len(words)) for s in scores], axis=1)

    def predict(self, texts: list[str | None]) -> list[dict]:
        """For each text the likeliest language and its posterior probability, all languages being as likely beforehand."""
        split = [letter_words(t) if t and self.languages and any(map(str.isalpha, t)) else [] for t in texts]
        known = word_table(WordScores, self.name)
        if len(known.place) > known.MOST:
            known.__init__(self.name)
        if new := list({w for words in split for w in words}.difference(known.place)):
            known.add(new, np.concatenate([self.word_scores(new[i : i + WORDS_AT_ONCE]) for i in range(0, len(new), WORDS_AT_ONCE)]))
        out = []
        for words in split:
            if not words:
                out.append({"lang": UNKNOWN, "score": 0.0})
                continue
            total = known.scores[np.fromiter(map(known.place.__getitem__, words), np.int64, len(words))].sum(0)
            odds = np.exp(total - total.max())
            out.append({"lang": self.languages[int(total.argmax())], "score": float(1 / odds.sum())})
        return out


def learn_languages(docs: DataFrame, model: bytes, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``docs (doc_id, text, lang)``; at most ``sample`` documents of each language, taken by a hash of their id.

    Rows without a language or without text are left out. Only counts of their words come to the driver.
    """
    pieces = vocabulary(model)
    labelled = docs.filter("lang is not null and length(text) > 0").select("doc_id", "lang")
    rank = F.expr("row_number() over (partition by lang order by xxhash64(doc_id), doc_id)")
    chosen = labelled.withColumn("rank", rank).filter(F.col("rank") <= sample).select("doc_id", F.col("lang").alias("label"))
    words = column_function(lambda: lambda t: [p for w in letter_words(t) for p in parts(w)], "array<string>", pa.list_(pa.string()))
    counted = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("label", F.explode(words("text")).alias("word")).groupBy("label", "word").count()
    )
    by_language: dict[str, dict[str, int]] = {}
    for label, word, n in counted.toLocalIterator():
        by_language.setdefault(label, {})[word] = n
    languages = sorted(by_language)
    return LanguageModel(languages, pieces, np.array([piece_probabilities(by_language[x], pieces) for x in languages]))


def language_column(text: Column, model: LanguageModel) -> Column:
    """``lang`` and ``score`` of each text; ``und`` and 0 for a text without letters."""
    arrow = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found: list[dict] = []
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                found += model.predict(batch.slice(at, TEXTS_AT_ONCE).to_pylist())
            yield pa.array(found, arrow)

    return F.arrow_udf(run, "lang string, score double").asNondeterministic()(text)
