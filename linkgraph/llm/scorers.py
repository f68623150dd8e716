"""Linear classifiers on hashed features, trained with numpy on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np


def chosen_features(rows: list[Sequence[int]], positive: np.ndarray, most: int, least_rows: int = 5) -> np.ndarray:
    """The features, at most ``most``, whose share of rows differs most between positive and other rows, in standard errors.

    ``positive`` weighs each row between 0 and 1.
    """
    rows = [np.unique(np.asarray(r, np.int32)) for r in rows]
    flat, owner = np.concatenate([*rows, np.array([], np.int32)]), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    names, column = np.unique(flat, return_inverse=True)
    n, p = len(rows), positive.sum()
    seen, hit = np.bincount(column, minlength=len(names)), np.bincount(column, positive[owner], minlength=len(names))
    share = seen / max(n, 1)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / max(p, 1e-9) + 1 / max(n - p, 1e-9)))
    lift = np.abs(hit / max(p, 1e-9) - (seen - hit) / max(n - p, 1e-9)) / error
    lift[seen < least_rows] = 0
    best = np.argsort(-lift, kind="stable")[:most]
    return np.sort(names[best[lift[best] > 3]])


@dataclass
class Matrix:
    """Rows of present features, as positions in a list of chosen ones."""

    row: np.ndarray
    column: np.ndarray
    n_rows: int
    n_columns: int

    @staticmethod
    def of(rows: list[Sequence[int]], features: np.ndarray) -> Matrix:
        found = [np.flatnonzero(np.isin(features, np.asarray(r, np.int32))) for r in rows]
        row = np.repeat(np.arange(len(rows)), [len(f) for f in found])
        return Matrix(row, np.concatenate([*found, np.array([], np.int64)]), len(rows), len(features))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return weights[-1] + np.bincount(self.row, weights[self.column], minlength=self.n_rows)

    def gradient(self, by_row: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(self.column, by_row[self.row], minlength=self.n_columns), by_row.sum())


def descend(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 1500, rate: float = 0.05, decay: float = 1e-5) -> np.ndarray:
    """Adam from zero; the last weight, the intercept, isn't decayed."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(weights) + decay * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        weights -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
