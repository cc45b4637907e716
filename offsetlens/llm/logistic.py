"""Logistic regression on a small sample, applied by Spark as a plain expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Logistic:
    """Weights for the elements of a feature array, and the constant term."""

    weights: tuple[float, ...]
    constant: float

    def logit(self, features: str) -> Column:
        terms = (F.col(features)[i] * w for i, w in enumerate(self.weights))
        return sum(terms, F.lit(self.constant))


def sigmoid(x: Column) -> Column:
    """1 / (1 + exp(-x)) without overflow."""
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), x))))


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> Logistic:
    """Fit to labels or probabilities ``y`` by Newton's method; without rows, everything is even."""
    if not len(y):
        return Logistic((0.0,) * x.shape[1], 0.0)
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale < 1e-9] = 1.0
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (y - p) - penalty * w
        curve = (z * (p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    weights = w[:-1] / scale
    return Logistic(tuple(map(float, weights)), float(w[-1] - weights @ mean))
