"""Sparse multinomial logistic regression by follow-the-regularised-leader.

Each weight has its own learning rate, and the elastic-net penalty keeps
weights at exactly zero until their gradients agree strongly enough.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit(
    rows: Sequence[tuple[np.ndarray, np.ndarray, int]],
    n_features: int,
    n_classes: int,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.01,
    l2: float = 0.1,
    epochs: int = 5,
    seed: int = 7,
) -> np.ndarray:
    """Weights (n_features, n_classes) for rows of (feature indices, values, class).

    A feature may occur once per row. Rows are visited in a seeded random
    order in every epoch, so equal input gives equal weights.
    """
    z = np.zeros((n_features, n_classes))
    n = np.zeros((n_features, n_classes))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for r in rng.permutation(len(rows)):
            at, values, label = rows[r]
            w = weights(at)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squares = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / alpha * w
            n[at] += squares
    return weights(slice(None))


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which held-out labels are likeliest (0.05 to 20)."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])
