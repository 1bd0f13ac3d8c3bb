"""Follow-the-regularised-leader training of sparse linear classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: A sparse example: feature numbers and their values.
Example = tuple[np.ndarray, np.ndarray]


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(examples: Sequence[Example], targets: np.ndarray, features: int, epochs: int = 3, alpha: float = 0.5,
             beta: float = 1.0, l1: float = 0.1, l2: float = 0.1, seed: int = 5) -> np.ndarray:
    """Weights (features x classes) of a multinomial logistic regression.

    ``targets`` has one row of class probabilities per example. Each step
    corrects only the features of one example, at a rate that falls with the
    squared gradients each weight has seen; the elastic net (l1, l2) keeps
    weights without enough evidence at exactly zero.
    """
    classes = targets.shape[1]
    z, n = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            at, x = examples[i]
            w = weights(z[at], n[at])
            gradient = x[:, None] * (softmax(x @ w) - targets[i])[None, :]
            squared = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / alpha * w
            n[at] = squared
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which held-back labels are likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 5.0, 80)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])
