"""Sparse logistic regression with FTRL-proximal (McMahan et al., "Ad Click Prediction", KDD 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    """A sparse training example: distinct feature indices, their values, a label of 0 or 1, and a sample weight."""

    features: np.ndarray
    values: np.ndarray
    label: int
    importance: float = 1.0


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with a per-coordinate learning rate of ``alpha / (beta + sqrt(sum of squared gradients))``.

    A weight stays exactly zero until its accumulated gradient exceeds ``l1`` times the number of passes so far.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    passes: int = 6
    seed: int = 0

    def fit(
        self, examples: Sequence[Example], feature_count: int
    ) -> tuple[np.ndarray, float]:
        """Fit the model and return the weights and an unregularized intercept."""
        state = np.zeros((feature_count, 2), np.float32)
        positive_weight = sum(
            example.importance * example.label for example in examples
        )
        negative_weight = (
            sum(example.importance for example in examples) - positive_weight
        )
        intercept = float(np.log((positive_weight + 0.01) / (negative_weight + 1)))
        intercept_sq_sum = 0.0
        rng = np.random.default_rng(self.seed)
        for epoch in range(1, self.passes + 1):
            for index in rng.permutation(len(examples)):
                features, values, label, sample_weight = examples[index]
                grad_sums, sq_sums = state.take(features, axis=0).T
                weights = self._weights(grad_sums, sq_sums, epoch)
                error = (
                    float(sigmoid(weights @ values + intercept) - label) * sample_weight
                )
                gradients = error * values
                new_sq_sums = sq_sums + gradients**2
                state[features, 0] = (
                    grad_sums
                    + gradients
                    - (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha * weights
                )
                state[features, 1] = new_sq_sums
                intercept_sq_sum += error**2
                intercept -= self.alpha * error / (self.beta + intercept_sq_sum**0.5)
        weights = np.zeros(feature_count, np.float32)
        nonzero = np.abs(state[:, 0]) > self.l1 * self.passes
        weights[nonzero] = self._weights(*state[nonzero].T, self.passes)
        return weights, intercept

    def _weights(
        self, grad_sums: np.ndarray, sq_sums: np.ndarray, epoch: int
    ) -> np.ndarray:
        penalty = self.l1 * epoch
        return (grad_sums.clip(-penalty, penalty) - grad_sums) / (
            (self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2
        )
