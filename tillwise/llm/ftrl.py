"""Sparse multinomial logistic regression with follow-the-regularised-leader (McMahan et al., 2013) and calibration."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# An example's unique feature indices and their values.
SparseVector = tuple[np.ndarray, np.ndarray]

_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with an elastic net penalty and per-coordinate learning rates. ``l1`` keeps the weights sparse."""

    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self,
        vectors: Sequence[SparseVector],
        labels: np.ndarray,
        features: int,
        classes: int,
    ) -> np.ndarray:
        """Train on the examples in the given order and return a weight matrix of shape ``(features, classes)``."""
        linear_accum, sq_grad_accum = np.zeros((2, features, classes), np.float32)
        for _ in range(self.epochs):
            for (indices, values), label in zip(vectors, labels):
                linear_term = linear_accum.take(indices, axis=0)
                sq_grad_sum = sq_grad_accum.take(indices, axis=0)
                weights = self._leader(linear_term, sq_grad_sum)
                errors = softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                sq_grad_accum[indices] = new_sq_grad_sum = sq_grad_sum + gradient**2
                linear_accum[indices] = (
                    linear_term
                    + gradient
                    - (np.sqrt(new_sq_grad_sum) - np.sqrt(sq_grad_sum))
                    / self.rate
                    * weights
                )
        return self._leader(linear_accum, sq_grad_accum)

    def _leader(self, linear_term: np.ndarray, sq_grad_sum: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights that minimise the regularised FTRL objective."""
        return (np.clip(linear_term, -self.l1, self.l1) - linear_term) / (
            (self.smoothing + np.sqrt(sq_grad_sum)) / self.rate + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy on held-out examples, or 1 if there are none.

    Targets are smoothed by assuming one extra error, as in Platt scaling. Otherwise, a perfectly classified
    calibration set would push the predicted probabilities to 0 and 1.
    """
    n_examples, n_classes = logits.shape
    if not n_examples or n_classes < 2:
        return 1.0
    targets = np.full((n_examples, n_classes), 1 / (n_examples + 2) / (n_classes - 1))
    targets[np.arange(n_examples), labels] = (n_examples + 1) / (n_examples + 2)

    def cross_entropy(temperature: float) -> float:
        scaled = logits / temperature
        return float(
            np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()
        )

    return float(min(_TEMPERATURES, key=cross_entropy))
