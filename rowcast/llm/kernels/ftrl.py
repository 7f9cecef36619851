"""Logistic regression trained with FTRL-Proximal (McMahan et al., 2013)."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-feature learning rates.

    The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``, so it stays high for
    rare features and decays for frequent ones. A weight is exactly zero while the magnitude of its
    accumulated gradient is at most ``l1``.
    """

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 6

    def fit(
        self,
        get_example: Callable[[int], Example],
        labels: np.ndarray,
        n_features: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train the model and return the feature indices and values of its nonzero weights.

        ``get_example(i)`` returns the distinct feature indices of example i and their values.
        """
        is_candidate = self._can_leave_zero(
            map(get_example, range(len(labels))), n_features
        )
        candidates = np.flatnonzero(is_candidate)
        linear_sums, squared_sums = np.zeros((2, len(candidates)), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(labels)):
                features, values = get_example(index)
                mask = is_candidate[features]
                features = np.searchsorted(candidates, features[mask])
                values = values[mask]
                linear_sum = linear_sums[features]
                squared_sum = squared_sums[features]
                weights = self._weights(linear_sum, squared_sum)
                probability = (1 + math.tanh(float(weights @ values) / 2)) / 2
                gradient = (probability - float(labels[index])) * values
                new_squared_sum = squared_sum + gradient**2
                sigma = (np.sqrt(new_squared_sum) - np.sqrt(squared_sum)) / self.alpha
                linear_sums[features] = linear_sum + gradient - sigma * weights
                squared_sums[features] = new_squared_sum
        active = np.abs(linear_sums) > self.l1
        return candidates[active], self._weights(
            linear_sums[active], squared_sums[active]
        )

    def _can_leave_zero(
        self, examples: Iterable[Example], n_features: int
    ) -> np.ndarray:
        """Return a mask of the features whose weight can become nonzero.

        A gradient never exceeds its feature value in magnitude, so most rare features need no
        optimizer state.
        """
        totals = np.zeros(n_features, np.float32)
        for features, values in examples:
            totals[features] += np.abs(values)
        return totals > self.l1 / self.epochs

    def _weights(self, linear_sum: np.ndarray, squared_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear_sum, -self.l1, self.l1) - linear_sum
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_sum)) / self.alpha + self.l2
        )
