"""Task-level kernels for one pass of logistic regression, batched over several models.

A model is a weight vector with one *slot* (index) for the intercept, each numeric feature and each
one-hot indicator. A category with no indicator maps to a sentinel slot one past the end.

The Hessian is accumulated in sparse form: dense rows for the intercept and numeric features, the
diagonal, and a given list of slot pairs. An unlisted pair is added to the diagonal entries of both
its slots instead. This overestimates the curvature, which shortens the step but does not change
the minimum.
"""

from collections.abc import Hashable
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Examples(NamedTuple):
    """Deduplicated examples, sorted into contiguous runs that share the same indicators."""

    values: np.ndarray
    n_rows: np.ndarray
    n_positive: np.ndarray
    run_starts: np.ndarray
    run_slots: np.ndarray
    # Per run: its indices into the pair list, and the slots of its unlisted pairs.
    run_pairs: np.ndarray
    run_unlisted: np.ndarray

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        indicator_sums = np.append(weights, 0)[self.run_slots].sum(axis=1)
        run_lengths = np.diff(self.run_starts, append=len(self.n_rows))
        return weights[: len(self.values)] @ self.values + np.repeat(
            indicator_sums, run_lengths
        )


def by_part(
    batch: pa.RecordBatch, pair_keys: np.ndarray, n_slots: int
) -> dict[Hashable, tuple]:
    """Group a batch by ``part`` and return the ``Examples`` fields for each group.

    The batch has the columns ``part``, ``value_<i>``, ``slot_<i>``, ``n_rows`` and ``n_positive``.
    ``pair_keys`` holds slot pairs packed as ``left << 32 | right``, in ascending order.
    """
    parts = batch["part"].dictionary_encode(null_encoding="encode")
    return {
        name: tuple(
            _group_into_runs(
                batch.filter(parts.indices.to_numpy() == code), pair_keys, n_slots
            )
        )
        for code, name in enumerate(parts.dictionary.to_pylist())
    }


def _group_into_runs(
    batch: pa.RecordBatch, pair_keys: np.ndarray, n_slots: int
) -> Examples:
    def get_columns(prefix: str) -> list[np.ndarray]:
        return [
            batch[name].to_numpy()
            for name in batch.schema.names
            if name.startswith(prefix)
        ]

    ones = np.ones(batch.num_rows)
    slots = np.array(get_columns("slot_"), dtype=np.int32).reshape(-1, batch.num_rows)
    order = np.lexsort([*slots, ones])
    slots = slots.take(order, axis=1)
    run_starts = np.flatnonzero(np.append(True, np.diff(slots).any(axis=0)))
    n_rows, n_positive = np.array(get_columns("n_"), dtype=float).take(order, axis=1)
    values = np.array([ones, *get_columns("value_")]).take(order, axis=1)
    run_slots = slots.T[run_starts]
    slot_pairs = run_slots[
        :, np.array([*combinations(range(len(slots)), 2)], int).reshape(-1, 2)
    ]
    keys = slot_pairs[..., 0].astype(np.int64) << 32 | slot_pairs[..., 1]
    pair_indices = np.searchsorted(pair_keys, keys).astype(np.int32)
    is_listed = np.append(pair_keys, -1)[pair_indices] == keys
    slot_pairs[is_listed | (slot_pairs == n_slots).any(axis=2)] = n_slots
    pair_indices[~is_listed] = len(pair_keys)
    unlisted_slots = slot_pairs.reshape(len(run_starts), -1)
    return Examples(
        values, n_rows, n_positive, run_starts, run_slots, pair_indices, unlisted_slots
    )


def loss_derivatives(
    models: np.ndarray, examples: Examples, n_pairs: int
) -> np.ndarray:
    """Compute the summed log-loss and its derivatives, one row per model.

    Each row holds the loss, the Hessian's listed pairs, diagonal and dense rows, then the gradient.
    """
    values, n_rows, n_positive, run_starts, slots, run_pairs, unlisted_slots = examples
    n_slots, n_dense = models.shape[1], len(values)
    results = []
    for weights in models:
        log_odds = examples.log_odds(weights)
        softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
        probability = np.exp(log_odds - softplus)
        loss = n_rows @ softplus - n_positive @ log_odds
        residual = n_rows * probability - n_positive
        variance = n_rows * probability * (1 - probability)

        # Multiplied by the design matrix, these give the Hessian's dense rows, then the gradient.
        weighted = np.vstack([values * variance, residual])
        run_sums = np.add.reduceat(weighted, run_starts, axis=1)
        sums = np.array(
            [_sum_per_slot(slots, row, n_slots + 1)[:n_slots] for row in run_sums]
        )
        sums[:, :n_dense] = weighted @ values.T
        pair_sums = _sum_per_slot(run_pairs, run_sums[0], n_pairs + 1)[:n_pairs]
        diagonal = (
            sums[0] + _sum_per_slot(unlisted_slots, run_sums[0], n_slots + 1)[:n_slots]
        )
        results.append(np.concatenate([[loss], pair_sums, diagonal, sums.ravel()]))
    return np.array(results)


def _sum_per_slot(slots: np.ndarray, run_sums: np.ndarray, size: int) -> np.ndarray:
    """Scatter-add each run's sum to every slot in its row of ``slots``."""
    return np.bincount(slots.ravel(), np.repeat(run_sums, slots[0].size), size).astype(
        float
    )


def confusion_cells(models: np.ndarray, examples: Examples) -> np.ndarray:
    """Count true positives, false positives, false negatives and true negatives per model."""
    label_counts = np.column_stack(
        [examples.n_positive, examples.n_rows - examples.n_positive]
    )
    predicted_positive = np.array(
        [examples.log_odds(weights) > 0 for weights in models]
    )
    return np.hstack(
        [predicted_positive @ label_counts, ~predicted_positive @ label_counts]
    )
