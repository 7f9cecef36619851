"""The threshold algorithm (Fagin, Lotem and Naor, 2003) for inner products of integer vectors."""

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
MAX_SCORE = np.iinfo(np.int64).max
ROWS_PER_LOOKUP = 2_048


class SortedLists:
    """Vector index with one sorted list per dimension. ``n_scored`` counts the pairs scored."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._ascending = np.argsort(vectors, axis=0).astype(np.int32)
        self.n_scored = 0

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the scores and IDs of each query's top ``k`` vectors, excluding its own ID.

        Each list is scanned from the end that scores highest for the query, doubling the depth
        each round, and every visited vector is scored in full. The values at the current depth
        give an upper bound on the score of any unseen vector, so a query stops once its k-th score
        exceeds that threshold. Scans are shared across queries. Ties go to the smaller ID, and
        missing results are padded with ``NO_SCORE``.
        """
        n_vectors, n_dims = self._vectors.shape
        top_k = np.full((2, len(queries), k), NO_SCORE)
        is_seen = np.zeros(n_vectors, bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and not is_seen.all():
            offset = depth
            depth = min(n_vectors, max(1, 2 * depth))
            lowest = self._ascending[offset:depth]
            highest = self._ascending[::-1][offset:depth]
            active_queries = queries[active]
            is_candidate = np.zeros(n_vectors, bool)
            is_candidate[lowest[:, (active_queries < 0).any(axis=0)]] = True
            is_candidate[highest[:, (active_queries >= 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(is_candidate & ~is_seen)
            is_seen |= is_candidate
            for start in range(0, len(new_rows), ROWS_PER_LOOKUP):
                rows = new_rows[start : start + ROWS_PER_LOOKUP]
                scores = inner_products(active_queries, self._vectors[rows])
                scores[query_ids[active, None] == self._ids[rows]] = NO_SCORE
                top_k[:, active] = _merge_top_k(
                    top_k[:, active], scores, self._ids[rows]
                )
                self.n_scored += scores.size
            frontier = self._vectors[
                [highest[-1], lowest[-1]], np.arange(n_dims)
            ].reshape(1, -1)
            signed_parts = np.hstack(
                [np.maximum(active_queries, 0), np.minimum(active_queries, 0)]
            )
            active = active[
                top_k[0, active, -1] <= inner_products(signed_parts, frontier)[:, 0]
            ]
        return top_k


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` exactly, clamping results to ``[-MAX_SCORE, MAX_SCORE]``."""
    left_f64 = left.astype(float)
    right_f64 = right.astype(float)
    products = left_f64 @ right_f64.T
    # float64 is exact while no partial sum exceeds 2**53; the product of the norms bounds them.
    is_large = (
        np.outer(*[np.linalg.norm(side, axis=1) for side in (left_f64, right_f64)])
        > 2**52
    )
    exact = np.where(is_large, 0, products).astype(np.int64)
    for row, column in zip(*np.nonzero(is_large)):
        product = left[row].astype(object) @ right[column].astype(object)
        exact[row, column] = max(-MAX_SCORE, min(MAX_SCORE, product))
    return exact


def _merge_top_k(top_k: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    k = top_k.shape[2]
    all_scores = np.hstack([top_k[0], scores])
    all_ids = np.hstack([top_k[1], np.broadcast_to(ids, scores.shape)])
    is_candidate = all_scores >= np.partition(all_scores, -k, axis=1)[:, -k, None]
    query_indices = np.nonzero(is_candidate)[0]
    candidates = np.stack([all_scores[is_candidate], all_ids[is_candidate]])
    order = np.lexsort([candidates[1], ~candidates[0], query_indices])
    starts = np.searchsorted(query_indices, np.arange(len(scores)))
    return candidates[:, order[starts[:, None] + np.arange(k)]]
