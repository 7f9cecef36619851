"""Forward-backward algorithm over all segmentations of words into vocabulary pieces."""

from collections.abc import Sequence

import numpy as np

from rowcast.llm.kernels.words import Sequences

# Per-byte scaling factor, which affects all segmentations equally. With piece probabilities of at
# least 1e-9, it keeps the sums for words of up to MAX_BYTES bytes within float64 range.
BYTE_SCALE = 10**4.5
MAX_BYTES = 64

# Sorted transition keys (``256 * node + byte``) and the ID of the piece each one completes, or -1.
# Transition i leads to node i + 1.
Trie = tuple[np.ndarray, np.ndarray]


def build_trie(pieces: Sequence[bytes]) -> Trie:
    prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
    by_depth = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
    node_ids = {prefix: node_id for node_id, prefix in enumerate(by_depth)}
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    transitions = [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in by_depth[1:]]
    return np.array(transitions), np.array(
        [piece_ids.get(prefix, -1) for prefix in by_depth[1:]]
    )


class Lattice:
    """Segmentation lattice in which each piece occurrence is an edge between two word positions."""

    def __init__(self, words: Sequences, trie: Trie):
        transitions, piece_ids = trie
        lengths = words.lengths
        self._firsts = words.bounds[:-1] + np.arange(len(lengths))
        self._lengths = lengths
        # Edges are ordered by start offset within the word, in groups of at most one edge per word.
        self._edges = []
        for offset in range(lengths.max(initial=0)):
            word_ids = np.flatnonzero(lengths > offset)
            nodes, end = np.zeros_like(word_ids), offset
            while len(word_ids):
                keys = 256 * nodes + words.values[words.bounds[word_ids] + end]
                indices = np.minimum(
                    np.searchsorted(transitions, keys), len(transitions) - 1
                )
                exists = transitions[indices] == keys
                pieces = piece_ids[indices]
                end = end + 1
                is_piece = exists & (pieces >= 0)
                starts = self._firsts[word_ids[is_piece]] + offset
                self._edges.append((starts, end - offset, pieces[is_piece]))
                can_extend = exists & (lengths[word_ids] > end)
                word_ids = word_ids[can_extend]
                nodes = indices[can_extend] + 1

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        totals = self._forward(probabilities)[self._firsts + self._lengths]
        return np.log(totals) - self._lengths * np.log(BYTE_SCALE)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word count."""
        forward = self._forward(probabilities)
        end_nodes = self._firsts + self._lengths
        backward = np.zeros_like(forward)
        counts = np.zeros(len(probabilities))
        backward[end_nodes] = word_counts / forward[end_nodes]
        for starts, length, pieces in reversed(self._edges):
            suffix_weights = (
                backward[starts + length] * probabilities[pieces] * BYTE_SCALE**length
            )
            backward[starts] += suffix_weights
            np.add.at(counts, pieces, forward[starts] * suffix_weights)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._lengths.sum() + len(self._lengths))
        forward[self._firsts] = 1
        for starts, length, pieces in self._edges:
            forward[starts + length] += (
                forward[starts] * probabilities[pieces] * BYTE_SCALE**length
            )
        return forward
