"""Order MinHash (Marcais et al., 2019), a MinHash variant sensitive to repetition and order."""

import numpy as np

from rowcast.llm.kernels.words import GOLDEN_RATIO_64, Sequences, mix64


def hash_with_occurrence_index(shingles: Sequences) -> Sequences:
    """Hash each shingle with its occurrence index in the text, so repeats get distinct hashes."""
    keys = shingles.values + GOLDEN_RATIO_64 * shingles.owners.astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys))
    is_first = np.ones(len(keys), bool)
    is_first[1:] = np.diff(keys[order]) != 0
    occurrences = np.empty(len(keys), np.uint64)
    occurrences[order] = positions - np.maximum.accumulate(positions * is_first)
    return Sequences(mix64(shingles.values + occurrences), shingles.bounds)


def sketches(shingles: Sequences, n_sketches: int, n_minima: int) -> np.ndarray:
    """Return one row of ``n_sketches`` hashes per text. Every text must have at least one shingle.

    Each sketch selects the ``n_minima`` lowest-ranked occurrence-indexed shingles under a random
    permutation and hashes them in text order. Two texts with Jaccard similarity s, whose shared
    shingles are in the same order, match on a sketch with probability about ``s ** n_minima``.
    """
    hashes = hash_with_occurrence_index(shingles).values
    sentinel = np.iinfo(np.uint64).max
    # The low 32 bits of a rank hold the shingle's index, so the minimum also gives the argmin.
    index_mask = np.uint64(2**32 - 1)
    indices = np.arange(len(hashes), dtype=np.uint64)
    starts = shingles.bounds[:-1]
    result = np.empty((len(starts), n_sketches), np.uint64)
    for sketch_index, multiplier in enumerate(
        mix64(np.arange(n_sketches)) | np.uint64(1)
    ):
        ranks = hashes * multiplier & ~index_mask | indices
        selected = []
        for _ in range(n_minima):
            mins = np.minimum.reduceat(ranks, starts)
            selected.append(
                np.where(mins == sentinel, starts, (mins & index_mask).view(np.int64))
            )
            ranks[selected[-1]] = sentinel
        sketch = np.full(len(starts), multiplier)
        for positions in np.sort(selected, axis=0):
            sketch = mix64(sketch + hashes[positions])
        result[:, sketch_index] = sketch
    return result.view(np.int64)
