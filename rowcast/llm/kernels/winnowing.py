"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

import numpy as np

from rowcast.llm.kernels.words import Sequences, concat_ranges


def winnow(ngrams: Sequences, window_size: int) -> np.ndarray:
    """Return the deduplicated indices of the leftmost minimum hash in each sliding window.

    Selection depends only on the window's contents, so two texts that share ``window_size``
    consecutive n-grams select the same fingerprint. Sequences shorter than the window yield none.
    """
    mins = ngrams.values
    argmins = np.arange(len(ngrams.values))
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        is_right_smaller = mins[step:] < mins[:-step]
        argmins = argmins[:-step] + is_right_smaller * (
            argmins[step:] - argmins[:-step]
        )
        mins = np.minimum(mins[step:], mins[:-step])
        width = width + step
    selected = argmins[
        concat_ranges(
            ngrams.bounds[:-1], np.maximum(ngrams.lengths - window_size + 1, 0)
        )
    ]
    return selected[np.diff(selected, prepend=-1) > 0]
