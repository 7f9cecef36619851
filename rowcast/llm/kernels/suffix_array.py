"""Find token sequences repeated across pages using a suffix array."""

import numpy as np

from rowcast.llm.kernels.words import Sequences, concat_ranges


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's rank, comparing only the first ``depth`` tokens.

    Ranks are computed by prefix doubling. Ties are broken by position in the text.
    """
    ranks = np.unique(tokens, return_inverse=True)[1]
    width = 1
    while width < depth:
        step = min(width, depth - width)
        keys = ranks * (len(tokens) + 1)
        keys[:-step] += ranks[step:] + 1
        ranks = np.unique(keys, return_inverse=True)[1]
        width = width + step
    return (
        np.sort(ranks * len(tokens) + np.arange(len(tokens))) % max(len(tokens), 1),
        ranks,
    )


def window_minimizers(pages: Sequences, window_size: int) -> np.ndarray:
    """Return the minimizer (smallest n-gram hash) of each window of ``window_size`` tokens.

    Identical windows share a minimizer, as do most adjacent ones, so there are far fewer distinct
    minimizers than windows.
    """
    n_ngrams = max(1, window_size // 2)
    ngrams = pages.grams(range(window_size - n_ngrams + 1))
    starts = concat_ranges(
        ngrams.bounds[:-1], np.maximum(pages.lengths - window_size + 1, 0)
    )
    return np.min(
        [ngrams.values[starts + offset] for offset in range(n_ngrams)], axis=0
    )


def count_pages_per_window(
    pages: Sequences,
    window_size: int,
    page_mask: np.ndarray,
    selected: np.ndarray | slice = slice(None),
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of the selected windows and the number of pages containing each.

    Each window spans ``window_size`` tokens. Only pages in ``page_mask`` are counted.
    """
    ngrams = pages.grams(range(window_size))
    hashes, window_ids = np.unique(ngrams.values[selected], return_inverse=True)
    pair_keys = np.sort(window_ids * len(page_mask) + ngrams.owners[selected])
    window_ids, page_ids = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(page_mask)
    )
    return hashes, np.bincount(window_ids[page_mask[page_ids]], minlength=len(hashes))


def page_support(
    pages: Sequences,
    min_length: int,
    global_counts: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Return, for each token, the highest page frequency of any substring that covers it.

    Only substrings of at least ``min_length`` tokens count. A longer repeat is covered by windows
    of that length, which occur on at least as many pages, so suffixes are sorted only to that
    depth. If ``pages`` is a subset of all pages, ``global_counts`` supplies the summed results of
    ``count_pages_per_window`` for the windows shared with the rest.
    """
    if not len(pages.values):
        return np.zeros(0, np.int64)
    # Append a unique separator token to each page so repeats cannot cross page boundaries.
    ends = pages.bounds[1:]
    tokens = np.insert(pages.values, ends, np.arange(len(ends)))
    order, ranks = build_suffix_array(tokens, min_length)
    page_ids = np.repeat(np.arange(len(ends)), pages.lengths + 1)[order]
    is_new = (np.diff(ranks[order], prepend=-1) != 0) | (
        np.diff(page_ids, prepend=-1) != 0
    )
    window_support = np.bincount(ranks[order][is_new])[ranks]
    if global_counts is not None and len(global_counts[0]):
        hash_order = np.argsort(global_counts[0])
        hashes, counts = (column[hash_order] for column in global_counts)
        ngrams = pages.grams(range(min_length))
        indices = np.searchsorted(hashes, ngrams.values).clip(max=len(hashes) - 1)
        starts = concat_ranges(pages.bounds[:-1] + np.arange(len(ends)), ngrams.lengths)
        is_shared = hashes[indices] == ngrams.values
        window_support[starts[is_shared]] = counts[indices[is_shared]]
    support = window_support.copy()
    for offset in range(1, min_length):
        np.maximum(support[offset:], window_support[:-offset], out=support[offset:])
    return np.delete(support, ends + np.arange(len(ends)))
