"""Banded global alignment and seed extension for pairs of hash sequences."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

INITIAL_BAND_WIDTH = 32
MIN_HASH_LOOKUP_VALUES = 256
STRIDE = 16


def has_common_subsequence(left: np.ndarray, right: np.ndarray, n_matches: int) -> bool:
    """Return whether the sequences have a common subsequence of length ``n_matches``.

    Elements present on only one side never match, and a common prefix or suffix always does, so
    both are removed before aligning. The band widens until an alignment reaches ``n_matches`` or
    the band covers every alignment that could.
    """
    left, right = left[is_in(left, right)], right[is_in(right, left)]
    for _ in range(2):
        min_length = min(len(left), len(right))
        n_equal = int(
            np.argmin(np.append(left[:min_length] == right[:min_length], False))
        )
        left = left[n_equal:][::-1]
        right = right[n_equal:][::-1]
        n_matches = n_matches - n_equal
    left, right = sorted([left, right], key=len)
    max_band = len(left) - n_matches
    band = INITIAL_BAND_WIDTH
    if n_matches <= 0 or max_band < 0:
        return n_matches <= 0
    while count_banded_matches(left, right, min(band, max_band)) < n_matches:
        if band >= max_band:
            return False
        band *= 8
    return True


def count_banded_matches(shorter: np.ndarray, longer: np.ndarray, band: int) -> int:
    """Return the maximum match count of a banded alignment.

    The band extends ``band`` diagonals beyond those through the matrix's start and end corners.
    """
    best = np.zeros(len(longer) + 1, np.int32)
    upper_band = len(longer) - len(shorter) + band
    for row, element in enumerate(shorter):
        low = max(0, row - band)
        high = min(len(longer), row + upper_band + 1)
        diagonal = best[low:high] + (longer[low:high] == element)
        row_scores = np.maximum(best[low + 1 : high + 1], diagonal)
        np.maximum.accumulate(row_scores, out=best[low + 1 : high + 1])
    return int(best[-1])


class Extension(NamedTuple):
    """The aligned length in each sequence, with the alignment's match and edit counts."""

    length: int
    other_length: int
    n_matches: int
    n_edits: int


def extend_alignment(
    left: Sequence[int],
    right: Sequence[int],
    left_start: int,
    right_start: int,
    edit_cost: float,
    x_drop: float,
) -> Extension:
    """Return the highest-scoring X-drop extension from the given start positions.

    A match scores 1 and an edit costs ``edit_cost``. Each round allows one more edit and extends
    every diagonal as far as possible. A diagonal is pruned once it falls more than ``x_drop``
    below the best score so far (Zhang et al., 2000).
    """
    left_limit = len(left) - left_start
    right_limit = len(right) - right_start
    best, best_score = (0, 0, 0, 0), 0.0
    frontier, n_edits = {0: (0, 0)}, 0
    while frontier:
        next_frontier, penalty = {}, n_edits * edit_cost
        for diag, (n_matches, i) in frontier.items():
            end = left_limit if left_limit < right_limit - diag else right_limit - diag
            if i > end or n_matches - penalty < best_score - x_drop:
                continue
            shift, run_start = right_start + diag, i
            while i < end and left[left_start + i] == right[shift + i]:
                i += 1
                while i - run_start >= STRIDE and (stop := i + STRIDE) <= end:
                    if (
                        left[left_start + i : left_start + stop]
                        != right[shift + i : shift + stop]
                    ):
                        break
                    i = stop
            n_matches += i - run_start
            if n_matches - penalty > best_score:
                best = (i, i + diag, n_matches, n_edits)
                best_score = n_matches - penalty
            current = (n_matches, i)
            advanced = (n_matches, i + 1)
            for next_diag, state in (
                (diag - 1, advanced),
                (diag, advanced),
                (diag + 1, current),
            ):
                if next_diag not in next_frontier or next_frontier[next_diag] < state:
                    next_frontier[next_diag] = state
        frontier, n_edits = next_frontier, n_edits + 1
    return Extension(*best)


def seeded_extensions(
    left: np.ndarray, right: np.ndarray, seed_length: int, max_edits: int
) -> list[Extension]:
    """Return the prefix alignment with the most matches for each edit count.

    Every alignment starts and ends with ``seed_length`` consecutive matches. Unlike
    ``extend_alignment``, this does no X-drop pruning.
    """
    right = right[: len(left) + max_edits]
    rows = np.arange(len(left))[:, None]
    is_equal = np.zeros((len(left), len(left) + 2 * max_edits), bool)
    is_equal[:, max_edits : max_edits + len(right)] = left[:, None] == right
    band = is_equal[rows, rows + np.arange(2 * max_edits + 1)]
    starts_seed = np.lib.stride_tricks.sliding_window_view(
        band, seed_length, axis=0
    ).all(axis=2)
    has_seed = starts_seed.any(axis=1)
    # Cells are indexed by (edit count, edit count - diagonal), so skipping an element of
    # ``right`` stays in the same column.
    edits = np.arange(max_edits + 1)
    diagonals = edits[:, None] - np.arange(2 * max_edits + 1)
    cells = (diagonals + max_edits).clip(0)
    rows = np.flatnonzero(has_seed)
    if not len(rows):
        return []
    neg_inf = np.float32(-np.inf)
    matches = np.full((rows[-1] + 1, *cells.shape), neg_inf)
    matches[0, 0, 0] = 0
    matches[1:] = np.where(band[: rows[-1]], 1, neg_inf).take(cells, axis=1)
    for row, (previous, current) in enumerate(zip(matches, matches[1:])):
        current += previous
        if row >= seed_length:
            for step in (1, 2):
                np.maximum(
                    current[1:, step:], previous[:-1, :-step], out=current[1:, step:]
                )
        if row + 1 >= seed_length:
            np.maximum.accumulate(current, out=current)
    totals = matches[rows] + np.where(starts_seed[rows], seed_length, neg_inf).take(
        cells, axis=1
    )
    best_seeds = totals.max(axis=2).argmax(axis=0)
    totals = totals[best_seeds, edits]
    ends = rows[best_seeds] + seed_length
    max_matches = totals.max(axis=1)
    shifts = diagonals[edits, totals.argmax(axis=1)]
    table = np.column_stack([ends, ends + shifts, max_matches, edits])[max_matches > 0]
    return [Extension(*fields) for fields in table.astype(int).tolist()]


def max_matches_before_seeds(
    left: np.ndarray,
    right: np.ndarray,
    is_seed: np.ndarray,
    rows: np.ndarray,
    max_edits: int,
) -> list[np.ndarray]:
    """Return the maximum match counts of alignments from any seed up to the start of another.

    ``is_seed[i, j]`` is true if a shared seed starts at ``left[i]`` and ``right[j]``. The result
    has one table per entry in ``rows``, indexed by edit budget and seed.
    """
    seed_length = len(left) - len(is_seed) + 1
    tables = dict.fromkeys(rows.tolist())
    dtype = np.min_scalar_type(-len(left) - 2).type
    n_rows = max(tables) + 1
    unreachable = dtype(-len(left) - 1)
    # Each edit count has one row of cells. Rows are stored contiguously, separated by padding.
    width = len(right) + max_edits + 2
    matches, next_matches = np.full((2, max_edits + 1, width), unreachable)
    is_equal = left[:n_rows, None] == right
    lower_bounds, upper_bounds = np.full((2, n_rows, width), unreachable)
    lower_bounds[:, seed_length : len(right) + 1][is_seed[:n_rows]] = seed_length
    upper_bounds[:, 1 : len(right) + 1][is_equal] = len(left)
    has_seed = is_seed.any(axis=1).tolist()
    has_match = is_equal.any(axis=1).tolist()
    gap_steps = [(width + 1) << power for power in range(max_edits.bit_length())]
    for row in range(n_rows):
        cells = matches.reshape(-1)
        next_cells = next_matches.reshape(-1)
        if row >= seed_length and has_seed[row - seed_length]:
            np.maximum(matches, lower_bounds[row - seed_length], out=matches)
        # Without a new match, the gaps along this row were already propagated in the previous one.
        for step in gap_steps if row and has_match[row - 1] else ():
            cells[step:] = np.maximum(cells[step:], cells[:-step])
        if row in tables:
            tables[row] = np.maximum(matches.compress(is_seed[row], axis=1), 0)
        np.add(cells[:-1], 1, out=next_cells[1:])
        np.minimum(next_matches, upper_bounds[row], out=next_matches)
        for step in (width, width + 1):
            np.maximum(next_cells[step:], cells[:-step], out=next_cells[step:])
        next_matches[:, len(right) + 1 :] = unreachable
        matches, next_matches = next_matches, matches
    return [tables[row] for row in rows.tolist()]


def expand_span_within_edits(
    left: np.ndarray, right: np.ndarray, span: slice, max_edits: int
) -> slice:
    """Return the slice of ``left`` reachable from ``span`` with up to ``max_edits`` per side.

    Each element missing from ``right`` costs one edit.
    """
    missing = np.flatnonzero(~is_in(left, right))
    before = missing[missing < span.start]
    after = missing[missing >= span.stop]
    start = before[-max_edits - 1] + 1 if len(before) > max_edits else 0
    return slice(
        int(start), int(after[max_edits]) if len(after) > max_edits else len(left)
    )


def is_in(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` that occur in ``keys``.

    Large inputs use a hash table indexed by the low bits, falling back to binary search only for
    slots with collisions.
    """
    if not len(keys):
        return np.zeros(len(values), bool)
    if len(values) == len(keys) and (is_equal := values == keys).all():
        return is_equal
    if len(values) < MIN_HASH_LOOKUP_VALUES:
        return _is_in_by_binary_search(values, keys)
    mask = (4 << len(keys).bit_length()) - 1
    key_slots = keys.astype(np.intp) & mask
    value_slots = values.astype(np.intp) & mask
    table = np.full(mask + 1, keys[0])
    has_collision = np.zeros(mask + 1, bool)
    table[key_slots] = keys
    found = table[value_slots] == values
    overwritten = (table[key_slots] != keys).nonzero()[0]
    if len(overwritten):
        has_collision[key_slots[overwritten]] = True
        colliding = has_collision[value_slots].nonzero()[0]
        found[colliding] |= _is_in_by_binary_search(
            values[colliding], keys[overwritten]
        )
    return found


def _is_in_by_binary_search(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return sorted_keys.take(sorted_keys.searchsorted(values), mode="clip") == values
