"""Cut a batch of texts into words, and hash words and their n-grams, without a loop over texts."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20

# Which bytes belong to words. All characters beyond ASCII do, so none is ever cut in two.
LETTERS = np.array([bytes([byte]).isalpha() or byte > 127 for byte in range(256)])
LETTERS_AND_DIGITS = LETTERS | np.array(
    [bytes([byte]).isdigit() for byte in range(256)]
)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into evenly spread 64-bit hashes."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``arange(start, start + length)``, concatenated."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into chunks of at most ``chunk_bytes`` of text plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        firsts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // chunk_bytes, prepend=-1)
        )
        for first, end in zip(firsts, [*firsts[1:], batch.num_rows]):
            yield batch.slice(first, end - first)


def with_chunking(
    function: Callable[..., pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., pa.Array]:
    """Bound the memory of a function of columns by calling it on chunks of the first one."""

    def chunked(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=list(map(str, range(len(columns))))
        )
        chunks = iter_text_chunks([batch], "0", chunk_bytes)
        return pa.concat_arrays([function(*chunk.columns) for chunk in chunks])

    chunked.__name__ = function.__name__
    return chunked


@dataclass(frozen=True)
class Sequences:
    """Sequences of hashes laid end to end: number i is ``values[bounds[i]:bounds[i+1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """For each value, the number of its sequence."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For some of the values, the number of their sequence and their position in it."""
        owners = np.searchsorted(self.bounds, indices, side="right") - 1
        return owners, indices - self.bounds[owners]

    def grams(self, offsets: Iterable[int]) -> "Sequences":
        """At each position, one hash of the values at these ascending offsets from it.

        ``range(n)`` gives n-grams and ``(0, 2)`` gives skip-grams. None spans two sequences.
        """
        offsets = list(offsets)
        n_positions = max(0, len(self.values) - offsets[-1])
        hashes = np.full(
            n_positions, sum(2**offset for offset in offsets) % 2**64, np.uint64
        )
        for offset in offsets:
            hashes *= GOLDEN_RATIO_64
            hashes += self.values[offset : offset + n_positions]
        lengths = np.maximum(self.lengths - offsets[-1], 0)
        return Sequences(
            mix64(hashes[concat_ranges(self.bounds[:-1], lengths)]),
            lengths_to_offsets(lengths),
        )

    def padded(self, length: int) -> "Sequences":
        """These sequences, with zeros appended to those that are shorter than ``length``."""
        bounds = lengths_to_offsets(np.maximum(self.lengths, length))
        values = np.zeros(bounds[-1], self.values.dtype)
        values[concat_ranges(bounds[:-1], self.lengths)] = self.values
        return Sequences(values, bounds)

    def narrowed(self) -> "Sequences":
        """These sequences with 32 bits per hash, which is enough to compare two texts."""
        return Sequences(self.values.astype("<u4"), self.bounds)

    def packed(self) -> pa.Array:
        """One binary value per sequence, holding its narrowed hashes."""
        buffers = [
            None,
            pa.py_buffer(4 * self.bounds),
            pa.py_buffer(self.narrowed().values),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
        return packed.cast(pa.binary())

    @staticmethod
    def unpack(packed: pa.Array) -> "Sequences":
        data, bounds = flatten_bytes(packed)
        return Sequences(data.view("<u4"), bounds // 4)


@dataclass(frozen=True)
class Words:
    """The words of some texts: word j is ``data[starts[j]:ends[j]]``, with A to Z in lower case.

    Text i has the words from ``bounds[i]`` to ``bounds[i + 1]`` and starts at ``text_bounds[i]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array, alphabet: np.ndarray = LETTERS_AND_DIGITS) -> "Words":
        """Find the longest runs of the alphabet's bytes. A null text has no words."""
        data, text_bounds = flatten_bytes(texts)
        raw = data.tobytes()
        inside = np.frombuffer(raw.translate(alphabet.tobytes()), bool)
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = inside[1:] & inside[:-1]
        continues[text_bounds] = False
        starts = np.flatnonzero(inside & ~continues[:-1])
        ends = np.flatnonzero(inside & ~continues[1:]) + 1
        bounds = np.searchsorted(starts, text_bounds)
        return Words(
            np.frombuffer(raw.lower(), np.uint8), starts, ends, bounds, text_bounds
        )

    def hashed(self) -> Sequences:
        """The hashes of each text's words."""
        if not len(self.starts):
            return Sequences(np.zeros(0, np.uint64), self.bounds)
        # A word is read eight bytes at a time; each piece is hashed with its distance to the end.
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])

        def piece_hashes(at: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - at).astype(np.uint64)
            pieces = np.ndarray(len(self.data), "<u8", padded, strides=1)[at]
            pieces <<= 8 * (8 - np.minimum(remaining, 8))
            return mix64(mix64(pieces) + remaining)

        hashes = piece_hashes(self.starts, self.ends)
        long = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long] + 8
        ends = self.ends[long]
        n_pieces = (ends - starts + 7) // 8
        at = np.repeat(starts, n_pieces) + 8 * concat_ranges(
            np.zeros_like(n_pieces), n_pieces
        )
        later = piece_hashes(at, np.repeat(ends, n_pieces))
        hashes[long] += np.add.reduceat(later, lengths_to_offsets(n_pieces)[:-1])
        return Sequences(hashes, self.bounds)

    def spelled(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """The bytes of the chosen words."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - starts
        offsets = lengths_to_offsets(lengths)
        data = self.data[concat_ranges(starts, lengths)]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values laid end to end, and their bounds."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
