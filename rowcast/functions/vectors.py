"""Vectors held as ``array<double>``: expressions on them and their NumPy view inside tasks."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from rowcast.functions.values import array_literal, quoted


def assemble_vector(names: Sequence[str]) -> Column:
    """Assemble numeric columns into a single vector column."""
    return expr(f"CAST(array({', '.join(map(quoted, names))}) AS array<double>)")


def vector_literal(values: Iterable[float]) -> Column:
    """Build a constant vector column."""
    return array_literal([float(value) for value in values], "array<double>")


def dot(left: str, right: str, indices: Iterable[int]) -> Column:
    """Compute the dot product of two vector columns over ``indices``, summing in that order.

    The sum is unrolled because ``aggregate`` and ``zip_with`` do not support code generation.
    """
    return expr(
        " + ".join(f"{quoted(left)}[{i}] * {quoted(right)}[{i}]" for i in indices)
    )


def l2_normalize(vector: str, n_dims: int) -> Column:
    """Scale a vector to unit L2 norm. Zero vectors are unchanged."""
    elements = [f"{quoted(vector)}[{index}]" for index in range(n_dims)]
    norm = f"sqrt({' + '.join(f'{element} * {element}' for element in elements)})"
    return expr(
        f"array({', '.join(f'{x} / greatest({norm}, 1E-300D)' for x in elements)})"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length, non-null Arrow vectors to a NumPy matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten a list-of-structs column into one NumPy array per struct field."""
    return [field.to_numpy() for field in lists.flatten().flatten()]


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances with shape ``(n_centers, n_points)``.

    ``points`` has one column per point. Differences are taken before squaring, because the faster
    matrix-product formulation introduces rounding error that would break exact ties.
    """
    distances = np.empty((len(centers), points.shape[1]))
    for center, row in zip(centers, distances):
        diffs = points - center[:, None]
        np.einsum("ij,ij->j", diffs, diffs, out=row)
    return distances
