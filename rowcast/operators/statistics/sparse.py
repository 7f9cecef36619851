"""Sparse covariance representation for numeric columns and category indicators.

A dense matrix grows quadratically with the number of category values. The product of two indicators
is nonzero only if they co-occur in a row, so these classes store only co-occurring pairs and
compute matrix-vector products without materialising the matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class OffDiagonalEntries(NamedTuple):
    """The off-diagonal entries in one triangle of a symmetric matrix, in coordinate (COO) format."""

    left: np.ndarray
    right: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        upper_product = np.bincount(
            self.left, self.values * vector[self.right], len(vector)
        )
        return upper_product + np.bincount(
            self.right, self.values * vector[self.left], len(vector)
        )


@dataclass(frozen=True)
class SparseMoments:
    """The row count, means and population covariance of numeric variables and indicators.

    ``numeric_rows`` holds the covariance rows at the indices in ``numeric``. ``pairs`` holds the
    fraction of rows in which each indicator pair co-occurs. Pairs too numerous to collect remain
    distributed in ``further_pairs``, with the fields of ``OffDiagonalEntries`` as columns.
    """

    n: int
    mean: np.ndarray
    numeric: np.ndarray
    numeric_rows: np.ndarray
    pairs: OffDiagonalEntries
    further_pairs: DataFrame | None = None

    @property
    def variance(self) -> np.ndarray:
        variance = self.mean * (1 - self.mean)
        variance[self.numeric] = np.diag(self.numeric_rows[:, self.numeric])
        return variance

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply each row of ``vectors`` by the covariance matrix, in at most one Spark job."""
        indicators = vectors.copy()
        indicators[:, self.numeric] = 0
        products = self.mean * (indicators - (indicators @ self.mean)[:, None])
        products += [self.pairs.times(vector) for vector in indicators]
        if self.further_pairs is not None:
            products += _multiply_distributed(self.further_pairs, indicators)
        products += vectors[:, self.numeric] @ self.numeric_rows
        products[:, self.numeric] = vectors @ self.numeric_rows.T
        return products


def _multiply_distributed(pairs_df: DataFrame, vectors: np.ndarray) -> np.ndarray:
    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros(vectors.shape)
        for batch in batches:
            products += list(
                map(OffDiagonalEntries(*map(np.asarray, batch.columns)).times, vectors)
            )
        nonzero_indices = np.flatnonzero(products)
        yield pa.record_batch(
            {"cell": nonzero_indices, "product": products.flat[nonzero_indices]}
        )

    partials_df = pairs_df.mapInArrow(multiply_partition, "cell bigint, product double")
    totals = (
        partials_df.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    products = np.zeros(vectors.shape)
    products.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    return products
