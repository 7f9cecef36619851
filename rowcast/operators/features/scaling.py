"""Feature standardisation, so that no feature dominates a distance metric due to its scale."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rowcast.functions.values import quoted
from rowcast.operators.statistics.profiling import describe_columns


@dataclass(frozen=True, eq=False)
class Standardiser:
    """A z-score scaler holding the mean and sample standard deviation of each numeric column."""

    columns: tuple[str, ...]
    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        column_stats = {
            row.column_name: row for row in describe_columns(df, columns).collect()
        }
        return cls(
            tuple(columns),
            np.array([column_stats[name].mean_value or 0.0 for name in columns]),
            np.array([column_stats[name].std_dev or 0.0 for name in columns]),
        )

    def vector(self) -> Column:
        """Return an array column of z-scores. Constant columns map to 0."""
        elements = [
            f"({quoted(name)} - {mean}D) / {std_dev}D" if std_dev else "0D"
            for name, mean, std_dev in zip(self.columns, self.mean, self.deviation)
        ]
        return expr(f"array({', '.join(elements)})")

    def restore(self, vectors: np.ndarray) -> np.ndarray:
        """Convert standardised vectors back to the original scale."""
        return self.mean + vectors * self.deviation
