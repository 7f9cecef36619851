"""Deterministic, hash-based splits into fit, validation and holdout sets.

A row's split depends only on its key and the seed. It is unaffected by row order, file layout, task
retries and new rows, and rows with the same key are always in the same split. ``randomSplit``
guarantees none of this.
"""

from collections.abc import Collection, Hashable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, when

from rowcast.functions.hashing import N_BUCKETS, hash_bucket

FIT = "fit"
VALIDATION = "validation"
HOLDOUT = "holdout"
TRAINING_PARTS = (FIT, VALIDATION)
DEFAULT_SEED = 42

# Keys of the splits to select, such as split names, folds or months. None selects all of them.
Parts = Collection[Hashable] | None


@dataclass(frozen=True)
class Split:
    """Assigns a ``train_share`` fraction of the keys to training and holds out the rest.

    Of the training keys, ``fit_share`` are used to fit candidate models and the rest to validate.
    """

    key: tuple[str, ...]
    train_share: float
    fit_share: float = 1.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (0 < self.train_share <= 1 and 0 < self.fit_share <= 1):
            raise ValueError("shares must be above 0 and at most 1")

    def bucket(self) -> Column:
        return hash_bucket(self.key, self.seed)

    def is_holdout(self) -> Column:
        return self.bucket() >= round(N_BUCKETS * self.train_share)

    def part(self) -> Column:
        """Return the row's split name: 'fit', 'validation' or 'holdout'."""
        bucket = self.bucket()
        return (
            when(bucket < round(N_BUCKETS * self.train_share * self.fit_share), FIT)
            .when(bucket < round(N_BUCKETS * self.train_share), VALIDATION)
            .otherwise(HOLDOUT)
        )

    def fold(self, n_folds: int) -> Column:
        """Return the row's zero-based cross-validation fold."""
        return floor(self.bucket() * n_folds / N_BUCKETS).cast("int")

    def sets(self, rows: DataFrame) -> dict[str, DataFrame]:
        """Return the three splits as separate DataFrames, keeping all columns."""
        part = self.part()
        return {name: rows.filter(part == name) for name in (FIT, VALIDATION, HOLDOUT)}


class SplitDataset:
    """A DataFrame divided into a few splits by ``part``, or a single split if it is omitted."""

    def __init__(self, rows: DataFrame, part: Column | None = None):
        self.rows = rows
        self.part = lit(0) if part is None else part

    def within(self, parts: Parts) -> DataFrame:
        """Filter to the given splits. A None entry in ``parts`` matches a null split key."""
        if parts is None:
            return self.rows
        is_selected = self.part.isin([name for name in parts if name is not None])
        return self.rows.filter(
            is_selected | self.part.isNull() if None in parts else is_selected
        )
