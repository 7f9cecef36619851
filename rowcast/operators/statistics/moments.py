"""Means and covariances of numeric columns and category indicators, computed in a single scan.

These are sufficient statistics for least squares, and the underlying sums are additive. One scan
grouped by part (split, fold or month) therefore supports fitting and scoring on any union of parts.

Indicator columns are never materialised. The scan sums the numeric columns per cell, a distinct
combination of category values. If there are too many cells to collect, Spark first rolls them up to
totals and one-way and two-way marginals. If there are still too many value pairs, the rare ones
remain distributed.
"""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rowcast.frames import cached, collect_if_small
from rowcast.functions.values import quoted
from rowcast.functions.vectors import to_matrix
from rowcast.operators.features.dictionaries import LocalDictionary
from rowcast.operators.features.encoding import Encoding, Features
from rowcast.operators.splits import SplitDataset, Parts
from rowcast.operators.statistics.sparse import OffDiagonalEntries, SparseMoments
from rowcast.storage import stored

MAX_CELL_VALUES = 5_000_000
MAX_LOCAL_PAIRS = 500_000
# A variance computed from raw sums loses about log10(mean^2 / variance) digits to cancellation.
MAX_CANCELLATION = 1e5
TOTALS_COLUMNS = ("n_rows", "sums", "lows", "highs", "products")


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariance of a set of variables.

    A constant variable has exactly 0 in its row and column of ``covariance``.
    """

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_sums(
        cls, n: int, sums: np.ndarray, products: np.ndarray, is_nonconstant: np.ndarray
    ) -> Self:
        """Build moments from the variables' sums and sums of cross products."""
        mean = sums.astype(np.longdouble) / max(n, 1)
        covariance = products.astype(np.longdouble) / max(n, 1) - np.outer(mean, mean)
        is_nonconstant = is_nonconstant & (np.diag(covariance) > 0)
        covariance = np.where(np.outer(is_nonconstant, is_nonconstant), covariance, 0)
        return cls(n, mean.astype(float), covariance.astype(float))

    @property
    def variance(self) -> np.ndarray:
        return np.diag(self.covariance)

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    @property
    def varies(self) -> np.ndarray:
        return np.diag(self.covariance) > 0

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with NaN for constant variables."""
        stddev = np.where(self.varies, self.deviation, np.nan)
        matrix = np.clip(self.covariance / np.outer(stddev, stddev), -1, 1)
        np.fill_diagonal(matrix, np.where(self.varies, 1, np.nan))
        return matrix

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply each row of ``vectors`` by the covariance matrix."""
        return vectors @ self.covariance

    def select(self, variables: Sequence[int]) -> Self:
        """Return the moments of the selected variables, in the given order."""
        indices = list(variables)
        return type(self)(
            self.n, self.mean[indices], self.covariance[np.ix_(indices, indices)]
        )


def aggregate_cell_sums(
    rows: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    part: Column | None = None,
    origin: np.ndarray | None = None,
) -> DataFrame:
    """Aggregate ``numeric - origin`` per part and cell. Supports streaming DataFrames.

    Returns ``part``, the categories as strings ``c0, c1, ...``, ``n_rows``, and the arrays
    ``sums``, ``lows``, ``highs`` and ``products`` (the upper triangle in row-major order).
    """
    shifts = [0.0] * len(numeric) if origin is None else origin.tolist()
    # sum() skips nulls but count(*) includes them. Replace nulls with NaN so they are detected.
    value_exprs = [f"nvl({quoted(name)}, double('NaN'))" for name in numeric]
    numeric_cols = [f"x{index}" for index in range(len(numeric))]
    category_cols = [f"c{index}" for index in range(len(categorical))]
    projected_df = rows.withColumn(
        "_part", lit(0) if part is None else part
    ).selectExpr(
        "_part AS part",
        *[f"{quoted(name)} AS {c}" for name, c in zip(categorical, category_cols)],
        *[
            f"{expr} - {shift}D AS {x}"
            for expr, shift, x in zip(value_exprs, shifts, numeric_cols)
        ],
    )
    cells_df = projected_df.groupBy("part", *category_cols).agg(
        F.expr("count(*) AS n_rows"),
        _aggregate_to_array("sum", numeric_cols, "sums"),
        _aggregate_to_array("min", numeric_cols, "lows"),
        _aggregate_to_array("max", numeric_cols, "highs"),
        _aggregate_to_array(
            "sum",
            [f"{a} * {b}" for a, b in combinations_with_replacement(numeric_cols, 2)],
            "products",
        ),
    )
    return cells_df.selectExpr(
        "part", *[f"string({c}) AS {c}" for c in category_cols], *TOTALS_COLUMNS
    )


def _aggregate_to_array(agg_func: str, values: Sequence[str], name: str) -> Column:
    return F.expr(
        f"array({', '.join(f'{agg_func}({value})' for value in values)}) AS {name}"
    )


def roll_up(
    cells_df: DataFrame, n_numeric: int, n_categorical: int, order: int = 2
) -> DataFrame:
    """Aggregate cells per part and per combination of at most ``order`` non-null category values.

    ``n_values`` is the number of category columns in a row's grouping set; the others are null.
    """
    category_cols = [f"c{index}" for index in range(n_categorical)]
    if not category_cols:
        return cells_df.withColumn("n_values", lit(0))

    def build_element_exprs(name: str, size: int = n_numeric) -> list[str]:
        return [f"{name}[{index}]" for index in range(size)]

    grouping_sets = [
        ["part", *names]
        for size in range(order + 1)
        for names in combinations(category_cols, size)
    ]
    return (
        cells_df.groupingSets(grouping_sets, "part", *category_cols)
        .agg(
            F.expr(f"{n_categorical} - bit_count(grouping_id()) AS n_values"),
            F.expr("sum(n_rows) AS n_rows"),
            _aggregate_to_array("sum", build_element_exprs("sums"), "sums"),
            _aggregate_to_array("min", build_element_exprs("lows"), "lows"),
            _aggregate_to_array("max", build_element_exprs("highs"), "highs"),
            _aggregate_to_array(
                "sum",
                build_element_exprs("products", n_numeric * (n_numeric + 1) // 2),
                "products",
            ),
        )
        .filter(
            "n_values = " + " + ".join(f"int({c} IS NOT NULL)" for c in category_cols)
        )
        .selectExpr(
            "part",
            *category_cols,
            "n_values",
            "n_rows",
            "if(n_values <= 1, sums, NULL) AS sums",
            *[
                f"if(n_values = 0, {x}, NULL) AS {x}"
                for x in ("lows", "highs", "products")
            ],
        )
    )


@dataclass(frozen=True)
class NumericTotals:
    """Numeric column totals, merged from rows of ``aggregate_cell_sums`` output."""

    n: int
    sums: np.ndarray
    products: np.ndarray
    varies: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, size: int) -> Self:
        def column_to_matrix(name: str, width: int = size) -> np.ndarray:
            return to_matrix(rows[name]).reshape(-1, width)

        if not np.isfinite(column_to_matrix("sums")).all():
            raise ValueError(
                "numeric features and labels must not be null, NaN or infinite"
            )
        upper = np.triu_indices(size)
        products = np.zeros((size, size))
        products[upper] = products.T[upper] = column_to_matrix(
            "products", len(upper[0])
        ).sum(axis=0)
        min_values = column_to_matrix("lows").min(axis=0, initial=np.inf)
        max_values = column_to_matrix("highs").max(axis=0, initial=-np.inf)
        n = sum(rows["n_rows"].to_pylist())
        return cls(
            n, column_to_matrix("sums").sum(axis=0), products, min_values < max_values
        )

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def is_far_from_zero(self) -> bool:
        """Whether any column must be mean-centred for its variance to be numerically stable."""
        variance = np.diag(self.moments().covariance)
        return bool(np.any(self.varies & (self.mean**2 > MAX_CANCELLATION * variance)))

    def moments(self) -> Moments:
        return Moments.from_sums(self.n, self.sums, self.products, self.varies)


class Summary:
    """Collected sufficient statistics for computing moments over any subset of a table's parts.

    ``sums`` holds either cells or their rollup. A cell contributes to the totals and to the one-way
    and two-way marginals. A rolled-up row contributes to only one of these three levels.
    """

    def __init__(
        self,
        spark: SparkSession,
        sums: pa.Table,
        features: Features,
        origin: np.ndarray,
        rare_pairs: DataFrame | None = None,
    ):
        self._spark = spark
        self._sums = sums
        self._features = features
        self._origin = origin
        self._rare_pairs = rare_pairs

    @classmethod
    def scan(
        cls, rows: DataFrame, features: Features, label: str, part: Column | None = None
    ) -> Self:
        """Build a summary of ``rows``. The numeric features and label must be finite.

        Runs a second, mean-centred scan if any column's variance would lose too much precision.
        """
        numeric = [*features.numeric, label]
        summary = cls.from_cells(
            aggregate_cell_sums(rows, numeric, features.categorical, part), features
        )
        if not (totals := summary._totals(None)).is_far_from_zero:
            return summary
        cells_df = aggregate_cell_sums(
            rows, numeric, features.categorical, part, totals.mean
        )
        return cls.from_cells(cells_df, features, totals.mean)

    @classmethod
    def from_cells(
        cls, cells_df: DataFrame, features: Features, origin: np.ndarray | None = None
    ) -> Self:
        """Build a summary from ``aggregate_cell_sums`` of the numeric features and a label.

        ``cells_df`` is cached so that it is evaluated only once.
        """
        spark = cells_df.sparkSession
        n_numeric = len(features.numeric) + 1
        origin = np.zeros(n_numeric) if origin is None else origin
        n_products = n_numeric * (n_numeric + 1) // 2
        values_per_cell = len(features.categorical) + 3 * n_numeric + n_products
        with cached(cells_df) as cached_df:
            if (
                sums := collect_if_small(cached_df, MAX_CELL_VALUES // values_per_cell)
            ) is not None:
                return cls(spark, sums, features, origin)
            rollup_df = stored(
                roll_up(cached_df, n_numeric, len(features.categorical)), "sums"
            )
        pairs_df = rollup_df.filter("n_values = 2")
        n_pairs, n_rows = pairs_df.agg(count("*"), F.sum("n_rows")).first()
        if n_pairs <= MAX_LOCAL_PAIRS:
            return cls(spark, rollup_df.toArrow(), features, origin)
        # Fewer than MAX_LOCAL_PAIRS pairs can exceed this threshold, which bounds the collect.
        is_rare = (col("n_values") == 2) & (col("n_rows") <= n_rows / MAX_LOCAL_PAIRS)
        local_sums = rollup_df.filter(~is_rare).toArrow()
        return cls(spark, local_sums, features, origin, rollup_df.filter(is_rare))

    @property
    def parts(self) -> list[Hashable]:
        """The non-empty parts."""
        return self._sums["part"].unique().to_pylist()

    def encoding(self, parts: Parts = None) -> Encoding:
        """Return an encoding with its category dictionary fitted on ``parts``."""
        marginals = self._rows(parts, n_values=1)
        counts = {}
        for index, name in enumerate(self._features.categorical):
            value_counts = (
                marginals.group_by(f"c{index}")
                .aggregate([("n_rows", "sum")])
                .drop_null()
            )
            counts[name] = {
                row[f"c{index}"]: row["n_rows_sum"] for row in value_counts.to_pylist()
            }
        return Encoding(self._features, LocalDictionary(self._spark, counts))

    def moments(self, encoding: Encoding, parts: Parts = None) -> SparseMoments:
        """Compute moments of the encoded features and label over ``parts``, with the label last."""
        size = encoding.size + 1
        totals = self._totals(parts)
        numeric_indices = np.array([*range(len(self._features.numeric)), size - 1])
        n = max(totals.n, 1)
        # Values with no indicator (position -1) accumulate in an extra slot that is discarded.
        counts = np.zeros(size + 1)
        sums = np.zeros((size + 1, len(numeric_indices)))
        marginals = self._rows(parts, n_values=1)
        for positions in _indicator_positions(marginals, encoding):
            np.add.at(counts, positions, marginals["n_rows"].to_numpy().astype(float))
            np.add.at(
                sums,
                positions,
                to_matrix(marginals["sums"]).reshape(-1, len(numeric_indices)),
            )
        mean = counts[:size] / n
        cov_rows = (sums[:size].T / n - np.outer(totals.mean, mean)) * totals.varies[
            :, None
        ]
        cov_rows[:, numeric_indices], mean[numeric_indices] = (
            totals.moments().covariance,
            totals.mean + self._origin,
        )
        pairs = _pair_shares(self._rows(parts, n_values=2), encoding, n)
        return SparseMoments(
            totals.n,
            mean,
            numeric_indices,
            cov_rows,
            pairs,
            self._rare(encoding, parts, n),
        )

    def _rare(self, encoding: Encoding, parts: Parts, n: int) -> DataFrame | None:
        """Return the uncollected pairs, with the fields of ``OffDiagonalEntries`` as columns."""
        if self._rare_pairs is None:
            return None
        indexed_names = enumerate(map(quoted, self._features.categorical))
        pairs_df = SplitDataset(self._rare_pairs, col("part")).within(parts)
        category_exprs = [f"c{index} AS {name}" for index, name in indexed_names]
        frequencies_df = pairs_df.selectExpr(*category_exprs, f"n_rows / {n} AS _share")
        positions_sql = ", ".join(block.position_sql for block in encoding.blocks)
        indexed_df = (
            encoding.with_codes(frequencies_df)
            .selectExpr(f"array_compact(array({positions_sql})) AS at", "_share")
            .filter("size(at) = 2")
        )
        return stored(
            indexed_df.selectExpr("at[0]", "at[1]", "_share").toDF(
                *OffDiagonalEntries._fields
            ),
            "pairs",
        )

    def _totals(self, parts: Parts) -> NumericTotals:
        return NumericTotals.of(self._rows(parts, n_values=0), len(self._origin))

    def _rows(self, parts: Parts, n_values: int) -> pa.Table:
        rows = self._sums
        if "n_values" in rows.column_names:
            rows = rows.filter(pc.equal(rows["n_values"], n_values))
        if parts is not None:
            rows = rows.filter(
                pc.is_in(rows["part"], pa.array(list(parts), rows["part"].type))
            )
        return rows


def _indicator_positions(rows: pa.Table, encoding: Encoding) -> list[np.ndarray]:
    """Return each row's indicator position per categorical column, or -1 if it has none."""
    positions = []
    for index, block in enumerate(encoding.blocks):
        column = rows[f"c{index}"]
        values = encoding.dictionary.values()[block.column]
        codes = pc.index_in(column, pa.array(values[: block.width], column.type))
        positions.append(pc.add(codes, block.offset).fill_null(-1).to_numpy())
    return positions


def _pair_shares(rows: pa.Table, encoding: Encoding, n: int) -> OffDiagonalEntries:
    """Return distinct indicator pairs in ascending order, with their counts divided by ``n``."""
    keys = [np.zeros(0, np.int64)]
    counts = [np.zeros(0)]
    for left, right in combinations(_indicator_positions(rows, encoding), 2):
        is_pair = (left >= 0) & (right >= 0)
        keys.append((left.astype(np.int64) << 32 | right)[is_pair])
        counts.append(rows["n_rows"].to_numpy()[is_pair])
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return OffDiagonalEntries(
        *np.divmod(unique_keys, 2**32), np.bincount(inverse, np.concatenate(counts)) / n
    )


def numeric_moments(rows: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of numeric columns. All values must be finite."""
    *feature_cols, label_col = columns
    summary = Summary.scan(rows, Features(tuple(feature_cols)), label_col)
    moments = summary.moments(summary.encoding())
    return Moments(moments.n, moments.mean, moments.numeric_rows)
