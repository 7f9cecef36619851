"""Pearson correlations. Each operator computes all of its correlations in a single scan."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, expr, inline, lit

from rowcast.frames import create_local_dataframe, none_if_nan
from rowcast.functions.aggregates import correlation_sql, clamp_correlation_sql
from rowcast.functions.values import finite_or_default, quoted, text_sql
from rowcast.operators.features.encoding import Features
from rowcast.operators.statistics.moments import (
    MAX_CANCELLATION,
    NumericTotals,
    aggregate_cell_sums,
    numeric_moments,
    roll_up,
)
from rowcast.storage import checkpoint_dataframe


def target_correlations(
    df: DataFrame, target: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Correlate ``target`` with each column per group, treating null, NaN and infinity as 0.

    Null handling matches ``DataFrame.corr``. Returns the ``by`` columns, ``feature``, ``n_rows``
    and ``correlation``, which is null if either column is constant. Supports streaming DataFrames.
    """
    correlation_exprs = [
        f"({text_sql(name)} AS feature, count(*) AS n_rows, "
        f"{correlation_sql(quoted(target), quoted(name))} AS correlation)"
        for name in columns
    ]
    return (
        df.select(
            *by,
            *[
                finite_or_default(x, 0).alias(x)
                for x in dict.fromkeys([target, *columns])
            ],
        )
        .groupBy(*by)
        .agg(expr(f"array({', '.join(correlation_exprs)}) AS results"))
        .select(*by, inline("results"))
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate every ordered pair of columns, treating null, NaN and infinity as 0.

    Returns ``column_a``, ``column_b``, ``n_rows`` and ``correlation``.
    """
    moments = numeric_moments(
        df.select([finite_or_default(x, 0).alias(x) for x in columns]), columns
    )
    counts = np.full(moments.covariance.shape, moments.n)
    return _matrix_to_pairs(df.sparkSession, columns, counts, moments.correlation)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate every ordered pair of columns over the rows where both are finite.

    The output schema matches ``correlation_matrix``. Separate aggregates would need ten buffer
    fields per pair, too many for Spark's code generation. Instead, each task computes partial sums
    for all pairs with a few matrix products, and Spark merges the results.
    """
    sums = _pair_sums(df, columns, np.zeros(len(columns)))
    mean, variance = _mean_and_variance(sums)
    is_nonconstant = sums["low"] < sums["high"]
    if np.diag(is_nonconstant & (mean**2 > MAX_CANCELLATION * variance)).any():
        sums = _pair_sums(df, columns, np.diag(mean))
        mean, variance = _mean_and_variance(sums)
    stddev = np.sqrt(np.where(is_nonconstant & (variance > 0), variance, np.nan))
    covariance = sums["products"] / np.maximum(sums["n"], 1) - mean * mean.T
    matrix = np.clip((covariance + covariance.T) / (2 * (stddev * stddev.T)), -1, 1)
    np.fill_diagonal(matrix, np.where(np.isnan(np.diag(matrix)), np.nan, 1))
    return _matrix_to_pairs(df.sparkSession, columns, sums["n"].astype(int), matrix)


def _pair_sums(
    df: DataFrame, columns: Sequence[str], origin: np.ndarray
) -> dict[str, np.ndarray]:
    """Return matrices whose entry (a, b) aggregates column a over rows where a and b are finite."""
    n_cols = len(columns)
    agg_funcs = dict.fromkeys(["n", "total", "squares", "products"], "sum")
    agg_funcs |= {"low": "min", "high": "max"}

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_finite = np.isfinite(raw)
            values = np.where(is_finite, raw - origin[:, None], 0)
            finite_mask = is_finite.astype(float)
            min_inputs, max_inputs = np.where(is_finite, raw, np.inf), np.where(
                is_finite, raw, -np.inf
            )
            # An infinite offset excludes a column's non-finite rows from the pairwise min and max.
            inf_masks = np.where(is_finite, 0, np.inf)
            matrices = [
                finite_mask @ finite_mask.T,
                values @ finite_mask.T,
                values**2 @ finite_mask.T,
                values @ values.T,
                np.column_stack(
                    [(min_inputs + mask).min(axis=1) for mask in inf_masks]
                ),
                np.column_stack(
                    [(max_inputs - mask).max(axis=1) for mask in inf_masks]
                ),
            ]
            yield pa.record_batch(
                [np.arange(n_cols**2), *map(np.ravel, matrices)], ["pair", *agg_funcs]
            )

    pair_stats = (
        df.selectExpr(
            *[f"double({quoted(name)}) AS x{i}" for i, name in enumerate(columns)]
        )
        .mapInArrow(
            aggregate_batches,
            "pair bigint, " + ", ".join(f"{name} double" for name in agg_funcs),
        )
        .groupBy("pair")
        .agg(
            *[
                expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in agg_funcs.items()
            ]
        )
        .toArrow()
    )
    pair_ids = pair_stats["pair"].to_numpy()
    return {
        name: np.bincount(pair_ids, pair_stats[name], n_cols**2).reshape(n_cols, n_cols)
        for name in agg_funcs
    }


def _mean_and_variance(sums: Mapping[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    n = np.maximum(sums["n"], 1)
    return sums["total"] / n, sums["squares"] / n - (sums["total"] / n) ** 2


def _matrix_to_pairs(
    spark: SparkSession, columns: Sequence[str], counts: np.ndarray, matrix: np.ndarray
) -> DataFrame:
    return create_local_dataframe(
        spark,
        [
            (columns[a], columns[b], counts[a, b], none_if_nan(value))
            for (a, b), value in np.ndenumerate(matrix)
        ],
        "column_a string, column_b string, n_rows bigint, correlation double",
    )


def term_correlations(
    df: DataFrame, features: Features, labels: Mapping[str, str]
) -> DataFrame:
    """Correlate each numeric feature and each one-hot category indicator with the labels.

    ``labels`` maps output columns to label columns. Indicator correlations are derived from the
    row count and label sum per category value, so high-cardinality columns are supported.
    """
    numeric = [*features.numeric, *labels.values()]
    categorical = features.categorical
    cells_df = aggregate_cell_sums(df, numeric, categorical)
    sums_df = checkpoint_dataframe(
        roll_up(cells_df, len(numeric), len(categorical), order=1)
    )
    moments = NumericTotals.of(
        sums_df.filter("n_values = 0").toArrow(), len(numeric)
    ).moments()
    label_offset = len(features.numeric)

    numeric_terms_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, *map(none_if_nan, correlations[label_offset:]))
            for name, correlations in zip(features.numeric, moments.correlation)
        ],
        "term string, " + ", ".join(f"{name} double" for name in labels),
    )
    if not categorical:
        return numeric_terms_df

    def indicator_correlation_sql(label_index: int) -> str:
        mean_diff = f"(sums[{label_index}] / n_rows - {moments.mean[label_index]}D)"
        odds = f"try_divide(n_rows, {moments.n} - n_rows)"
        return clamp_correlation_sql(
            f"try_divide({mean_diff} * sqrt({odds}), {moments.deviation[label_index]}D)"
        )

    term_names = [
        concat(lit(f"{name}="), f"c{index}") for index, name in enumerate(categorical)
    ]
    indicator_terms_df = sums_df.filter("n_values = 1").select(
        coalesce(*term_names).alias("term"),
        *[
            expr(indicator_correlation_sql(i)).alias(name)
            for i, name in enumerate(labels, label_offset)
        ],
    )
    return numeric_terms_df.unionByName(indicator_terms_df)
