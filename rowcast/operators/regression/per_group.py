"""Fit one least-squares model per group, for any number and size of groups."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from rowcast.functions.values import all_finite, quoted
from rowcast.functions.vectors import from_matrix, to_matrix
from rowcast.operators.regression.penalties import COLLINEARITY_TOLERANCE


def fit_regression_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    features: Sequence[str],
    label: str,
    min_rows: int = 1,
) -> DataFrame:
    """Regress ``label`` on numeric ``features`` in each group, using rows where all are finite.

    Partial aggregation reduces each group to its means and covariances, so a large group is never
    shuffled into a single task. The result has the ``group_by`` columns, ``n_rows``, ``intercept``,
    one ``coef_<feature>`` per feature, ``r2`` and ``rmse``. The model columns are null if the group
    has fewer than ``min_rows`` rows, a constant label or no unique solution.
    """
    columns = [quoted(name) for name in (*features, label)]
    covariances = [
        f"covar_pop({min(a, b)}, {max(a, b)})" for a in columns for b in columns
    ]
    conditions = [
        f"count(*) >= {min_rows}",
        *[f"min({name}) < max({name})" for name in columns],
    ]
    group_stats_df = (
        df.filter(all_finite(*features, label))
        .groupBy(*group_by)
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"{' AND '.join(conditions)} AS is_eligible"),
            expr(f"array({', '.join(f'avg({name})' for name in columns)}) AS means"),
            expr(f"array({', '.join(covariances)}) AS covariances"),
        )
    )
    fit = arrow_udf(_solve_groups, "array<double>")(
        "is_eligible", "means", "covariances"
    )
    model_cols = ["intercept", *[f"coef_{name}" for name in features], "r2", "rmse"]
    return group_stats_df.withColumn("fit", fit).selectExpr(
        *group_by,
        "n_rows",
        *[
            f"nanvl(fit[{index}], NULL) AS {quoted(name)}"
            for index, name in enumerate(model_cols)
        ],
    )


def _solve_groups(
    is_eligible: pa.Array, means: pa.Array, covariances: pa.Array
) -> pa.Array:
    """Return each group's intercept, coefficients, R squared and RMSE, or NaNs if it has no fit."""
    mean = to_matrix(means)
    n_cols = mean.shape[1]
    eligible = is_eligible.to_numpy(zero_copy_only=False)
    covariance = to_matrix(covariances).reshape(-1, n_cols, n_cols)
    covariance = np.where(eligible[:, None, None], covariance, np.eye(n_cols))
    stddev = np.sqrt(np.einsum("gii->gi", covariance))
    correlation = covariance / (stddev[:, :, None] * stddev[:, None, :])
    feature_corr = correlation[:, :-1, :-1]
    label_corr = correlation[:, :-1, -1]

    eigenvalues = np.linalg.eigvalsh(feature_corr)
    solvable = eligible & (
        eigenvalues[:, 0] > COLLINEARITY_TOLERANCE * eigenvalues[:, -1]
    )
    scaled = np.full(label_corr.shape, np.nan)
    scaled[solvable] = np.linalg.solve(
        feature_corr[solvable], label_corr[solvable, :, None]
    )[..., 0]

    coefficients = scaled * stddev[:, -1:] / stddev[:, :-1]
    intercept = mean[:, -1] - (coefficients * mean[:, :-1]).sum(axis=1)
    r2 = np.minimum((scaled * label_corr).sum(axis=1), 1)
    rmse = stddev[:, -1] * np.sqrt(1 - r2)
    return from_matrix(np.column_stack([intercept, coefficients, r2, rmse]))
