"""Collinearity diagnostics and forward selection for numeric features, each in a single scan."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from rowcast.frames import create_local_dataframe
from rowcast.functions.values import all_finite
from rowcast.operators.metrics import RegressionScores
from rowcast.operators.regression.linear import score, solve
from rowcast.operators.statistics.moments import Moments, numeric_moments

PERFECT_FIT_R2 = 0.999999
CORRELATION_TIE_TOLERANCE = 1e-12
R2_TIE_TOLERANCE = 1e-9


def collinearity(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute collinearity diagnostics per feature, using rows where all features are finite.

    ``r2`` comes from regressing the feature on the others, and ``inflation`` is the variance
    inflation factor, which is null for a perfectly collinear feature. ``closest_feature`` is the
    feature with the highest absolute ``correlation``. All four are null for a constant feature.
    """
    moments = numeric_moments(df.filter(all_finite(*features)), features)
    report = []
    for index, name in enumerate(features):
        if not moments.varies[index]:
            report.append((name, None, None, None, None))
            continue
        others = [other for other in np.flatnonzero(moments.varies) if other != index]
        r2 = _least_squares_scores(moments, others, index).r2
        most_correlated = (None, None)
        if others:
            correlations = moments.correlation[index, others]
            best = _argmax_with_tolerance(
                np.abs(correlations), CORRELATION_TIE_TOLERANCE
            )
            most_correlated = (features[others[best]], correlations[best])
        report.append(
            (name, r2, None if r2 > PERFECT_FIT_R2 else 1 / (1 - r2), *most_correlated)
        )
    return create_local_dataframe(
        df.sparkSession,
        report,
        "feature string, r2 double, inflation double, closest_feature string, correlation double",
    )


def forward_selection(
    df: DataFrame, candidates: Sequence[str], label: str
) -> DataFrame:
    """Greedily add the candidate that increases R squared most, breaking ties by input order.

    Only rows where all columns are finite are used. A constant label gives an empty result.
    """
    columns = [*candidates, label]
    moments = numeric_moments(df.filter(all_finite(*columns)), columns)
    remaining = list(range(len(candidates))) if moments.varies[-1] else []
    selected, steps = [], []
    while remaining:
        trials = [
            _least_squares_scores(moments, [*selected, index], -1)
            for index in remaining
        ]
        best = _argmax_with_tolerance(
            np.array([trial.r2 for trial in trials]), R2_TIE_TOLERANCE
        )
        selected.append(remaining.pop(best))
        r2, rmse = trials[best].r2, trials[best].rmse
        if steps and r2 < steps[-1][2]:
            # A redundant feature cannot worsen the fit; the decrease is floating-point error.
            r2, rmse = steps[-1][2:]
        steps.append((len(selected), candidates[selected[-1]], r2, rmse))
    schema = "step_no int, feature string, r2 double, rmse double"
    return create_local_dataframe(df.sparkSession, steps, schema)


def _least_squares_scores(
    moments: Moments, feature_indices: Sequence[int], label_index: int
) -> RegressionScores:
    subset = moments.select([*feature_indices, label_index])
    return score(subset, solve(subset))


def _argmax_with_tolerance(values: np.ndarray, tolerance: float) -> int:
    return int(np.argmax(values >= values.max() - tolerance))
