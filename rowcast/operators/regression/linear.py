"""Least squares with ridge, lasso or elastic-net penalties.

A fit minimises the same objective as MLlib's ``LinearRegression``::

    MSE / 2 + lasso * sum(|s * w|) + ridge * sum((s * w)^2) / (2 * t)

where ``w`` are the coefficients, and ``s`` and ``t`` are the population standard deviations of the
features and the label. MLlib scans the data for every fit and again for every evaluation. Here a
single scan covers a whole grid search, cross-validation or backtest, regardless of the cardinality
of the categorical features.
"""

import math
from collections.abc import Hashable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from rowcast.operators.features.encoding import Features
from rowcast.operators.metrics import RegressionScores
from rowcast.operators.regression.model import LinearModel
from rowcast.operators.regression.penalties import (
    NO_PENALTY,
    Penalty,
    minimise_batched,
    quadratic_search,
)
from rowcast.operators.splits import Parts
from rowcast.operators.statistics.moments import Moments, Summary
from rowcast.operators.statistics.sparse import SparseMoments


class Solution(NamedTuple):
    """The fitted parameters and training statistics of a ``LinearModel``."""

    intercept: float | None
    coefficients: np.ndarray
    objective: float | None
    n_rows: int


def solve_each(
    moments: Moments | SparseMoments,
    penalties: Sequence[Penalty],
    excluded: Sequence[int] = (),
) -> list[Solution]:
    """Regress the last variable on the others, once per penalty.

    Constant features and those whose index is in ``excluded`` get a coefficient of 0.
    """
    stddev = np.sqrt(moments.variance)
    n_features = len(moments.mean) - 1
    if moments.n == 0:
        return [Solution(None, np.zeros(n_features), None, 0)] * len(penalties)
    if stddev[-1] == 0:
        return [
            Solution(float(moments.mean[-1]), np.zeros(n_features), 0.0, moments.n)
        ] * len(penalties)
    # The solver uses standardised features. The label stays in the vector with a scale factor of 0.
    inv_stddev = np.divide(1, stddev, out=np.zeros(n_features + 1), where=stddev > 0)
    inv_stddev[[*excluded, n_features]] = 0
    label_vector = np.eye(1, n_features + 1, n_features)
    ones = np.ones(n_features + 1)
    linear_term = moments.times(label_vector)[0] * inv_stddev
    ridges = np.array([penalty.ridge / stddev[-1] for penalty in penalties])
    lassos = np.array([penalty.lasso for penalty in penalties])
    solvers = [
        quadratic_search(linear_term, l2 * ones, l1 * ones)
        for l2, l1 in zip(ridges, lassos)
    ]
    scaled = np.array(
        minimise_batched(solvers, lambda b: moments.times(b * inv_stddev) * inv_stddev)
    )

    residual_weights = scaled * inv_stddev - label_vector
    objectives = (residual_weights * moments.times(residual_weights)).sum(axis=1) / 2
    objectives += ridges * (scaled**2).sum(axis=1) / 2 + lassos * np.abs(scaled).sum(
        axis=1
    )
    return [
        Solution(
            float(-weights @ moments.mean),
            weights[:-1],
            float(max(objective, 0)),
            moments.n,
        )
        for weights, objective in zip(residual_weights, objectives)
    ]


def solve(moments: Moments | SparseMoments, penalty: Penalty = NO_PENALTY) -> Solution:
    """Run ``solve_each`` for a single penalty."""
    return solve_each(moments, [penalty])[0]


def score_each(
    moments: Moments | SparseMoments, models: Sequence[Solution | LinearModel]
) -> list[RegressionScores]:
    """Compute each model's regression metrics from ``moments``, without rescanning the data."""
    weights = np.array([np.append(model.coefficients, -1.0) for model in models])
    label_variance, scores = moments.variance[-1], []
    for model, residual_variance in zip(
        models, (weights * moments.times(weights)).sum(axis=1)
    ):
        if moments.n == 0 or model.intercept is None:
            scores.append(RegressionScores(moments.n))
            continue
        mean_prediction = float(
            model.intercept + model.coefficients @ moments.mean[:-1]
        )
        mse = float(
            max(residual_variance, 0.0) + (mean_prediction - moments.mean[-1]) ** 2
        )
        r2 = float(1 - mse / label_variance) if label_variance > 0 else None
        scores.append(RegressionScores(moments.n, r2, math.sqrt(mse), mean_prediction))
    return scores


def score(
    moments: Moments | SparseMoments, model: Solution | LinearModel
) -> RegressionScores:
    """Run ``score_each`` for a single model."""
    return score_each(moments, [model])[0]


class LinearProblem:
    """Fits and evaluates linear models from the sufficient statistics of each dataset split.

    Each fit builds its category dictionary from its training splits, or from all rows if
    ``shared_dictionary`` is set. A fit that does not converge raises ``ArithmeticError``.
    """

    def __init__(self, summary: Summary, shared_dictionary: bool = False):
        self._summary = summary
        self._shared = summary.encoding() if shared_dictionary else None

    @property
    def parts(self) -> list[Hashable]:
        """The keys of the non-empty splits."""
        return self._summary.parts

    def fit_each(
        self,
        penalties: Sequence[Penalty],
        parts: Parts = None,
        without: Sequence[str] = (),
    ) -> list[LinearModel]:
        """Fit one model per penalty on ``parts``.

        Numeric features listed in ``without`` get a coefficient of 0.
        """
        encoding = self._shared or self._summary.encoding(parts)
        excluded = [encoding.features.numeric.index(name) for name in without]
        fits = solve_each(self._summary.moments(encoding, parts), penalties, excluded)
        return [
            LinearModel(encoding, penalty, *fit)
            for penalty, fit in zip(penalties, fits)
        ]

    def evaluate_each(
        self, models: Sequence[LinearModel], parts: Parts = None
    ) -> list[RegressionScores]:
        """Evaluate models fitted by this instance on ``parts``."""
        scores = {}
        for encoding in {model.encoding for model in models}:
            group = [model for model in models if model.encoding is encoding]
            scores.update(
                zip(group, score_each(self._summary.moments(encoding, parts), group))
            )
        return [scores[model] for model in models]

    def fit(
        self,
        penalty: Penalty = NO_PENALTY,
        parts: Parts = None,
        without: Sequence[str] = (),
    ) -> LinearModel:
        return self.fit_each([penalty], parts, without)[0]

    def evaluate(self, model: LinearModel, parts: Parts = None) -> RegressionScores:
        return self.evaluate_each([model], parts)[0]


def build_linear_problem(
    df: DataFrame,
    features: Features,
    label: str = "label",
    part: Column | None = None,
    shared_dictionary: bool = False,
) -> LinearProblem:
    """Build a ``LinearProblem`` from one scan of ``df``, split by the ``part`` expression.

    The label and numeric features must be finite.
    """
    return LinearProblem(Summary.scan(df, features, label, part), shared_dictionary)
