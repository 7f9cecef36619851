"""Binary logistic regression with ridge, lasso or elastic-net penalties.

A fit minimises the same objective as MLlib's ``LogisticRegression``::

    mean log-loss + lasso * sum(|s * w|) + ridge * sum((s * w)^2) / 2

where ``w`` are the coefficients and ``s`` the sample standard deviations of the features. MLlib
makes dozens of passes for each penalty. Here duplicate examples are aggregated first, and then
every pass takes one proximal Newton step (Lee, Sun and Saunders, 2014) for all penalties at once,
so a whole grid takes about six passes. The Hessians are sparse, so the same method works for any
number of features.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, raise_error, when

from rowcast.functions.values import quoted
from rowcast.operators.features.encoding import Encoding, Features
from rowcast.operators.metrics import ConfusionScores
from rowcast.operators.passes import CachedBlocks, passes_over
from rowcast.operators.regression.linear import Solution
from rowcast.operators.regression.log_loss import (
    Examples,
    by_part,
    confusion_cells,
    loss_derivatives,
)
from rowcast.operators.regression.model import LogisticModel
from rowcast.operators.regression.penalties import (
    NO_PENALTY,
    Penalty,
    minimise_batched,
    quadratic_search,
)
from rowcast.operators.splits import SplitDataset, Parts
from rowcast.operators.statistics.moments import Summary
from rowcast.operators.statistics.sparse import OffDiagonalEntries, SparseMoments

MAX_PASSES = 100
# A fit has converged once the predicted decrease in the objective falls below this value.
MIN_DECREASE = 1e-8
# Log-odds at which a probability is 0 or 1 to double precision; used if only one label occurs.
SATURATED_LOG_ODDS = 40.0

# Computes a Hessian-vector product.
HessianProduct = Callable[[np.ndarray], np.ndarray]


@contextmanager
def logistic_problem(
    rows: DataFrame,
    features: Features,
    label: str = "label",
    part: Column | None = None,
) -> Iterator["LogisticProblem"]:
    """Yield a ``LogisticProblem`` whose examples stay cached until the context exits.

    The label must be 0 or 1 and numeric features must be finite. ``part`` assigns the rows to a
    small number of splits. The category dictionary is built from all rows.
    """
    is_binary = col(label).isin(0, 1)
    validated = when(is_binary, col(label)).otherwise(
        raise_error(f"{label} must be 0 or 1")
    )
    rows = rows.withColumn(label, validated)
    summary = Summary.scan(rows, features, label, part)
    encoding = summary.encoding()
    moments = summary.moments(encoding)
    # Mean-centre the numeric features to avoid losing precision when summing the Hessian.
    origin = moments.mean[:-1].copy()
    origin[len(features.numeric) :] = 0
    pairs = OffDiagonalEntries(
        1 + moments.pairs.left, 1 + moments.pairs.right, moments.pairs.values
    )
    prepare = partial(
        by_part, pair_keys=pairs.left << 32 | pairs.right, n_slots=1 + encoding.size
    )
    aggregated_df = _aggregate_examples(
        SplitDataset(rows, part), encoding, label, origin
    )
    with passes_over(aggregated_df, prepare) as examples:
        yield LogisticProblem(examples, encoding, summary, origin, pairs)


def _aggregate_examples(
    dataset: SplitDataset, encoding: Encoding, label: str, origin: np.ndarray
) -> DataFrame:
    """Count rows and positive labels per split and feature vector."""
    numeric_cols = encoding.features.numeric
    values = [
        f"{quoted(name)} - {origin[i]}D AS value_{i}"
        for i, name in enumerate(numeric_cols)
    ]
    slots = [
        f"coalesce(1 + {block.position_sql}, {1 + encoding.size}) AS slot_{i}"
        for i, block in enumerate(encoding.blocks)
    ]
    examples_df = (
        encoding.with_codes(dataset.rows)
        .withColumn("_part", dataset.part)
        .selectExpr(f"{quoted(label)} AS label", "_part AS part", *values, *slots)
    )
    return examples_df.groupBy(examples_df.columns[1:]).agg(
        expr("count(*) AS n_rows"), expr("count_if(label = 1) AS n_positive")
    )


class _NewtonSearch:
    """Proximal Newton solver for a single penalty, operating on standardised features."""

    def __init__(
        self,
        moments: SparseMoments,
        origin: np.ndarray,
        penalty: Penalty,
        start: LogisticModel | None,
    ):
        self._origin = origin
        self._mean = moments.mean[:-1] - origin
        stddev = np.sqrt(moments.variance[:-1] * moments.n / (moments.n - 1))
        self._to_units = np.divide(
            1, stddev, out=np.zeros(len(stddev)), where=stddev > 0
        )
        is_penalised = np.arange(1 + len(stddev)) > 0
        self._lasso = penalty.lasso * is_penalised
        self._ridge = penalty.ridge * is_penalised
        self._point = self._accepted = np.zeros(1 + len(stddev))
        self._objective, self.is_done = math.inf, False
        self._n_rows = moments.n
        if start is None:
            self._leave_base_rate(moments)
        else:
            intercept = start.intercept + start.coefficients @ moments.mean[:-1]
            self._point = np.append(intercept, start.coefficients * stddev)

    @property
    def weights(self) -> np.ndarray:
        """The current log-odds at the origin, followed by the unstandardised coefficients."""
        return self._to_weights(self._point)

    @property
    def solution(self) -> Solution:
        coefficients = self.weights[1:]
        intercept = float(self.weights[0] - coefficients @ self._origin)
        return Solution(intercept, coefficients, self._objective, self._n_rows)

    def advance(
        self, loss: float, gradient: np.ndarray, hessian: HessianProduct
    ) -> None:
        """Take a Newton step, given the mean log-loss and its derivatives at ``weights``.

        If the objective increased, backtrack by halving the previous step instead.
        """
        point = self._point
        objective = loss + self._penalty_at(point)
        if objective > self._objective:
            self._point = (self._accepted + point) / 2
            return

        def apply_hessian(vector: np.ndarray) -> np.ndarray:
            return self._standardised(hessian(self._to_weights(vector)))

        gradient = self._standardised(gradient)
        solver = quadratic_search(
            apply_hessian(point) - gradient, self._ridge, self._lasso, point
        )
        self._accepted = point
        (self._point,) = minimise_batched(
            [solver], lambda vectors: [apply_hessian(vectors[0])]
        )
        step = self._point - point
        predicted_loss = loss + gradient @ step + step @ apply_hessian(step) / 2
        predicted_objective = predicted_loss + self._penalty_at(self._point)
        self.is_done = objective - predicted_objective < MIN_DECREASE
        self._objective = float(predicted_objective if self.is_done else objective)

    def _penalty_at(self, point: np.ndarray) -> float:
        return self._lasso @ np.abs(point) + self._ridge @ point**2 / 2

    def _to_weights(self, point: np.ndarray) -> np.ndarray:
        coefficients = point[1:] * self._to_units
        return np.concatenate([point[:1] - coefficients @ self._mean, coefficients])

    def _standardised(self, gradient: np.ndarray) -> np.ndarray:
        feature_gradient = (gradient[1:] - gradient[0] * self._mean) * self._to_units
        return np.concatenate([gradient[:1], feature_gradient])

    def _leave_base_rate(self, moments: SparseMoments) -> None:
        """Initialise the intercept from the base rate.

        If the moments are fully collected, use them to take the first step without a data pass.
        """
        rate = moments.mean[-1]
        mean = np.append(1, self._mean)
        self._point[0] = math.log(rate / (1 - rate))
        if moments.further_pairs is not None:
            return

        def apply_covariance(vector: np.ndarray) -> np.ndarray:
            return np.append(0, moments.times(vector[None])[0, :-1])

        def apply_hessian(weights: np.ndarray) -> np.ndarray:
            covariance_product = apply_covariance(np.append(weights[1:], 0))
            return rate * (1 - rate) * (covariance_product + mean * (mean @ weights))

        entropy = -rate * math.log(rate) - (1 - rate) * math.log(1 - rate)
        self.advance(
            entropy, -apply_covariance(np.append(0 * self._mean, 1)), apply_hessian
        )


def _make_hessian_product(
    pairs: OffDiagonalEntries, diagonal: np.ndarray, rows: np.ndarray
) -> HessianProduct:
    def apply_hessian(weights: np.ndarray) -> np.ndarray:
        product = (
            diagonal * weights + pairs.times(weights) + weights[: len(rows)] @ rows
        )
        product[: len(rows)] = rows @ weights
        return product

    return apply_hessian


def _single_label_solution(n_rows: int, label: float | None, size: int) -> Solution:
    """Return the solution for a training set that is empty or has only one class."""
    if n_rows == 0:
        return Solution(None, np.zeros(size), None, 0)
    return Solution(
        math.copysign(SATURATED_LOG_ODDS, label - 0.5), np.zeros(size), 0.0, n_rows
    )


class LogisticProblem:
    """Fits and evaluates logistic models on the splits of a dataset with a 0/1 label.

    Created by ``logistic_problem``. A fit that does not converge raises ``ArithmeticError``.
    """

    def __init__(
        self,
        examples: CachedBlocks,
        encoding: Encoding,
        summary: Summary,
        origin: np.ndarray,
        pairs: OffDiagonalEntries,
    ):
        self._pairs = pairs
        self._origin = origin
        self._examples = examples
        self._encoding = encoding
        self._summary = summary
        self._warm_starts: dict[Penalty, LogisticModel] = {}

    def fit_each(
        self, penalties: Sequence[Penalty], parts: Parts = None
    ) -> list[LogisticModel]:
        """Fit one model per penalty on ``parts``."""
        moments = self._summary.moments(self._encoding, parts)
        n_slots = 1 + self._encoding.size
        if moments.variance[-1] == 0:
            solution = _single_label_solution(moments.n, moments.mean[-1], n_slots - 1)
            return [
                LogisticModel(self._encoding, penalty, *solution)
                for penalty in penalties
            ]

        solvers = [
            _NewtonSearch(
                moments, self._origin, penalty, self._warm_starts.get(penalty)
            )
            for penalty in penalties
        ]
        n_passes, n_pairs = 0, len(self._pairs.values)
        derivatives = partial(loss_derivatives, n_pairs=n_pairs)
        while active_solvers := [solver for solver in solvers if not solver.is_done]:
            if (n_passes := n_passes + 1) > MAX_PASSES:
                raise ArithmeticError(
                    f"the logistic fit did not converge in {MAX_PASSES} passes"
                )
            weights = np.array([solver.weights for solver in active_solvers])
            shape = (len(weights), 1 + n_pairs + (len(moments.numeric) + 2) * n_slots)
            means = self._total(derivatives, weights, parts, shape) / moments.n
            for solver, row in zip(active_solvers, means):
                pairs = self._pairs._replace(values=row[1 : 1 + n_pairs])
                vectors = row[1 + n_pairs :].reshape(-1, n_slots)
                hessian = _make_hessian_product(pairs, vectors[0], vectors[1:-1])
                solver.advance(row[0], vectors[-1], hessian)

        models = [
            LogisticModel(self._encoding, penalty, *solver.solution)
            for penalty, solver in zip(penalties, solvers)
        ]
        # Skip unpenalised fits: their weights can diverge, which makes them poor warm starts.
        self._warm_starts.update(
            {fit.penalty: fit for fit in models if fit.penalty.reg_param > 0}
        )
        return models

    def evaluate_each(
        self, models: Sequence[LogisticModel], parts: Parts = None
    ) -> list[ConfusionScores]:
        """Compute each model's confusion matrix on ``parts`` in one pass, at a 0.5 threshold."""
        weights = np.array(
            [np.append(fit.intercept or 0.0, fit.coefficients) for fit in models]
        )
        weights[:, 0] += weights[:, 1:] @ self._origin
        counts = self._total(confusion_cells, weights, parts, (len(models), 4))
        return [ConfusionScores(*row) for row in counts.astype(int).tolist()]

    def fit(self, penalty: Penalty = NO_PENALTY, parts: Parts = None) -> LogisticModel:
        return self.fit_each([penalty], parts)[0]

    def evaluate(self, model: LogisticModel, parts: Parts = None) -> ConfusionScores:
        return self.evaluate_each([model], parts)[0]

    def _total(
        self,
        kernel: Callable,
        weights: np.ndarray,
        parts: Parts,
        shape: tuple[int, int],
    ) -> np.ndarray:
        def sum_block(block: dict) -> np.ndarray:
            selected = [
                arrays
                for part, arrays in block.items()
                if parts is None or part in parts
            ]
            return sum(kernel(weights, Examples(*arrays)) for arrays in selected)

        return self._examples.total(sum_block, shape)
