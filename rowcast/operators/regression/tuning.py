"""Select a penalty on the validation set and refit the best model on the full training set."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from rowcast.frames import create_local_dataframe
from rowcast.operators.features.encoding import Features
from rowcast.operators.metrics import ConfusionScores, RegressionScores
from rowcast.operators.regression.linear import LinearProblem, build_linear_problem
from rowcast.operators.regression.logistic import LogisticProblem
from rowcast.operators.regression.model import LinearModel
from rowcast.operators.regression.penalties import Penalty
from rowcast.operators.splits import FIT, HOLDOUT, TRAINING_PARTS, VALIDATION, Split

Problem = LinearProblem | LogisticProblem
Scores = RegressionScores | ConfusionScores


@dataclass(frozen=True)
class GridSearch:
    """Grid search results: one candidate model per penalty, with its validation scores."""

    candidates: Sequence[LinearModel]
    scores: Sequence[Scores]

    @property
    def best(self) -> LinearModel:
        """The candidate with the highest validation ``merit``; ties are broken by grid order."""
        metric_values = [scores.merit for scores in self.scores]
        return self.candidates[metric_values.index(max(metric_values))]

    def report(self, spark: SparkSession, **metrics: str) -> DataFrame:
        """Return one row per candidate. ``metrics`` maps output columns to score attributes."""
        best_model = self.best
        rows = [
            (
                model.penalty.reg_param,
                model.penalty.elastic_net,
                model.objective,
                scores.n_rows,
                *[getattr(scores, name) for name in metrics.values()],
                model is best_model,
            )
            for model, scores in zip(self.candidates, self.scores)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "reg_param double, elastic_net double, objective double, validation_rows bigint, "
            + "".join(f"{column} double, " for column in metrics)
            + "is_best boolean",
        )


def search_grid(problem: Problem, grid: Sequence[Penalty]) -> GridSearch:
    """Fit one model per penalty on the fit split and evaluate it on the validation split."""
    candidates = problem.fit_each(grid, [FIT])
    return GridSearch(candidates, problem.evaluate_each(candidates, [VALIDATION]))


@dataclass(frozen=True)
class TunedModel:
    """The best model, refitted on the full training set, with its training and holdout scores."""

    search: GridSearch
    model: LinearModel
    train: Scores
    holdout: Scores


def tune(problem: Problem, grid: Sequence[Penalty]) -> TunedModel:
    """Run a grid search and refit the best model. The holdout set is only used for final scores."""
    search = search_grid(problem, grid)
    model = problem.fit(search.best.penalty, TRAINING_PARTS)
    return TunedModel(
        search,
        model,
        problem.evaluate(model, TRAINING_PARTS),
        problem.evaluate(model, [HOLDOUT]),
    )


class PenaltySearchModel(Model):
    """Adds a ``prediction`` column using ``winner``, the refitted best model.

    ``train`` holds its training scores, and ``search`` all candidates with their validation scores.
    """

    def __init__(self, tuned: TunedModel):
        super().__init__()
        self.search = tuned.search
        self.winner = tuned.model
        self.train = tuned.train

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.winner.transform(dataset)


class PenaltySearch(Estimator):
    """Tunes a linear regression as a stage of an MLlib ``Pipeline``, in one scan."""

    def __init__(
        self, features: Features, label: str, grid: Sequence[Penalty], split: Split
    ):
        super().__init__()
        self.features = features
        self.label = label
        self.grid = grid
        self.split = split

    def _fit(self, dataset: DataFrame) -> PenaltySearchModel:
        problem = build_linear_problem(
            dataset, self.features, self.label, self.split.part()
        )
        return PenaltySearchModel(tune(problem, self.grid))
