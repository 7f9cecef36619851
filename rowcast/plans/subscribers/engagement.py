"""Forecast the number of chapters each subscriber will view next month."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, when

from rowcast.frames import create_local_dataframe
from rowcast.functions.values import month_start
from rowcast.operators.regression.linear import LinearProblem, build_linear_problem
from rowcast.operators.regression.penalties import Penalty, penalty_grid
from rowcast.operators.regression.tuning import search_grid, tune
from rowcast.plans.subscribers import examples
from rowcast.plans.subscribers.examples import FEATURES, SPLIT, VIEWS
from rowcast.sources.tables import CHAPTER_VIEWS

PARAM_GRID = penalty_grid(
    reg_params=(0.01, 0.1, 0.3, 0.5, 0.7, 1), elastic_nets=(0, 0.5, 1)
)
# Fixed penalties for analyses that skip hyperparameter tuning.
RIDGE = Penalty(reg_param=0.1)
ELASTIC_NET = Penalty(reg_param=0.1, elastic_net=0.5)


def build_views_problem(
    observations: DataFrame,
    split_col: Column | None = None,
    exclude_cancelled: bool = False,
) -> LinearProblem:
    """Set up the regression of next month's views, fitting category dictionaries before any split."""
    valid_df = examples.prepare_observations(observations, exclude_cancelled)
    return build_linear_problem(
        valid_df, FEATURES, VIEWS, split_col, shared_dictionary=True
    )


class EngagementForecast:
    """Tune a regularised regression of next month's views and evaluate it on a 10% holdout set."""

    def __init__(
        self,
        observations: DataFrame,
        exclude_cancelled: bool = False,
        grid: Sequence[Penalty] = PARAM_GRID,
    ):
        self._all = observations
        self._exclude_cancelled = exclude_cancelled
        self.tuned = tune(
            build_views_problem(observations, SPLIT.part(), exclude_cancelled), grid
        )

    def summary(self) -> DataFrame:
        """Return one row with the best penalty, refitted parameters, and train/holdout metrics."""
        model = self.tuned.model
        train = self.tuned.train
        holdout = self.tuned.holdout
        return create_local_dataframe(
            self._all.sparkSession,
            [(*model.parameters, train.n_rows, holdout.n_rows, train.r2, holdout.r2)],
            f"{model.PARAMETERS_SCHEMA}, train_rows bigint, holdout_rows bigint, "
            "train_r2 double, holdout_r2 double",
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "row_counts": examples.row_counts(self._all, self._exclude_cancelled),
            "summary": self.summary(),
            "tuning": self.tuned.search.report(
                self._all.sparkSession, validation_r2="r2"
            ),
            "coefficients": self.tuned.model.coefficient_table(),
        }


def engagement_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the tuned engagement model with its training and holdout metrics."""
    return EngagementForecast(CHAPTER_VIEWS.read(spark, data_dir)).summary()


def engagement_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the engagement model's 18 candidate penalties on the validation set."""
    problem = build_views_problem(CHAPTER_VIEWS.read(spark, data_dir), SPLIT.part())
    return search_grid(problem, PARAM_GRID).report(spark, validation_r2="r2")


def sparse_engagement_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of an elastic-net model, which shrinks weak terms to exactly 0."""
    return (
        build_views_problem(CHAPTER_VIEWS.read(spark, data_dir))
        .fit(ELASTIC_NET)
        .coefficient_table()
    )


def engagement_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all 18 penalties on the full dataset to show the trade-off between fit and sparsity."""
    problem = build_views_problem(CHAPTER_VIEWS.read(spark, data_dir))
    models = problem.fit_each(PARAM_GRID)
    results = [
        (
            model.penalty.reg_param,
            model.penalty.elastic_net,
            model.objective,
            model.intercept,
            model.coefficients,
            np.count_nonzero(model.coefficients),
            metrics.r2,
        )
        for model, metrics in zip(models, problem.evaluate_each(models))
    ]
    return create_local_dataframe(
        spark,
        results,
        "reg_param double, elastic_net double, objective double, intercept double, "
        "coefficients array<double>, n_nonzero int, r2 double",
    )


def engagement_cancelled_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with and without cancelled subscribers, and evaluate both on active subscribers."""
    split_col = concat(
        when(examples.is_active(), "active ").otherwise("other "),
        when(SPLIT.is_holdout(), "holdout").otherwise("training"),
    )
    problem = build_views_problem(CHAPTER_VIEWS.read(spark, data_dir), split_col)
    training_sets = {
        "all": ["active training", "other training"],
        "active": ["active training"],
    }
    results = []
    for name, splits in training_sets.items():
        model = problem.fit(RIDGE, splits)
        metrics = problem.evaluate(model, ["active holdout"])
        results.append(
            (
                name,
                model.n_rows,
                metrics.n_rows,
                metrics.r2,
                metrics.rmse,
                metrics.mean_prediction,
            )
        )
    return create_local_dataframe(
        spark,
        results,
        "training_set string, train_rows bigint, test_rows bigint, "
        "r2 double, rmse double, mean_prediction double",
    )


def engagement_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, forecasting each month from all earlier months."""
    problem = build_views_problem(
        CHAPTER_VIEWS.read(spark, data_dir), month_start("observation_date")
    )
    months = sorted(month for month in problem.parts if month is not None)
    results = []
    for index, month in enumerate(months[1:], start=1):
        model = problem.fit(RIDGE, months[:index])
        metrics = problem.evaluate(model, [month])
        results.append((month, model.n_rows, metrics.n_rows, metrics.r2, metrics.rmse))
    schema = (
        "month_start date, train_rows bigint, test_rows bigint, r2 double, rmse double"
    )
    return create_local_dataframe(spark, results, schema)
