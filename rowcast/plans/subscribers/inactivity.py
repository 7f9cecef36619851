"""Predict which subscribers will have no views next month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowcast.frames import create_local_dataframe
from rowcast.operators.metrics import (
    CONFUSION_SCHEMA,
    ConfusionScores,
    confusion_matrix,
    threshold_curve,
)
from rowcast.operators.regression.logistic import logistic_problem
from rowcast.operators.regression.model import LogisticModel
from rowcast.operators.regression.penalties import Penalty
from rowcast.operators.regression.tuning import search_grid, tune
from rowcast.operators.splits import TRAINING_PARTS
from rowcast.plans.subscribers import examples
from rowcast.plans.subscribers.engagement import PARAM_GRID
from rowcast.plans.subscribers.examples import (
    FEATURES,
    INACTIVE,
    SPLIT,
    prepare_observations,
)
from rowcast.sources.tables import CHAPTER_VIEWS

# Fixed penalty for analyses that skip tuning. It is weak to keep probabilities calibrated.
RIDGE = Penalty(reg_param=0.01)
SCORE_COLUMNS = ("obs_id", f"{INACTIVE} AS label", "probability", "prediction")


class InactivityModel:
    """Tune a logistic regression of next month's inactivity and evaluate it on a 10% holdout set.

    Category dictionaries are fitted before the split.
    """

    def __init__(
        self,
        observations: DataFrame,
        exclude_cancelled: bool = False,
        grid: Sequence[Penalty] = PARAM_GRID,
    ):
        self._all = observations
        self._spark = observations.sparkSession
        self._exclude_cancelled = exclude_cancelled
        valid_df = prepare_observations(observations, exclude_cancelled)
        with logistic_problem(valid_df, FEATURES, INACTIVE, SPLIT.part()) as problem:
            self.tuned = tune(problem, grid)

    def summary(self) -> DataFrame:
        """Return one row with the best penalty, refitted parameters, and train/holdout metrics."""
        model = self.tuned.model
        train = self.tuned.train
        holdout = self.tuned.holdout
        metrics = (train.n_rows, holdout.n_rows, train.accuracy, holdout.accuracy)
        return create_local_dataframe(
            self._spark,
            [(*model.parameters, *metrics, *holdout.cells, holdout.recall)],
            f"{model.PARAMETERS_SCHEMA}, train_rows bigint, holdout_rows bigint, "
            f"train_accuracy double, holdout_accuracy double, {CONFUSION_SCHEMA}, "
            "holdout_recall double",
        )

    def holdout_rates(self) -> DataFrame:
        """Return holdout confusion counts and rates, treating each label as the positive class."""
        return self.tuned.holdout.rates_by_label(self._spark)

    def reports(self) -> dict[str, DataFrame]:
        return {
            "row_counts": examples.row_counts(self._all, self._exclude_cancelled),
            "summary": self.summary(),
            "tuning": self.tuned.search.report(
                self._spark, accuracy="accuracy", r2="r2"
            ),
            "coefficients": self.tuned.model.coefficient_table(),
            "holdout_rates": self.holdout_rates(),
        }


def add_baseline_predictions(observations: DataFrame) -> DataFrame:
    """Add ``label`` and a baseline ``prediction`` that carries last month's inactivity forward."""
    return observations.withColumns(
        {
            "label": examples.inactivity_flag(examples.VIEWS),
            "prediction": examples.inactivity_flag("last_month_views"),
        }
    )


def inactivity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the tuned inactivity model with its accuracy and holdout confusion counts."""
    return InactivityModel(CHAPTER_VIEWS.read(spark, data_dir)).summary()


def active_inactivity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the inactivity model on active subscribers only, since they can still be retained."""
    return InactivityModel(
        CHAPTER_VIEWS.read(spark, data_dir), exclude_cancelled=True
    ).summary()


def inactivity_holdout_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned model's holdout recall, false positive rate and precision for each label."""
    return InactivityModel(CHAPTER_VIEWS.read(spark, data_dir)).holdout_rates()


def inactivity_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the inactivity model's 18 candidate penalties on the validation set."""
    valid_df = prepare_observations(CHAPTER_VIEWS.read(spark, data_dir))
    with logistic_problem(valid_df, FEATURES, INACTIVE, SPLIT.part()) as problem:
        return search_grid(problem, PARAM_GRID).report(
            spark, accuracy="accuracy", r2="r2"
        )


def inactivity_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's coefficient for the log-odds of inactivity."""
    return _fit_on_full_dataset(
        prepare_observations(CHAPTER_VIEWS.read(spark, data_dir))
    ).coefficient_table()


def inactivity_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated risk scores for active subscribers' observations, for use in outreach."""
    active_df = prepare_observations(
        CHAPTER_VIEWS.read(spark, data_dir), exclude_cancelled=True
    )
    scored_df = _fit_on_full_dataset(active_df).transform(active_df)
    return scored_df.selectExpr(*SCORE_COLUMNS).distinct()


def holdout_inactivity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's predicted probability and class for each holdout observation."""
    valid_df = prepare_observations(CHAPTER_VIEWS.read(spark, data_dir))
    with logistic_problem(valid_df, FEATURES, INACTIVE, SPLIT.part()) as problem:
        model = problem.fit(RIDGE, TRAINING_PARTS)
    scored_df = model.transform(valid_df.filter(SPLIT.is_holdout()))
    return scored_df.selectExpr(*SCORE_COLUMNS)


def inactivity_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout true and false positives at each threshold to show their trade-off."""
    return threshold_curve(holdout_inactivity_scores(spark, data_dir))


def inactivity_baseline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-label metrics for the persistence baseline, which a useful model must outperform."""
    return ConfusionScores.of(
        add_baseline_predictions(CHAPTER_VIEWS.read(spark, data_dir))
    ).rates_by_label(spark)


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for the persistence baseline."""
    return confusion_matrix(
        add_baseline_predictions(CHAPTER_VIEWS.read(spark, data_dir))
    )


def _fit_on_full_dataset(valid_df: DataFrame) -> LogisticModel:
    with logistic_problem(valid_df, FEATURES, INACTIVE) as problem:
        return problem.fit(RIDGE)
