"""Predict which free trials convert to paid subscriptions."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession

from rowcast.frames import create_local_dataframe, run_concurrently, union_all
from rowcast.operators.metrics import accuracy
from rowcast.operators.statistics.profiling import count_valid_rows
from rowcast.operators.trees import TreeTrainer, TreeEnsemble, tree_grower
from rowcast.plans.trials.examples import (
    FEATURES,
    GROUP,
    SPLIT,
    index_country_groups,
    has_usage_features,
    label_trials,
)
from rowcast.sources.tables import FREE_TRIALS

MAX_DEPTH = 3
N_TREES = 20
RULE_COLUMNS = ("node_id", "feature", "threshold", "left_values AS left_groups")


class ConversionModels:
    """Predict conversion with a shallow decision tree and a random forest, on the same split."""

    def __init__(self, trials: DataFrame):
        self._all = trials
        with _create_tree_trainer(trials) as trainer:
            self.tree, self.forest = run_concurrently(
                trials.sparkSession,
                lambda: trainer.tree(MAX_DEPTH),
                lambda: trainer.forest(N_TREES, MAX_DEPTH),
            )

    def predictions(self) -> DataFrame:
        """Return each valid trial with its label, holdout flag and both models' predictions."""
        return _score_trials(
            self._all,
            tree_leaf=self.tree.leaf(),
            tree_prediction=self.tree.predicted_class(),
            forest_prediction=self.forest.predicted_class(),
        )

    def accuracy(self) -> DataFrame:
        """Return each model's accuracy on the training and holdout sets."""
        unpivoted_df = self.predictions().selectExpr(
            "is_holdout",
            "label",
            "stack(2, 'tree', tree_prediction, 'forest', forest_prediction) AS (model, prediction)",
        )
        return accuracy(unpivoted_df, "model", "is_holdout")

    def rules(self) -> DataFrame:
        """Return the nodes of both models with their trial counts and conversion rates."""
        return union_all(
            model.to_frame(self._all.sparkSession).selectExpr(
                f"'{name}' AS model",
                "tree_id",
                *RULE_COLUMNS,
                "n_rows",
                "mean_label AS probability",
            )
            for name, model in {"tree": self.tree, "forest": self.forest}.items()
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "row_counts": count_valid_rows(self._all, has_usage_features()),
            "country_codes": index_country_groups(self._all),
            "rules": self.rules(),
            "accuracy": self.accuracy(),
            "predictions": self.predictions(),
        }


def fit_tree(trials: DataFrame) -> TreeEnsemble:
    """Fit a decision tree classifier for conversion on the training set."""
    with _create_tree_trainer(trials) as trainer:
        return trainer.tree(MAX_DEPTH)


def fit_forest(trials: DataFrame) -> TreeEnsemble:
    """Fit a random forest classifier for conversion on the training set."""
    with _create_tree_trainer(trials) as trainer:
        return trainer.forest(N_TREES, MAX_DEPTH)


def fit_rate_tree(trials: DataFrame) -> TreeEnsemble:
    """Fit a regression tree for the conversion rate on the training set."""
    with _create_tree_trainer(trials) as trainer:
        return trainer.regression_tree(MAX_DEPTH)


def _create_tree_trainer(trials: DataFrame) -> AbstractContextManager[TreeTrainer]:
    train_df = label_trials(trials).filter(has_usage_features() & ~SPLIT.is_holdout())
    return tree_grower(train_df, FEATURES, key=SPLIT.key)


def _score_trials(trials: DataFrame, **scores: Column) -> DataFrame:
    score_columns = [score.alias(name) for name, score in scores.items()]
    valid_df = label_trials(trials).filter(has_usage_features())
    return valid_df.select(
        "trial_id",
        GROUP,
        "label",
        SPLIT.is_holdout().alias("is_holdout"),
        *score_columns,
    )


def _predict_holdout(trials: DataFrame, model: TreeEnsemble) -> DataFrame:
    scored_df = _score_trials(
        trials, probability=model.mean_label(), prediction=model.predicted_class()
    )
    return scored_df.filter("is_holdout").drop("is_holdout")


def trial_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree and forest predictions alongside the label for each valid trial."""
    return ConversionModels(FREE_TRIALS.read(spark, data_dir)).predictions()


def conversion_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decision tree and random forest accuracy on the training and holdout sets."""
    return ConversionModels(FREE_TRIALS.read(spark, data_dir)).accuracy()


def conversion_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the decision tree and random forest nodes together to compare their splits."""
    return ConversionModels(FREE_TRIALS.read(spark, data_dir)).rules()


def tree_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the holdout trials with the decision tree."""
    trials = FREE_TRIALS.read(spark, data_dir)
    return _predict_holdout(trials, fit_tree(trials))


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the holdout trials with the random forest."""
    trials = FREE_TRIALS.read(spark, data_dir)
    return _predict_holdout(trials, fit_forest(trials))


def trial_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the decision tree's nodes with the split rules needed to reproduce its predictions."""
    nodes = fit_tree(FREE_TRIALS.read(spark, data_dir)).to_frame(spark)
    return nodes.selectExpr(
        *RULE_COLUMNS,
        "n_rows",
        "bigint(round(mean_label * n_rows)) AS n_converted",
        "int(mean_label > 0.5) AS prediction",
    )


def trial_forest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nodes of every tree in the random forest."""
    nodes = fit_forest(FREE_TRIALS.read(spark, data_dir)).to_frame(spark)
    return nodes.selectExpr("tree_id", *RULE_COLUMNS, "mean_label AS probability")


def trial_conversion_rate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each valid trial's conversion probability as the mean training label of its leaf."""
    trials = FREE_TRIALS.read(spark, data_dir)
    tree = fit_rate_tree(trials)
    return _score_trials(
        trials, tree_leaf=tree.leaf(), predicted_rate=tree.mean_label()
    )


def conversion_rate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regression tree's nodes with their conversion rates."""
    nodes = fit_rate_tree(FREE_TRIALS.read(spark, data_dir)).to_frame(spark)
    return nodes.selectExpr(*RULE_COLUMNS, "n_rows", "mean_label AS conversion_rate")


def trial_forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their normalised impurity-based importance in the random forest."""
    importances = dict.fromkeys((*FEATURES.categorical, *FEATURES.numeric), 0.0)
    importances |= fit_forest(FREE_TRIALS.read(spark, data_dir)).importances()
    ranking = enumerate(sorted(importances, key=importances.get, reverse=True), start=1)
    return create_local_dataframe(
        spark,
        [(name, importances[name], rank) for rank, name in ranking],
        "feature string, importance double, importance_rank int",
    )
