"""Holdout evaluation, cross-validation and feature ablation for the house price model."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rowcast.frames import create_local_dataframe
from rowcast.functions.values import all_present
from rowcast.operators.features.encoding import Encoding
from rowcast.operators.metrics import regression_metrics
from rowcast.operators.regression.linear import build_linear_problem
from rowcast.operators.splits import HOLDOUT, TRAINING_PARTS
from rowcast.plans.houses.examples import FEATURES, LABEL, SPLIT, filter_valid_sales
from rowcast.plans.houses.pricing import RIDGE, build_price_problem
from rowcast.sources.tables import HOUSES

N_FOLDS = 5


def compare_feature_sets(
    houses: DataFrame, exclusions: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Fit an OLS price model for each feature set and evaluate all of them on the same split.

    ``exclusions`` maps each feature set's name to the numeric features it omits. Without
    regularisation, one-hot encoding must drop a reference category from each categorical feature.
    Sales with null or unseen categories are filtered out, as they would be encoded identically
    to the reference category.
    """
    features = replace(FEATURES, omit_rarest=True)
    sales = filter_valid_sales(houses).filter(all_present(*features.categorical))
    encoding = Encoding.learn(sales.filter(~SPLIT.is_holdout()), features)
    indexed_sales = encoding.with_codes(sales).dropna(
        subset=[block.code for block in encoding.blocks]
    )
    problem = build_linear_problem(
        indexed_sales.select(sales.columns), features, LABEL, SPLIT.part()
    )
    results = []
    for name, excluded_features in exclusions.items():
        model = problem.fit(parts=TRAINING_PARTS, without=excluded_features)
        train = problem.evaluate(model, TRAINING_PARTS)
        holdout = problem.evaluate(model, [HOLDOUT])
        results.append(
            (
                name,
                train.n_rows,
                holdout.n_rows,
                train.r2,
                train.rmse,
                holdout.r2,
                holdout.rmse,
            )
        )
    return create_local_dataframe(
        houses.sparkSession,
        results,
        "feature_set string, train_rows bigint, holdout_rows bigint, "
        "train_r2 double, train_rmse double, holdout_r2 double, holdout_rmse double",
    )


def house_feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price model's metrics with and without the ``bathrooms`` feature."""
    exclusions = {"full": (), "no_bathrooms": ("bathrooms",)}
    return compare_feature_sets(HOUSES.read(spark, data_dir), exclusions)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the price model without each numeric feature in turn to measure its contribution."""
    exclusions = {"full": ()} | {f"no_{name}": (name,) for name in FEATURES.numeric}
    return compare_feature_sets(HOUSES.read(spark, data_dir), exclusions)


def house_price_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the ridge price model and return metrics per fold."""
    sales = filter_valid_sales(HOUSES.read(spark, data_dir))
    problem = build_linear_problem(sales, FEATURES, LABEL, SPLIT.fold(N_FOLDS))
    results = []
    for fold in range(N_FOLDS):
        model = problem.fit(RIDGE, set(range(N_FOLDS)) - {fold})
        metrics = problem.evaluate(model, [fold])
        results.append((fold, model.n_rows, metrics.n_rows, metrics.r2, metrics.rmse))
    schema = "fold int, train_rows bigint, test_rows bigint, r2 double, rmse double"
    return create_local_dataframe(spark, results, schema)


def holdout_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ridge price model on the holdout set."""
    return regression_metrics(_score_holdout(HOUSES.read(spark, data_dir)), label=LABEL)


def house_price_errors_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's holdout metrics by zip code to identify local bias."""
    predictions = _score_holdout(HOUSES.read(spark, data_dir))
    metrics = regression_metrics(predictions, "zipcode", label=LABEL)
    return metrics.withColumnRenamed("mean_label", "mean_price")


def _score_holdout(houses: DataFrame) -> DataFrame:
    sales = filter_valid_sales(houses)
    return (
        build_price_problem(sales)
        .fit(RIDGE, TRAINING_PARTS)
        .transform(sales.filter(SPLIT.is_holdout()))
    )
