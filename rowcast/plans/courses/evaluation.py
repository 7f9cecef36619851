"""Holdout evaluation and hyperparameter tuning for the course recommender."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, expr, isnull, zeroifnull

from rowcast.frames import create_local_dataframe
from rowcast.functions.aggregates import rmse
from rowcast.functions.vectors import dot
from rowcast.operators.metrics import regression_metrics
from rowcast.operators.recommendation.alternating import Ratings
from rowcast.operators.recommendation.factors import Factors
from rowcast.operators.recommendation.rule_grid import spans
from rowcast.operators.recommendation.rules import LeastSquares, Offsets
from rowcast.operators.splits import (
    FIT,
    HOLDOUT,
    TRAINING_PARTS,
    VALIDATION,
    SplitDataset,
    Split,
)
from rowcast.plans.courses.ratings import (
    BASIS_POINTS,
    PERCENT,
    PROPORTION,
    rename_items_to_courses,
    views_to_ratings,
)
from rowcast.plans.courses.recommendations import (
    ITERATIONS,
    N_RECOMMENDATIONS,
    TASTES,
    fit_tastes,
)
from rowcast.sources.tables import COURSE_VIEWS
from rowcast.storage import make_run_path, materialize_to_parquet

# Split by user-item pair so that duplicate views cannot leak a holdout rating into training.
SPLIT = Split(("user_id", "item_id"), train_share=0.9, fit_share=0.9)


class Hyperparameters(NamedTuple):
    rating_scale: int
    rank: int
    reg_param: float

    @property
    def rule(self) -> LeastSquares:
        """The equivalent update rule for unscaled ratings.

        Scaling ratings up is the same as scaling regularisation down by that factor.
        """
        return LeastSquares(self.rank, self.reg_param / self.rating_scale)


RANKS = (3, 10)
# (rating_scale, reg_param) pairs, from strongest to weakest effective regularisation.
SCALE_PENALTY_PAIRS = (
    (PROPORTION, 0.1),
    (PROPORTION, 0.03),
    (PERCENT, 0.1),
    (BASIS_POINTS, 0.1),
)
GRID = tuple(
    Hyperparameters(scale, rank, reg_param)
    for scale, reg_param in SCALE_PENALTY_PAIRS
    for rank in RANKS
)


def course_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for the 10% holdout set, with NaN for cold-start users or courses."""
    ratings = views_to_ratings(COURSE_VIEWS.read(spark, data_dir), PERCENT)
    return rename_items_to_courses(_score_holdout(ratings)).selectExpr(
        "user_id",
        "course_id",
        "rating",
        "cold_start",
        "nvl(score, double('NaN')) AS prediction",
    )


def holdout_predictions_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout ratings, falling back to the additive bias baseline for cold starts."""
    ratings = views_to_ratings(COURSE_VIEWS.read(spark, data_dir), PERCENT)
    train_ratings = Ratings(ratings.filter(~SPLIT.is_holdout()))
    # Fit both models together to share passes and lookups. Each vector holds the latent factors
    # followed by the bias term.
    factors = train_ratings.fit(
        TASTES, Offsets(train_ratings.level.mean), iterations=ITERATIONS
    )
    score = dot("user_vector", "item_vector", range(TASTES.rank))
    biases = [
        zeroifnull(col(name)[TASTES.rank]) for name in ("user_vector", "item_vector")
    ]
    prediction = coalesce(score, train_ratings.level.mean + sum(biases)).alias(
        "prediction"
    )
    return rename_items_to_courses(
        factors.with_vectors(ratings.filter(SPLIT.is_holdout()))
    ).select(
        "user_id", "course_id", "rating", score.isNull().alias("cold_start"), prediction
    )


def course_fit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the recommender on all ratings and return training error metrics per course."""
    ratings = views_to_ratings(COURSE_VIEWS.read(spark, data_dir), BASIS_POINTS)
    predictions = rename_items_to_courses(fit_tastes(ratings).predict(ratings))
    return regression_metrics(predictions, "course_id", label="rating")


def course_recommender_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune rating scale, rank and regularisation by validation RMSE and evaluate the best model.

    Returns one row per parameter combination, all fitted in the same passes. RMSE is measured in
    proportion watched so that it is comparable across scales, and excludes cold-start pairs.
    Only the best model is refitted on the full training set and evaluated on the holdout set.
    Its hit rate is reported alongside a popularity baseline. The baseline often scores higher,
    because the factorisation predicts how much of a course is watched, not whether it is opened.
    """
    # Materialise the splits: they are read many times, and rehashing costs more than reading.
    ratings = views_to_ratings(COURSE_VIEWS.read(spark, data_dir)).withColumn(
        "part", SPLIT.part()
    )
    splits = SplitDataset(
        materialize_to_parquet(ratings, make_run_path(spark, "ratings")), col("part")
    )
    n_validation_rows, *errors = _validation_errors(
        splits.within([FIT]), splits.within([VALIDATION])
    )
    best_params = GRID[errors.index(min(errors)) if n_validation_rows else 0]

    train_df = splits.within(TRAINING_PARTS)
    holdout_df = splits.within([HOLDOUT])
    best_model = fit_tastes(train_df, best_params.rule)
    metrics = regression_metrics(best_model.predict(holdout_df), label="rating").first()
    hit_rates = [
        hit_rate(model, train_df, holdout_df)
        for model in (best_model, _build_popularity_baseline(best_model))
    ]
    best_result = (True, metrics.n_rows, metrics.rmse, *hit_rates)
    default_result = (False, *[None] * 4)
    return create_local_dataframe(
        spark,
        [
            (
                *params,
                n_validation_rows,
                error,
                *(best_result if params == best_params else default_result),
            )
            for params, error in zip(GRID, errors)
        ],
        "rating_scale int, rank int, reg_param double, validation_rows bigint, "
        "validation_rmse double, is_best boolean, "
        "holdout_rows bigint, holdout_rmse double, top_five_hit_rate double, "
        "popular_five_hit_rate double",
    )


def hit_rate(
    factors: Factors, train_df: DataFrame, holdout_df: DataFrame
) -> float | None:
    """Return the fraction of users who are recommended at least one of their holdout courses.

    Only users who are known to the model and have holdout ratings are counted.
    """
    recommendations = factors.recommendation_lists(N_RECOMMENDATIONS, excluded=train_df)
    return (
        holdout_df.select("user_id", "item_id")
        .distinct()
        .join(recommendations.hint("merge"), "user_id")
        .groupBy("user_id")
        .agg(expr("max(int(array_contains(matches.item_id, item_id))) AS is_hit"))
        .agg(avg("is_hit"))
        .first()[0]
    )


def _build_popularity_baseline(factors: Factors) -> Factors:
    """Build a model over the same users and courses that scores each course by rating count."""
    users = factors.users.table.withColumn("vector", expr("array(1D)"))
    items = factors.items.table.withColumn("vector", expr("array(double(n_ratings))"))
    return Factors(
        replace(factors.users, table=users, width=1),
        replace(factors.items, table=items, width=1),
    )


def _score_holdout(ratings: DataFrame) -> DataFrame:
    factors = fit_tastes(ratings.filter(~SPLIT.is_holdout()))
    predictions = factors.predict(ratings.filter(SPLIT.is_holdout()), "score")
    return predictions.withColumn("cold_start", isnull("score"))


def _validation_errors(fit_df: DataFrame, validation_df: DataFrame) -> tuple:
    """Return the number of scored validation rows, followed by the RMSE of each ``GRID`` entry."""
    rules = [params.rule for params in GRID]
    factors = Ratings(fit_df).fit(*rules, iterations=ITERATIONS)
    score_columns = {
        f"score_{index}": dot("user_vector", "item_vector", span)
        for index, span in enumerate(spans(rules))
    }
    predictions = factors.with_vectors(validation_df).withColumns(score_columns)
    return predictions.agg(
        count("score_0"), *[rmse("rating", name) for name in score_columns]
    ).first()
