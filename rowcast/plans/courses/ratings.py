"""Conversion of course views to ratings, and profiling of the user-course rating matrix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowcast.functions.values import all_finite, all_present
from rowcast.operators.recommendation.rating_matrix import (
    ItemIndex,
    RatingMatrix,
    item_correlations,
)
from rowcast.operators.statistics.profiling import approx_distinct_counts
from rowcast.sources.tables import COURSE_VIEWS

# Rating of a fully watched course on each scale. A larger scale weakens effective regularisation.
PROPORTION, PERCENT, BASIS_POINTS = 1, 100, 10_000
MIN_COMMON_VIEWERS = 5


def is_valid_rating() -> Column:
    """Check that a view has a user ID, a course ID and a finite proportion watched."""
    return all_present("user_id", "course_id") & all_finite("proportion_watched")


def views_to_ratings(views: DataFrame, scale: float = PROPORTION) -> DataFrame:
    """Convert each valid view to a rating, using the column names that the operators expect."""
    return views.filter(is_valid_rating()).selectExpr(
        "user_id",
        "course_id AS item_id",
        f"proportion_watched * {float(scale)}D AS rating",
    )


def rename_items_to_courses(df: DataFrame) -> DataFrame:
    """Rename the operators' generic item columns to their course equivalents."""
    return df.withColumnsRenamed({"item_id": "course_id", "n_items": "n_courses"})


def get_viewer_history(views: DataFrame, user_id: int | None) -> DataFrame:
    """Return all views for one user. The predicate is pushed down to the scan."""
    return views.filter(col("user_id") == user_id)


def scaled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the proportions watched to the basis-point ratings used to train the recommender."""
    return rename_items_to_courses(
        views_to_ratings(COURSE_VIEWS.read(spark, data_dir), BASIS_POINTS)
    )


def busiest_viewer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of the user with the most views, to check for account sharing."""
    views = COURSE_VIEWS.read(spark, data_dir)
    view_counts = views.filter(all_present("user_id")).groupBy("user_id").count()
    return get_viewer_history(
        views, view_counts.selectExpr("min_by(user_id, (-count, user_id))").first()[0]
    )


def course_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's summed percentages as an array over all courses, null where unwatched."""
    ratings = views_to_ratings(COURSE_VIEWS.read(spark, data_dir), PERCENT)
    return rename_items_to_courses(RatingMatrix(ratings).as_arrays())


def course_rating_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the summed percentages into one column per course, named by course ID."""
    return RatingMatrix(
        views_to_ratings(COURSE_VIEWS.read(spark, data_dir), PERCENT)
    ).as_columns()


def course_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate users' maximum progress for course pairs with at least five common viewers."""
    ratings = views_to_ratings(COURSE_VIEWS.read(spark, data_dir))
    max_ratings = ratings.groupBy("user_id", "item_id").agg(
        F.max("rating").alias("value")
    )
    correlations = item_correlations(
        max_ratings, ItemIndex(ratings), MIN_COMMON_VIEWERS
    )
    return correlations.withColumnsRenamed({"item_a": "course_a", "item_b": "course_b"})


def course_audience_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per course to identify courses with little training data."""
    estimates = approx_distinct_counts(
        COURSE_VIEWS.read(spark, data_dir), "course_id", "user_id"
    )
    return estimates.withColumnsRenamed(
        {"approx_members": "approx_users", "approx_all_members": "approx_all_users"}
    )
