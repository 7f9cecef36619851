"""Prepare subscriber observations as training data for the engagement and inactivity models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from rowcast.functions.values import all_finite, all_present, flag, zero_fill_columns
from rowcast.operators.features.dictionaries import fit_dictionary
from rowcast.operators.features.encoding import Encoding, Features
from rowcast.operators.splits import Split
from rowcast.operators.statistics.correlation import term_correlations
from rowcast.operators.statistics.profiling import count_valid_rows
from rowcast.sources.tables import CHAPTER_VIEWS

FEATURES = Features(
    numeric=("first_sub", "age", "all_time_views", "last_month_views"),
    categorical=("payment_method_type", "country", "rebill_period_in_months"),
)
VIEWS = "next_month_views"
INACTIVE = "is_inactive"
# Exports represent 0 as an empty value in these columns.
COUNT_COLUMNS = ("first_sub", "all_time_views", "last_month_views", VIEWS)
SPLIT = Split(("obs_id",), train_share=0.9, fit_share=0.9)


def is_active() -> Column:
    """Return a null-safe predicate that is true only when ``is_cancelled`` is false."""
    return expr("is_cancelled <=> false")


def inactivity_flag(views_col: str) -> Column:
    """Return 0 if the view count is positive and 1 otherwise, including when it is null."""
    return 1 - flag(col(views_col) > 0)


def fill_missing_counts(observations: DataFrame) -> DataFrame:
    """Fill missing counts with 0. Missing ages are not imputed."""
    return observations.withColumns(zero_fill_columns(COUNT_COLUMNS))


def prepare_observations(
    observations: DataFrame, exclude_cancelled: bool = False
) -> DataFrame:
    """Fill missing counts, drop rows missing an age or category, and add the inactivity label."""
    valid_df = fill_missing_counts(observations).filter(
        is_valid_observation(exclude_cancelled)
    )
    return valid_df.withColumn(INACTIVE, inactivity_flag(VIEWS))


def row_counts(observations: DataFrame, exclude_cancelled: bool = False) -> DataFrame:
    """Count the rows that ``prepare_observations`` keeps and drops."""
    return count_valid_rows(
        fill_missing_counts(observations), is_valid_observation(exclude_cancelled)
    )


def is_valid_observation(exclude_cancelled: bool = False) -> Column:
    """Return a predicate for rows with all required model inputs. Assumes counts are filled."""
    is_complete = all_finite(*FEATURES.numeric, VIEWS) & all_present(
        *FEATURES.categorical
    )
    return is_complete & is_active() if exclude_cancelled else is_complete


def active_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to active subscribers and drop the observation date and cancellation flag."""
    active_df = CHAPTER_VIEWS.read(spark, data_dir).filter(is_active())
    return active_df.drop("observation_date", "is_cancelled")


def filled_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations and fill missing counts with 0."""
    return fill_missing_counts(CHAPTER_VIEWS.read(spark, data_dir))


def active_subscriber_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows for active subscribers, with next month's views as the label."""
    filled_df = fill_missing_counts(active_observations(spark, data_dir))
    return filled_df.withColumnRenamed(VIEWS, "label")


def inactivity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each observation 1 if it has no views in the following month, and 0 otherwise."""
    observations = CHAPTER_VIEWS.read(spark, data_dir)
    return observations.select("obs_id", VIEWS, inactivity_flag(VIEWS).alias("label"))


def subscriber_category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each category value with its code and count. Rare values can reveal misspellings."""
    dictionary = fit_dictionary(
        CHAPTER_VIEWS.read(spark, data_dir), FEATURES.categorical
    )
    block_widths = [
        when(col("column_name") == block.column, block.width)
        for block in Encoding(FEATURES, dictionary).blocks
    ]
    has_indicator = col("category_code") < coalesce(*block_widths)
    return dictionary.table.withColumn("has_indicator", has_indicator)


def coded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each observation's three categorical features as category codes."""
    observations = CHAPTER_VIEWS.read(spark, data_dir)
    output_columns = {name: f"{name}_code" for name in FEATURES.categorical}
    encoded_df = fit_dictionary(observations, FEATURES.categorical).encode(
        observations, output_columns
    )
    return encoded_df.select("obs_id", *output_columns.values())


def subscriber_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse feature vectors and both labels used to train the subscriber models."""
    valid_df = prepare_observations(CHAPTER_VIEWS.read(spark, data_dir))
    vectors_df = Encoding.learn(valid_df, FEATURES).with_sparse_vector(valid_df)
    return vectors_df.selectExpr(
        "obs_id",
        f"{VIEWS} AS views_label",
        f"{INACTIVE} AS inactive_label",
        "vector_size",
        "positions",
        "feature_values",
    )


def engagement_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate numeric features and category values with the views and inactivity labels."""
    labels = {"views_correlation": VIEWS, "inactive_correlation": INACTIVE}
    valid_df = prepare_observations(CHAPTER_VIEWS.read(spark, data_dir))
    return term_correlations(valid_df, FEATURES, labels)
