"""Feature screening for the house price model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from rowcast.frames import union_all
from rowcast.functions.values import all_finite
from rowcast.operators.regression.selection import collinearity, forward_selection
from rowcast.operators.statistics.correlation import (
    correlation_matrix,
    pairwise_correlations,
    target_correlations,
)
from rowcast.operators.statistics.profiling import describe_columns
from rowcast.plans.houses.examples import LABEL
from rowcast.sources.tables import HOUSES

CANDIDATE_FEATURES = (
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "sqft_lot",
    "floors",
    "sqft_above",
    "yr_built",
    "sqft_living15",
    "sqft_lot15",
)
SHORTLIST_COLUMNS = (
    LABEL,
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "floors",
    "sqft_above",
)
TOP_SALES = 20


class FeatureScreening:
    """Correlate each candidate feature with price, and the shortlisted columns with each other.

    All rows are included, with missing values treated as 0. Both stages share a single scan.
    """

    def __init__(self, houses: DataFrame):
        self._houses = houses

    def correlations(self) -> DataFrame:
        """Return the union of the 'target' and 'pairs' correlations, tagged by ``stage``."""
        matrix = correlation_matrix(self._houses, (LABEL, *CANDIDATE_FEATURES)).drop(
            "n_rows"
        )
        stage_filters = {
            "target": col("column_a") == LABEL,
            "pairs": col("column_a").isin(*SHORTLIST_COLUMNS)
            & col("column_b").isin(*SHORTLIST_COLUMNS),
        }
        return union_all(
            matrix.filter(condition).select(lit(stage).alias("stage"), "*")
            for stage, condition in stage_filters.items()
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "summary": describe_columns(self._houses, (LABEL, *CANDIDATE_FEATURES)),
            "correlations": self.correlations(),
        }


def house_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target and pairwise correlations to identify predictive and redundant features."""
    return FeatureScreening(HOUSES.read(spark, data_dir)).correlations()


def candidate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop IDs, dates, codes and coordinates, whose correlation with price is not meaningful."""
    excluded_columns = [
        name for name in HOUSES.columns if name not in (LABEL, *CANDIDATE_FEATURES)
    ]
    return HOUSES.read(spark, data_dir).drop(*excluded_columns)


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of price with itself and with each candidate feature."""
    return target_correlations(
        HOUSES.read(spark, data_dir), LABEL, (LABEL, *CANDIDATE_FEATURES)
    )


def shortlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full correlation matrix of price and the shortlisted features."""
    return correlation_matrix(HOUSES.read(spark, data_dir), SHORTLIST_COLUMNS)


def house_pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations, excluding missing values rather than treating them as 0."""
    numeric_df = HOUSES.read(spark, data_dir).drop("house_id", "sale_date")
    return pairwise_correlations(numeric_df, numeric_df.columns)


def house_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column to check value ranges and missing values."""
    numeric_df = HOUSES.read(spark, data_dir).drop("sale_date")
    return describe_columns(numeric_df, numeric_df.columns)


def house_collinearity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report multicollinearity among the candidate features."""
    return collinearity(HOUSES.read(spark, data_dir), CANDIDATE_FEATURES)


def house_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate features using forward selection."""
    return forward_selection(HOUSES.read(spark, data_dir), CANDIDATE_FEATURES, LABEL)


def most_expensive_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-priced sales, which have the most influence on squared error."""
    priced_df = HOUSES.read(spark, data_dir).filter(all_finite(LABEL))
    return priced_df.orderBy(desc(LABEL), *priced_df.columns).limit(TOP_SALES)
