"""Local housing market analysis by zip code."""

from pyspark.sql import DataFrame, SparkSession

from rowcast.functions.values import all_finite
from rowcast.operators.clustering.silhouette import cluster_cohesion
from rowcast.operators.features.encoding import Features
from rowcast.operators.regression.linear import build_linear_problem
from rowcast.operators.regression.per_group import fit_regression_per_group
from rowcast.operators.statistics.profiling import quantiles
from rowcast.plans.houses.examples import LABEL
from rowcast.sources.tables import HOUSES

LOCAL_FEATURES = ("bedrooms", "bathrooms", "sqft_living", "floors")
MIN_LOCAL_SALES = 20
PRICE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def price_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on rooms, area and floors as a global baseline for the per-zip-code models."""
    sales = HOUSES.read(spark, data_dir).filter(all_finite(LABEL, *LOCAL_FEATURES))
    return (
        build_linear_problem(sales, Features(LOCAL_FEATURES), LABEL)
        .fit()
        .coefficient_table()
    )


def house_price_models_per_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price regression per zip code with at least 20 sales, to compare coefficients."""
    sales_with_zipcode = HOUSES.read(spark, data_dir).filter("zipcode IS NOT NULL")
    return fit_regression_per_group(
        sales_with_zipcode, ["zipcode"], LOCAL_FEATURES, LABEL, MIN_LOCAL_SALES
    )


def house_price_quantiles_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per zip code, giving a price range that is robust to outliers."""
    return quantiles(
        HOUSES.read(spark, data_dir), LABEL, PRICE_QUANTILES, by=["zipcode"]
    )


def house_zipcode_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zip code's geographic cluster cohesion to assess it as a proxy for location."""
    cohesion = cluster_cohesion(
        HOUSES.read(spark, data_dir), "zipcode", ("latitude", "longitude")
    )
    return cohesion.selectExpr(
        "zipcode",
        "n_rows",
        "center[0] AS center_latitude",
        "center[1] AS center_longitude",
        "sse",
        "silhouette",
    )
