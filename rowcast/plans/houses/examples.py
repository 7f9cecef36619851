"""Feature definitions, dataset splits and encoding for the house price model."""

from pyspark.sql import Column, DataFrame, SparkSession

from rowcast.functions.values import all_finite, safe_divide
from rowcast.operators.features.encoding import Encoding, Features
from rowcast.operators.splits import Split
from rowcast.operators.statistics.profiling import count_valid_rows
from rowcast.sources.tables import HOUSES

LABEL = "price"
# One-hot encode every category so that all zeros is reserved for null or unseen values.
FEATURES = Features(
    numeric=("bedrooms", "bathrooms", "sqft_living", "sqft_above_share", "floors"),
    categorical=("house_condition", "grade", "zipcode"),
    omit_rarest=False,
)
# Split by house so that a resale cannot leak a holdout price into training.
SPLIT = Split(("house_id",), train_share=0.8, fit_share=0.8)


def with_above_share(houses: DataFrame) -> DataFrame:
    """Add the above-ground fraction of the living area; null if living area is zero or null."""
    return houses.withColumn(
        "sqft_above_share", safe_divide("sqft_above", "sqft_living")
    )


def filter_valid_sales(houses: DataFrame) -> DataFrame:
    """Return the sales that have a finite price and finite numeric features."""
    return with_above_share(houses).filter(_is_valid_sale())


def row_counts(houses: DataFrame) -> DataFrame:
    """Count the rows that ``filter_valid_sales`` keeps and drops."""
    return count_valid_rows(with_above_share(houses), _is_valid_sale())


def _is_valid_sale() -> Column:
    return all_finite(LABEL, *FEATURES.numeric)


class SaleSplit:
    """Split house sales 64/16/20 into fit, validation and holdout sets."""

    def __init__(self, houses: DataFrame):
        self._houses = houses

    def assignments(self) -> DataFrame:
        """Return the hash bucket and split name for each sale."""
        return self._houses.select(
            "house_id",
            "sale_date",
            "price",
            SPLIT.bucket().alias("split_bucket"),
            SPLIT.part().alias("split_name"),
        )

    def reports(self) -> dict[str, DataFrame]:
        return {"assignments": self.assignments(), **SPLIT.sets(self._houses)}


class HoldoutEncoding:
    """Fit the feature encoding on the training set only and apply it to the holdout set."""

    def __init__(self, houses: DataFrame):
        self._all = houses
        self._sales = filter_valid_sales(houses)
        self.encoding = Encoding.learn(
            self._sales.filter(~SPLIT.is_holdout()), FEATURES
        )

    def vectors(self) -> DataFrame:
        """Return a labelled sparse feature vector for each valid holdout sale."""
        return self.encoding.with_sparse_vector(
            self._sales.filter(SPLIT.is_holdout())
        ).selectExpr(
            "house_id",
            "sale_date",
            f"{LABEL} AS label",
            "vector_size",
            "positions",
            "feature_values",
            "n_unseen",
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "row_counts": row_counts(self._all),
            "dictionaries": self.encoding.dictionary.table,
            "vectors": self.vectors(),
        }


def above_ground_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the above-ground fraction of the living area for each sale."""
    sales = with_above_share(HOUSES.read(spark, data_dir))
    return sales.select(
        "house_id", "sale_date", "sqft_above", "sqft_living", "sqft_above_share"
    )


def house_train_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each sale to the fit, validation or holdout set."""
    return SaleSplit(HOUSES.read(spark, data_dir)).assignments()


def house_holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the training set's encoding to the holdout sales and count unseen categories."""
    return HoldoutEncoding(HOUSES.read(spark, data_dir)).vectors()
