"""MLlib ``Pipeline`` stages that encode features for any MLlib estimator."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from rowcast.operators.features.encoding import Encoding, Features


def to_indexed_features(features: Features) -> Features:
    """Return ``features`` with each categorical column replaced by its ``<name>_code`` column."""
    return replace(
        features, categorical=tuple(f"{name}_code" for name in features.categorical)
    )


class DerivedColumnTransformer(Transformer):
    """A stateless transformer that adds the columns ``derive`` computes from the raw input."""

    def __init__(self, derive: Callable[[DataFrame], DataFrame]):
        super().__init__()
        self.derive = derive

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.derive(dataset)


class FeatureEncoderModel(Model):
    """Adds ``<name>_code`` columns and the ``features`` vector using the fitted ``encoding``."""

    def __init__(self, encoding: Encoding):
        super().__init__()
        self.encoding = encoding

    def decode_terms(self, df: DataFrame) -> DataFrame:
        """Decode a downstream stage's ``term`` values, e.g. 'country_code=0' to 'country=US'."""
        term_lookup = self.encoding.dictionary.table.selectExpr(
            "concat(column_name, '_code=', category_code) AS term",
            "concat(column_name, '=', category) AS decoded",
        )
        joined = df.join(term_lookup, "term", "left")
        return joined.withColumn("term", coalesce("decoded", "term")).drop("decoded")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.encoding.features
        code_cols = dict(
            zip(features.categorical, to_indexed_features(features).categorical)
        )
        return self.encoding.dictionary.encode(
            self.encoding.with_ml_vector(dataset), code_cols
        )


class FeatureEncoder(Estimator):
    """Replaces ``StringIndexer``, ``OneHotEncoder`` and ``VectorAssembler`` with a single stage.

    Unlike those stages, it accepts empty strings, nulls and unseen values in categorical columns.
    """

    def __init__(self, features: Features):
        super().__init__()
        self.features = features

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        return FeatureEncoderModel(Encoding.learn(dataset, self.features))
