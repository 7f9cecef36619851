"""Fitted linear and logistic models: scoring with built-in Spark expressions, and persistence."""

from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, get, lit, when

from rowcast.frames import create_local_dataframe
from rowcast.functions.values import all_finite, quoted
from rowcast.functions.vectors import vector_literal
from rowcast.operators.features import dictionaries
from rowcast.operators.features.encoding import Encoding, Features
from rowcast.operators.regression.penalties import Penalty

_SAVED_MODEL_SCHEMA = (
    "kind string, numeric array<string>, categorical array<string>, omit_rarest boolean, "
    "reg_param double, elastic_net double, intercept double, coefficients array<double>, "
    "objective double, n_rows bigint"
)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """An intercept and one coefficient per encoded feature, on the original feature scale.

    ``objective`` is the minimised loss, penalty included, over ``n_rows`` training rows. A model
    fitted on an empty dataset has no objective or intercept, and predicts null.
    """

    PARAMETERS_SCHEMA: ClassVar[str] = (
        "reg_param double, elastic_net double, intercept double, coefficients array<double>"
    )

    encoding: Encoding
    penalty: Penalty
    intercept: float | None
    coefficients: np.ndarray
    objective: float | None
    n_rows: int

    @property
    def parameters(self) -> tuple:
        """The values of the columns in ``PARAMETERS_SCHEMA``."""
        return (
            self.penalty.reg_param,
            self.penalty.elastic_net,
            self.intercept,
            self.coefficients,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null where a numeric feature is missing or not finite."""
        return self._with_margin(df, "prediction")

    def coefficient_table(self) -> DataFrame:
        """Return one (``term``, ``estimate``) row for the intercept and for each feature."""
        terms_df = self.encoding.terms()
        intercept_df = create_local_dataframe(
            terms_df.sparkSession,
            [("intercept", self.intercept)],
            "term string, estimate double",
        )
        estimate = get(vector_literal(self.coefficients), "position")
        return intercept_df.unionByName(
            terms_df.select("term", estimate.alias("estimate"))
        )

    def save(self, path: str) -> None:
        """Write the model and its dictionary as two Parquet tables under a new ``path``."""
        features = self.encoding.features
        codes_df = self.encoding.dictionary.table
        record = (
            type(self).__name__,
            features.numeric,
            features.categorical,
            features.omit_rarest,
            *self.parameters,
            self.objective,
            self.n_rows,
        )
        codes_df.write.parquet(f"{path}/dictionary")
        create_local_dataframe(
            codes_df.sparkSession, [record], _SAVED_MODEL_SCHEMA
        ).write.parquet(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        (record,) = (
            spark.read.schema(_SAVED_MODEL_SCHEMA).parquet(f"{path}/model").collect()
        )
        if record.kind != cls.__name__:
            raise ValueError(f"{path} holds a {record.kind}, not a {cls.__name__}")
        features = Features(
            tuple(record.numeric), tuple(record.categorical), record.omit_rarest
        )
        codes_df = spark.read.schema(dictionaries.SCHEMA).parquet(f"{path}/dictionary")
        return cls(
            Encoding(
                features,
                dictionaries.dictionary_from_counts(codes_df, features.categorical),
            ),
            Penalty(record.reg_param, record.elastic_net),
            record.intercept,
            np.array(record.coefficients),
            record.objective,
            record.n_rows,
        )

    def _with_margin(self, df: DataFrame, output_col: str) -> DataFrame:
        numeric_cols = self.encoding.features.numeric
        products = [
            f"{weight!r}D * {quoted(name)}"
            for name, weight in zip(numeric_cols, self.coefficients.tolist())
        ]
        margin = lit(self.intercept) + expr(" + ".join(products) or "0D")
        weights = vector_literal(self.coefficients)
        for block in self.encoding.blocks:
            margin += coalesce(weights[expr(block.position_sql)], lit(0.0))
        passthrough_cols = [quoted(name) for name in df.columns if name != output_col]
        return self.encoding.with_codes(df).select(
            *passthrough_cols, when(all_finite(*numeric_cols), margin).alias(output_col)
        )


class LogisticModel(LinearModel):
    """A linear model of the log-odds that the label is 1."""

    def transform(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``probability`` and ``prediction`` (1 above ``threshold``, otherwise 0)."""
        probability = col("probability")
        return (
            self._with_margin(df, "probability")
            .withColumn("probability", expr("1 / (1 + exp(-probability))"))
            .withColumn("prediction", (probability > threshold).cast("int"))
        )
