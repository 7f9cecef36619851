"""Feature vector encoding: numeric columns followed by one-hot encoded categorical columns."""

from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least, lit

from rowcast.frames import create_local_dataframe, union_all
from rowcast.functions.values import quoted
from rowcast.operators.features.dictionaries import Dictionary, fit_dictionary


@dataclass(frozen=True)
class Features:
    """A model's input columns, in order.

    With ``omit_rarest``, the least frequent value of each categorical column has no indicator, to
    avoid collinearity with the intercept. Null and unseen values never set an indicator.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    omit_rarest: bool = True

    def n_indicators(self, cardinality: int) -> int:
        """Return the number of indicators for a column with ``cardinality`` distinct values."""
        return max(cardinality - 1, 0) if self.omit_rarest else cardinality


@dataclass(frozen=True)
class IndicatorBlock:
    """The contiguous range of vector indices for one categorical column's indicators."""

    column: str
    offset: int
    width: int

    @property
    def code(self) -> str:
        """The name of the temporary column that holds the category code."""
        return f"_code_{self.column}"

    @property
    def position_sql(self) -> str:
        """SQL for the vector index of a row's active indicator, or null if none is set."""
        code_col = quoted(self.code)
        return f"if({code_col} < {self.width}, {code_col} + {self.offset}, NULL)"


@dataclass(frozen=True, eq=False)
class Encoding:
    """Feature columns and the fitted dictionary that determines each indicator's vector index."""

    features: Features
    dictionary: Dictionary

    @classmethod
    def learn(cls, df: DataFrame, features: Features) -> Self:
        return cls(features, fit_dictionary(df, features.categorical))

    @property
    def blocks(self) -> list[IndicatorBlock]:
        columns = self.features.categorical
        widths = [
            self.features.n_indicators(self.dictionary.sizes[name]) for name in columns
        ]
        offsets = accumulate(widths, initial=len(self.features.numeric))
        return list(map(IndicatorBlock, columns, offsets, widths))

    @property
    def size(self) -> int:
        return len(self.features.numeric) + sum(block.width for block in self.blocks)

    def terms(self) -> DataFrame:
        """Return each feature's ``position`` and ``term``, e.g. 'country=US' for an indicator."""
        spark = self.dictionary.table.sparkSession
        numeric_df = create_local_dataframe(
            spark, enumerate(self.features.numeric), "position int, term string"
        )
        indicator_dfs = [
            self.dictionary.entries(block.column)
            .filter(f"category_code < {block.width}")
            .selectExpr(
                f"category_code + {block.offset} AS position",
                "concat(column_name, '=', category) AS term",
            )
            for block in self.blocks
        ]
        return union_all([numeric_df, *indicator_dfs])

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add the temporary ``IndicatorBlock.code`` column for each categorical column."""
        return self.dictionary.encode(
            df, {block.column: block.code for block in self.blocks}
        )

    def with_sparse_vector(self, df: DataFrame) -> DataFrame:
        """Add the sparse feature vector as plain SQL columns that any tool can read.

        ``vector_size`` is the vector length, ``positions`` lists the non-zero indices, and
        ``feature_values`` holds their values. ``n_unseen`` counts the row's non-null categorical
        values that are missing from the dictionary.
        """
        entries = [
            (f"{name} != 0", str(index), f"double({name})")
            for index, name in enumerate(map(quoted, self.features.numeric))
        ]
        unseen_flags = ["0"]
        for block in self.blocks:
            code_col = quoted(block.code)
            entries.append(
                (f"{code_col} < {block.width}", f"{code_col} + {block.offset}", "1D")
            )
            unseen_flags.append(
                f"int({quoted(block.column)} IS NOT NULL AND {code_col} IS NULL)"
            )
        positions = [
            f"if({is_set}, array({position}), array())"
            for is_set, position, _ in entries
        ]
        values = [
            f"if({is_set}, array({value}), array())" for is_set, _, value in entries
        ]
        return self.with_codes(df).selectExpr(
            *map(quoted, df.columns),
            f"{self.size} AS vector_size",
            f"concat({', '.join(positions)}) AS positions",
            f"concat({', '.join(values)}) AS feature_values",
            f"{' + '.join(unseen_flags)} AS n_unseen",
        )

    def with_dense_vector(
        self,
        df: DataFrame,
        output_col: str = "features",
        indicators_first: bool = False,
    ) -> DataFrame:
        """Add the vector as an ``array<double>``."""
        numeric = [f"double({quoted(name)})" for name in self.features.numeric]
        indicators = [
            f"double({quoted(block.code)} <=> {code})"
            for block in self.blocks
            for code in range(block.width)
        ]
        elements = indicators + numeric if indicators_first else numeric + indicators
        vector = expr(f"array({', '.join(elements)})").cast("array<double>")
        return self.with_codes(df).select(
            *map(quoted, df.columns), vector.alias(output_col)
        )

    def with_ml_vector(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the feature vector as an MLlib ``Vector`` column."""
        encoded = self.with_codes(df)
        input_cols = list(self.features.numeric)
        for block in self.blocks:
            if block.width == 0:
                continue
            # Map rows with no active indicator to an extra last code, which OneHotEncoder drops.
            index = least(quoted(block.code), lit(block.width)).cast("double")
            metadata = {"ml_attr": {"type": "nominal", "num_vals": block.width + 1}}
            encoded = encoded.withColumn(block.code, index).withMetadata(
                block.code, metadata
            )
            encoder = OneHotEncoder(
                inputCol=block.code, outputCol=f"{block.code}_indicators"
            )
            encoded = encoder.fit(encoded).transform(encoded)
            input_cols.append(encoder.getOutputCol())
        assembled = VectorAssembler(
            inputCols=input_cols, outputCol=output_col
        ).transform(encoded)
        return assembled.select(*map(quoted, df.columns), output_col)
