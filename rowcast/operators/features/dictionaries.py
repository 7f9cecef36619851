"""Dictionaries that encode categorical values as 0-based codes by descending frequency.

Values are compared as exact strings, and frequency ties are broken by code point order.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, expr, lit, octet_length

from rowcast.frames import collect_if_small, create_local_dataframe
from rowcast.functions.values import quoted, text_sql
from rowcast.operators.lookups import attach
from rowcast.operators.running import running_totals
from rowcast.storage import checkpoint_dataframe

MAX_LOCAL_VALUES = 50_000
# Up to this cardinality, scanning a frequency-ordered array literal is faster than a join.
MAX_INLINE_VALUES = 256
SCHEMA = "column_name string, category string, category_code int, n_rows bigint"


class Dictionary(ABC):
    """Value-to-code mappings for categorical columns. ``sizes`` holds per-column cardinality."""

    def __init__(self, sizes: Mapping[str, int], max_value_bytes: int):
        self.sizes = sizes
        self._longest = max_value_bytes

    @property
    @abstractmethod
    def table(self) -> DataFrame:
        """One row per value, with the columns of ``SCHEMA``."""

    @abstractmethod
    def values(self) -> Mapping[str, list[str]]:
        """Return each column's values in code order. Only supported by local dictionaries."""

    def entries(self, column: str) -> DataFrame:
        """Return the rows of ``table`` for one column."""
        return self.table.filter(f"column_name = {text_sql(column)}")

    def encode(self, rows: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Encode each column into its output column. Null and unknown values map to null."""
        for column, output_col in output_cols.items():
            lookup_df = self.entries(column).selectExpr(
                "category AS _key", f"category_code AS {quoted(output_col)}"
            )
            rows = self._look_up(rows, f"string({quoted(column)})", lookup_df, column)
        return rows

    def decode(self, rows: DataFrame, code: str, column: str) -> DataFrame:
        """Decode the ``code`` column into ``column`` as strings. Unknown codes map to null."""
        lookup_df = self.entries(column).selectExpr(
            "category_code AS _key", f"category AS {quoted(column)}"
        )
        return self._look_up(rows, f"int({quoted(code)})", lookup_df, column)

    def _look_up(
        self, rows: DataFrame, key: str, lookup_df: DataFrame, column: str
    ) -> DataFrame:
        return attach(
            rows.selectExpr("*", f"{key} AS _key"),
            lookup_df,
            ["_key"],
            n_keys=self.sizes[column],
            row_bytes=self._longest,
        ).drop("_key")


class DistributedDictionary(Dictionary):
    """A dictionary of any cardinality, backed by a checkpointed DataFrame."""

    def __init__(self, counts_df: DataFrame, columns: Sequence[str]):
        order_by = [desc("n_rows"), asc("category")]
        ranked = running_totals(counts_df, ["column_name"], order_by, {"place": lit(1)})
        self._table = checkpoint_dataframe(
            ranked.selectExpr(
                "column_name", "category", "int(place - 1) category_code", "n_rows"
            )
        )
        column_stats = (
            self._table.groupBy("column_name")
            .agg(
                count("*").alias("size"),
                F.max(octet_length("category")).alias("longest"),
            )
            .collect()
        )
        sizes = dict.fromkeys(columns, 0) | {
            row.column_name: row.size for row in column_stats
        }
        super().__init__(sizes, max((row.longest for row in column_stats), default=0))

    @property
    def table(self) -> DataFrame:
        return self._table

    def values(self) -> Mapping[str, list[str]]:
        raise ValueError(f"too many values to collect: {self.sizes}")


class LocalDictionary(Dictionary):
    """A dictionary held in driver memory, built from ``{column: {value: row_count}}``."""

    def __init__(self, spark: SparkSession, counts: Mapping[str, Mapping[str, int]]):
        self._spark = spark
        self._counts = counts
        self._values = {
            column: sorted(sorted(freqs), key=freqs.get, reverse=True)
            for column, freqs in counts.items()
        }
        super().__init__(
            {column: len(freqs) for column, freqs in counts.items()},
            max(
                (len(value.encode()) for freqs in counts.values() for value in freqs),
                default=0,
            ),
        )

    @cached_property
    def table(self) -> DataFrame:
        entries = [
            (column, value, code, self._counts[column][value])
            for column, values in self._values.items()
            for code, value in enumerate(values)
        ]
        return create_local_dataframe(self._spark, entries, SCHEMA)

    def values(self) -> Mapping[str, list[str]]:
        return self._values

    def encode(self, rows: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        if not all(
            0 < self.sizes[column] <= MAX_INLINE_VALUES for column in output_cols
        ):
            return super().encode(rows, output_cols)
        code_exprs = []
        for column, output_col in output_cols.items():
            literals = ", ".join(map(text_sql, self._values[column]))
            position_expr = (
                f"array_position(array({literals}), string({quoted(column)}))"
            )
            code_exprs.append(
                f"int(nullif({position_expr}, 0)) - 1 AS {quoted(output_col)}"
            )
        return rows.selectExpr("*", *code_exprs)


def fit_dictionary(rows: DataFrame, columns: Sequence[str]) -> Dictionary:
    """Build a dictionary by counting the non-null values of all ``columns`` in one scan."""
    if not columns:
        return LocalDictionary(rows.sparkSession, {})
    name_exprs = [
        f"if({quoted(name)} IS NULL, NULL, {text_sql(name)})" for name in columns
    ]
    value_exprs = [f"string({quoted(name)})" for name in columns]
    counts_df = (
        rows.groupingSets([[quoted(name)] for name in columns], *map(quoted, columns))
        .agg(expr("count(*) AS _n_rows"))
        .selectExpr(
            f"coalesce({', '.join(name_exprs)}) AS column_name",
            f"coalesce({', '.join(value_exprs)}) AS category",
            "_n_rows AS n_rows",
        )
    )
    return dictionary_from_counts(counts_df.filter("category IS NOT NULL"), columns)


def dictionary_from_counts(counts_df: DataFrame, columns: Sequence[str]) -> Dictionary:
    """Build a dictionary from rows of ``column_name``, ``category`` and ``n_rows``.

    A previously stored dictionary table is also valid input.
    """
    local_counts = collect_if_small(counts_df, MAX_LOCAL_VALUES)
    if local_counts is None:
        return DistributedDictionary(counts_df, columns)
    counts: dict[str, dict[str, int]] = {name: {} for name in columns}
    for entry in local_counts.to_pylist():
        counts[entry["column_name"]][entry["category"]] = entry["n_rows"]
    return LocalDictionary(counts_df.sparkSession, counts)
