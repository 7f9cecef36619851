"""Readers for CSV exports on disk, with header handling and schema inference."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, monotonically_increasing_id, when

from rowcast.functions.values import quoted
from rowcast.sources.tables import Table
from rowcast.storage import checkpoint_dataframe

CSV_PATTERN = "*.csv"
NUMBER_TYPES = ("int", "bigint", "double")


def get_glob_filter(path: str) -> str:
    """Return a glob filter that matches ``*.csv`` or the basename of ``path``."""
    basename = path.rstrip("/").rpartition("/")[2]
    # Escape commas outside braces so they stay literal inside the brace group added below.
    basename = re.sub(r",(?![^{]*})", r"\\,", basename)
    return f"{{{CSV_PATTERN},{basename}}}"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Read a file, folder or glob into one DataFrame. Each file must have a header row.

    Reads all files matched directly by ``path``, or the ``*.csv`` files in a folder. ``pattern``
    overrides this filename filter. Each record must be on one line, which keeps large files
    splittable. Passing ``schema`` skips the schema inference scan.
    """
    return _build_csv_reader(spark, path, pattern).csv(
        path, schema=schema, inferSchema=schema is None
    )


def read_export(
    spark: SparkSession, table: Table, path: str, pattern: str | None = None
) -> DataFrame:
    """Read CSV exports as strings and conform them to the schema of ``table``."""
    return conform_to_schema(_build_csv_reader(spark, path, pattern).csv(path), table)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Rename and cast an export's columns to match the schema of ``table``.

    Name matching ignores case and punctuation, so ``NoOfReps`` matches ``no_of_reps``. Unknown
    columns are dropped. Missing columns are not added, so a job that needs one fails with an error
    naming it. Each value is cast from its string form, and invalid values, such as ``n/a`` in a
    count column, become null. Integer columns are widened as needed: 72.5 makes its column a double.
    If the table's surrogate key is missing, it is generated and the result is checkpointed so that
    task retries cannot assign different IDs.
    """
    name_lookup = {_normalize_column_name(name): name for name in table.columns}
    name_lookup.update(
        {_normalize_column_name(alias): name for alias, name in table.aliases.items()}
    )
    source_fields: dict[str, str] = {}
    for field in df.columns:
        name = name_lookup.get(_normalize_column_name(field))
        if name in source_fields:
            raise ValueError(
                f"both {source_fields[name]!r} and {field!r} stand for {name!r}"
            )
        if name:
            source_fields[name] = field
    if not source_fields:
        raise ValueError(f"none of the columns {df.columns} belongs to {table.name}")

    raw_columns = {
        name: F.col(quoted(field)).cast("string")
        for name, field in source_fields.items()
    }
    int_columns = {
        name: col for name, col in raw_columns.items() if table.columns[name] == "int"
    }
    target_types = {**table.columns, **_infer_numeric_types(df, int_columns)}
    columns = {
        name: col.try_cast(target_types[name]) for name, col in raw_columns.items()
    }
    needs_key = table.generated_key is not None and table.generated_key not in columns
    if needs_key:
        columns[table.generated_key] = monotonically_increasing_id()
    conformed_df = df.select(
        [columns[name].alias(name) for name in table.columns if name in columns]
    )
    return checkpoint_dataframe(conformed_df) if needs_key else conformed_df


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\W_]", "", name).lower()


def _build_csv_reader(
    spark: SparkSession, path: str, pattern: str | None
) -> DataFrameReader:
    return spark.read.options(
        header=True, escape='"', pathGlobFilter=pattern or get_glob_filter(path)
    )


def _infer_numeric_types(
    df: DataFrame, columns: Mapping[str, Column]
) -> dict[str, str]:
    """Infer the narrowest type that can hold all numeric values in each column."""

    def max_type_index(col: Column) -> Column:
        candidates = [
            when(col.try_cast(dtype).isNotNull(), i)
            for i, dtype in enumerate(NUMBER_TYPES)
        ]
        return F.max(coalesce(*candidates))

    type_indices = (
        df.agg(*map(max_type_index, columns.values())).first() if columns else ()
    )
    return {
        name: NUMBER_TYPES[index or 0] for name, index in zip(columns, type_indices)
    }
