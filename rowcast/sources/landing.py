"""Validate and load landing area files line by line.

A *files* DataFrame has ``file_name``, ``folder`` and ``file_text``. Empty lines are skipped; a
file's first line is its header, and each remaining line is a record. A *records* DataFrame has
``file_name``, ``folder``, ``record_no`` (the position within the file) and ``raw_line``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_and, col, count, explode, get, size

from rowcast.frames import cached
from rowcast.functions import csv_text
from rowcast.functions.csv_text import split_fields, split_lines, try_cast_field
from rowcast.operators.lookups import attach
from rowcast.sources.tables import Table
from rowcast.storage import checkpoint_dataframe, materialize_to_parquet

LINES_PER_PIECE = 4_096
PROVENANCE_COLUMNS = ("file_name", "record_no", "raw_line")
QUARANTINE_SCHEMA = "file_name string, record_no int, raw_line string, problem string"


def filter_csv_files(files: DataFrame, folder: str | None = None) -> DataFrame:
    """Keep ``*.csv`` files, optionally from one folder. Partial uploads have other extensions."""
    csv_df = files.filter(col("file_name").endswith(".csv"))
    return csv_df if folder is None else csv_df.filter(col("folder") == folder)


def split_into_records(files: DataFrame) -> DataFrame:
    """Split files into records, numbered from 1. Supports streaming DataFrames.

    Each file is read once and repartitioned in chunks, so large files are processed in parallel.
    """
    return _split_into_lines(files).filter("record_no > 0")


def parse_records(records_df: DataFrame, table: Table) -> DataFrame:
    """Parse records into the schema of ``table`` by position. Supports streaming DataFrames.

    The result has the table's columns and those of ``QUARANTINE_SCHEMA``. ``problem`` is null if
    the record has the expected field count and each field is empty or casts to its column's type.
    """
    typed_columns = [
        try_cast_field(F.expr(f"get(fields, {position})"), type_name).alias(name)
        for position, (name, type_name) in enumerate(table.columns.items())
    ]
    n_cols = len(table.columns)
    checks = [
        f"WHEN size(fields) != {n_cols} THEN size(fields) || ' fields instead of {n_cols}'"
    ] + [
        f"WHEN {name} IS NULL AND fields[{position}] != '' THEN '{name} is no valid {type_name}'"
        for position, (name, type_name) in enumerate(table.columns.items())
    ]
    return (
        _parse_fields(records_df)
        .select("*", *typed_columns)
        .selectExpr(
            *PROVENANCE_COLUMNS,
            f"CASE {' '.join(checks)} END AS problem",
            *table.columns,
        )
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_records``, with their ``file_name``."""
    return parsed_df.filter("problem IS NULL").drop("record_no", "raw_line", "problem")


def quarantined(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid records from ``parse_records``, with their source, raw text and error."""
    return parsed_df.filter("problem IS NOT NULL").select(
        *PROVENANCE_COLUMNS, "problem"
    )


def load_records(
    records_df: DataFrame, table: Table, output: str
) -> dict[str, DataFrame]:
    """Parse once and write the ``accepted`` and ``quarantined`` Parquet tables under ``output``.

    Every record goes to exactly one table. Returns both tables, read back from Parquet.
    """
    with cached(parse_records(records_df, table)) as parsed_df:
        return {
            "accepted": materialize_to_parquet(
                accepted(parsed_df), f"{output}/accepted"
            ),
            "quarantined": materialize_to_parquet(
                quarantined(parsed_df), f"{output}/quarantined"
            ),
        }


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer each folder's schema and count the empty and non-empty values in each column.

    Column names come from the folder's first file that has a header. Records with a different
    field count are ignored. Each column gets the narrowest type that fits all of its values.
    """
    header = F.expr("if(record_no = 0, struct(file_name, field), NULL) AS header")
    # Group each header field separately so that one scan yields both column names and statistics.
    field_stats_df = (
        _parse_fields(_split_into_lines(files))
        .selectExpr(
            "*", "size(fields) AS width", "posexplode(fields) AS (position, field)"
        )
        .groupBy("folder", "width", "position", header)
        .agg(
            bit_and(csv_text.compatible_type_mask(col("field"))).alias("types"),
            F.expr("count_if(field = '') AS null_count"),
            F.expr("count_if(field != '') AS value_count"),
        )
    )
    profile_aggs = [
        F.expr(f"max({name}) FILTER (WHERE header IS NULL) AS {name}")
        for name in ("types", "null_count", "value_count")
    ]
    return (
        field_stats_df.groupBy("folder", "width", "position")
        .agg(F.min("header").alias("header"), *profile_aggs)
        .withColumn(
            "first_file", F.expr("min(header.file_name) OVER (PARTITION BY folder)")
        )
        .filter("header.file_name = first_file")
        .select(
            "folder",
            F.expr("position + 1 AS ordinal"),
            F.expr("header.field AS column_name"),
            csv_text.narrowest_type(col("types")).alias("inferred_type"),
            F.expr("nvl(null_count, 0) AS null_count"),
            F.expr("nvl(value_count, 0) AS value_count"),
        )
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Check files for ragged records, mismatched headers and duplicate content before loading.

    ``n_ragged`` is how many of a file's ``n_records`` differ from its header in field count.
    ``header_ok`` is true if that header is the most common one in the folder. For a duplicate file
    with records, ``copy_of`` names the folder's first file with the same content.

    File contents are read once and compared by SHA-256 digest to avoid shuffling them.
    """

    def is_ragged(line: Column) -> Column:
        return csv_text.field_count(line) != col("width")

    file_stats_df = checkpoint_dataframe(
        files.withColumn("lines", _prevent_inlining(split_lines("file_text")))
        .withColumn("header", get("lines", 0))
        .withColumn("width", _prevent_inlining(csv_text.field_count(col("header"))))
        .select(
            "file_name",
            "folder",
            "header",
            F.expr("greatest(size(lines) - 1, 0L) AS n_records"),
            size(F.filter("lines", is_ragged)).cast("bigint").alias("n_ragged"),
            F.expr("sha2(file_text, 256) AS digest"),
        )
    )
    return _add_header_and_duplicate_info(file_stats_df).selectExpr(
        "file_name",
        "folder",
        "n_records",
        "n_ragged",
        "nvl(header = usual_header, false) AS header_ok",
        "nullif(original, file_name) AS copy_of",
    )


def _add_header_and_duplicate_info(file_stats_df: DataFrame) -> DataFrame:
    """Add ``usual_header`` (most common per folder) and ``original`` (first of duplicate files)."""
    common_headers_df = (
        file_stats_df.filter("header IS NOT NULL")
        .groupBy("folder", "header")
        .count()
        .groupBy("folder")
        .agg(F.expr("min(struct(-count, header)).header AS usual_header"))
    )
    originals_df = (
        file_stats_df.filter("n_records > 0")
        .groupBy("folder", "digest")
        .agg(F.min("file_name").alias("original"), count("*").alias("n_files"))
        .filter("n_files > 1")
        .drop("n_files")
    )
    n_files, n_folders, row_bytes = file_stats_df.selectExpr(
        "count(*)",
        "count(DISTINCT folder)",
        "nvl(max(octet_length(concat_ws('', file_name, folder, header, digest))), 0)",
    ).first()
    join_lookup = partial(attach, row_bytes=row_bytes)
    joined_df = join_lookup(
        file_stats_df, originals_df, ["folder", "digest"], n_keys=n_files // 2
    )
    return join_lookup(joined_df, common_headers_df, ["folder"], n_keys=n_folders)


def _split_into_lines(files: DataFrame) -> DataFrame:
    """Split files like ``split_into_records``, but keep each header as record 0."""
    chunks_expr = (
        f"transform(sequence(0, size(lines), {LINES_PER_PIECE}),"
        f" first -> struct(first AS first, slice(lines, first + 1, {LINES_PER_PIECE}) AS piece))"
    )
    return (
        files.withColumn("lines", _prevent_inlining(split_lines("file_text")))
        .selectExpr("file_name", "folder", f"inline({chunks_expr})")
        .repartition("file_name", "first")
        .selectExpr(
            "file_name", "folder", "first", "posexplode(piece) AS (place, raw_line)"
        )
        .selectExpr("file_name", "folder", "first + place AS record_no", "raw_line")
    )


def _parse_fields(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn(
        "fields", _prevent_inlining(split_fields(col("raw_line")))
    )


def _prevent_inlining(expr: Column) -> Column:
    """Prevent the optimiser from inlining an expensive expression at every reference to it."""
    return explode(array(expr))
