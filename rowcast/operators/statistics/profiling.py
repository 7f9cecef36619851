"""Column profiling statistics, each computed in a single scan."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    map_from_arrays,
    percentile_approx,
    posexplode,
)

from rowcast.frames import create_local_dataframe
from rowcast.functions.aggregates import bounded_mean_sql, exact_variance_sql
from rowcast.functions.values import all_finite, all_present, array_literal, quoted
from rowcast.functions.vectors import assemble_vector
from rowcast.storage import checkpoint_dataframe


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max of each column's finite values.

    Unlike ``DataFrame.describe``, returns one row per column and numbers instead of strings.
    """
    stats_df = (
        df.select(posexplode(assemble_vector(columns)).alias("position", "x"))
        .filter(all_finite("x"))
        .groupBy("position")
        .agg(
            count("x"),
            expr(bounded_mean_sql("x")),
            expr(exact_variance_sql("x", "stddev_samp")),
            F.min("x"),
            F.max("x"),
        )
    )
    stats_by_position = {position: stats for position, *stats in stats_df.collect()}
    empty_stats = (0, None, None, None, None)
    return create_local_dataframe(
        df.sparkSession,
        [
            (name, *stats_by_position.get(position, empty_stats))
            for position, name in enumerate(columns)
        ],
        "column_name string, n_values bigint, mean_value double, std_dev double, "
        "min_value double, max_value double",
    )


def count_valid_rows(df: DataFrame, is_valid: Column) -> DataFrame:
    """Return one row of total (``n_rows``), valid (``n_used``) and invalid (``n_skipped``) counts."""
    counts_df = df.agg(count("*").alias("n_rows"), count_if(is_valid).alias("n_used"))
    return counts_df.selectExpr("*", "n_rows - n_used AS n_skipped")


def count_invalid_values(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Count validation failures for each column in ``checks``.

    Of ``n_rows`` total rows, ``n_bad`` fail that column's check and ``n_unusable`` fail any check.
    """
    n_rows = count("*")
    counts_df = df.agg(
        n_rows.alias("n_rows"),
        array(*[n_rows - count_if(check) for check in checks.values()]).alias(
            "per_column"
        ),
        (n_rows - count_if(reduce(and_, checks.values()))).alias("n_unusable"),
    )
    return _explode_column_stats(counts_df, list(checks)).selectExpr(
        "column_name", "n_rows", "value AS n_bad", "n_unusable"
    )


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quantiles of the finite values per group.

    ``probabilities`` maps output column names to quantile probabilities. Each estimate is a value
    from the group with a relative rank error of at most ``rank_error``. Uses mergeable sketches,
    so no group is sorted or shuffled into a single task.
    """
    estimates = percentile_approx(
        column, list(probabilities.values()), round(1 / rank_error)
    )
    return (
        df.filter(all_finite(column))
        .groupBy(*by)
        .agg(count("*").alias("n_rows"), estimates.alias("estimates"))
        .selectExpr(
            *by,
            "n_rows",
            *[f"estimates[{i}] AS {name}" for i, name in enumerate(probabilities)],
        )
    )


def bin_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int, rank_error: float = 0.00025
) -> DataFrame:
    """Estimate the inner edges of ``n_bins`` equal-frequency bins per column, ignoring nulls.

    Returns ``column_name``, ``edge_no`` (1-based), ``edge_value`` and ``n_values``.
    """
    probabilities_sql = ", ".join(f"{edge / n_bins}D" for edge in range(1, n_bins))
    quantile_exprs = [
        f"struct(percentile_approx({x}, array({probabilities_sql}), {round(1 / rank_error)}) AS edges, "
        f"count({x}) AS n_values)"
        for x in map(quoted, columns)
    ]
    quantiles_df = df.selectExpr(f"array({', '.join(quantile_exprs)}) AS per_column")
    return (
        _explode_column_stats(quantiles_df, columns)
        .selectExpr("column_name", "value.n_values", "posexplode(value.edges)")
        .selectExpr(
            "column_name", "pos + 1 AS edge_no", "col AS edge_value", "n_values"
        )
    )


def approx_distinct_counts(
    df: DataFrame, by: str, value_col: str, relative_error: float = 0.02
) -> DataFrame:
    """Estimate the distinct count of ``value_col`` per group and across all groups.

    Rows with a null group key or value are excluded. Returns ``by``, ``n_rows``,
    ``approx_members`` and ``approx_all_members``. ``relative_error`` is the standard error of the
    HyperLogLog++ sketches, which are unaffected by duplicates and row order.
    """
    counts_df = checkpoint_dataframe(
        df.filter(all_present(by, value_col))
        .rollup(by)
        .agg(
            count("*").alias("n_rows"),
            approx_count_distinct(value_col, relative_error).alias("approx_members"),
        )
    )
    overall_count = counts_df.filter(isnull(by)).select("approx_members").scalar()
    return counts_df.filter(isnotnull(by)).withColumn(
        "approx_all_members", overall_count
    )


def _explode_column_stats(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode the ``per_column`` array into rows of ``column_name`` and ``value``."""
    stats_map = map_from_arrays(
        array_literal(list(columns), "array<string>"), "per_column"
    )
    return stats_df.select("*", explode(stats_map).alias("column_name", "value"))
