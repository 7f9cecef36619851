"""Exact feature distribution drift between each period and all earlier periods combined.

A single scan counts rows per cell, an observed combination of period, feature and value. All later
steps use these sparse counts, so periods are never cross joined with values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rowcast.functions.values import quoted, text_sql
from rowcast.operators.features.encoding import Features
from rowcast.operators.lookups import attach
from rowcast.operators.running import running_totals
from rowcast.storage import stored

_VALUE_COLUMNS = ("feature", "number", "category")
_COMPARISON_COLUMNS = ("period", "feature", "period_rows", "past_rows")


def compute_historical_drift(
    df: DataFrame, period: Column, features: Features
) -> DataFrame:
    """Compute drift per ``feature`` and ``period`` against all earlier periods, skipping the first.

    ``period_rows`` and ``past_rows`` are the two sample sizes. ``drift``, from 0 to 1, is the
    Kolmogorov-Smirnov distance for numeric features and the total variation distance for
    categorical features. Categorical features also report ``unseen_rows``, the number of rows with
    a previously unseen value. Periods and values must not be null.
    """
    counts_df = stored(_count_values_by_period(df, period, features), "cells")
    periods_df = stored(
        _summarise_periods(counts_df, (*features.numeric, *features.categorical)[0]),
        "periods",
    )
    n_periods = periods_df.count()
    cumulative_count = F.sum("n").over(
        Window.partitionBy(*_VALUE_COLUMNS).orderBy("period")
    )
    counts_df = counts_df.withColumn("n_past", cumulative_count - col("n"))
    counts_df = attach(
        counts_df, periods_df, ["period"], n_keys=n_periods, row_bytes=32
    )
    numeric_drift_df = _ks_distances(counts_df.filter("number IS NOT NULL"), n_periods)
    categorical_drift_df = _total_variation_distances(
        counts_df.filter("category IS NOT NULL")
    )
    return numeric_drift_df.unionByName(categorical_drift_df, allowMissingColumns=True)


def _count_values_by_period(
    df: DataFrame, period: Column, features: Features
) -> DataFrame:
    feature_exprs = [
        f"{text_sql(name)}, double({quoted(name)}), string(NULL)"
        for name in features.numeric
    ] + [
        f"{text_sql(name)}, double(NULL), string({quoted(name)})"
        for name in features.categorical
    ]
    unpivot_expr = expr(
        f"stack({len(feature_exprs)}, {', '.join(feature_exprs)})"
    ).alias(*_VALUE_COLUMNS)
    grouped = df.select(period.alias("period"), unpivot_expr).groupBy(
        "period", *_VALUE_COLUMNS
    )
    return grouped.agg(count("*").alias("n"))


def _summarise_periods(counts_df: DataFrame, reference_feature: str) -> DataFrame:
    """Return each ``period`` with its 0-based index ``place``, ``period_rows`` and ``past_rows``."""
    feature_counts_df = counts_df.filter(col("feature") == reference_feature)
    period_counts_df = feature_counts_df.groupBy("period").agg(
        F.sum("n").alias("period_rows")
    )
    increments = {"place": lit(1), "rows_so_far": col("period_rows")}
    return running_totals(period_counts_df, [], ["period"], increments).selectExpr(
        "period",
        "place - 1 AS place",
        "period_rows",
        "rows_so_far - period_rows AS past_rows",
    )


def _total_variation_distances(counts_df: DataFrame) -> DataFrame:
    """Compute total variation distances by summing the increases in relative frequency.

    Increases and decreases have the same total, so only the increases are needed.
    """
    has_increased = "n / period_rows > n_past / past_rows"
    distance_sql = f"sum(if({has_increased}, n, 0)) / period_rows - sum(if({has_increased}, n_past, 0)) / past_rows"
    grouped = counts_df.filter("past_rows > 0").groupBy(*_COMPARISON_COLUMNS)
    return grouped.agg(
        expr(f"{distance_sql} AS drift"),
        expr("sum(if(n_past = 0, n, 0)) AS unseen_rows"),
    )


def _ks_distances(counts_df: DataFrame, n_periods: int) -> DataFrame:
    """Compute Kolmogorov-Smirnov distances between each period and its history.

    The largest difference between the empirical CDFs is at or just below a value in the period.

    History is split into dyadic intervals: at level l, periods form blocks of size 2^l. Whenever a
    period is in the second half of a block, the first half belongs to its history. Each cell thus
    takes part in one running sum per level. Level 0 covers the cell's own period.
    """
    max_level = max(n_periods - 1, 0).bit_length()
    levels_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, {max_level})) AS level"
    ).selectExpr(
        "*",
        "shiftright(place, level) AS block",
        "bit_get(2 * place, level) = 1 AS is_later",
    )
    increments = {"reached": expr("if(is_later, 0, n)")}
    cumulative_df = running_totals(
        levels_df, ["feature", "level", "block"], ["number", "place"], increments
    )
    cdf_diff_at_value = "abs(own / period_rows - past / past_rows)"
    cdf_diff_below_value = "abs((own - n) / period_rows - (past - n_past) / past_rows)"
    return (
        cumulative_df.filter("past_rows > 0 AND (is_later OR level = 0)")
        .groupBy(*_COMPARISON_COLUMNS, "number", "n", "n_past")
        .agg(
            expr("sum(if(is_later, 0, reached)) AS own"),
            expr("sum(if(is_later, reached, 0)) AS past"),
        )
        .groupBy(*_COMPARISON_COLUMNS)
        .agg(
            expr(f"max(greatest({cdf_diff_at_value}, {cdf_diff_below_value})) AS drift")
        )
    )
