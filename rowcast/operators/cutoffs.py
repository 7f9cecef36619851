"""Exact search for the threshold of each numeric feature that best splits a binary (0/1) label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from rowcast.operators.running import running_totals


def find_best_thresholds(
    df: DataFrame, feature_cols: Sequence[str], label_col: str = "label"
) -> DataFrame:
    """Return each feature's ``threshold`` with the highest Gini ``gain``; ties go to the lowest.

    Every distinct value except the largest is a candidate; values at or below the threshold go
    left. Nulls are ignored per feature, and constant features produce no row. The result also
    includes the row and positive counts on each side of the split.
    """
    histogram = (
        df.unpivot([label_col], list(feature_cols), "feature", "threshold")
        .filter("threshold IS NOT NULL")
        .groupBy("feature", "threshold")
        .agg(
            count("*").alias("n_rows"),
            count_if(col(label_col) == 1).alias("n_positive"),
        )
    )
    count_cols = {"left_rows": col("n_rows"), "left_positives": col("n_positive")}
    split_counts = running_totals(
        histogram, ["feature"], ["threshold"], count_cols
    ).selectExpr(
        "feature",
        "threshold",
        "left_rows",
        "left_positives",
        "left_rows_total - left_rows AS right_rows",
        "left_positives_total - left_positives AS right_positives",
    )
    # Express the gain as a single ratio of integers so that tied gains compare equal.
    imbalance = (
        "CAST(left_positives AS decimal(18, 0)) * right_rows"
        " - CAST(right_positives AS decimal(18, 0)) * left_rows"
    )
    gain = (
        f"2 * pow({imbalance}, 2) / (double(left_rows) * right_rows)"
        " / pow(left_rows + right_rows, 2)"
    )
    split_struct = "struct(threshold, gain, left_rows, left_positives, right_rows, right_positives)"
    return (
        split_counts.filter("right_rows > 0")
        .withColumn("gain", expr(gain))
        .groupBy("feature")
        .agg(expr(f"min_by({split_struct}, struct(-gain, threshold)) AS best"))
        .select("feature", "best.*")
    )
