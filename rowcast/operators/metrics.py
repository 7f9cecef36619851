"""Evaluation metrics over label and prediction columns, each computed in a single aggregation."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, when

from rowcast.frames import create_local_dataframe
from rowcast.functions.aggregates import r_squared, rmse
from rowcast.functions.values import all_finite, quoted


@dataclass(frozen=True)
class RegressionScores:
    """Regression metrics over ``n_rows`` rows. Undefined metrics are None."""

    n_rows: int
    r2: float | None = None
    rmse: float | None = None
    mean_prediction: float | None = None

    @property
    def merit(self) -> float:
        """The tuning objective to maximise: R squared, or 0 if it is undefined for every model."""
        return self.r2 or 0.0


def regression_metrics(
    scored_df: DataFrame,
    *group_cols: str,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``n_rows``, ``mean_label``, ``mean_prediction``, ``rmse`` and ``r2`` per group.

    Rows are excluded unless both the label and the prediction are finite.
    """
    # Mask with nulls: a filter would be pushed down, causing the prediction to be computed twice.
    is_valid = all_finite(label, prediction)
    masked = scored_df.select(
        *group_cols,
        when(is_valid, col(label)).alias("_y"),
        when(is_valid, col(prediction)).alias("_p"),
    )
    return masked.groupBy(*group_cols).agg(
        count("_y").alias("n_rows"),
        avg("_y").alias("mean_label"),
        avg("_p").alias("mean_prediction"),
        rmse("_y", "_p").alias("rmse"),
        r_squared("_y", "_p").alias("r2"),
    )


def confusion_matrix(
    scored_df: DataFrame,
    *group_cols: str,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Count rows per label and prediction. Combinations that never occur are omitted."""
    return scored_df.groupBy(*group_cols, label, prediction).agg(
        count("*").alias("n_rows")
    )


def accuracy(
    scored_df: DataFrame,
    *group_cols: str,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``n_rows`` and the fraction of predictions that equal the label, per group."""
    return scored_df.groupBy(*group_cols).agg(
        expr("count(*) AS n_rows"),
        expr(f"avg(double({quoted(label)} <=> {quoted(prediction)})) AS accuracy"),
    )


# The (label, prediction) pair for each cell of a binary confusion matrix.
CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}
CONFUSION_SCHEMA = ", ".join(f"{name} bigint" for name in CONFUSION_CELLS)


def confusion_counts(
    scored_df: DataFrame,
    *group_cols: str,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Count the four ``CONFUSION_CELLS`` per group, as columns. Labels are 0/1; 1 is positive."""
    y_true, y_pred = quoted(label), quoted(prediction)
    return scored_df.groupBy(*group_cols).agg(
        *[
            expr(f"count_if({y_true} = {actual} AND {y_pred} = {predicted}) AS {name}")
            for name, (actual, predicted) in CONFUSION_CELLS.items()
        ]
    )


@dataclass(frozen=True)
class ConfusionScores:
    """Binary confusion matrix counts and metrics. A rate is None if its denominator is 0."""

    true_positives: int
    false_positives: int
    false_negatives: int
    true_negatives: int

    @classmethod
    def of(
        cls, scored_df: DataFrame, label: str = "label", prediction: str = "prediction"
    ) -> Self:
        return cls(
            *confusion_counts(scored_df, label=label, prediction=prediction).first()
        )

    @property
    def positives(self) -> int:
        return self.true_positives + self.false_negatives

    @property
    def negatives(self) -> int:
        return self.false_positives + self.true_negatives

    @property
    def n_rows(self) -> int:
        return self.positives + self.negatives

    @property
    def accuracy(self) -> float | None:
        return _share(self.true_positives + self.true_negatives, self.n_rows)

    @property
    def recall(self) -> float | None:
        return _share(self.true_positives, self.positives)

    @property
    def false_positive_rate(self) -> float | None:
        return _share(self.false_positives, self.negatives)

    @property
    def precision(self) -> float | None:
        return _share(self.true_positives, self.true_positives + self.false_positives)

    @property
    def r2(self) -> float | None:
        """R squared of the 0/1 predictions, which ranks models in the same order as accuracy."""
        n_errors = self.false_positives + self.false_negatives
        unexplained_ratio = _share(
            n_errors * self.n_rows, self.positives * self.negatives
        )
        return None if unexplained_ratio is None else 1 - unexplained_ratio

    @property
    def merit(self) -> float:
        """The tuning objective to maximise: accuracy. Unlike R squared, it handles one class."""
        return self.accuracy or 0.0

    @property
    def cells(self) -> tuple[int, int, int, int]:
        return (
            self.true_positives,
            self.false_positives,
            self.false_negatives,
            self.true_negatives,
        )

    def rates_by_label(self, spark: SparkSession) -> DataFrame:
        """Return the counts and rates for each label, treating that label as the positive class."""
        scores_by_label = {0: ConfusionScores(*reversed(self.cells)), 1: self}
        rows = [
            (label, *s.cells, s.recall, s.false_positive_rate, s.precision, s.accuracy)
            for label, s in scores_by_label.items()
        ]
        return create_local_dataframe(
            spark,
            rows,
            f"label int, {CONFUSION_SCHEMA}, true_positive_rate double, "
            "false_positive_rate double, precision_rate double, accuracy double",
        )


def _share(numerator: int, denominator: int) -> float | None:
    return numerator / denominator if denominator else None


def threshold_curve(
    scored_df: DataFrame, label: str = "label", probability: str = "probability"
) -> DataFrame:
    """Count true and false positives at every threshold from 1 to 99 percent.

    Each row is binned once, by the highest threshold that its probability exceeds. The curve is
    the cumulative sum of that histogram, which has at most 100 bins.
    """
    y = quoted(label)
    bin_expr = expr(
        f"int(least(greatest(ceil({quoted(probability)} * 100) - 1, 0), 99))"
    )
    histogram = (
        scored_df.groupBy(bin_expr.alias("percent"))
        .agg(
            expr(f"count_if({y} = 1) AS positives"),
            expr(f"count_if({y} = 0) AS negatives"),
        )
        .collect()
    )

    def count_at_threshold(percent: int) -> tuple[int, int]:
        bins = [row for row in histogram if row.percent >= percent]
        return sum(row.positives for row in bins), sum(row.negatives for row in bins)

    return create_local_dataframe(
        scored_df.sparkSession,
        [
            (pct, *count_at_threshold(0), *count_at_threshold(pct))
            for pct in range(1, 100)
        ],
        "threshold_percent int, positives bigint, negatives bigint, "
        "true_positives bigint, false_positives bigint",
    )
