"""Descriptive reports on trial usage and conversion that complement the tree models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from rowcast.operators.cutoffs import find_best_thresholds
from rowcast.operators.statistics.profiling import bin_edges
from rowcast.operators.trees import MAX_BINS
from rowcast.plans.trials.examples import GROUP, USAGE_FEATURES, label_trials
from rowcast.sources.tables import FREE_TRIALS


def trial_conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversions and mean watch time by country group and billing period."""
    return (
        label_trials(FREE_TRIALS.read(spark, data_dir))
        .groupBy(GROUP, "rebill_period")
        .agg(
            count("*").alias("n_trials"),
            F.sum("label").alias("n_converted"),
            avg("label").alias("conversion_rate"),
            avg("seconds_watched").alias("mean_seconds"),
        )
    )


def trial_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact best split threshold per usage feature, which the trees only approximate."""
    thresholds = find_best_thresholds(
        label_trials(FREE_TRIALS.read(spark, data_dir)), USAGE_FEATURES
    )
    return thresholds.withColumnsRenamed(
        {"left_positives": "left_converted", "right_positives": "right_converted"}
    )


def trial_feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of 32 quantile bins per usage feature, matching the trees' bin count."""
    edges = bin_edges(FREE_TRIALS.read(spark, data_dir), USAGE_FEATURES, MAX_BINS)
    return edges.withColumnRenamed("column_name", "feature")
