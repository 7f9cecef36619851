"""Feature drift monitoring for the subscriber models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rowcast.functions.values import all_present, month_start
from rowcast.operators.statistics.drift import compute_historical_drift
from rowcast.operators.statistics.profiling import count_valid_rows
from rowcast.plans.subscribers.examples import (
    FEATURES,
    VIEWS,
    is_valid_observation,
    fill_missing_counts,
)
from rowcast.sources.tables import CHAPTER_VIEWS

MONITORED_FEATURES = replace(FEATURES, numeric=(*FEATURES.numeric, VIEWS))


class FeatureDrift:
    """Measure each month's feature and label drift against all earlier months.

    Uses all valid observations with a date, including cancelled subscribers and duplicate rows.
    """

    def __init__(self, observations: DataFrame):
        self._all = fill_missing_counts(observations)
        self._is_kept = is_valid_observation() & all_present("observation_date")
        valid_df = self._all.filter(self._is_kept)
        drift_df = compute_historical_drift(
            valid_df, month_start("observation_date"), MONITORED_FEATURES
        )
        self.monthly = drift_df.withColumnsRenamed(
            {"period": "month_start", "period_rows": "month_rows"}
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "row_counts": count_valid_rows(self._all, self._is_kept),
            "drift": self.monthly.orderBy("month_start", "drift", ascending=False),
        }


def subscriber_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift by month and feature to help decide when to retrain."""
    return FeatureDrift(CHAPTER_VIEWS.read(spark, data_dir)).monthly
