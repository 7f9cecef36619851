"""Update the viewing forecast and inactivity baseline from a stream of observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rowcast.functions.values import month_start
from rowcast.operators.metrics import (
    CONFUSION_CELLS,
    CONFUSION_SCHEMA,
    confusion_counts,
)
from rowcast.operators.regression.linear import LinearProblem
from rowcast.operators.statistics.moments import Summary, aggregate_cell_sums
from rowcast.plans.subscribers.engagement import RIDGE
from rowcast.plans.subscribers.examples import FEATURES, VIEWS, prepare_observations
from rowcast.plans.subscribers.inactivity import add_baseline_predictions
from rowcast.sources.tables import CHAPTER_VIEWS
from rowcast.storage import make_run_path
from rowcast.streaming.job import StreamingJob, deduplicate_stream
from rowcast.streaming.tables import BatchTable


class EngagementRefit(StreamingJob):
    """After each batch, refit the ridge regression of views on all observations and publish it.

    The state holds sums per combination of categorical values, not raw rows. They are keyed by raw
    value, not encoded index, so a new or newly frequent value can change the encoding without a
    rescan.
    """

    output_mode = "complete"
    SCHEMA = "term string, estimate double, n_rows bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.models = BatchTable(spark, f"{folder}/models", self.SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        prepared_df = prepare_observations(stream_df)
        return aggregate_cell_sums(
            prepared_df, [*FEATURES.numeric, VIEWS], FEATURES.categorical
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        model = LinearProblem(Summary.from_cells(batch_df, FEATURES)).fit(RIDGE)
        coefficients_df = model.coefficient_table().selectExpr(
            "*", f"{model.n_rows}L AS n_rows"
        )
        self.models.commit(batch_id, coefficients_df.coalesce(1))

    def result(self) -> DataFrame:
        return self.models.latest()


class InactivityMonitor(StreamingJob):
    """Publish the inactivity baseline's confusion matrix and accuracy by month and billing period.

    The baseline predicts that inactive subscribers stay inactive. Observations are deduplicated,
    and each batch's counts are added to the previous totals.
    """

    output_mode = "update"
    has_large_state = True
    GROUP = ("month_start", "rebill_period_in_months")
    SCHEMA = f"month_start date, rebill_period_in_months int, {CONFUSION_SCHEMA}, accuracy double"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.published = BatchTable(spark, f"{folder}/counts", self.SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.filter("observation_date IS NOT NULL")
        scored_df = add_baseline_predictions(dated_df).withColumn(
            "month_start", month_start("observation_date")
        )
        return deduplicate_stream(
            scored_df.select("obs_id", *self.GROUP, "label", "prediction")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            self.published.previous(batch_id)
            .drop("accuracy")
            .unionByName(confusion_counts(batch_df, *self.GROUP))
            .groupBy(*self.GROUP)
            .agg(*[F.sum(name).alias(name) for name in CONFUSION_CELLS])
        )
        accuracy = expr(
            f"(true_positives + true_negatives) / ({' + '.join(CONFUSION_CELLS)})"
        )
        self.published.commit(batch_id, counts_df.withColumn("accuracy", accuracy))

    def result(self) -> DataFrame:
        return self.published.latest()


def stream_engagement_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream observations and return the latest coefficients of the viewing forecast."""
    job = EngagementRefit(spark, make_run_path(spark, "refit"))
    return job.catch_up(CHAPTER_VIEWS.read_stream(spark, data_dir))


def stream_inactivity_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream observations and return monthly confusion matrices for the inactivity baseline."""
    job = InactivityMonitor(spark, make_run_path(spark, "monitor"))
    return job.catch_up(CHAPTER_VIEWS.read_stream(spark, data_dir))
