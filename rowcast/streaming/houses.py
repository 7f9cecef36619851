"""Update monthly price correlations from a stream of house sales."""

from pyspark.sql import DataFrame, SparkSession

from rowcast.functions.values import month_start
from rowcast.operators.statistics.correlation import target_correlations
from rowcast.plans.houses.examples import LABEL
from rowcast.plans.houses.screening import CANDIDATE_FEATURES
from rowcast.sources.tables import HOUSES
from rowcast.storage import make_run_path
from rowcast.streaming.job import StreamingJob
from rowcast.streaming.tables import BatchTable

SCHEMA = "month_start date, feature string, n_rows bigint, correlation double"


class MonthlyPriceCorrelations(StreamingJob):
    """Publish monthly correlations between price and each candidate feature after every batch.

    The state holds one row of running moments per month, so late-arriving sales can update their
    month at any time. Missing values are treated as 0, as in feature screening.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.published = BatchTable(spark, f"{folder}/correlations", SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.filter("sale_date IS NOT NULL")
        monthly_df = dated_df.withColumn("month_start", month_start("sale_date"))
        return target_correlations(
            monthly_df, LABEL, CANDIDATE_FEATURES, by=["month_start"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.published.commit(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.published.latest()


def stream_house_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales into monthly price correlations to track drift in feature importance."""
    job = MonthlyPriceCorrelations(spark, make_run_path(spark, "correlations"))
    return job.catch_up(HOUSES.read_stream(spark, data_dir))
