"""Common directory layout, trigger and checkpoint recovery logic for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """Base class for a streaming transformation with a ``foreachBatch`` sink.

    After a failure, Spark replays the unfinished batch with the same ID and rows. To be idempotent,
    ``store`` must build only on earlier batches and must commit through a ``BatchTable``.
    """

    output_mode = "append"
    # Set by jobs that keep every distinct row in state, which would exceed executor memory.
    has_large_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last committed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute'.

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with (
            _use_rocksdb_state_store(self.spark)
            if self.has_large_state
            else nullcontext()
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults to unset config keys; a query copies them at startup."""
    unset_keys = [
        key for key in DISK_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, DISK_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires 'update' mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to the same task, whereas aggregation
    combines them before the shuffle. A row is new if all its occurrences share one batch timestamp.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(stream_df.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
