"""Ingest CSV exports as they arrive, deduplicating records from redelivered files."""

from pyspark.sql import DataFrame, SparkSession

from rowcast.frames import cached
from rowcast.sources import landing
from rowcast.sources.tables import CHAPTER_VIEWS, EXPORT_FILES, Table
from rowcast.storage import make_run_path
from rowcast.streaming.job import StreamingJob, deduplicate_stream
from rowcast.streaming.tables import BatchTable


class ExportIngest(StreamingJob):
    """Append new valid CSV records to a typed table and quarantine invalid ones.

    The input is a stream of landing area records, filtered to the folder matching the table name.
    """

    output_mode = "update"
    has_large_state = True

    def __init__(self, spark: SparkSession, folder: str, table: Table = CHAPTER_VIEWS):
        super().__init__(spark, folder)
        self._table = table
        self.records = BatchTable(spark, f"{folder}/records", table.schema)
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", landing.QUARANTINE_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = landing.parse_records(
            landing.filter_csv_files(stream_df, self._table.name), self._table
        )
        # Deduplicate valid records by their values alone, and invalid ones by their provenance.
        provenance_exprs = [
            f"if(problem IS NULL, NULL, {name}) AS {name}"
            for name in landing.PROVENANCE_COLUMNS
        ]
        return deduplicate_stream(
            parsed_df.selectExpr(*provenance_exprs, "problem", *self._table.columns)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_df:
            self.records.commit(batch_id, landing.accepted(parsed_df).drop("file_name"))
            self.quarantine.commit(batch_id, landing.quarantined(parsed_df))

    def result(self) -> DataFrame:
        return self.records.read()


def stream_chapter_views_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest subscriber exports as a stream and return the deduplicated valid records."""
    job = ExportIngest(spark, make_run_path(spark, "ingest"))
    return job.catch_up(
        landing.split_into_records(EXPORT_FILES.read_stream(spark, data_dir))
    )
