"""Auditing, schema inference and loading for CSV exports in the landing area."""

from pyspark.sql import DataFrame, SparkSession

from rowcast.sources import landing
from rowcast.sources.tables import CHAPTER_VIEWS, EXPORT_FILES
from rowcast.storage import make_run_path


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files with an unusual header, inconsistent field counts, or empty or duplicate content."""
    return landing.audit_files(
        landing.filter_csv_files(EXPORT_FILES.read(spark, data_dir))
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each folder's schema. A count column inferred as a string indicates dirty data."""
    return landing.infer_schemas(
        landing.filter_csv_files(EXPORT_FILES.read(spark, data_dir))
    )


def chapter_views_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load subscriber exports into a typed table, quarantine bad records, and return the table.

    ``python -m rowcast load`` does the same for a folder on disk.
    """
    files = landing.filter_csv_files(
        EXPORT_FILES.read(spark, data_dir), CHAPTER_VIEWS.name
    )
    output_path = make_run_path(spark, "load")
    return landing.load_records(
        landing.split_into_records(files), CHAPTER_VIEWS, output_path
    )["accepted"]
