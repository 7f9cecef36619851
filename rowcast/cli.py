"""Run jobs, analyses, loads and streams from the command line."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowcast.catalog import discover_analyses
from rowcast.plans.courses.audiences import Audiences
from rowcast.plans.courses.popularity import PopularCourses
from rowcast.plans.courses.recommendations import Recommender
from rowcast.plans.gym.repetitions import RepetitionModel
from rowcast.plans.gym.segments import Segmentation
from rowcast.plans.houses import pricing
from rowcast.plans.houses.examples import HoldoutEncoding, SaleSplit
from rowcast.plans.houses.screening import FeatureScreening
from rowcast.plans.subscribers.drift import FeatureDrift
from rowcast.plans.subscribers.engagement import EngagementForecast
from rowcast.plans.subscribers.inactivity import InactivityModel
from rowcast.plans.trials.conversion import ConversionModels
from rowcast.session import build_session
from rowcast.sources import folders, landing, tables
from rowcast.sources.csv_files import CSV_PATTERN, conform_to_schema, read_export
from rowcast.storage import materialize_to_parquet
from rowcast.streaming.courses import CourseProgress, RecommendationRefresh
from rowcast.streaming.gym import StreamingSegmentation
from rowcast.streaming.houses import MonthlyPriceCorrelations
from rowcast.streaming.ingest import ExportIngest
from rowcast.streaming.subscribers import EngagementRefit, InactivityMonitor
from rowcast.streaming.trials import TrialScoring

Reports = Mapping[str, DataFrame]

JOBS = {
    "gym-repetitions": (tables.GYM_COMPETITORS, RepetitionModel),
    "gym-segments": (tables.GYM_COMPETITORS, Segmentation),
    "house-screening": (tables.HOUSES, FeatureScreening),
    "house-split": (tables.HOUSES, SaleSplit),
    "house-encoding": (tables.HOUSES, HoldoutEncoding),
    "house-prices": (tables.HOUSES, pricing.PriceModel),
    "house-price-stages": (tables.HOUSES, pricing.PricePipeline),
    "engagement": (tables.CHAPTER_VIEWS, EngagementForecast),
    "inactivity": (tables.CHAPTER_VIEWS, InactivityModel),
    "subscriber-drift": (tables.CHAPTER_VIEWS, FeatureDrift),
    "trial-conversion": (tables.FREE_TRIALS, ConversionModels),
    "course-recommendations": (tables.COURSE_VIEWS, Recommender),
    "course-popularity": (tables.COURSE_VIEWS, PopularCourses),
    "course-audiences": (tables.COURSE_VIEWS, Audiences),
}
JOB_OPTIONS = ("exclude_cancelled", "rating_scale")
STREAMS = {
    "export-ingest": (tables.EXPORT_FILES, ExportIngest),
    "gym-segments": (tables.GYM_COMPETITORS, StreamingSegmentation),
    "price-correlations": (tables.HOUSES, MonthlyPriceCorrelations),
    "engagement-refit": (tables.CHAPTER_VIEWS, EngagementRefit),
    "inactivity-monitor": (tables.CHAPTER_VIEWS, InactivityMonitor),
    "trial-scoring": (tables.FREE_TRIALS, TrialScoring),
    "course-progress": (tables.COURSE_VIEWS, CourseProgress),
    "recommendation-refresh": (tables.COURSE_VIEWS, RecommendationRefresh),
}
TABLES = {
    table.name: table for table in tables.ALL_TABLES if table != tables.EXPORT_FILES
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its reports as Parquet under ``--output``, or print them if unset."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _print_catalog()
        return
    spark = build_session(master=options.master)
    for name, report in options.run(spark, options).items():
        print(name)
        if options.output:
            path = f"{options.output}/{name}"
            print(f"    {materialize_to_parquet(report, path).count()} rows in {path}")
        else:
            report.show(options.rows, truncate=60)


def run_job(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Fit a job's models on an export and return all of its reports."""
    table, job_class = JOBS[options.name]
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in JOB_OPTIONS
    }
    if unknown := job_kwargs.keys() - inspect.signature(job_class).parameters.keys():
        raise SystemExit(
            f"{options.name} has no option --{min(unknown).replace('_', '-')}"
        )
    return job_class(_read_input(spark, table, options), **job_kwargs).reports()


def run_analysis(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Run one analysis on a folder of Parquet tables."""
    return {options.name: discover_analyses()[options.name](spark, options.data_dir)}


def audit(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Audit the CSV files in a folder and infer their schemas."""
    files = folders.read_files(spark, options.input, options.pattern or CSV_PATTERN)
    return {
        "files": landing.audit_files(files),
        "columns": landing.infer_schemas(files),
    }


def load(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Load the CSV files in a folder into a typed table and quarantine invalid records."""
    records = folders.read_records(spark, options.input, options.pattern or CSV_PATTERN)
    return landing.load_records(records, TABLES[options.table], options.into)


def value_houses(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Predict house prices with a saved model, optionally training it on the input first."""
    houses = _read_input(spark, tables.HOUSES, options)
    if options.train:
        pricing.train_and_save(houses, options.model)
    return {"values": pricing.predict_prices(houses, options.model)}


def run_stream(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Start or resume a streaming job that processes files as they arrive in a folder."""
    table, job_class = STREAMS[options.name]
    job = job_class(spark, options.state)
    if options.train_on:
        if not isinstance(job, TrialScoring):
            raise SystemExit(f"{options.name} has no option --train-on")
        job.train(conform_to_schema(spark.read.parquet(options.train_on), table))
    batch_limits = options.files_per_batch, options.batch_bytes
    if isinstance(job, ExportIngest):
        stream = folders.read_records_stream(spark, f"{options.input}/*", *batch_limits)
    else:
        stream = table.watch(spark, options.input, *batch_limits)
    job.start(stream, options.interval).awaitTermination()
    return {"result": job.result()}


def _read_input(
    spark: SparkSession, table: tables.Table, options: argparse.Namespace
) -> DataFrame:
    if options.parquet:
        return conform_to_schema(spark.read.parquet(options.input), table)
    return read_export(spark, table, options.input, options.pattern)


def _print_catalog() -> None:
    sections = {
        "job": {name: job for name, (_, job) in JOBS.items()},
        "stream": {name: job for name, (_, job) in STREAMS.items()},
        "analysis": discover_analyses(),
    }
    for command, entries in sections.items():
        for name, entry in entries.items():
            print(f"{command} {name}\n    {inspect.getdoc(entry).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowcast", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Describe all jobs, streams and analyses.")

    def add_command(
        name: str, run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--output", help="new folder for the reports, as Parquet tables"
        )
        sub.add_argument(
            "--rows", type=int, default=200, help="rows to show of each report"
        )
        sub.add_argument("--master", help="Spark master, unless spark-submit gives one")
        return sub

    csv_input = argparse.ArgumentParser(add_help=False)
    csv_input.add_argument("--input", required=True, help="file, folder or glob")
    csv_input.add_argument(
        "--pattern", help="names of the files to read; in a folder, *.csv"
    )
    any_input = argparse.ArgumentParser(add_help=False, parents=[csv_input])
    any_input.add_argument(
        "--parquet", action="store_true", help="the input is Parquet, not CSV"
    )

    sub = add_command("job", run_job, any_input)
    sub.add_argument("name", choices=JOBS)
    job_args = sub.add_argument_group(
        "options of some jobs", argument_default=argparse.SUPPRESS
    )
    job_args.add_argument(
        "--exclude-cancelled", action="store_true", help="use active subscribers"
    )
    job_args.add_argument(
        "--rating-scale", type=float, help="rating of a fully watched course"
    )

    sub = add_command("analysis", run_analysis)
    sub.add_argument(
        "name", choices=discover_analyses(), metavar="name", help="see the list command"
    )
    sub.add_argument(
        "--data-dir", required=True, help="folder that holds <table>.parquet"
    )

    add_command("audit", audit, csv_input)

    sub = add_command("load", load, csv_input)
    sub.add_argument("table", choices=TABLES)
    sub.add_argument(
        "--into", required=True, help="new folder for the table and its quarantine"
    )

    sub = add_command("value-houses", value_houses, any_input)
    sub.add_argument("--model", required=True, help="folder of the saved model")
    sub.add_argument(
        "--train", action="store_true", help="first fit and save the model"
    )

    sub = add_command("stream", run_stream)
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--input", required=True, help="folder of Parquet files, or the landing area"
    )
    sub.add_argument(
        "--state", required=True, help="folder for the job's progress and tables"
    )
    sub.add_argument(
        "--interval", help="keep running, with a batch every so often: '1 minute'"
    )
    sub.add_argument(
        "--batch-bytes", type=int, default=tables.BATCH_BYTES, help="most per batch"
    )
    sub.add_argument("--files-per-batch", type=int, help="instead of --batch-bytes")
    sub.add_argument(
        "--train-on", help="Parquet trials to fit the tree on, for the first start"
    )
    return parser
