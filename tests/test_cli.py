"""End-to-end CLI tests, from CSV exports on disk to written reports."""

from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from rowcast import cli
from rowcast.catalog import discover_analyses
from rowcast.plans.subscribers.drift import FeatureDrift
from rowcast.sources import landing
from rowcast.sources import tables as schemas
from tests.support.tables import assert_same_rows

# Maps column names to the CSV headers used by the source systems.
EXPORT_HEADERS = {
    "competitor_id": "CompetitorID",
    "gender": "Gender",
    "no_of_reps": "NoOfReps",
    "house_id": "id",
    "sale_date": "date",
    "view_rating": "view",
    "house_condition": "condition",
    "latitude": "lat",
    "longitude": "long",
    "first_sub": "firstSub",
    "user_id": "userId",
    "course_id": "courseId",
    "proportion_watched": "proportionWatched",
}
# Maps a job to one of its reports and the analysis that produces the same table.
EQUIVALENT_ANALYSES = {
    "house-screening": ("correlations", "house_feature_screening"),
    "house-encoding": ("vectors", "house_holdout_features"),
    "house-prices": ("tuning", "house_price_tuning_report"),
    "house-price-stages": ("tuning", "house_price_tuning_report"),
    "trial-conversion": ("country_codes", "trial_country_dictionary"),
}


def export(built, table, folder: Path) -> Path:
    """Write a table as two CSV files, plus a non-CSV file that must be ignored."""
    data = built.source(table)
    data = data.rename_columns(
        [EXPORT_HEADERS.get(name, name) for name in data.column_names]
    )
    folder.mkdir()
    pyarrow.csv.write_csv(data[:100], folder / "first.csv")
    pyarrow.csv.write_csv(data[100:], folder / "second.csv")
    (folder / "notes.txt").write_text("export finished\nno errors\n")
    return folder


def run(*args) -> None:
    cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("name", cli.JOBS)
def test_job_reads_exports_and_writes_reports(built, tmp_path, capsys, name):
    table = cli.JOBS[name][0]
    output = tmp_path / "reports"
    run(
        "job",
        name,
        "--input",
        export(built, table, tmp_path / "in"),
        "--output",
        output,
    )
    reports = {folder.name: pq.read_table(folder) for folder in output.iterdir()}
    assert reports.keys() <= set(capsys.readouterr().out.splitlines())
    assert len(reports) > 1 and all(report.num_rows for report in reports.values())
    if "row_counts" in reports:
        (counts,) = reports["row_counts"].to_pylist()
        assert (
            0 < counts["n_skipped"] == built.source(table).num_rows - counts["n_used"]
        )
    if name in EQUIVALENT_ANALYSES:
        report, analysis = EQUIVALENT_ANALYSES[name]
        assert_same_rows(reports[report], built.arrow(discover_analyses()[analysis]))


def test_csv_drift_matches_table_drift_with_empty_strings_as_null(built, tmp_path):
    export_dir = export(built, schemas.CHAPTER_VIEWS, tmp_path / "in")
    run("job", "subscriber-drift", "--input", export_dir, "--output", tmp_path)
    expected = FeatureDrift(
        built.frame(schemas.CHAPTER_VIEWS).replace("", None)
    ).monthly
    assert_same_rows(pq.read_table(tmp_path / "drift"), expected)


def test_cancelled_subscribers_can_be_excluded(built, tmp_path):
    source = built.folder / "chapter_views.parquet"
    path_args = ("--input", source, "--output", tmp_path)
    run("job", "engagement", "--parquet", "--exclude-cancelled", *path_args)
    (summary,) = pq.read_table(tmp_path / "summary").to_pylist()
    required_cols = ["age", "payment_method_type", "country", "rebill_period_in_months"]
    active = (
        built.rows(schemas.CHAPTER_VIEWS)
        .dropna(subset=required_cols)
        .is_cancelled.eq(False)
    )
    assert summary["train_rows"] + summary["holdout_rows"] == active.sum()


def test_job_rejects_unsupported_option(spark):
    with pytest.raises(SystemExit, match="no option --rating-scale"):
        run("job", "engagement", "--input", "unread", "--rating-scale", 1)


def test_existing_output_is_never_overwritten(built, tmp_path):
    command = (
        "analysis",
        "conversion_labels",
        "--data-dir",
        built.folder,
        "--output",
        tmp_path,
    )
    run(*command)
    with pytest.raises(AnalysisException, match="already exists"):
        run(*command)


def test_saved_model_scores_houses_without_prices(built, tmp_path):
    unlabelled_path = tmp_path / "unpriced.parquet"
    pq.write_table(built.source(schemas.HOUSES).drop_columns("price"), unlabelled_path)
    command = ("value-houses", "--parquet", "--model", tmp_path / "model")
    run(*command, "--train", "--input", built.folder / "houses.parquet")
    run(*command, "--input", unlabelled_path, "--output", tmp_path)
    columns = ["house_id", "prediction"]
    expected = built.arrow(discover_analyses()["house_price_batch_scoring"]).select(
        columns
    )
    assert_same_rows(pq.read_table(tmp_path / "values").select(columns), expected)


@pytest.fixture
def landing_area(built, tmp_path) -> Path:
    for file in built.source(schemas.EXPORT_FILES).to_pylist():
        path = tmp_path / "landing" / file["folder"] / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
    return tmp_path / "landing"


def test_load_from_disk_matches_load_from_export_files_table(
    built, landing_area, tmp_path
):
    run(
        "load",
        "chapter_views",
        "--input",
        landing_area / "chapter_views",
        "--into",
        tmp_path,
    )
    expected = built.arrow(discover_analyses()["chapter_views_folder_load"])
    assert_same_rows(pq.read_table(tmp_path / "accepted"), expected)
    files_df = landing.filter_csv_files(
        built.frame(schemas.EXPORT_FILES), "chapter_views"
    )
    parsed_df = landing.parse_records(
        landing.split_into_records(files_df), schemas.CHAPTER_VIEWS
    )
    quarantined = pq.read_table(tmp_path / "quarantined").drop_columns("record_no")
    assert_same_rows(quarantined, landing.quarantined(parsed_df).drop("record_no"))


def test_audit_from_disk_matches_audit_from_export_files_table(
    built, landing_area, tmp_path
):
    run("audit", "--input", landing_area / "*", "--output", tmp_path)
    for report, analysis in {
        "files": "csv_file_audit",
        "columns": "csv_schema_inference",
    }.items():
        assert_same_rows(
            pq.read_table(tmp_path / report), built.arrow(discover_analyses()[analysis])
        )


def test_stream_ingests_landing_area_from_disk(built, landing_area, tmp_path):
    path_args = (
        "--input",
        landing_area,
        "--state",
        tmp_path / "state",
        "--output",
        tmp_path,
    )
    run("stream", "export-ingest", *path_args)
    expected = built.arrow(discover_analyses()["stream_chapter_views_ingest"])
    assert_same_rows(pq.read_table(tmp_path / "result"), expected)


def test_list_prints_all_jobs_streams_and_analyses(capsys):
    run("list")
    names = [line.split()[1] for line in capsys.readouterr().out.splitlines()[::2]]
    assert names == [*cli.JOBS, *cli.STREAMS, *discover_analyses()]
