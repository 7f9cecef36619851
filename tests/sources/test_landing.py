"""Tests for strict parsing of raw CSV text from the landing zone."""

import csv
import io
import random

from pyspark.sql.functions import col, get, posexplode, spark_partition_id

from rowcast.frames import create_local_dataframe
from rowcast.functions import csv_text
from rowcast.operators import lookups
from rowcast.plans.inputs.exports import csv_file_audit
from rowcast.sources import folders, landing
from rowcast.sources.tables import COURSE_VIEWS, EXPORT_FILES
from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_tuples,
)

FILE_SCHEMA = "file_name string, folder string, file_text string"


def test_fields_round_trip_through_stdlib_csv_writer(spark):
    rng, buffer = random.Random(1), io.StringIO()
    records = [
        ["".join(rng.choices('a ,"é\\', k=rng.randrange(5))) for _ in range(n_fields)]
        for n_fields in rng.choices(range(2, 6), k=2_000)
    ]
    records.append(['"x", ' * 20_000, "end"])
    csv.writer(buffer).writerows(records)
    lines_df = create_local_dataframe(
        spark, [(buffer.getvalue(),)], "text string"
    ).select(posexplode(csv_text.split_lines("text")))
    parsed_df = lines_df.select(
        "pos", csv_text.split_fields(lines_df.col), csv_text.field_count(lines_df.col)
    )
    assert collect_sorted_tuples(parsed_df) == [
        (index, fields, len(fields)) for index, fields in enumerate(records)
    ]


def test_first_line_matches_first_element_of_split_lines(spark):
    rng = random.Random(2)
    texts = [("".join(rng.choices("a\r\n\n", k=rng.randrange(7))),) for _ in range(500)]
    is_mismatch = ~csv_text.first_line("text").eqNullSafe(
        get(csv_text.split_lines("text"), 0)
    )
    assert (
        create_local_dataframe(spark, texts, "text string")
        .filter(is_mismatch)
        .isEmpty()
    )


def test_narrowest_compatible_type_is_inferred_for_each_value(spark):
    values_by_type = {
        "int": ["0", "+7", "-2147483648", "0" * 30 + "1"],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": ["9223372036854775808", "1.", ".5", "-1e9", "NaN"],
        "date": ["2024-02-29"],
        "timestamp": ["2024-02-29 23:59:59"],
        "boolean": ["true", "FALSE"],
        "string": [
            " 1",
            "1\r",
            "1d",
            "٣",
            "nan",
            "Infinity",
            "2023-02-29",
            "2024-2-9",
            "t",
            "",
        ],
    }
    pairs = [
        (value, dtype) for dtype, values in values_by_type.items() for value in values
    ]
    cases_df = create_local_dataframe(spark, pairs, "v string, type string")
    inferred_type = csv_text.narrowest_type(csv_text.compatible_type_mask(col("v")))
    assert collect_sorted_tuples(
        cases_df.select("v", inferred_type)
    ) == collect_sorted_tuples(cases_df)


def test_every_record_is_either_accepted_or_quarantined_with_a_reason(spark, tmp_path):
    # All records except the first are intentionally malformed.
    lines = [
        "header",
        "1,2,NaN,",
        "1,2,0.5",
        "1,2,half,",
        '1,"2,0.5,',
        "1,2,0.5,2024-01-01T00:00",
    ]
    files_df = create_local_dataframe(
        spark, [("a.csv", "views", "\n".join(lines))], FILE_SCHEMA
    )
    result = landing.load_records(
        landing.split_into_records(files_df), COURSE_VIEWS, str(tmp_path)
    )
    assert collect_sorted_tuples(result["accepted"].drop("proportion_watched")) == [
        ("a.csv", 1, 2, None)
    ]
    assert collect_sorted_tuples(result["quarantined"]) == [
        ("a.csv", 2, lines[2], "3 fields instead of 4"),
        ("a.csv", 3, lines[3], "proportion_watched is no valid double"),
        ("a.csv", 4, lines[4], "course_id is no valid bigint"),
        ("a.csv", 5, lines[5], "reported_at is no valid timestamp_ntz"),
    ]


def test_large_file_records_are_distributed_across_partitions(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(landing, "LINES_PER_PIECE", 10)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    record_counts = {"large.csv": 500, "small.csv": 3}
    file_rows = [
        (name, "x", "\n".join(map(str, range(n + 1))))
        for name, n in record_counts.items()
    ]
    records_df = landing.split_into_records(
        create_local_dataframe(spark, file_rows, FILE_SCHEMA)
    )
    assert collect_sorted_tuples(records_df) == [
        (name, "x", record_no, str(record_no))
        for name, n in record_counts.items()
        for record_no in range(1, n + 1)
    ]
    partition_ids = (
        records_df.withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("file_name")
        .task
    )
    assert partition_ids.nunique().to_dict() == {"large.csv": 8, "small.csv": 1}


def test_physical_plan_scans_source_once_and_splits_each_line_once(built):
    files_df = built.frame(EXPORT_FILES)
    records_df = landing.split_into_records(files_df)
    for df in (records_df, landing.infer_schemas(files_df)):
        assert get_physical_plan(df).count(") Scan parquet") == 1
    plan = get_physical_plan(
        landing.accepted(landing.parse_records(records_df, COURSE_VIEWS))
    )
    assert plan.count("split(raw_line") == 1


def test_file_audit_is_unchanged_when_broadcast_limit_is_exceeded(built, monkeypatch):
    expected = built.arrow(csv_file_audit)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 700)
    assert_same_rows(csv_file_audit(built.spark, str(built.folder)), expected)


def test_special_characters_in_file_and_folder_names_are_preserved(spark, tmp_path):
    folder = tmp_path / "new exports"
    folder.mkdir()
    (folder / "a+b 100%.csv").write_text("x\n1\n")
    (folder / "no text.csv").write_text("")
    assert collect_sorted_tuples(folders.read_files(spark, str(folder))) == [
        ("a+b 100%.csv", "new exports", "x\n1\n"),
        ("no text.csv", "new exports", ""),
    ]


def test_large_file_on_disk_is_read_unchanged_into_multiple_partitions(spark, tmp_path):
    lines = [f'{index}, "a,""b"" \\ #\r\0é' + "x" * 200 for index in range(50_000)]
    lines += ["#", " ", "header"]
    (tmp_path / "large.csv").write_bytes(
        "\r\n".join(["", "header", "", *lines]).encode()
    )
    records_df = folders.read_records(spark, str(tmp_path))
    assert records_df.rdd.getNumPartitions() > 1
    assert sorted(records_df.toArrow()["raw_line"].to_pylist()) == sorted(lines)
