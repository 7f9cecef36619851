"""Tests for reading CSV exports and conforming them to a table schema."""

import gzip
from datetime import date

import pytest

from rowcast.sources.csv_files import read_csv, read_export
from rowcast.sources.tables import FREE_TRIALS, GYM_COMPETITORS, HOUSES
from tests.support.tables import collect_sorted_tuples


def test_types_are_inferred(spark, tmp_path):
    path = tmp_path / "typed.csv"
    lines = [
        b"day,ok,n,none,text",
        b'2024-02-29,true,1,,"a, ""b"""',
        b"2024-03-01,false,,,c",
        b"",
    ]
    path.write_bytes(b"\r\n".join(lines))
    df = read_csv(spark, str(path))
    assert [dtype for _, dtype in df.dtypes] == [
        "date",
        "boolean",
        "int",
        "string",
        "string",
    ]
    assert collect_sorted_tuples(df) == [
        (date(2024, 2, 29), True, 1, None, 'a, "b"'),
        (date(2024, 3, 1), False, None, None, "c"),
    ]


@pytest.mark.parametrize("suffix", ["", "/*.csv"])
def test_header_is_skipped_for_each_csv_file_in_folder(spark, tmp_path, suffix):
    for name, text in {"a.csv": "n\n1\n", "b.csv": "n\n2\n", "c.txt": "n\n3\n"}.items():
        (tmp_path / name).write_text(text)
    assert collect_sorted_tuples(read_csv(spark, f"{tmp_path}{suffix}")) == [(1,), (2,)]
    assert collect_sorted_tuples(
        read_csv(spark, f"{tmp_path}{suffix}", "n string")
    ) == [("1",), ("2",)]


def test_export_columns_are_renamed_and_cleaned_without_numeric_narrowing(
    spark, tmp_path
):
    (tmp_path / "gym.csv").write_text(
        "NoOfReps,CompetitorID,Gender,Age,Weight,club.name\n55,1,M,n/a,72.5,x\n50,2,F,30,60,y\n"
    )
    df = read_export(spark, GYM_COMPETITORS, str(tmp_path))
    assert df.columns == ["competitor_id", "gender", "age", "weight", "no_of_reps"]
    assert dict(df.dtypes)["competitor_id"] == "bigint"
    assert collect_sorted_tuples(df) == [
        (1, "M", None, 72.5, 55),
        (2, "F", 30, 60.0, 50),
    ]


def test_export_without_ids_gets_stable_unique_surrogate_keys(spark, tmp_path):
    (tmp_path / "trials.csv").write_text("country,rebill_period\nUS,1\nUS,1\nGB,6\n")
    df = read_export(spark, FREE_TRIALS, str(tmp_path))
    assert len({row[0] for row in collect_sorted_tuples(df)}) == 3
    assert (
        collect_sorted_tuples(df.filter("country = 'GB'"))
        == collect_sorted_tuples(df)[2:]
    )


@pytest.mark.parametrize(
    ("header", "message"), [("id,HouseID", "both"), ("x,y", "none of")]
)
def test_ambiguous_and_unknown_headers_are_rejected(spark, tmp_path, header, message):
    (tmp_path / "houses.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match=message):
        read_export(spark, HOUSES, str(tmp_path))


def test_values_are_cast_directly_from_raw_strings(spark, tmp_path):
    lines = [
        "competitor_id,gender,weight,age",
        "1,01,72.5,7",
        "2,1,60.5,",
        f"{2**60 + 1},1,n/a,?",
    ]
    (tmp_path / "gym.csv").write_text("\n".join([*lines, "4.5,1.0,70,8"]))
    df = read_export(spark, GYM_COMPETITORS, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "string", "int", "double"]
    assert collect_sorted_tuples(df) == [
        (None, "1.0", 8, 70.0),
        (1, "01", 7, 72.5),
        (2, "1", None, 60.5),
        (2**60 + 1, "1", None, None),
    ]


@pytest.mark.parametrize(
    ("name", "wanted"),
    [
        ("*.csv*", [1, 2]),
        ("*", [1, 2, 3]),
        ("3,x.txt", [3]),
        ("*.{gz,txt}", [2, 3]),
        ("", [1]),
    ],
)
def test_all_files_matching_path_are_read(spark, tmp_path, name, wanted):
    (tmp_path / "1.csv").write_text("n\n1\n")
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(b"n\n2\n"))
    (tmp_path / "3,x.txt").write_text("n\n3\n")
    assert [
        n for (n,) in collect_sorted_tuples(read_csv(spark, f"{tmp_path}/{name}"))
    ] == wanted
