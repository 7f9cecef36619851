"""Tests that each analysis with a reference SQL query matches that query's result in DuckDB."""

import pyarrow as pa
import pytest

from rowcast.catalog import discover_analyses, read_analysis_sql
from tests.support.tables import assert_same_rows

SQL_ANALYSES = {
    name: analysis
    for name, analysis in discover_analyses().items()
    if read_analysis_sql(analysis)
}


def columns(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


@pytest.mark.parametrize("name", SQL_ANALYSES)
def test_analysis_matches_reference_sql(tables, name):
    actual = tables.arrow(SQL_ANALYSES[name])
    expected = tables.sql(read_analysis_sql(SQL_ANALYSES[name]))
    assert columns(actual) == columns(expected)
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
