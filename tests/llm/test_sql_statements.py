"""Tests that queries expressible in SQL match their reference SQL run in DuckDB."""

import duckdb
import pytest

from rowcast.catalog import read_analysis_sql
from rowcast.llm.queries.documents import benchmark_overlap
from rowcast.llm.queries.embeddings import embedding_neighbours
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize("query", [benchmark_overlap, embedding_neighbours])
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(read_analysis_sql(query)).to_arrow_table()
    actual = query(spark, corpus_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
