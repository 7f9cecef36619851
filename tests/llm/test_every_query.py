"""Tests that every corpus query handles edge-case tables and uses only scalable operators."""

import re

import pytest
from pyspark.sql.functions import array, col, concat, lit, nullif

from rowcast.frames import create_local_dataframe
from rowcast.llm.columns import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_SETTING,
    limit_arrow_batch_size,
)
from rowcast.llm.queries import documents, embeddings, pages
from rowcast.llm.queries.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tests.llm.support import TextGenerator
from tests.support.tables import executed_plans, count_cached_datasets, write_table

NATIVE_QUERIES = [documents.document_shards, documents.source_mix, pages.url_verdicts]
ROW_PRESERVING_QUERIES = [
    *NATIVE_QUERIES,
    documents.toxicity_scores,
    documents.near_duplicate_classes,
    documents.repeated_passages,
    documents.document_languages,
    documents.benchmark_overlap,
    pages.page_texts,
]
# Cross joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = (
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
# Synthetic test data. The last two values are not valid UTF-8.
EDGE_CASE_TEXTS = [
    None,
    b"",
    b"\0",
    TextGenerator().text(90).encode(),
    b"broken \xff\xc3 text",
    b"\xe2\x82",
]


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("odd")
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *[(None, text) for text in EDGE_CASE_TEXTS],
    ]
    texts_df = create_local_dataframe(spark, rows, "id bigint, bytes binary")
    id_col = col("id")
    text_col = col("bytes").cast("string")
    name_col = nullif(id_col % 3, lit(0)).cast("string")
    for table, columns in [
        (DOCUMENTS, [id_col, text_col, name_col, name_col, id_col]),
        (PAGES, [id_col, concat(lit("http://"), name_col), text_col]),
        (LABELS, [id_col, (id_col % 2).cast("int")]),
        (BENCHMARK, [id_col, text_col]),
        (EMBEDDINGS, [id_col, array(id_col.cast("float"))]),
    ]:
        texts_df.select(columns).toDF(*table.columns).write.parquet(
            f"{table_dir}/{table.name}.parquet"
        )
    return str(table_dir)


@pytest.mark.parametrize(
    "query", [*ROW_PRESERVING_QUERIES, embeddings.embedding_neighbours]
)
def test_query_preserves_rows_and_avoids_unscalable_operators(spark, odd_folder, query):
    with executed_plans(spark) as plans:
        result = query(spark, odd_folder).toArrow()
    assert result.num_rows == (
        3 * len(EDGE_CASE_TEXTS) if query in ROW_PRESERVING_QUERIES else 10
    )
    assert (
        not re.search(UNSCALABLE_OPERATOR_PATTERN, "".join(plans))
        and count_cached_datasets(spark) == 0
    )
    assert bool(re.search("EvalPython|InArrow|InPandas", "".join(plans))) == (
        query not in NATIVE_QUERIES
    )


@pytest.mark.parametrize(
    "query", [*ROW_PRESERVING_QUERIES, embeddings.embedding_neighbours]
)
def test_empty_tables_produce_empty_result(spark, tmp_path, query):
    for table in (BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES):
        write_table(tmp_path, table, [])
    assert query(spark, str(tmp_path)).toArrow().num_rows == 0


def test_explicit_arrow_batch_size_is_not_overridden(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(ARROW_BATCH_SETTING, "9m")
    for session in (default_session, configured_session):
        limit_arrow_batch_size(session)
    assert default_session.conf.get(ARROW_BATCH_SETTING) == str(ARROW_BATCH_BYTES)
    assert configured_session.conf.get(ARROW_BATCH_SETTING) == "9m"
