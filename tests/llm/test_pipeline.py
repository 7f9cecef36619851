"""Tests for the corpus pipeline stages. Nonsense words stand in for toxic language."""

from collections import Counter

import pytest

import corpus_pipeline
from rowcast.frames import create_local_dataframe
from rowcast.llm.queries.tables import BENCHMARK, DOCUMENTS, LABELS
from rowcast.storage import stored
from tests.llm.support import TextGenerator, add_conflicting_columns
from tests.support.tables import collect_sorted_tuples, write_table

CLEAN = range(200)
TOXIC = range(200, 260)
COPIES = range(260, 280)
LEAKS = range(280, 290)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    generator = TextGenerator()
    table_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text, texts = generator.text(30), [generator.text(100) for _ in CLEAN]
    texts += [
        f"{generator.text(50)} zorblat quibnor {generator.text(50)}" for _ in TOXIC
    ]
    texts += [generator.edited(texts[doc_id % 10], doc_id % 2) for doc_id in COPIES]
    texts += [f"{generator.text(80)} {benchmark_text}" for _ in LEAKS]
    rows = [
        (doc_id, text, "en", f"source {min(doc_id % 9, 2)}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    write_table(table_dir, DOCUMENTS, rows)
    write_table(
        table_dir, LABELS, [(doc_id, int(doc_id in TOXIC)) for doc_id in range(260)]
    )
    write_table(table_dir, BENCHMARK, [(0, benchmark_text)])
    return str(table_dir)


def run_pipeline_stages(spark, documents_df, table_dir):
    for name, stage in corpus_pipeline.STAGES:
        yield (documents_df := stored(stage(spark, documents_df, table_dir), name))


def test_each_stage_removes_expected_rows_and_run_chains_all_stages(spark, folder):
    *filtered_dfs, mixed_df, sharded_df = run_pipeline_stages(
        spark, DOCUMENTS.read(spark, folder), folder
    )
    assert [[row[0] for row in collect_sorted_tuples(df)] for df in filtered_dfs] == [
        [*CLEAN, *COPIES, *LEAKS],
        [*CLEAN, *LEAKS],
        [*CLEAN],
    ]
    assert all(
        df.columns == list(DOCUMENTS.columns) for df in [*filtered_dfs, mixed_df]
    )
    row_counts = Counter(collect_sorted_tuples(mixed_df))
    assert (
        set(row_counts) <= set(collect_sorted_tuples(filtered_dfs[-1]))
        and max(row_counts.values()) == 2
    )
    assert row_counts.total() == pytest.approx(1.5 * len(CLEAN), rel=0.1)
    assert collect_sorted_tuples(
        sharded_df.select(*DOCUMENTS.columns)
    ) == collect_sorted_tuples(mixed_df)
    assert sharded_df.select("shard", "slot").distinct().count() == row_counts.total()
    assert sharded_df.select("shard").distinct().count() == 40
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_tuples(sharded_df)


def test_edge_case_rows_and_extra_columns_pass_through(spark, folder):
    long_text = " ".join(f"w{index}" for index in range(200_000))
    rows = [
        (None,) * 5,
        (1, "", None, None, 0),
        (2, "one", None, None, 3),
        (3, long_text, "", "", None),
    ]
    documents_df = add_conflicting_columns(
        create_local_dataframe(spark, rows * 2, DOCUMENTS.schema)
    )
    non_toxic_df, deduplicated_df, decontaminated_df, mixed_df, sharded_df = (
        run_pipeline_stages(spark, documents_df, folder)
    )
    assert collect_sorted_tuples(non_toxic_df) == collect_sorted_tuples(documents_df)
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        documents_df.distinct()
    )
    assert (
        collect_sorted_tuples(deduplicated_df)
        == collect_sorted_tuples(decontaminated_df)
        == collect_sorted_tuples(mixed_df.distinct())
    )
    assert collect_sorted_tuples(
        sharded_df.drop("size", "shard", "slot")
    ) == collect_sorted_tuples(mixed_df.drop("size"))


def test_empty_tables_pass_through(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        write_table(tmp_path, table, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns == [
        *DOCUMENTS.columns,
        "size",
        "shard",
        "slot",
    ]
