"""Tests for mixing sources to target weights."""

import re
from collections import Counter

import pytest

from rowcast.frames import create_local_dataframe
from rowcast.llm.mixing import Mixture, assign_cyclic_weights, count_words_by_source
from rowcast.llm.queries.documents import source_mix, build_training_mixture
from rowcast.llm.queries.tables import DOCUMENTS
from rowcast.operators import lookups
from tests.llm.support import PYTHON_OPERATOR_PATTERN, add_conflicting_columns
from tests.support.tables import get_physical_plan, collect_sorted_tuples

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SOURCE_WEIGHT_SCHEMA = "source string, source_size bigint, weight double"


def compute_expected_targets(sizes, weights, budget):
    """Compute targets by repeatedly capping each at twice its source size and redistributing the excess."""
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            source: remaining * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        if not (
            over_cap := {
                source for source in shares if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= {source: 2 * sizes[source] for source in over_cap}


@pytest.mark.parametrize("budget", [0.3, 1.5, 1.99, 3])
def test_targets_match_iterative_redistribution(spark, configure, budget):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sources = [*sorted(["", "B", "a", "é", "\uffff", "😀", *map(str, range(60))]), None]
    sizes = {source: index**3 % 1_009 for index, source in enumerate(sources)}
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    sources_df = create_local_dataframe(
        spark, reversed(sizes.items()), "source string, source_size bigint"
    )
    targets_df = Mixture(
        assign_cyclic_weights(sources_df, (3, 1, 2)), budget
    ).targets.drop("source_size")
    assert dict(collect_sorted_tuples(targets_df)) == pytest.approx(
        compute_expected_targets(sizes, weights, budget)
    )


def test_sampled_word_counts_meet_targets_regardless_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    documents_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', id % 20) AS text",
        "string(least(id % 6, 4)) AS source",
    )
    mixture = build_training_mixture(documents_df)
    plan = mixture.plan(documents_df).toPandas()
    assert ((plan.copies - plan.target / plan.source_size).abs() < 1).all()
    assert set(plan.copies) == {0, 1, 2}
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    mixed_df = mixture.mixed(documents_df.repartition(3))
    assert Counter(mixed_df.toPandas().doc_id) == Counter(
        dict(zip(plan.doc_id, plan.copies))
    )
    targets = dict(collect_sorted_tuples(mixture.targets.drop("source_size")))
    assert dict(
        collect_sorted_tuples(count_words_by_source(mixed_df))
    ) == pytest.approx(targets, rel=0.02)


def test_counts_words_and_replicates_edge_case_rows_unchanged(spark):
    rows = [
        (None, "a\tb\x0bc\u00a0d", None),
        (1, None, None),
        (2, "", "x"),
        (3, " é ", "y"),
    ]
    rows += [(3, " é ", "y"), (4, "w " * 500_000, "y")]
    rows += [(5, "a", "unweighted"), (6, "a", "unlisted")]
    documents_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    )
    weights = [
        (None, 3, 1.0),
        ("x", 0, 1.0),
        ("y", 500_002, 1.0),
        ("unweighted", 1, None),
    ]
    mixture = Mixture(
        create_local_dataframe(spark, weights, SOURCE_WEIGHT_SCHEMA), budget=5
    )
    plan_rows = collect_sorted_tuples(
        mixture.plan(documents_df).select("doc_id", "size", "copies")
    )
    assert [row[1] for row in plan_rows] == [3, 0, 0, 1, 1, 500_000, 1, 1]
    assert [row[2] for row in plan_rows] == [2, 2, 0, 2, 2, 2, 0, 0]
    expected_df = create_local_dataframe(
        spark, (rows[:2] + rows[3:6]) * 2, SOURCE_DOCUMENT_SCHEMA
    )
    assert collect_sorted_tuples(mixture.mixed(documents_df)) == collect_sorted_tuples(
        add_conflicting_columns(expected_df)
    )


def test_empty_table_produces_empty_mix(spark):
    documents_df = create_local_dataframe(spark, [], SOURCE_DOCUMENT_SCHEMA)
    assert build_training_mixture(documents_df).mixed(documents_df).isEmpty()


def test_query_mixes_sample_without_python_operators(spark, corpus_dir):
    query_df = source_mix(spark, corpus_dir)
    assert not re.search(PYTHON_OPERATOR_PATTERN, get_physical_plan(query_df))
    result = query_df.join(
        DOCUMENTS.read(spark, corpus_dir), "doc_id", "full"
    ).toPandas()
    assert list(result["size"]) == [len(text.encode().split()) for text in result.text]
    sizes = result.groupby("source")["size"].sum().to_dict()
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    assert list(result.source_size) == list(result.source.map(sizes))
    targets = compute_expected_targets(sizes, weights, 1.5)
    assert list(result.target) == pytest.approx(list(result.source.map(targets)))
    assert (result.taken <= 2 * result["size"]).all()
    assert result.taken.sum() == pytest.approx(1.5 * result["size"].sum(), rel=0.05)
