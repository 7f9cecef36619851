"""Tests for exact top-k inner product search."""

import numpy as np
import pytest

from rowcast.frames import create_local_dataframe
from rowcast.llm.top_k import quantize, top_inner_products
from tests.llm.support import create_documents_df, add_conflicting_columns
from tests.support.tables import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(results)


def run_top_k_search(spark, queries, candidates, k, **options):
    input_dfs = [
        add_conflicting_columns(create_local_dataframe(spark, rows, VECTOR_SCHEMA))
        for rows in (queries, candidates)
    ]
    return collect_sorted_tuples(top_inner_products(*input_dfs, k, **options))


@pytest.mark.parametrize("block_cells", [2**21, 100])
def test_matches_brute_force_with_ties_and_duplicates(spark, block_cells):
    vectors = np.random.default_rng(0).integers(-3, 4, (600, 5))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -300))
    actual = run_top_k_search(spark, rows[::13], rows, 10, block_cells=block_cells)
    assert actual == brute_force_top_k(rows[::13], rows, 10)


def test_scores_ragged_large_magnitude_and_duplicate_vectors_exactly(spark):
    rows = [(0, [2**31 + 1, 1]), (1, [2**31 - 1, 3]), (2, []), (3, [0, 0, 9]), (4, [1])]
    rows += [(5, [2**62, 0, 1]), (4, [0, 1])]
    invalid_rows = [(None, [1, 1]), (6, None), (7, [1, None])]
    actual = run_top_k_search(
        spark, rows * 2 + invalid_rows, rows + rows[:1] + invalid_rows, 10
    )
    assert actual == brute_force_top_k(rows, rows + rows[:1], 10)


def test_empty_tables_and_single_vector_produce_no_neighbours(spark):
    single_vector = [(1, [1])]
    for queries, candidates in [
        ([], []),
        (single_vector, []),
        ([], single_vector),
        (single_vector, single_vector),
    ]:
        assert run_top_k_search(spark, queries, candidates, 3) == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.0001, 1e30],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    quantized_df = create_documents_df(spark, vectors, "id int, x array<float>").select(
        "id", quantize("x", 1024)
    )
    assert [vector for _, vector in collect_sorted_tuples(quantized_df)] == [
        [512, -1, 2**63 - 1],
        [],
        *[None] * 4,
    ]
