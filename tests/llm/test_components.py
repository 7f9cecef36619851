"""Tests for connected components."""

import random
from itertools import pairwise

from rowcast.frames import create_local_dataframe
from rowcast.llm import components
from tests.llm.support import find_connected_components
from tests.support.tables import collect_sorted_tuples


def test_path_and_star_graphs_converge_in_few_iterations(spark, monkeypatch):
    nodes = random.Random(0).sample(range(5_000), 900)
    edges = [*pairwise(nodes[:200]), *pairwise(sorted(nodes[200:400]))]
    edges += [(nodes[400], node) for node in nodes[401:]]
    stored_names = []
    original_stored = components.stored
    monkeypatch.setattr(
        components,
        "stored",
        lambda df, name: stored_names.append(name) or original_stored(df, name),
    )
    components_df = components.connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    )
    assert dict(collect_sorted_tuples(components_df)) == find_connected_components(
        edges
    )
    assert stored_names.count("nodes") <= 12


def test_ignores_nulls_self_loops_and_duplicate_edges(spark):
    edges = [("b", "a"), ("a", "b"), ("c", "c"), ("d", None), (None, None)]
    edges_df = create_local_dataframe(spark, edges, "high string, node string")
    assert collect_sorted_tuples(components.connected_components(edges_df)) == [
        ("a", "a"),
        ("b", "a"),
    ]
    assert components.connected_components(edges_df.limit(0)).isEmpty()
