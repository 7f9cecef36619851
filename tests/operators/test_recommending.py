"""Tests for the rating matrix and item correlations, below and above their size limits."""

import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from rowcast.operators.recommendation import rating_matrix
from tests.support.tables import close_to, get_physical_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def table():
    """Return skewed low-rank ratings where user 0 and item 0 each have about a third of the rows."""
    rng, n_rows = np.random.default_rng(4), 1_500
    users, items = (
        rng.integers(size, size=n_rows) * (rng.random(n_rows) > 1 / 3)
        for size in (60, 15)
    )
    true_ratings = rng.random((60, 2)) @ rng.random((2, 15)) * 5
    rating = true_ratings[users, items] + rng.normal(0, 0.1, n_rows)
    return pd.DataFrame({"user_id": users, "item_id": items, "rating": rating})


@pytest.fixture(scope="module")
def ratings(spark, table):
    return spark.createDataFrame(table)


def to_factor_matrix(factors_df):
    return np.array([row[-1] for row in collect_sorted_tuples(factors_df)])


@pytest.mark.parametrize("items_per_tile", [100, 4])
def test_item_correlations_match_dense_reference(
    spark, table, monkeypatch, items_per_tile
):
    monkeypatch.setattr(rating_matrix, "ITEMS_PER_TILE", items_per_tile)
    monkeypatch.setattr(rating_matrix, "MAX_CELLS", 200)
    max_ratings = table.groupby(["user_id", "item_id"]).rating.max().rename("value")
    ratings_df = spark.createDataFrame(max_ratings.reset_index())
    result = rating_matrix.item_correlations(
        ratings_df, rating_matrix.ItemIndex(ratings_df), 18
    )
    dense = max_ratings.unstack()
    counts = dense.notna().T.astype(int) @ dense.notna().astype(int)
    correlations = dense.corr()
    pairs = [(a, b) for a in range(15) for b in range(a + 1, 15) if counts[a][b] >= 18]
    assert 0 < len(pairs) < 105
    expected = [(a, b, counts[a][b], correlations[a][b]) for a, b in pairs]
    assert np.array(collect_sorted_tuples(result)) == close_to(expected)


def test_tile_pairs_for_user_with_5000_items_span_multiple_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    ratings_df = spark.range(5_000).selectExpr(
        "7L AS user_id", "id AS item_id", "id AS value"
    )
    tile_pairs_df = rating_matrix.build_tile_pairs(
        ratings_df, rating_matrix.ItemIndex(ratings_df)
    )
    plan = re.sub(r"#\w+", "", get_physical_plan(tile_pairs_df))
    join_keys = re.findall(r"Left keys \[\d\]: \[(.*)\]", plan)
    assert join_keys == ["user_id, left_tile", "user_id, right_tile"]
    pairs = collect_sorted_tuples(
        tile_pairs_df.selectExpr("left_tile", "right_tile", "spark_partition_id()")
    )
    assert [pair[:2] for pair in pairs] == [
        (a, b) for a in range(10) for b in range(a, 10)
    ]
    assert len({partition_id for *_, partition_id in pairs}) == 8


def test_rating_matrix_supports_100001_items(spark):
    ratings_df = spark.range(100_001).selectExpr(
        "id % 3 AS user_id", "-id AS item_id", "id AS rating"
    )
    rows = sorted(rating_matrix.RatingMatrix(ratings_df).as_arrays().collect())
    assert [row.n_items for row in rows] == [33_334, 33_334, 33_333]
    for user_id, _, user_ratings in rows:
        assert user_ratings == [
            i if i % 3 == user_id else None for i in range(100_000, -1, -1)
        ]
