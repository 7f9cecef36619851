"""Tests for popularity recommendations against a brute-force scan of the item ranking per user."""

from collections import Counter

import numpy as np
import pytest

from rowcast.frames import create_local_dataframe
from rowcast.operators import lookups
from rowcast.operators.recommendation.popularity import Popularity
from tests.support.tables import collect_sorted_tuples

N_ITEMS, N_USERS, NEWCOMER = 12, 60, -1


@pytest.mark.parametrize("budget", [lookups.MAX_BROADCAST_BYTES, 0])
def test_recommends_most_popular_unseen_items_per_user(spark, monkeypatch, budget):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", budget)
    monkeypatch.setattr(lookups, "MIN_ROWS_PER_SALT", 8)
    rng = np.random.default_rng(0)
    interactions = [
        (user, int(item))
        for user in range(N_USERS)
        for item in rng.permutation(N_ITEMS)[: 1 + user % N_ITEMS]
    ]
    counts = Counter(item for _, item in interactions)
    ranked_items = sorted(counts, key=lambda item: (-counts[item], item))
    expected = [
        (user, rank, item, counts[item])
        for user in range(NEWCOMER, N_USERS)
        for rank, item in enumerate(
            [
                candidate
                for candidate in ranked_items
                if (user, candidate) not in interactions
            ][:5],
            1,
        )
    ]
    recommender = Popularity(
        create_local_dataframe(spark, interactions, "user_id bigint, item_id bigint")
    )
    users_df = create_local_dataframe(
        spark, [(NEWCOMER,), (NEWCOMER,), (3,)], "user_id bigint"
    )
    recommendations_df = recommender.recommend(users_df, 5).select(
        "user_id", "rec_rank", "item_id", "n_users"
    )
    assert collect_sorted_tuples(recommendations_df) == expected
