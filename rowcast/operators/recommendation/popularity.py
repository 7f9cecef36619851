"""Popularity-based recommendations, used as a baseline and as a cold-start fallback."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
)

from rowcast.operators.lookups import attach
from rowcast.operators.running import running_totals
from rowcast.storage import stored


class Popularity:
    """Rank items by user count in ``choices``, the distinct (``user_id``, ``item_id``) pairs.

    ``chart`` holds the user count (``n_users``) and 1-based popularity rank (``place``) of each
    ``item_id``. Ties are broken by ascending ``item_id``.
    """

    def __init__(self, choices: DataFrame):
        self._choices = choices.select("user_id", "item_id")
        counts = stored(
            choices.groupBy("item_id").agg(count("*").alias("n_users")), "audiences"
        )
        ranked = running_totals(
            counts, [], [desc("n_users"), "item_id"], {"place": lit(1)}
        )
        self.chart = stored(ranked.select("item_id", "n_users", "place"), "chart")
        self._n_items = self.chart.count()

    def with_places(self, df: DataFrame) -> DataFrame:
        """Left join ``n_users`` and ``place`` on ``item_id``. Both are null for unseen items."""
        return self._with_chart(df, "item_id")

    def recommend(self, users: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` most popular items that each user has not interacted with.

        Covers ``users`` and every user in ``choices``. The result has ``user_id``, ``rec_rank``
        and the columns of ``chart``.

        Avoids a cross join of users and items: the popularity rank of a user's r-th unseen item
        is r plus the number of their seen items with fewer than r unseen items ranked above
        them. This relies on there being at most one row per user and item.
        """
        seen_rank = row_number().over(
            Window.partitionBy("user_id").orderBy(asc_nulls_last("place"))
        )
        unseen_ranks = [
            rank + count_if(col("n_free_above") < rank) for rank in range(1, k + 1)
        ]
        recommendations = (
            self.with_places(self._choices)
            .unionByName(users.select("user_id"), allowMissingColumns=True)
            .withColumn("n_free_above", col("place") - seen_rank)
            .groupBy("user_id")
            .agg(array(*unseen_ranks).alias("places"))
            .selectExpr("user_id", "posexplode(places) AS (position, place)")
            .filter(col("place") <= self._n_items)
            .selectExpr("user_id", "position + 1 AS rec_rank", "place")
        )
        return self._with_chart(recommendations, "place")

    def _with_chart(self, df: DataFrame, join_key: str) -> DataFrame:
        return attach(df, self.chart, [join_key], n_keys=self._n_items, row_bytes=24)
