"""Popularity baseline for course recommendations, evaluated by holdout hit rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rowcast.operators.recommendation.popularity import Popularity
from rowcast.operators.statistics.profiling import count_valid_rows
from rowcast.plans.courses.evaluation import SPLIT
from rowcast.plans.courses.ratings import is_valid_rating, views_to_ratings
from rowcast.plans.courses.recommendations import N_RECOMMENDATIONS
from rowcast.sources.tables import COURSE_VIEWS
from rowcast.storage import stored

USER_ITEM_KEY = ["user_id", "item_id"]
COURSE_COLUMNS = ("item_id AS course_id", "n_users AS n_viewers")


class PopularCourses:
    """Recommend the five most popular unseen courses to each user and evaluate the results.

    User-course pairs are deduplicated, and viewer counts come from the 90% training split.
    A recommendation is a hit if its user-course pair is in the holdout set.
    """

    def __init__(self, views: DataFrame):
        self._all = views
        pairs = views_to_ratings(views).select(USER_ITEM_KEY).distinct()
        self._pairs = stored(
            pairs.withColumn("is_holdout", SPLIT.is_holdout()), "pairs"
        )
        self.popularity = Popularity(self._pairs.filter("NOT is_holdout"))
        holdout_df = self._pairs.filter("is_holdout")
        recommendations = self.popularity.recommend(holdout_df, N_RECOMMENDATIONS)
        evaluated_df = recommendations.join(
            holdout_df.hint("merge"), USER_ITEM_KEY, "left"
        ).selectExpr(
            "user_id", "rec_rank", *COURSE_COLUMNS, "is_holdout IS NOT NULL AS is_hit"
        )
        self.offers = stored(evaluated_df, "offers")

    def summary(self) -> DataFrame:
        """Return one row with the number of eligible users and their hit rate.

        A user is eligible if they have a training pair and a holdout course that also appears
        in the training set.
        """
        eligible_users = (
            self.popularity.with_places(self._pairs)
            .filter("place IS NOT NULL")
            .groupBy("user_id")
            .agg((F.min("is_holdout") < F.max("is_holdout")).alias("is_on_both_sides"))
            .filter("is_on_both_sides")
        )
        hits = self.offers.filter("is_hit").select("user_id", "is_hit").distinct()
        return eligible_users.join(hits.hint("merge"), "user_id", "left").selectExpr(
            "count(*) AS tested_users",
            "try_divide(count(is_hit), count(*)) AS holdout_hit_rate",
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "row_counts": count_valid_rows(self._all, is_valid_rating()),
            "summary": self.summary(),
            "chart": self.popularity.chart.selectExpr("place", *COURSE_COLUMNS).orderBy(
                "place"
            ),
            "offers": self.offers,
        }


def course_popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular unseen courses for each user, with the baseline hit rate."""
    baseline = PopularCourses(COURSE_VIEWS.read(spark, data_dir))
    hit_rate = baseline.summary().first().holdout_hit_rate
    return baseline.offers.withColumn("holdout_hit_rate", lit(hit_rate).cast("double"))
