"""Update users' course progress and recommendations from a stream of viewing reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct

from rowcast.operators.matching import MATCHES_TYPE
from rowcast.operators.recommendation.alternating import (
    fit_users,
    merged_pairs,
    with_new_items,
)
from rowcast.operators.recommendation.factors import Vectors, ranked
from rowcast.plans.courses.ratings import (
    rename_items_to_courses,
    is_valid_rating,
    views_to_ratings,
)
from rowcast.plans.courses.recommendations import N_RECOMMENDATIONS, TASTES, fit_tastes
from rowcast.sources.tables import COURSE_VIEWS
from rowcast.storage import checkpoint_dataframe, make_run_path
from rowcast.streaming.job import StreamingJob
from rowcast.streaming.tables import BatchTable, UpsertTable

RATING_TOTALS_SCHEMA = (
    "user_id bigint, item_id bigint, n_ratings bigint, total double, bucket int"
)
ITEM_FACTORS_SCHEMA = "item_id bigint, n_ratings bigint, vector array<double>"
RECOMMENDATIONS_SCHEMA = f"user_id bigint, matches {MATCHES_TYPE}, refreshed_in bigint"


class CourseProgress(StreamingJob):
    """Upsert the latest report for each user and course, regardless of arrival order.

    Reports with a null timestamp are treated as oldest. Ties go to the higher proportion watched.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.progress = UpsertTable(
            spark, f"{folder}/latest", COURSE_VIEWS.schema, _get_latest_reports
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid_rating())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.progress.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.progress.read()


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    return (
        reports.groupBy("user_id", "course_id")
        .agg(F.max(struct("reported_at", "proportion_watched")).alias("latest"))
        .select(
            "user_id", "course_id", "latest.proportion_watched", "latest.reported_at"
        )
    )


class RecommendationRefresh(StreamingJob):
    """Incrementally refresh each user's top five unwatched courses.

    Ratings are aggregated per user and course, and hash-partitioned by user into ``n_buckets``
    buckets. Each batch reads only its users' buckets and fits their factors against the stored
    course factors. Factors for new courses are fitted from their viewers. Every ``retrain_every``
    batches, ratings are compacted, course factors are fully retrained, and all users are refreshed.

    ``n_buckets`` must not change after the job's first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retrain_every: int = 24,
        n_buckets: int = 32,
    ):
        super().__init__(spark, folder)
        self._retrain_every = retrain_every
        self._bucket = pmod(F.hash("user_id"), lit(n_buckets))
        self.pairs = UpsertTable(
            spark,
            f"{folder}/pairs",
            RATING_TOTALS_SCHEMA,
            _aggregate_ratings,
            retrain_every,
            "bucket",
        )
        self.course_vectors = BatchTable(
            spark, f"{folder}/course_vectors", ITEM_FACTORS_SCHEMA
        )
        self.lists = UpsertTable(
            spark,
            f"{folder}/lists",
            RECOMMENDATIONS_SCHEMA,
            _get_latest_recommendations,
            compact_every=retrain_every,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return views_to_ratings(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint_dataframe(
            merged_pairs(batch_df).withColumn("bucket", self._bucket)
        )
        self.pairs.upsert(batch_id, updates_df)
        item_factors_df = self.course_vectors.previous(batch_id)
        known_items = Vectors(
            item_factors_df, "item_id", item_factors_df.count(), TASTES.rank
        )
        if batch_id % self._retrain_every == 0 or known_items.size == 0:
            history_df = self.pairs.read(batch_id)
            factors = fit_tastes(history_df)
        else:
            history_df = checkpoint_dataframe(self.history_of(updates_df, batch_id))
            factors = fit_users(
                history_df, with_new_items(history_df, known_items, TASTES), TASTES
            )
        if factors.items is not known_items:
            self.course_vectors.commit(batch_id, factors.items.table)
        recs_df = factors.recommendation_lists(N_RECOMMENDATIONS, excluded=history_df)
        self.lists.upsert(
            batch_id, recs_df.selectExpr("*", f"{batch_id}L AS refreshed_in")
        )

    def history_of(self, viewers_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the given users' aggregated ratings, scanning only their bucket partitions."""
        users_df = viewers_df.select("user_id").distinct()
        buckets = [
            bucket for (bucket,) in users_df.select(self._bucket).distinct().collect()
        ]
        pruned_df = self.pairs.read(batch_id).filter(col("bucket").isin(buckets))
        return pruned_df.join(users_df, "user_id", "semi")

    def result(self) -> DataFrame:
        return rename_items_to_courses(ranked(self.lists.read()))


def _aggregate_ratings(pairs: DataFrame) -> DataFrame:
    sums = F.sum("n_ratings").alias("n_ratings"), F.sum("total").alias("total")
    return pairs.groupBy("bucket", "user_id", "item_id").agg(*sums)


def _get_latest_recommendations(lists: DataFrame) -> DataFrame:
    return lists.groupBy("user_id").agg(
        max_by("matches", "refreshed_in").alias("matches"),
        F.max("refreshed_in").alias("refreshed_in"),
    )


def stream_course_progress_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream viewing reports into a table of each user's latest progress per course."""
    job = CourseProgress(spark, make_run_path(spark, "progress"))
    return job.catch_up(COURSE_VIEWS.read_stream(spark, data_dir))


def stream_recommendation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream viewing reports and return each user's top five unwatched courses."""
    job = RecommendationRefresh(spark, make_run_path(spark, "recommendations"))
    return job.catch_up(COURSE_VIEWS.read_stream(spark, data_dir))
