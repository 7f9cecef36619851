"""Subscriber segmentation using k-means, with inactivity and churn rates per segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from rowcast.frames import create_local_dataframe
from rowcast.functions.values import all_finite, flag
from rowcast.operators.clustering import kmeans
from rowcast.operators.features.scaling import Standardiser
from rowcast.plans.subscribers.examples import (
    VIEWS,
    inactivity_flag,
    fill_missing_counts,
)
from rowcast.sources.tables import CHAPTER_VIEWS

SEGMENT_FEATURES = ("age", "all_time_views", "last_month_views")
N_SEGMENTS = 5


def subscriber_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster on standardised tenure and views, and report inactivity and churn per segment."""
    valid_df = fill_missing_counts(CHAPTER_VIEWS.read(spark, data_dir)).filter(
        all_finite(*SEGMENT_FEATURES)
    )
    standardiser = Standardiser.learn(valid_df, SEGMENT_FEATURES)
    vectors_df = valid_df.withColumn("features", standardiser.vector())
    with kmeans.point_set(vectors_df, len(SEGMENT_FEATURES)) as points:
        (clustering,) = points.cluster([N_SEGMENTS])

    centers_df = create_local_dataframe(
        spark,
        [
            (index, *center)
            for index, center in enumerate(standardiser.restore(clustering.centers))
        ],
        "cluster_id int, "
        + ", ".join(f"center_{name} double" for name in SEGMENT_FEATURES),
    )
    cluster_stats_df = (
        kmeans.assign_clusters(vectors_df, clustering.centers)
        .groupBy("cluster_id")
        .agg(
            count("*").alias("n_rows"),
            avg(inactivity_flag(VIEWS)).alias("inactive_rate"),
            avg(flag(col("is_cancelled"))).alias("cancelled_rate"),
        )
    )
    return centers_df.join(cluster_stats_df, "cluster_id", "left").fillna({"n_rows": 0})
