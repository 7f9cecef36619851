"""Competitor segmentation with k-means clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, posexplode

from rowcast.frames import create_local_dataframe
from rowcast.functions.values import all_finite, array_literal
from rowcast.operators.clustering import kmeans
from rowcast.operators.clustering.silhouette import cluster_cohesion
from rowcast.operators.features.encoding import Encoding, Features
from rowcast.operators.features.scaling import Standardiser
from rowcast.operators.statistics.profiling import count_valid_rows
from rowcast.plans.gym.examples import MEASURES, has_required_fields
from rowcast.sources.tables import GYM_COMPETITORS

FEATURES = Features(MEASURES, ("gender",))
SEGMENT_COUNTS = range(2, 9)
DEFAULT_SEGMENT_COUNT = 5


class Segmentation:
    """Cluster competitors for each ``k`` (2 to 8 by default) and report clustering metrics.

    The features are one-hot encoded gender, age, height, weight and repetitions, all unscaled.
    """

    def __init__(
        self, competitors: DataFrame, k_values: Sequence[int] = SEGMENT_COUNTS
    ):
        self._all = competitors
        self._spark = competitors.sparkSession
        self._encoding, self._vectors = _encode_features(competitors)
        with kmeans.point_set(self._vectors, self._encoding.size) as points:
            clusterings = points.cluster(k_values)
            self.silhouettes = dict(zip(k_values, points.silhouettes(clusterings)))
        self.clusterings = dict(zip(k_values, clusterings))

    def quality(self) -> DataFrame:
        """Return the sum of squared errors (SSE) and silhouette score for each ``k``."""
        rows = [
            (k, model.sse, self.silhouettes[k]) for k, model in self.clusterings.items()
        ]
        return create_local_dataframe(
            self._spark, rows, "k int, sse double, silhouette double"
        )

    def clusters(self) -> DataFrame:
        """Return the centroid, size and SSE of each cluster."""
        rows = [
            (k, cluster_id, *cluster)
            for k, model in self.clusterings.items()
            for cluster_id, cluster in enumerate(
                zip(model.centers, model.sizes, model.errors)
            )
        ]
        schema = "k int, cluster_id int, center array<double>, cluster_size bigint, sse double"
        return create_local_dataframe(self._spark, rows, schema)

    def named_centers(self) -> DataFrame:
        """Return the centroids in long format, with one row per cluster and feature name."""
        terms = self._encoding.terms().withColumn(
            "position", expr(f"pmod(position - {len(MEASURES)}, {self._encoding.size})")
        )
        return (
            self.clusters()
            .selectExpr("k", "cluster_id", "posexplode(center) AS (position, value)")
            .join(terms, "position")
            .selectExpr("k", "cluster_id", "term AS feature", "value")
        )

    def assignments(self) -> DataFrame:
        """Return each competitor's cluster per ``k``, with cluster size and clustering metrics."""
        nearest = kmeans.nearest_centers(
            [model.centers for model in self.clusterings.values()]
        )
        metrics = array_literal(
            [
                {
                    "k": k,
                    "sizes": model.sizes.tolist(),
                    "sse": model.sse,
                    "silhouette": score,
                }
                for (k, model), score in zip(
                    self.clusterings.items(), self.silhouettes.values()
                )
            ],
            "array<struct<k: int, sizes: array<bigint>, sse: double, silhouette: double>>",
        )
        return (
            self._vectors.select(
                "competitor_id", posexplode(nearest).alias("index", "nearest")
            )
            .withColumn("facts", metrics[col("index")])
            .selectExpr(
                "facts.k",
                "competitor_id",
                "nearest.cluster_id",
                "facts.sizes[nearest.cluster_id] AS cluster_size",
                "facts.sse",
                "facts.silhouette",
            )
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "row_counts": count_valid_rows(self._all, has_required_fields()),
            "quality": self.quality(),
            "clusters": self.clusters(),
            "centers": self.named_centers(),
            "assignments": self.assignments(),
        }


def _encode_features(competitors: DataFrame) -> tuple[Encoding, DataFrame]:
    valid_competitors = competitors.filter(has_required_fields())
    encoding = Encoding.learn(valid_competitors, FEATURES)
    return encoding, encoding.with_dense_vector(
        valid_competitors, indicators_first=True
    )


def gym_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every competitor to a cluster for each ``k`` from 2 to 8."""
    return Segmentation(GYM_COMPETITORS.read(spark, data_dir)).assignments()


def gym_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid, size and SSE of each competitor cluster."""
    return Segmentation(GYM_COMPETITORS.read(spark, data_dir)).clusters()


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count competitors per cluster to identify clusters that are too small to be useful."""
    return gym_cluster_centers(spark, data_dir).select(
        "k", "cluster_id", "cluster_size"
    )


def segment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SSE and silhouette score per ``k`` to help choose the number of clusters."""
    return Segmentation(GYM_COMPETITORS.read(spark, data_dir)).quality()


def named_segment_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's centroid values by feature name."""
    return Segmentation(GYM_COMPETITORS.read(spark, data_dir)).named_centers()


def five_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign competitors to five clusters, with each one's squared distance to the centroid."""
    encoding, vectors = _encode_features(GYM_COMPETITORS.read(spark, data_dir))
    with kmeans.point_set(vectors, encoding.size) as points:
        (clustering,) = points.cluster([DEFAULT_SEGMENT_COUNT])
    assignments = kmeans.assign_clusters(vectors, clustering.centers)
    return assignments.select("competitor_id", "cluster_id", "squared_distance")


def five_segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SSE of each of the five clusters to identify those with low cohesion."""
    by_cluster = five_segments(spark, data_dir).groupBy("cluster_id")
    return by_cluster.agg(
        count("*").alias("n_rows"), F.sum("squared_distance").alias("sse")
    )


def gym_kmeans_repeatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run deterministic k-means, initialised with the first five distinct vectors by ID."""
    encoding, vectors = _encode_features(GYM_COMPETITORS.read(spark, data_dir))
    initial_centers = kmeans.first_distinct_vectors(
        vectors, DEFAULT_SEGMENT_COUNT, "competitor_id", encoding.size
    )
    with kmeans.point_set(vectors, encoding.size) as points:
        centers = points.settle(initial_centers)
    assignments = kmeans.assign_clusters(vectors, centers)
    return assignments.select("competitor_id", "cluster_id", "squared_distance")


def gym_scaled_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster on standardised measurements and select the ``k`` with the best silhouette score."""
    competitors = GYM_COMPETITORS.read(spark, data_dir).filter(all_finite(*MEASURES))
    vectors = competitors.withColumn(
        "features", Standardiser.learn(competitors, MEASURES).vector()
    )
    with kmeans.point_set(vectors, len(MEASURES)) as points:
        clusterings = points.cluster(SEGMENT_COUNTS)
        silhouettes = points.silhouettes(clusterings)
    valid_scores = [score for score in silhouettes if score is not None]
    best_index = silhouettes.index(max(valid_scores, default=None))
    return kmeans.assign_clusters(vectors, clusterings[best_index].centers).select(
        "competitor_id",
        lit(SEGMENT_COUNTS[best_index]).alias("best_k"),
        "cluster_id",
        array_literal(silhouettes, "array<double>").alias("silhouettes"),
    )


def gender_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster cohesion of the measurements by gender, as a baseline for segmentation."""
    cohesion = cluster_cohesion(
        GYM_COMPETITORS.read(spark, data_dir), "gender", MEASURES
    )
    return cohesion.drop("center")
