"""Segment incoming competitors with streaming k-means."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from rowcast.frames import create_local_dataframe
from rowcast.functions.values import all_finite
from rowcast.functions.vectors import assemble_vector
from rowcast.operators.clustering import kmeans
from rowcast.plans.gym.examples import MEASURES
from rowcast.plans.gym.segments import DEFAULT_SEGMENT_COUNT
from rowcast.sources.tables import GYM_COMPETITORS
from rowcast.storage import make_run_path
from rowcast.streaming.job import StreamingJob
from rowcast.streaming.tables import BatchTable

CENTER_SCHEMA = "cluster_id int, center array<double>, cluster_weight double"
ASSIGNMENT_SCHEMA = "competitor_id bigint, cluster_id int, squared_distance double"


class StreamingSegmentation(StreamingJob):
    """Cluster incoming competitors with mini-batch k-means on unscaled features.

    Centers are initialized from the first competitors. Each batch updates every center to the
    weighted mean of its previous and new members, then assigns its rows to the updated centers.
    Cluster IDs are stable, and competitors are never reassigned. A ``decay`` below 1 downweights
    earlier data on every batch, so that the centers can adapt to drift.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = DEFAULT_SEGMENT_COUNT,
        decay: float = 1.0,
    ):
        super().__init__(spark, folder)
        self._k = k
        self._decay = decay
        self.centers = BatchTable(spark, f"{folder}/centers", CENTER_SCHEMA)
        self.assignments = BatchTable(spark, f"{folder}/assignments", ASSIGNMENT_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(all_finite(*MEASURES))
        return valid_df.select(
            "competitor_id", assemble_vector(MEASURES).alias("features")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_clusters = sorted(self.centers.previous(batch_id).collect())
        centers = np.array([row.center for row in prev_clusters]).reshape(
            -1, len(MEASURES)
        )
        with kmeans.point_set(batch_df, len(MEASURES)) as points:
            if len(centers) < self._k:
                centers = self._topped_up(centers, points)
            (stats,) = points.measure([centers])

        weights = stats.sizes.astype(float)
        weights[: len(prev_clusters)] += [
            self._decay * row.cluster_weight for row in prev_clusters
        ]
        step_sizes = np.divide(
            stats.sizes, weights, out=np.zeros(len(weights)), where=weights > 0
        )
        centers = centers + step_sizes[:, None] * (stats.means - centers)

        centers_df = create_local_dataframe(
            self.spark, zip(range(len(centers)), centers, weights), CENTER_SCHEMA
        )
        self.centers.commit(batch_id, centers_df.coalesce(1))
        self.assignments.commit(
            batch_id, kmeans.assign_clusters(batch_df, centers).drop("features")
        )

    def result(self) -> DataFrame:
        """Return each competitor's assignment with the cluster's latest center and weight."""
        assignments_df = self.assignments.read()
        centers_df = broadcast(
            self.centers.latest()
        )  # At most k rows, so safe to broadcast.
        joined_df = assignments_df.join(centers_df, "cluster_id")
        return joined_df.select(*assignments_df.columns, "center", "cluster_weight")

    def _topped_up(self, centers: np.ndarray, points: kmeans.PointSet) -> np.ndarray:
        """Extend ``centers`` to at most k with the batch's centers farthest from existing ones."""
        candidates = points.cluster([self._k])[0].centers
        sq_dists = (
            ((candidates[:, None] - centers) ** 2)
            .sum(axis=2)
            .min(axis=1, initial=np.inf)
        )
        farthest_first = [
            i for i in np.argsort(-sq_dists, kind="stable") if sq_dists[i] > 0
        ]
        return np.vstack([centers, candidates[farthest_first]])[: self._k]


def stream_gym_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the competitor stream into five incrementally updated segments."""
    job = StreamingSegmentation(spark, make_run_path(spark, "segments"))
    return job.catch_up(GYM_COMPETITORS.read_stream(spark, data_dir))
