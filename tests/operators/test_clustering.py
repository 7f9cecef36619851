"""Tests for silhouette scores on degenerate clusters."""

import numpy as np
import pytest

from rowcast.frames import create_local_dataframe
from rowcast.operators.clustering.silhouette import cluster_cohesion
from tests.support.tables import collect_sorted_tuples


def vectors(spark, points):
    return create_local_dataframe(
        spark, [(point,) for point in points], "features array<double>"
    )


def test_silhouette_handles_singletons_coincident_clusters_and_single_cluster(spark):
    points = [("lone", 9.0), *[("first", 0.1)] * 3, *[("second", 0.1)] * 7, (None, 1.0)]
    df = create_local_dataframe(spark, points, "name string, x double")
    scores = cluster_cohesion(df, "name", ["x"]).select("name", "sse", "silhouette")
    assert collect_sorted_tuples(scores) == [
        ("first", 0, 0),
        ("lone", 0, 0),
        ("second", 0, 0),
    ]
    single_cluster_scores = cluster_cohesion(df.filter("name = 'first'"), "name", ["x"])
    assert collect_sorted_tuples(single_cluster_scores) == [
        ("first", 3, [0.1], 0, None)
    ]
