"""Tests for the gym analyses against brute-force reference implementations."""

import numpy as np
import pytest

from rowcast.plans.gym import repetitions, segments
from rowcast.sources.tables import GYM_COMPETITORS
from tests.support import brute_force as brute
from tests.support.tables import close_to

MEASURES = ["age", "height", "weight", "no_of_reps"]


@pytest.fixture
def complete(tables):
    return tables.rows(GYM_COMPETITORS).dropna().sort_values("competitor_id")


@pytest.fixture
def features(complete):
    matrix = brute.build_design_matrix(complete, MEASURES, ["gender"])
    return matrix[[*matrix.columns[len(MEASURES) :], *MEASURES]]


@pytest.fixture
def points(features):
    return features.to_numpy()


def test_coefficients_match_least_squares_fit(tables, complete):
    x = brute.build_design_matrix(complete, MEASURES[:3], ["gender"])
    weights = brute.ridge(x, complete.no_of_reps)
    result = tables.run(repetitions.gym_reps_coefficients).set_index("term")
    assert sorted(result.index) == sorted(["intercept", *x.columns])
    assert result.estimate[["intercept", *x.columns]].to_numpy() == close_to(weights)
    metrics = brute.r2_and_rmse(complete.no_of_reps, brute.with_intercept(x) @ weights)
    model_summary = result[["n_rows", "r2", "rmse"]].drop_duplicates().to_numpy()
    assert model_summary == close_to([[len(complete), *metrics]])


def test_segmentation_reports_correct_cluster_sizes_sse_and_silhouette(
    tables, complete, points
):
    result = tables.run(segments.gym_segmentation).sort_values(["k", "competitor_id"])
    assert list(result.k.unique()) == list(range(2, 9))
    for k, rows in result.groupby("k"):
        labels = rows.cluster_id.to_numpy()
        (sse,), (silhouette,) = rows.sse.unique(), rows.silhouette.unique()
        assert list(rows.competitor_id) == list(complete.competitor_id)
        assert set(labels) == set(range(k))
        assert list(rows.cluster_size) == list(np.bincount(labels)[labels])
        assert sse == pytest.approx(brute.within_cluster_sse(points, labels), rel=1e-3)
        assert sse <= 1.15 * brute.best_known_sse(points, k)
        assert silhouette == close_to(brute.silhouettes(points, labels).mean())


def test_centers_are_sorted_and_stats_match_nearest_center_assignment(tables, points):
    result = tables.run(segments.gym_cluster_centers).sort_values(["k", "cluster_id"])
    for k, rows in result.groupby("k"):
        centers = np.stack(rows.center)
        sq_dists = brute.squared_distances(points, centers)
        assert list(rows.cluster_id) == list(range(k))
        assert centers.tolist() == sorted(centers.tolist())
        assert list(rows.cluster_size) == list(np.bincount(sq_dists.argmin(axis=1)))
        assert rows.sse.to_numpy() == close_to(
            np.bincount(sq_dists.argmin(axis=1), sq_dists.min(axis=1))
        )


def test_segmentation_reports_are_consistent(tables, features):
    clusters = (
        tables.run(segments.gym_cluster_centers)
        .set_index(["k", "cluster_id"])
        .sort_index()
    )
    sizes = (
        tables.run(segments.segment_sizes).set_index(["k", "cluster_id"]).sort_index()
    )
    assert sizes.cluster_size.equals(clusters.cluster_size)
    quality = tables.run(segments.segment_quality).sort_values("k")
    assert quality.sse.to_numpy() == close_to(clusters.groupby("k").sse.sum())
    named_centers = tables.run(segments.named_segment_centers)
    centers = named_centers.pivot(
        index=["k", "cluster_id"], columns="feature", values="value"
    )
    assert centers[features.columns].to_numpy() == close_to(np.stack(clusters.center))


def test_five_segments_match_k_sweep_result(tables, points):
    clusters = (
        tables.run(segments.gym_cluster_centers)
        .query("k == 5")
        .sort_values("cluster_id")
    )
    sq_dists = brute.squared_distances(points, np.stack(clusters.center))
    assignments = tables.run(segments.five_segments).sort_values("competitor_id")
    assert list(assignments.cluster_id) == list(sq_dists.argmin(axis=1))
    assert assignments.squared_distance.to_numpy() == close_to(sq_dists.min(axis=1))
    errors = tables.run(segments.five_segment_errors).sort_values("cluster_id")
    assert errors[["n_rows", "sse"]].to_numpy() == close_to(
        clusters[["cluster_size", "sse"]]
    )


def test_repeatable_kmeans_initializes_from_first_distinct_points(
    tables, features, points
):
    sq_dists = brute.squared_distances(
        points,
        brute.run_lloyd_kmeans(points, features.drop_duplicates().to_numpy()[:5]),
    )
    result = tables.run(segments.gym_kmeans_repeatable).sort_values("competitor_id")
    assert list(result.cluster_id) == list(sq_dists.argmin(axis=1))
    assert result.squared_distance.to_numpy() == close_to(sq_dists.min(axis=1))


def test_scaled_segmentation_selects_k_with_highest_silhouette(tables):
    rows = brute.filter_finite_rows(tables.rows(GYM_COMPETITORS), MEASURES).sort_values(
        "competitor_id"
    )
    points = (
        (rows[MEASURES] - rows[MEASURES].mean()) / rows[MEASURES].std()
    ).to_numpy()
    result = tables.run(segments.gym_scaled_segmentation).sort_values("competitor_id")
    (best_k,), silhouettes = result.best_k.unique(), result.silhouettes.iloc[0]
    labels = result.cluster_id.to_numpy()
    centers = [points[labels == cluster].mean(axis=0) for cluster in range(best_k)]
    assert list(result.competitor_id) == list(rows.competitor_id)
    assert len(silhouettes) == 7 and best_k == 2 + np.argmax(silhouettes)
    assert max(silhouettes) == close_to(brute.silhouettes(points, labels).mean())
    assert (
        np.mean(brute.squared_distances(points, centers).argmin(axis=1) == labels)
        > 0.98
    )
    assert brute.within_cluster_sse(points, labels) <= 1.15 * brute.best_known_sse(
        points, best_k
    )


def test_gender_cohesion_matches_pairwise_silhouette(tables, complete):
    scores = brute.silhouettes(
        complete[MEASURES].to_numpy(), complete.gender.to_numpy()
    )
    expected = complete.assign(score=scores).groupby("gender").score.mean()
    result = tables.run(segments.gender_cohesion).sort_values("gender")
    assert result.silhouette.to_numpy() == close_to(expected)
