"""Tests for the course analyses against brute-force implementations and held-out ratings."""

import numpy as np
import pandas as pd
import pytest

from rowcast.plans.courses import evaluation
from rowcast.plans.courses.ratings import course_rating_columns
from rowcast.sources.tables import COURSE_VIEWS
from rowcast.streaming.courses import stream_recommendation_refresh
from tests.support import brute_force as brute
from tests.support.tables import close_to

RATING_KEY = ["user_id", "course_id"]


@pytest.fixture
def views(tables):
    pdf = brute.filter_finite_rows(
        tables.rows(COURSE_VIEWS), [*RATING_KEY, "proportion_watched"]
    )
    pdf = pdf.astype(dict.fromkeys(RATING_KEY, "int64")).rename(
        columns={"proportion_watched": "share"}
    )
    pdf = pdf.assign(is_holdout=brute.buckets(pdf.user_id, pdf.course_id) >= 9000)
    return pdf.sort_values([*RATING_KEY, "share"], ignore_index=True)


def count_ratings(views):
    return [
        *views.groupby("course_id").size().items(),
        *views.groupby("user_id").size().items(),
    ]


def compute_expected_biases(views, n_alternations=10):
    """Return the global mean percentage watched, the course biases and the user biases."""
    centered_ratings = views.share * 100 - views.share.mean() * 100
    user_biases = pd.Series(0.0, views.user_id.unique())
    for _ in range(n_alternations):
        course_biases = (centered_ratings - views.user_id.map(user_biases)).groupby(
            views.course_id
        ).mean() / 1.1
        user_biases = (centered_ratings - views.course_id.map(course_biases)).groupby(
            views.user_id
        ).mean() / 1.1
    return views.share.mean() * 100, course_biases, user_biases


def test_holdout_predictions_correlate_with_ratings_and_flag_cold_starts(tables, views):
    training = views[~views.is_holdout]
    holdout = views[views.is_holdout]
    is_known = holdout[RATING_KEY].isin(training.to_dict("list")).all(axis=1).to_numpy()
    result = tables.run(evaluation.course_holdout_predictions).sort_values(
        [*RATING_KEY, "rating"]
    )
    assert (
        result[RATING_KEY].to_numpy().tolist()
        == holdout[RATING_KEY].to_numpy().tolist()
    )
    assert list(result.rating) == list(holdout.share * 100)
    assert (
        list(result.cold_start) == list(~is_known) == list(np.isnan(result.prediction))
    )
    assert (
        tables.arrow(evaluation.course_holdout_predictions)["prediction"].null_count
        == 0
    )
    assert result.prediction.corr(result.rating) > 0.3

    global_mean, course_biases, user_biases = compute_expected_biases(
        training, n_alternations=11
    )
    holdout_course_bias = holdout.course_id.map(course_biases).fillna(0)
    holdout_user_bias = holdout.user_id.map(user_biases).fillna(0)
    expected = np.where(
        is_known,
        result.prediction,
        global_mean + holdout_course_bias + holdout_user_bias,
    )
    fallback_result = tables.run(
        evaluation.holdout_predictions_with_fallback
    ).sort_values([*RATING_KEY, "rating"])
    assert list(fallback_result.prediction) == close_to(expected, 1e-6)


def test_tuning_selects_lowest_validation_rmse_and_beats_mean_baseline(tables, views):
    result = tables.run(evaluation.course_recommender_tuning)
    best_trial = result[result.is_best].squeeze()
    assert len(result) == len(result.groupby(["rating_scale", "rank", "reg_param"])) > 1
    assert best_trial.validation_rmse == result.validation_rmse.min()
    assert result.holdout_rmse.count() == 1
    assert best_trial.holdout_rmse < views.share[views.is_holdout].std()


def test_wide_matrix_has_one_column_per_course(tables, views):
    expected = views.pivot_table("share", "user_id", "course_id", "sum") * 100
    result = tables.run(course_rating_columns).set_index("user_id").sort_index()
    assert list(result.columns) == list(map(str, expected.columns))
    assert list(result.index) == list(expected.index)
    np.testing.assert_allclose(result, expected)
