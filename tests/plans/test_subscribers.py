"""Tests for the subscriber analyses against brute-force reference implementations."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from rowcast.plans.subscribers import engagement, inactivity, segments
from rowcast.sources.tables import CHAPTER_VIEWS
from tests.support import brute_force as brute
from tests.support.tables import close_to

NUMERIC_FEATURES = ["first_sub", "age", "all_time_views", "last_month_views"]
CATEGORICAL_FEATURES = ["payment_method_type", "country", "rebill_period_in_months"]
PARAM_GRID = list(product((0.01, 0.1, 0.3, 0.5, 0.7, 1), (0, 0.5, 1)))
CONFUSION_MATRIX_COLUMNS = [
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
]


class ReferenceDataset:
    """Valid observations with their dense feature matrix, labels and split masks."""

    def __init__(self, observations: pd.DataFrame):
        fill_values = dict.fromkeys([*NUMERIC_FEATURES, "next_month_views"], 0)
        self.rows = observations.dropna(subset=["age", *CATEGORICAL_FEATURES]).fillna(
            fill_values
        )
        self.x = brute.build_design_matrix(
            self.rows, NUMERIC_FEATURES, CATEGORICAL_FEATURES
        )
        self.views = self.rows.next_month_views.to_numpy()
        self.inactive = self.views <= 0
        bucket = brute.buckets(self.rows.obs_id)
        self.fitting = bucket < 8100
        self.training = bucket < 9000
        self.holdout = bucket >= 9000
        self.validation = self.training & ~self.fitting
        self.everything = bucket >= 0

    def margins(self, weights):
        return brute.with_intercept(self.x) @ weights

    def scores(self, weights, mask):
        return brute.r2_and_rmse(self.views[mask], self.margins(weights)[mask])

    def ridge(self, mask):
        return brute.ridge(self.x[mask], self.views[mask], 0.1)

    def squared_loss(self, mask, reg_param, elastic_net):
        return brute.PenalisedLoss(
            self.x[mask], self.views[mask], reg_param, elastic_net
        )

    def log_loss(self, mask, reg_param, elastic_net):
        return brute.PenalisedLoss(
            self.x[mask], self.inactive[mask], reg_param, elastic_net, logistic=True
        )


@pytest.fixture
def examples(tables):
    return ReferenceDataset(tables.rows(CHAPTER_VIEWS))


@pytest.fixture
def active(tables):
    return ReferenceDataset(tables.rows(CHAPTER_VIEWS).query("is_cancelled == False"))


def get_model_weights(model):
    return np.append(model.intercept, model.coefficients)


def estimates(result, examples):
    assert len(result) == 1 + examples.x.shape[1]
    return (
        result.set_index("term").estimate[["intercept", *examples.x.columns]].to_numpy()
    )


def test_penalty_path_minimises_loss_at_every_grid_point(tables, examples):
    path = tables.run(engagement.engagement_penalty_path)
    assert list(zip(path.reg_param, path.elastic_net)) == PARAM_GRID
    for model, penalty in zip(path.itertuples(), PARAM_GRID):
        loss = examples.squared_loss(examples.everything, *penalty)
        assert (model.objective, loss.at(get_model_weights(model))) == close_to(
            [loss.minimum()] * 2
        )
        assert model.n_nonzero == np.count_nonzero(model.coefficients)
        assert model.r2 == close_to(
            examples.scores(get_model_weights(model), examples.everything)[0]
        )
    sparse_weights = estimates(
        tables.run(engagement.sparse_engagement_coefficients), examples
    )
    assert sparse_weights == close_to(
        get_model_weights(path.iloc[PARAM_GRID.index((0.1, 0.5))])
    )


def test_forecast_refits_with_penalty_selected_on_validation_set(tables, examples):
    candidates = [
        examples.squared_loss(examples.fitting, *params).minimiser()
        for params in PARAM_GRID
    ]
    validation_r2 = [
        examples.scores(weights, examples.validation)[0] for weights in candidates
    ]
    report = tables.run(engagement.engagement_tuning_report)
    assert list(report.validation_r2) == close_to(validation_r2)

    model = tables.run(engagement.engagement_forecast).squeeze()
    penalty = PARAM_GRID[np.argmax(validation_r2)]
    weights = get_model_weights(model)
    loss = examples.squared_loss(examples.training, *penalty)
    assert (model.reg_param, model.elastic_net) == penalty
    assert loss.at(weights) == close_to(loss.minimum())
    assert model.train_rows == examples.training.sum()
    assert model.holdout_rows == examples.holdout.sum()
    assert model.train_r2 == close_to(examples.scores(weights, examples.training)[0])
    assert model.holdout_r2 == close_to(examples.scores(weights, examples.holdout)[0])


def test_cancelled_comparison_evaluates_both_models_on_active_subscribers(
    tables, examples
):
    is_active = examples.rows.is_cancelled.eq(False).to_numpy()
    test_mask = examples.holdout & is_active
    result = tables.run(engagement.engagement_cancelled_comparison).set_index(
        "training_set"
    )
    train_masks = {"all": examples.training, "active": examples.training & is_active}
    for name, train_mask in train_masks.items():
        weights = examples.ridge(train_mask)
        metrics = (
            *examples.scores(weights, test_mask),
            examples.margins(weights)[test_mask].mean(),
        )
        assert list(result.loc[name]) == close_to(
            [train_mask.sum(), test_mask.sum(), *metrics]
        )


def test_backtest_trains_on_earlier_months_only(tables, examples):
    months = (
        pd.to_datetime(examples.rows.observation_date)
        .to_numpy()
        .astype("datetime64[M]")
    )
    test_months = np.unique(months[~np.isnat(months)])[1:]
    result = tables.run(engagement.engagement_monthly_backtest).set_index("month_start")
    assert list(result.index) == test_months.tolist()
    for month, actual in zip(test_months, result.to_numpy()):
        train_mask = months < month
        test_mask = months == month
        metrics = examples.scores(examples.ridge(train_mask), test_mask)
        assert actual == close_to([train_mask.sum(), test_mask.sum(), *metrics])


def test_inactivity_tuning_report_matches_reference_minima(tables, examples):
    report = tables.run(inactivity.inactivity_tuning_report)
    labels = examples.inactive[examples.validation]
    assert list(zip(report.reg_param, report.elastic_net)) == PARAM_GRID
    for row, penalty in zip(report.itertuples(), PARAM_GRID):
        loss = examples.log_loss(examples.fitting, *penalty)
        weights = loss.minimiser()
        predictions = examples.margins(weights)[examples.validation] > 0
        r2, _ = brute.r2_and_rmse(labels, predictions)
        metrics = (len(labels), np.mean(predictions == labels), r2)
        assert row.objective == close_to(loss.at(weights), 1e-9)
        assert (row.validation_rows, row.accuracy, row.r2) == close_to(metrics)
    assert list(report.index[report.is_best]) == [report.r2.idxmax()]
    model = tables.run(inactivity.inactivity_model).squeeze()
    assert (model.reg_param, model.elastic_net) == PARAM_GRID[report.r2.idxmax()]


@pytest.mark.parametrize(
    ("analysis", "rows"),
    [
        (inactivity.inactivity_model, "examples"),
        (inactivity.active_inactivity_model, "active"),
    ],
)
def test_inactivity_model_refits_and_scores_train_and_holdout(
    tables, request, analysis, rows
):
    examples = request.getfixturevalue(rows)
    model = tables.run(analysis).squeeze()
    loss = examples.log_loss(examples.training, model.reg_param, model.elastic_net)
    assert loss.at(get_model_weights(model)) == close_to(loss.minimum(), 1e-9)

    predictions = examples.margins(get_model_weights(model)) > 0
    labels = examples.inactive
    confusion_masks = [
        predictions & labels,
        predictions & ~labels,
        ~predictions & labels,
        ~predictions & ~labels,
    ]
    assert list(model[CONFUSION_MATRIX_COLUMNS]) == [
        mask[examples.holdout].sum() for mask in confusion_masks
    ]
    assert model.train_rows == examples.training.sum()
    assert model.holdout_rows == examples.holdout.sum()
    assert model.train_accuracy == close_to(
        (predictions == labels)[examples.training].mean()
    )
    assert model.holdout_accuracy == close_to(
        (predictions == labels)[examples.holdout].mean()
    )
    assert model.holdout_recall == close_to(
        predictions[labels & examples.holdout].mean()
    )


def test_holdout_rates_match_tuned_model_confusion_matrix(tables):
    counts = list(
        tables.run(inactivity.inactivity_model).squeeze()[CONFUSION_MATRIX_COLUMNS]
    )
    rates = tables.run(inactivity.inactivity_holdout_rates).sort_values("label")
    assert rates[CONFUSION_MATRIX_COLUMNS].to_numpy().tolist() == [counts[::-1], counts]


def test_inactivity_coefficients_match_logistic_ridge_fit(tables, examples):
    expected = examples.log_loss(examples.everything, 0.01, 0).minimiser()
    actual = estimates(tables.run(inactivity.inactivity_coefficients), examples)
    assert actual == close_to(expected, 1e-4)


def test_every_active_observation_gets_one_risk_score(tables, active):
    margins = active.margins(active.log_loss(active.everything, 0.01, 0).minimiser())
    expected = active.rows.assign(
        label=active.inactive,
        probability=brute.sigmoid(margins),
        prediction=margins > 0,
    )
    expected = expected.drop_duplicates("obs_id").sort_values("obs_id")
    result = tables.run(inactivity.inactivity_risk_scores).sort_values("obs_id")
    assert list(result.obs_id) == list(expected.obs_id)
    assert result.to_numpy() == close_to(expected[result.columns], 1e-5)


def test_threshold_curve_counts_holdout_scores_above_each_threshold(tables, examples):
    weights = examples.log_loss(examples.training, 0.01, 0).minimiser()
    probability = brute.sigmoid(examples.margins(weights))[examples.holdout]
    scores = tables.run(inactivity.holdout_inactivity_scores)
    assert np.sort(scores.probability) == close_to(np.sort(probability), 1e-5)

    positives, negatives = (
        scores.probability[scores.label == label] for label in (1, 0)
    )
    assert len(positives) == examples.inactive[examples.holdout].sum()
    assert tables.run(inactivity.inactivity_threshold_curve).to_numpy().tolist() == [
        [
            t,
            len(positives),
            len(negatives),
            sum(positives > t / 100),
            sum(negatives > t / 100),
        ]
        for t in range(1, 100)
    ]


def test_segment_profiles_match_nearest_center_assignment(tables):
    rows = tables.rows(CHAPTER_VIEWS).dropna(subset="age")
    features = rows[NUMERIC_FEATURES[1:]].fillna(0)
    points = (features / features.std()).to_numpy()
    result = tables.run(segments.subscriber_segment_profiles).sort_values("cluster_id")
    centers = result[[f"center_{name}" for name in features]].to_numpy()
    sq_dists = brute.squared_distances(points, centers / features.std().to_numpy())
    labels = sq_dists.argmin(axis=1)
    sse = sq_dists.min(axis=1).sum()
    assert list(result.cluster_id) == list(range(5))
    assert centers.tolist() == sorted(centers.tolist())
    assert list(result.n_rows) == list(np.bincount(labels))
    is_inactive = ~rows.next_month_views.gt(0)
    assert list(result.inactive_rate) == close_to(is_inactive.groupby(labels).mean())
    assert list(result.cancelled_rate) == close_to(
        rows.is_cancelled.eq(True).groupby(labels).mean()
    )
    assert sse == pytest.approx(brute.within_cluster_sse(points, labels), rel=1e-3)
    assert sse <= 1.15 * brute.best_known_sse(points, 5)
