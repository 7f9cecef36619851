"""Tests for the house analyses against brute-force reference implementations."""

from itertools import product

import numpy as np
import pytest

from rowcast.plans.houses import evaluation, markets, pricing, screening
from rowcast.plans.houses.examples import SPLIT, filter_valid_sales
from rowcast.sources.tables import HOUSES
from tests.support import brute_force as brute
from tests.support.tables import close_to

NUMERIC_FEATURES = [
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "sqft_above_share",
    "floors",
]
CATEGORICAL_FEATURES = ["house_condition", "grade", "zipcode"]
LOCAL_FEATURES = ["bedrooms", "bathrooms", "sqft_living", "floors"]
CANDIDATES = list(screening.CANDIDATE_FEATURES)
SPLIT_METRIC_COLUMNS = [
    "train_rows",
    "holdout_rows",
    "train_r2",
    "train_rmse",
    "holdout_r2",
    "holdout_rmse",
]


@pytest.fixture
def houses(tables):
    rows = tables.rows(HOUSES)
    return rows.assign(
        sqft_above_share=rows.sqft_above / rows.sqft_living,
        bucket=brute.buckets(rows.house_id),
    )


@pytest.fixture
def sales(houses):
    return brute.filter_finite_rows(houses, ["price", *NUMERIC_FEATURES])


def encode(rows, training):
    return brute.build_design_matrix(
        rows,
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        learn_from=training,
        omit_rarest=False,
    )


def predict(rows, training, weights=None):
    """Predict prices with the training set's encoding, fitting ridge weights if none are given."""
    if weights is None:
        weights = brute.ridge(encode(training, training), training.price, 0.1)
    return brute.with_intercept(encode(rows, training)) @ weights


def assert_same_predictions(result, expected):
    columns = ["house_id", "prediction"]
    assert result.sort_values(columns)[columns].to_numpy() == close_to(
        expected.sort_values(columns)[columns]
    )


def test_tuning_report_matches_reference_minima(tables, sales):
    fitting = sales.query("bucket < 6400")
    validation = sales.query("6400 <= bucket < 8000")
    report = tables.run(pricing.house_price_tuning_report)
    grid = list(product((0.01, 0.1, 0.5), (0, 0.5, 1)))
    assert list(zip(report.reg_param, report.elastic_net)) == grid
    for row in report.itertuples():
        loss = brute.PenalisedLoss(
            encode(fitting, fitting), fitting.price, *grid[row.Index]
        )
        weights = loss.minimiser()
        r2, _ = brute.r2_and_rmse(
            validation.price, predict(validation, fitting, weights)
        )
        assert row.objective == close_to(loss.at(weights))
        assert (row.validation_rows, row.validation_r2) == close_to(
            (len(validation), r2), 1e-5
        )
    assert list(report.index[report.is_best]) == [report.validation_r2.idxmax()]


def test_price_model_refits_with_best_params_and_scores_train_and_holdout(
    tables, sales
):
    training = sales.query("bucket < 8000")
    holdout = sales.query("bucket >= 8000")
    model = tables.run(pricing.house_price_model).squeeze()
    best_candidate = (
        tables.run(pricing.house_price_tuning_report).query("is_best").squeeze()
    )
    penalty = (model.reg_param, model.elastic_net)
    weights = [model.intercept, *model.coefficients]
    assert penalty == (best_candidate.reg_param, best_candidate.elastic_net)
    loss = brute.PenalisedLoss(encode(training, training), training.price, *penalty)
    assert loss.at(np.array(weights)) == close_to(loss.minimum())

    predictions = predict(holdout, training, weights)
    train_metrics = brute.r2_and_rmse(
        training.price, predict(training, training, weights)
    )
    holdout_metrics = brute.r2_and_rmse(holdout.price, predictions)
    assert list(model[SPLIT_METRIC_COLUMNS]) == close_to(
        [len(training), len(holdout), *train_metrics, *holdout_metrics]
    )
    for analysis in (
        pricing.holdout_price_predictions,
        pricing.staged_price_predictions,
    ):
        assert_same_predictions(
            tables.run(analysis), holdout.assign(prediction=predictions)
        )


def test_fitted_pipeline_exposes_encoding_candidates_and_best_model(tables):
    training = filter_valid_sales(tables.frame(HOUSES)).filter(~SPLIT.is_holdout())
    _, encoder, tuner = pricing.fit_price_pipeline(training).stages
    model = tables.run(pricing.house_price_model).squeeze()
    assert tuner.winner.parameters[:2] == (model.reg_param, model.elastic_net)
    assert [candidate.penalty for candidate in tuner.search.candidates] == list(
        pricing.PARAM_GRID
    )
    assert encoder.encoding.size == len(model.coefficients)


def test_pipeline_reports_match_standalone_model_reports(tables):
    houses = tables.frame(HOUSES)
    pipeline_reports = pricing.PricePipeline(houses).reports()
    model_reports = pricing.PriceModel(houses).reports()
    summary = pipeline_reports["summary"]
    expected = model_reports["summary"]
    assert summary.first() == close_to(expected.select(summary.columns).first(), 1e-5)
    coefficients = dict(model_reports["coefficients"].collect())
    assert dict(pipeline_reports["coefficients"].collect()) == pytest.approx(
        coefficients, rel=1e-5, abs=1e-3
    )


def test_pipeline_predictions_include_vector_size_and_penalty(tables):
    model = tables.run(pricing.house_price_model).squeeze()
    result = tables.run(pricing.house_price_tuned_stages)
    model_metadata = set(zip(result.vector_size, result.reg_param, result.elastic_net))
    assert model_metadata == {
        (len(model.coefficients), model.reg_param, model.elastic_net)
    }
    assert_same_predictions(result, tables.run(pricing.holdout_price_predictions))


def test_pipeline_needs_either_fitting_or_validation_rows_to_predict(built):
    fitting, validation, holdout = SPLIT.sets(built.frame(HOUSES)).values()
    assert pricing.PricePipeline(holdout).holdout_predictions().isEmpty()
    for training in (fitting, validation):
        scored = (
            pricing.PricePipeline(training.union(holdout))
            .holdout_predictions()
            .toPandas()
        )
        assert (
            np.isfinite(scored.prediction).sum() == filter_valid_sales(holdout).count()
        )


def test_saved_model_scores_every_sale_with_valid_features(tables, houses, sales):
    is_valid = np.isfinite(houses[NUMERIC_FEATURES]).all(axis=1)
    houses.loc[is_valid, "prediction"] = predict(houses[is_valid], sales)
    assert_same_predictions(tables.run(pricing.house_price_batch_scoring), houses)


def test_ridge_holdout_metrics_match_reference(tables, sales):
    holdout = sales.query("bucket >= 8000")
    holdout = holdout.assign(prediction=predict(holdout, sales.query("bucket < 8000")))

    def compute_metrics(rows):
        r2, rmse = brute.r2_and_rmse(rows.price, rows.prediction)
        return [len(rows), rows.price.mean(), rows.prediction.mean(), rmse, r2]

    groups = holdout.groupby("zipcode", dropna=False)
    expected = [[zipcode, *compute_metrics(rows)] for zipcode, rows in groups]
    by_zipcode = tables.run(evaluation.house_price_errors_by_zipcode).sort_values(
        "zipcode"
    )
    assert by_zipcode.to_numpy() == close_to(expected)
    assert tables.run(evaluation.holdout_price_metrics).to_numpy() == close_to(
        [compute_metrics(holdout)]
    )


def test_cross_validation_excludes_test_fold_from_training(tables, sales):
    expected = []
    for fold, test in sales.groupby(sales.bucket // 2000):
        training = sales.drop(test.index)
        metrics = brute.r2_and_rmse(test.price, predict(test, training))
        expected.append([fold, len(training), len(test), *metrics])
    assert tables.run(evaluation.house_price_cross_validation).to_numpy() == close_to(
        expected
    )


@pytest.mark.parametrize(
    ("analysis", "names"),
    [
        (evaluation.house_feature_set_comparison, ["full", "no_bathrooms"]),
        (
            evaluation.feature_ablation,
            ["full", *[f"no_{name}" for name in NUMERIC_FEATURES]],
        ),
    ],
)
def test_feature_sets_are_compared_on_the_same_rows(tables, sales, analysis, names):
    sales = sales.dropna(subset=CATEGORICAL_FEATURES)
    training = sales.query("bucket < 8000")
    holdout = sales.query("bucket >= 8000")
    holdout = holdout[
        holdout[CATEGORICAL_FEATURES].isin(training.to_dict("list")).all(axis=1)
    ]
    result = tables.run(analysis).set_index("feature_set")
    assert list(result.index) == names
    for name in names:
        numeric = [feature for feature in NUMERIC_FEATURES if name != f"no_{feature}"]
        weights = brute.ridge(
            brute.build_design_matrix(training, numeric, CATEGORICAL_FEATURES),
            training.price,
        )
        expected = [len(training), len(holdout)]
        for split in (training, holdout):
            x = brute.build_design_matrix(
                split, numeric, CATEGORICAL_FEATURES, learn_from=training
            )
            expected += brute.r2_and_rmse(
                split.price, brute.with_intercept(x) @ weights
            )
        assert list(result.loc[name, SPLIT_METRIC_COLUMNS]) == close_to(expected)


def score_least_squares_fit(rows, features, label):
    weights = brute.ridge(rows[features], rows[label])
    return brute.r2_and_rmse(
        rows[label], brute.with_intercept(rows[features]) @ weights
    )


def test_collinearity_report_regresses_each_feature_on_the_others(tables, houses):
    rows = brute.filter_finite_rows(houses, CANDIDATES)[CANDIDATES]
    report = tables.run(screening.house_collinearity_report).set_index("feature")
    assert list(report.index) == CANDIDATES
    for name, actual in report.iterrows():
        if rows[name].nunique() == 1:
            assert actual.isna().all()
            continue
        r2, _ = score_least_squares_fit(rows, rows.columns.drop(name), name)
        correlations = rows.corr()[name].drop(name)
        assert actual.closest_feature == correlations.abs().idxmax()
        expected = [r2, 1 / (1 - r2), correlations[actual.closest_feature]]
        assert [actual.r2, actual.inflation, actual.correlation] == close_to(expected)


def test_forward_selection_adds_the_best_feature_at_each_step(tables, houses):
    rows = brute.filter_finite_rows(houses, ["price", *CANDIDATES])
    selected = []
    for step in tables.run(screening.house_forward_selection).itertuples():
        candidate_metrics = {
            c: score_least_squares_fit(rows, [*selected, c], "price")
            for c in CANDIDATES
            if c not in selected
        }
        selected.append(
            max(candidate_metrics, key=lambda name: candidate_metrics[name][0])
        )
        assert (step.step_no, step.feature) == (len(selected), selected[-1])
        assert (step.r2, step.rmse) == close_to(candidate_metrics[step.feature])
    assert len(selected) == len(CANDIDATES)


def test_price_per_feature_matches_least_squares_fit(tables, houses):
    rows = brute.filter_finite_rows(houses, ["price", *LOCAL_FEATURES])
    estimates = tables.run(markets.price_per_feature).set_index("term").estimate
    assert list(estimates[["intercept", *LOCAL_FEATURES]]) == close_to(
        brute.ridge(rows[LOCAL_FEATURES], rows.price)
    )


def test_fits_model_for_each_zipcode_with_enough_rows_and_full_rank(tables, houses):
    expected = []
    for zipcode, rows in brute.filter_finite_rows(
        houses, ["price", *LOCAL_FEATURES]
    ).groupby("zipcode"):
        model = [np.nan] * 7
        if (
            len(rows) >= 20
            and np.linalg.matrix_rank(brute.with_intercept(rows[LOCAL_FEATURES])) == 5
        ):
            model = [
                *brute.ridge(rows[LOCAL_FEATURES], rows.price),
                *score_least_squares_fit(rows, LOCAL_FEATURES, "price"),
            ]
        expected.append([zipcode, len(rows), *model])
    result = tables.run(markets.house_price_models_per_zipcode).sort_values("zipcode")
    assert result.to_numpy() == close_to(expected)


def test_price_quantiles_are_observed_values_within_rank_tolerance(tables, houses):
    groups = (
        brute.filter_finite_rows(houses, ["price"])
        .groupby("zipcode", dropna=False)
        .price
    )
    result = tables.run(markets.house_price_quantiles_by_zipcode).sort_values("zipcode")
    for (zipcode, prices), (_, actual) in zip(groups, result.iterrows(), strict=True):
        assert (actual.zipcode, actual.n_rows) == close_to((zipcode, len(prices)))
        tolerance = 0.002 + 1 / len(prices)
        for name in ("p05", "p25", "p50", "p75", "p95"):
            lower_rank = (prices < actual[name]).mean()
            upper_rank = (prices <= actual[name]).mean()
            assert (
                lower_rank < upper_rank
                and lower_rank - tolerance
                <= int(name[1:]) / 100
                <= upper_rank + tolerance
            )


def test_zipcode_cohesion_matches_pairwise_silhouette(tables, houses):
    rows = brute.filter_finite_rows(houses, ["zipcode", "latitude", "longitude"])
    scores = brute.silhouettes(
        rows[["latitude", "longitude"]].to_numpy(), rows.zipcode.to_numpy()
    )
    result = tables.run(markets.house_zipcode_cohesion).sort_values("zipcode")
    assert list(result.silhouette) == close_to(
        rows.assign(s=scores).groupby("zipcode").s.mean()
    )
