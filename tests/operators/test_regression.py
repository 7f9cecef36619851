"""Tests for linear and logistic regression, covering MLlib parity and degenerate inputs."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, expr, lit

from rowcast.frames import create_local_dataframe
from rowcast.operators.features.encoding import Features
from rowcast.operators.metrics import ConfusionScores
from rowcast.operators.regression import logistic, penalties
from rowcast.operators.regression.linear import build_linear_problem
from rowcast.operators.regression.logistic import logistic_problem
from rowcast.operators.regression.model import LinearModel, LogisticModel
from rowcast.operators.regression.penalties import (
    Penalty,
    minimise_batched,
    quadratic_search,
)
from rowcast.operators.statistics import moments
from tests.support.tables import (
    assert_same_rows,
    close_to,
    counted_jobs,
    track_row_reads,
    collect_sorted_tuples,
)

FEATURES = Features(("a", "b", "constant"), ("kind",))
PENALTIES = [Penalty(), Penalty(0.05, 0), Penalty(0.05, 0.5), Penalty(0.05, 1)]
WIDE_FEATURES = Features(("a",), ("code", "kind"))
WIDE_GRID = penalties.penalty_grid((0.001, 0.01, 0.1), (0, 0.5, 1))


@pytest.fixture(scope="module")
def rows(spark):
    rng, n = np.random.default_rng(3), 400
    a = rng.normal(5, 2, n)
    b = rng.exponential(40, n)
    kind = rng.choice(list("ppqrs"), n)
    y = a - b / 30 + 2 * (kind == "q") + rng.normal(0, 1.5, n)
    data = {
        "a": a,
        "b": b,
        "constant": 0.1,
        "kind": kind,
        "y": y,
        "label": (y > 4).astype(int),
    }
    return spark.createDataFrame(
        pd.DataFrame(data).assign(part=np.arange(n) % 3)
    ).coalesce(1)


def weights(model):
    return [model.intercept, *model.coefficients]


def to_mllib_params(penalty):
    return {
        "regParam": penalty.reg_param,
        "elasticNetParam": penalty.elastic_net,
        "tol": 1e-13,
    }


def test_linear_weights_and_metrics_match_mllib(rows):
    problem = build_linear_problem(rows, FEATURES, "y", col("part"))
    for model in problem.fit_each(PENALTIES, [0, 1]):
        features_df = model.encoding.with_ml_vector(rows)
        estimator = LinearRegression(labelCol="y", **to_mllib_params(model.penalty))
        # Zero out the constant feature because MLlib treats its rounding error as variance.
        train_df = model.encoding.with_ml_vector(rows.withColumn("constant", lit(0)))
        mllib_model = estimator.fit(train_df.filter("part < 2"))
        assert weights(model) == close_to(weights(mllib_model), 1e-5)
        predictions_df = mllib_model.transform(features_df.filter("part = 2"))
        scores = problem.evaluate(model, [2])
        for metric in ("r2", "rmse"):
            evaluator = RegressionEvaluator(labelCol="y", metricName=metric)
            assert getattr(scores, metric) == close_to(
                evaluator.evaluate(predictions_df), 1e-5
            )


def test_logistic_weights_and_metrics_match_mllib(rows):
    with logistic_problem(rows, FEATURES, part=col("part")) as problem:
        models = problem.fit_each(PENALTIES, [0, 1])
        confusion_matrices = problem.evaluate_each(models, [2])
    for model, confusion in zip(models, confusion_matrices):
        features_df = model.encoding.with_ml_vector(rows)
        estimator = LogisticRegression(**to_mllib_params(model.penalty))
        mllib_model = estimator.fit(features_df.filter("part < 2"))
        assert weights(model) == close_to(weights(mllib_model), 1e-4)
        evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
        predictions_df = mllib_model.transform(features_df.filter("part = 2"))
        assert confusion.accuracy == evaluator.evaluate(predictions_df)
        assert confusion == ConfusionScores.of(model.transform(rows.filter("part = 2")))


def test_rollup_preserves_moments_when_groups_exceed_collect_limit(rows, monkeypatch):
    rows = rows.selectExpr(
        "*", "nullif(int(a) % 4, 0) AS second", "int(b) % 3 AS third"
    )
    features = Features(("a", "b"), ("kind", "second", "third"))
    results = []
    for limit in (10**6, 100):
        monkeypatch.setattr(moments, "MAX_CELL_VALUES", limit)
        summary = moments.Summary.scan(rows, features, "y", col("part"))
        results.append(summary.moments(summary.encoding([0]), [1, 2]))
    identity = np.eye(len(results[0].mean))
    assert results[1].times(identity) == close_to(results[0].times(identity), 1e-12)
    assert results[1].mean == close_to(results[0].mean, 1e-12)


def make_high_cardinality_data(cardinality):
    rng, n = np.random.default_rng(5), 4 * cardinality
    a = rng.normal(5, 2, n)
    code = np.arange(n) % cardinality
    kind = rng.integers(6, size=n)
    y = a + np.sin(code) + kind / 3 + rng.normal(0, 1, n)
    return pd.DataFrame(
        {"a": a, "code": code, "kind": kind, "y": y, "label": (y > 6).astype(int)}
    )


def assert_optimality_conditions(
    model, pdf, label_col, inverse_link, ridge_scale, ddof, tolerance
):
    """Assert that the KKT optimality conditions hold on the raw data and return the residuals."""
    categories = model.encoding.dictionary.values()
    codes = [
        pd.Index(categories[name]).get_indexer(pdf[name].astype(str))
        for name in categories
    ]
    coef_blocks = np.split(model.coefficients[1:], [len(categories["code"]) - 1])
    margin = model.intercept + model.coefficients[0] * pdf.a
    margin += sum(np.append(block, 0)[code] for block, code in zip(coef_blocks, codes))
    residuals = pdf[label_col] - inverse_link(margin)
    n = len(pdf)
    frequencies = np.concatenate([np.bincount(code)[:-1] for code in codes]) / n
    feature_std = np.sqrt(
        np.append(pdf.a.var(ddof=0), frequencies * (1 - frequencies)) * n / (n - ddof)
    )
    residual_sums = [
        [residuals @ pdf.a],
        *(np.bincount(code, residuals)[:-1] for code in codes),
    ]
    scaled_coefs = model.coefficients * feature_std
    lasso = model.penalty.lasso
    neg_gradient = (
        np.concatenate(residual_sums) / n / feature_std
        - model.penalty.ridge / ridge_scale * scaled_coefs
    )
    assert (
        abs(residuals.mean()) < tolerance
        and np.abs(neg_gradient).max() <= lasso + tolerance
    )
    assert neg_gradient[scaled_coefs != 0] == close_to(
        lasso * np.sign(scaled_coefs[scaled_coefs != 0]), tolerance
    )
    return residuals


def test_linear_grid_with_3000_features_fits_and_evaluates_in_one_scan(spark):
    pdf = make_high_cardinality_data(3_000)
    df, n_rows_read = track_row_reads(spark.createDataFrame(pdf))
    with counted_jobs(spark) as jobs:
        problem = build_linear_problem(df, WIDE_FEATURES, "y")
        models = problem.fit_each([Penalty(), *WIDE_GRID])
        scores = problem.evaluate_each(models)
    assert n_rows_read.value == len(pdf) and len(jobs) <= 8
    for model, model_scores in zip(models, scores):
        residuals = assert_optimality_conditions(
            model, pdf, "y", np.asarray, pdf.y.std(ddof=0), 0, 1e-9
        )
        assert model_scores.rmse == close_to(np.sqrt((residuals**2).mean()))


def test_logistic_grid_with_500_features_shares_passes_across_models(spark):
    pdf = make_high_cardinality_data(500)
    df, n_rows_read = track_row_reads(spark.createDataFrame(pdf))
    with counted_jobs(spark) as jobs, logistic_problem(df, WIDE_FEATURES) as problem:
        models = problem.fit_each(WIDE_GRID)
        confusion_matrices = problem.evaluate_each(models)
    assert n_rows_read.value == 2 * len(pdf) and len(jobs) <= 25
    for model, confusion in zip(models, confusion_matrices):
        residuals = assert_optimality_conditions(
            model, pdf, "label", lambda x: 1 / (1 + np.exp(-x)), 1, 1, 1e-6
        )
        assert confusion.accuracy == close_to((residuals.abs() < 0.5).mean())


def test_distributed_and_local_pair_statistics_give_same_models(rows, monkeypatch):
    rows = rows.selectExpr("*", "int(b) % 3 AS second")
    features = Features(("a", "b"), ("kind", "second"))
    results = []
    for limit in (10**6, 30):
        monkeypatch.setattr(moments, "MAX_CELL_VALUES", limit)
        monkeypatch.setattr(moments, "MAX_LOCAL_PAIRS", limit)
        tracked_df, n_rows_read = track_row_reads(rows)
        problem = build_linear_problem(tracked_df, features, "y", col("part"))
        model = problem.fit(PENALTIES[2], [0, 1], without=["b"])
        results.append(
            [*weights(model), model.objective, problem.evaluate(model, [2]).r2]
        )
        assert problem.evaluate(problem.fit(parts=[7]), [2]).r2 is None
        assert (n_rows_read.value, model.coefficients[1]) == (400, 0)
        with logistic_problem(rows, features, part=col("part")) as problem:
            model = problem.fit(PENALTIES[2], [0, 1])
            results.append(
                [*weights(model), model.objective, *problem.evaluate(model, [2]).cells]
            )
    assert results[2] == close_to(results[0], 1e-9)
    assert results[3] == close_to(results[1], 1e-3)


def test_fit_raises_on_non_convergence(rows, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="1 passes"), logistic_problem(
        rows, FEATURES
    ) as problem:
        problem.fit()
    monkeypatch.setattr(penalties, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="1 steps"):
        build_linear_problem(rows, FEATURES, "y").fit()


def test_fit_is_numerically_stable_with_large_offsets(rows):
    shifted_df = rows.withColumns({"a": col("a") + 1e9, "y": col("y") - 1e9})
    baseline, shifted = (
        build_linear_problem(df, FEATURES, "y").fit() for df in (rows, shifted_df)
    )
    assert shifted.coefficients == close_to(baseline.coefficients, 1e-6)
    with logistic_problem(rows, FEATURES) as baseline, logistic_problem(
        shifted_df, FEATURES
    ) as shifted:
        assert shifted.fit().coefficients == close_to(baseline.fit().coefficients, 1e-5)


def test_collinear_features_leave_predictions_unchanged(rows):
    collinear_df = rows.withColumn("both", expr("a + 2 * b"))
    baseline_model = build_linear_problem(rows, FEATURES, "y").fit()
    collinear_model = build_linear_problem(
        collinear_df, Features(("a", "b", "both"), ("kind",)), "y"
    ).fit()
    assert_same_rows(
        collinear_model.transform(collinear_df), baseline_model.transform(collinear_df)
    )


def test_constant_label_is_predicted_exactly(rows):
    constant_label_df = rows.withColumn("label", lit(1))
    problem = build_linear_problem(constant_label_df, FEATURES)
    model = problem.fit(Penalty(0.1))
    assert (
        weights(model) == [1, 0, 0, 0, 0, 0, 0] and problem.evaluate(model).r2 is None
    )
    with logistic_problem(constant_label_df, FEATURES) as problem:
        assert collect_sorted_tuples(
            problem.fit().transform(constant_label_df).select("probability").distinct()
        ) == [(1.0,)]


def test_logistic_fit_handles_separable_classes_and_outliers(spark):
    examples = [(x, int(x > 0)) for x in range(-20, 21)] + [(2_000_000_000, 1)]
    df = create_local_dataframe(spark, examples, "x int, label int")
    with logistic_problem(df, Features(("x",))) as problem:
        weak_reg_model, strong_reg_model = problem.fit_each(
            [Penalty(1e-4), Penalty(1, 1)]
        )
    assert (
        weak_reg_model.coefficients[0] > 0 == strong_reg_model.coefficients[0]
        and weak_reg_model.objective < strong_reg_model.objective
    )
    with logistic_problem(df.filter("x <= 20"), Features(("x",))) as problem:
        assert problem.evaluate(problem.fit()).accuracy == 1


def test_rejects_null_features_and_non_binary_labels(rows):
    with pytest.raises(ValueError, match="must not be null"):
        build_linear_problem(
            rows.withColumn("a", expr("nullif(part, 1)")), FEATURES, "y"
        )
    with pytest.raises(Exception, match="part must be 0 or 1"):
        with logistic_problem(rows, FEATURES, "part"):
            pass


def test_save_and_load_preserves_predictions(spark, rows, tmp_path):
    model = build_linear_problem(rows, FEATURES, "y").fit(PENALTIES[2])
    model.save(str(tmp_path))
    loaded = LinearModel.load(spark, str(tmp_path))
    assert (loaded.penalty, loaded.objective) == (model.penalty, model.objective)
    assert collect_sorted_tuples(loaded.transform(rows)) == collect_sorted_tuples(
        model.transform(rows)
    )
    with pytest.raises(ValueError, match="holds a LinearModel"):
        LogisticModel.load(spark, str(tmp_path))


@settings(deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    n_rows=st.integers(2, 30),
    width=st.integers(1, 12),
    lasso=st.sampled_from([1e-7, 1e-2, 1.0]),
)
def test_lasso_solution_is_optimal_with_duplicate_features(seed, n_rows, width, lasso):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, width))[:, rng.integers(width, size=width + 2)]
    hessian = x.T @ x / n_rows
    linear_term = x.T @ rng.normal(size=n_rows) / n_rows
    solver = quadratic_search(
        linear_term, np.zeros(len(linear_term)), np.full(len(linear_term), lasso)
    )
    (solution,) = minimise_batched([solver], lambda vectors: vectors @ hessian)
    neg_gradient = linear_term - hessian @ solution
    assert np.all(np.abs(neg_gradient) <= lasso + 1e-8)
    assert neg_gradient[solution != 0] == close_to(
        lasso * np.sign(solution[solution != 0]), 1e-8
    )


def test_confusion_matrix_metrics():
    confusion = ConfusionScores(
        true_positives=3, false_positives=2, false_negatives=1, true_negatives=4
    )
    assert (confusion.recall, confusion.precision, confusion.accuracy) == (
        0.75,
        0.6,
        0.7,
    )
    assert (confusion.false_positive_rate, confusion.r2) == close_to((1 / 3, -0.25))
    assert (
        ConfusionScores(0, 0, 0, 5).recall is None
        and ConfusionScores(0, 0, 0, 5).r2 is None
    )
