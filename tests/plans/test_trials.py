"""Tests for the free-trial analyses against exported tree rules and a brute-force reference tree."""

import numpy as np
import pandas as pd
import pytest

from rowcast.catalog import read_analysis_sql
from rowcast.plans.trials import conversion, examples, usage
from rowcast.sources.tables import FREE_TRIALS
from rowcast.streaming.trials import stream_trial_scoring
from tests.support import brute_force as brute
from tests.support.tables import close_to

USAGE_FEATURES = ["rebill_period", "chapter_access_count", "seconds_watched"]


@pytest.fixture
def trials(tables):
    groups = (
        tables.sql(read_analysis_sql(examples.country_groups))
        .to_pandas()
        .drop(columns="country")
    )
    rows = tables.rows(FREE_TRIALS).merge(groups).dropna(subset=USAGE_FEATURES)
    rows = rows.assign(
        label=(rows.payments_made >= 1).astype(int),
        is_holdout=brute.buckets(rows.trial_id) >= 8000,
    )
    return rows.set_index("trial_id").sort_index()


@pytest.fixture
def training(trials):
    rows = trials[~trials.is_holdout]
    return rows.assign(
        greedy_rate=brute.fit_predict_greedy_tree(
            rows, USAGE_FEATURES, "country_group", depth=3
        )
    )


def index_by_trial_id(result):
    return result.set_index("trial_id").sort_index()


def compute_accuracy_gap(predictions, training):
    """Return the reference tree's training accuracy minus that of the given predictions."""
    reference_correct = (training.greedy_rate > 0.5) == training.label
    return (
        reference_correct.mean()
        - (predictions[training.index] == training.label).mean()
    )


def traverse_tree(nodes, rows):
    """Yield each node in a tree's node table along with the rows routed to it."""
    rows_by_node = {1: rows}
    for node in nodes.sort_values("node_id").itertuples():
        node_rows = rows_by_node.pop(node.node_id)
        if node.feature is None:
            assert node.left_groups is None and np.isnan(node.threshold)
        else:
            assert node.node_id < 8 and (node.left_groups is None) != np.isnan(
                node.threshold
            )
            values = node_rows[node.feature]
            is_numeric = node.feature in USAGE_FEATURES
            left_mask = (
                values <= node.threshold
                if is_numeric
                else values.isin(node.left_groups)
            )
            rows_by_node |= {
                2 * node.node_id: node_rows[left_mask],
                2 * node.node_id + 1: node_rows[~left_mask],
            }
        yield node, node_rows
    assert not rows_by_node


def get_leaf_values(nodes, rows, column):
    values = pd.Series(np.nan, rows.index)
    for node, node_rows in traverse_tree(nodes, rows):
        values[node_rows.index] = getattr(node, column)
    return values


def test_tree_rules_reproduce_predictions(tables, trials, training):
    nodes = tables.run(conversion.trial_tree_rules)
    for node, rows in traverse_tree(nodes, training):
        assert (node.n_rows, node.n_converted) == (len(rows), rows.label.sum())
        assert node.prediction == (rows.label.mean() > 0.5)
    predictions = get_leaf_values(nodes, trials, "prediction")
    assert compute_accuracy_gap(predictions, training) <= 0.04
    holdout = index_by_trial_id(tables.run(conversion.tree_holdout_predictions))
    assert holdout.prediction.to_dict() == predictions[trials.is_holdout].to_dict()


def test_forest_rules_reproduce_predictions(tables, trials, training):
    forest = tables.run(conversion.trial_forest_rules).groupby("tree_id")
    probability = (
        sum(get_leaf_values(nodes, trials, "probability") for _, nodes in forest) / 20
    )
    assert list(forest.groups) == list(range(20))
    assert compute_accuracy_gap(probability > 0.5, training) <= 0.07
    holdout = index_by_trial_id(tables.run(conversion.forest_holdout_predictions))
    assert holdout.probability.to_numpy() == close_to(probability[trials.is_holdout])
    assert list(holdout.prediction) == list(holdout.probability > 0.5)


def test_conversion_models_score_every_valid_trial(tables, trials, training):
    result = index_by_trial_id(tables.run(conversion.trial_conversion_model))
    input_columns = ["country_group", "label", "is_holdout"]
    assert result[input_columns].to_dict() == trials[input_columns].to_dict()
    majority_class = result[~result.is_holdout].groupby("tree_leaf").label.mean() > 0.5
    assert set(majority_class.index) <= set(range(8))
    assert list(result.tree_prediction) == list(majority_class[result.tree_leaf])
    assert compute_accuracy_gap(result.tree_prediction, training) <= 0.04
    assert compute_accuracy_gap(result.forest_prediction, training) <= 0.07

    accuracy = tables.run(conversion.conversion_accuracy).sort_values("is_holdout")
    for model in ("tree", "forest"):
        correct_by_split = (result[f"{model}_prediction"] == result.label).groupby(
            result.is_holdout
        )
        actual = accuracy[accuracy.model == model][["n_rows", "accuracy"]].to_numpy()
        assert actual == close_to(correct_by_split.agg(["size", "mean"]))


def test_combined_rules_include_both_models(tables):
    rules = tables.run(conversion.conversion_rules).groupby("model")
    analyses_by_model = {
        "tree": conversion.trial_tree_rules,
        "forest": conversion.trial_forest_rules,
    }
    for model, analysis in analyses_by_model.items():
        assert list(rules.get_group(model).threshold) == close_to(
            tables.run(analysis).threshold
        )


def test_rate_tree_predicts_training_conversion_rate_per_leaf(tables, trials, training):
    result = index_by_trial_id(tables.run(conversion.trial_conversion_rate_tree))
    rates = result[~result.is_holdout].groupby("tree_leaf").label.mean()
    assert result.is_holdout.to_dict() == trials.is_holdout.to_dict()
    assert set(rates.index) <= set(range(8))
    assert result.predicted_rate.to_numpy() == close_to(rates[result.tree_leaf])
    mse = np.mean((result.predicted_rate[training.index] - training.label) ** 2)
    assert mse <= 1.1 * np.mean((training.greedy_rate - training.label) ** 2)
    rule_predictions = get_leaf_values(
        tables.run(conversion.conversion_rate_rules), trials, "conversion_rate"
    )
    assert result.predicted_rate.to_numpy() == close_to(rule_predictions)


def test_importances_rank_all_features_and_sum_to_one(tables):
    result = tables.run(conversion.trial_forest_feature_importance).sort_values(
        "importance_rank"
    )
    assert sorted(result.feature) == sorted(["country_group", *USAGE_FEATURES])
    assert (
        result.importance.is_monotonic_decreasing
        and result.importance.sum() == close_to(1)
    )


def test_feature_not_used_to_generate_labels_has_lowest_importance(built):
    result = built.run(conversion.trial_forest_feature_importance).set_index("feature")
    assert set(result.importance_rank[["seconds_watched", "rebill_period"]]) == {1, 2}
    assert result.importance_rank["chapter_access_count"] == 4


def test_streaming_scores_match_batch_tree(tables, trials):
    scores = index_by_trial_id(tables.run(stream_trial_scoring))
    nodes = tables.run(conversion.trial_tree_rules).eval("rate = n_converted / n_rows")
    assert list(scores.index) == sorted(tables.rows(FREE_TRIALS).trial_id)
    assert scores.drop(trials.index).drop(columns="country_group").isna().all(axis=None)
    scored = scores.loc[trials.index]
    assert scored.probability.to_numpy() == close_to(
        get_leaf_values(nodes, trials, "rate")
    )
    assert list(scored.prediction) == list(scored.probability > 0.5)
    assert (scored.groupby("tree_leaf").probability.nunique() == 1).all()


def test_bin_edges_are_observed_values_within_rank_tolerance(tables):
    result = tables.run(usage.trial_feature_bin_edges).sort_values("edge_no")
    for feature in USAGE_FEATURES:
        values = tables.rows(FREE_TRIALS)[feature].dropna()
        edges = result[result.feature == feature]
        assert list(edges.edge_no) == list(range(1, 32)) and set(edges.n_values) == {
            len(values)
        }
        tolerance = 0.0005 + 1 / len(values)
        for edge in edges.itertuples():
            lower_rank = (values < edge.edge_value).mean()
            upper_rank = (values <= edge.edge_value).mean()
            assert (
                lower_rank < upper_rank
                and lower_rank - tolerance
                <= edge.edge_no / 32
                <= upper_rank + tolerance
            )
