"""Tests that every analysis handles empty tables and produces a scalable query plan."""

import re

import pytest

from rowcast.catalog import discover_analyses
from rowcast.operators import lookups
from rowcast.plans.courses.ratings import get_viewer_history
from rowcast.sources.tables import ALL_TABLES, COURSE_VIEWS
from tests.support.tables import (
    AnalysisRunner,
    assert_same_rows,
    executed_plans,
    count_cached_datasets,
    get_physical_plan,
    write_table,
)

# Matches cross joins, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = (
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    runner = AnalysisRunner(spark, tmp_path_factory.mktemp("empty"))
    for table in ALL_TABLES:
        write_table(runner.folder, table, [])
    runner.run_all()
    return runner


@pytest.mark.parametrize("name", discover_analyses())
def test_analysis_handles_empty_tables(empty, name):
    assert empty.arrow(discover_analyses()[name]).column_names


def test_plans_have_no_unscalable_operators(tables):
    for name, analysis in discover_analyses().items():
        plan = tables.plan(analysis)
        assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan), name
        assert (
            len(re.findall(r"\) ArrowEvalPython", plan)) <= 1
        ), f"{name} calls Python twice"


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [
        ("gym_reps_regression", 2),
        ("gym_segmentation", 3),
        ("house_price_model", 1),
        ("engagement_forecast", 1),
        ("engagement_monthly_backtest", 1),
        ("inactivity_model", 2),
        ("trial_conversion_model", 3),
        ("course_popularity_baseline", 1),
        ("subscriber_feature_drift", 1),
    ],
)
def test_training_jobs_have_scalable_plans_and_bounded_scan_counts(
    built, name, n_scans
):
    with executed_plans(built.spark) as plans:
        discover_analyses()[name](built.spark, str(built.folder)).toArrow()
    assert len(plans) > 1 and not any(
        re.search(UNSCALABLE_OPERATOR_PATTERN, plan) for plan in plans
    )
    # A cached scan appears in every plan that reads it, so deduplicate by the cache's columns.
    scans = [plan for plan in plans if str(built.folder) in plan]
    caches = [
        re.search(r"InMemoryRelation\s+Arguments: \[.*?\]", plan) for plan in scans
    ]
    assert (
        0 < len({cache[0] for cache in caches if cache}) + caches.count(None) <= n_scans
    )


@pytest.mark.parametrize("name", ["holdout_predictions_with_fallback"])
def test_lookups_above_broadcast_threshold_add_no_extra_scan(built, monkeypatch, name):
    expected = built.arrow(discover_analyses()[name])
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "MIN_ROWS_PER_SALT", 4)
    result_df = discover_analyses()[name](built.spark, str(built.folder))
    assert get_physical_plan(result_df).count(") Scan parquet") == 1
    assert_same_rows(result_df, expected)


def test_analyses_do_not_leak_cached_datasets(tables):
    for analysis in discover_analyses().values():
        tables.arrow(analysis)
    assert count_cached_datasets(tables.spark) == 0


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("house_price_quantiles_by_zipcode", "price,zipcode", "IsNotNull(price)"),
        (
            "course_pair_correlations",
            "user_id,course_id,proportion_watched",
            "IsNotNull(user_id)",
        ),
        ("baseline_confusion_matrix", "last_month_views,next_month_views", ""),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(built, name, columns, pushed):
    plan = built.plan(discover_analyses()[name])
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.sub(r":\w+", "", schema) == columns
    assert pushed in plan


def test_viewer_history_pushes_down_user_filter(built):
    assert "EqualTo(user_id,-7)" in get_physical_plan(
        get_viewer_history(built.frame(COURSE_VIEWS), -7)
    )
