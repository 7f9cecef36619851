"""Tests for correlations and feature selection with nulls and constant or collinear columns."""

import pytest

from rowcast.frames import create_local_dataframe
from rowcast.operators.regression.selection import collinearity, forward_selection
from rowcast.operators.statistics.correlation import (
    correlation_matrix,
    pairwise_correlations,
    target_correlations,
)
from rowcast.operators.statistics.profiling import approx_distinct_counts
from rowcast.plans.courses.ratings import course_audience_estimates
from rowcast.sources.tables import COURSE_VIEWS
from tests.support.tables import close_to, collect_sorted_tuples


@pytest.fixture
def gappy(spark):
    rows = [(1, 2, 0.1), (2, None, 0.1), (3, 7, 0.1), (4, 8, 0.1)]
    return create_local_dataframe(spark, rows, "x int, y int, constant double")


def test_correlations_treat_nulls_as_zero_like_dataframe_corr(gappy):
    expected = [None, 1, close_to(gappy.corr("x", "y"))]
    assert [
        row[-1]
        for row in collect_sorted_tuples(target_correlations(gappy, "x", gappy.columns))
    ] == expected
    assert [
        row[-1]
        for row in collect_sorted_tuples(correlation_matrix(gappy, gappy.columns))[3:6]
    ] == expected


@pytest.mark.parametrize("offset", [0, 1e12])
def test_pairwise_correlations_exclude_nulls(gappy, offset):
    result = pairwise_correlations(
        gappy.withColumn("x", gappy.x + offset), gappy.columns
    )
    stats_by_pair = {row[:2]: row[2:] for row in collect_sorted_tuples(result)}
    assert (
        stats_by_pair["y", "x"]
        == stats_by_pair["x", "y"]
        == (3, close_to(0.984324, 1e-6))
    )
    assert stats_by_pair["x", "x"] == (4, 1) and stats_by_pair["x", "constant"] == (
        4,
        None,
    )


def test_collinear_features_are_detected_and_do_not_improve_fit(spark):
    df = spark.range(50).selectExpr(
        "id AS a", "-id / 3 AS copy", "id % 7 AS b", "3 * id + id % 7 + id % 2 AS y"
    )
    report = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(collinearity(df, ["a", "copy", "b"]))
    }
    assert report["a"] == (close_to(1), None, "copy", close_to(-1))
    assert report["b"][2] == "a"
    steps = collect_sorted_tuples(forward_selection(df, ["b", "copy", "a"], "y"))
    assert [step[1] for step in steps] == ["copy", "b", "a"]
    assert steps[1][2] <= steps[2][2] == close_to(steps[1][2])
    assert forward_selection(df.filter("b = 0"), ["a"], "b").isEmpty()


def test_approx_user_counts_are_within_tolerance_and_ignore_duplicates(tables):
    views = tables.rows(COURSE_VIEWS).dropna(subset=["user_id", "course_id"])
    exact_counts = views.groupby("course_id").user_id.agg(["size", "nunique"])
    result = tables.run(course_audience_estimates).sort_values("course_id")
    assert list(result.n_rows) == list(exact_counts["size"])
    assert list(result.approx_users) == pytest.approx(
        list(exact_counts["nunique"]), rel=0.1, abs=3
    )
    (approx_total_users,) = result.approx_all_users.unique()
    assert approx_total_users == pytest.approx(views.user_id.nunique(), rel=0.1)
    duplicated_df = (
        tables.frame(COURSE_VIEWS).union(tables.frame(COURSE_VIEWS)).repartition(3)
    )
    counts_with_duplicates = collect_sorted_tuples(
        approx_distinct_counts(duplicated_df, "course_id", "user_id").drop("n_rows")
    )
    assert counts_with_duplicates == collect_sorted_tuples(
        tables.arrow(course_audience_estimates).drop_columns("n_rows")
    )
