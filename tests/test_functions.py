"""Edge case tests for column expressions."""

import math

import pytest
from pyspark.sql.functions import lit

from rowcast.frames import create_local_dataframe
from rowcast.functions import values, vectors
from rowcast.plans.subscribers.examples import inactivity_flag
from rowcast.plans.trials.examples import label_trials

NUMBERS = [None, math.nan, math.inf, -math.inf, -1.5, 0.0]


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(inputs, expression, data_type="double"):
        df = create_local_dataframe(
            spark, [(value,) for value in inputs], f"x {data_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_null_nan_and_infinity_are_not_finite(evaluate):
    assert evaluate(NUMBERS, values.all_finite("x")) == [False] * 4 + [True] * 2
    assert evaluate([-(2**63)], values.all_finite("x"), "bigint") == [True]
    assert evaluate(NUMBERS, values.finite_or_default("x", 9)) == [9, 9, 9, 9, -1.5, 0]


def test_zero_fill_replaces_nulls_and_preserves_nan(evaluate):
    zero, nan, three = evaluate(
        [None, math.nan, 3.0], values.zero_fill_columns(["x"])["x"]
    )
    assert (zero, three) == (0, 3) and math.isnan(nan)


def test_safe_divide_by_zero_returns_null(evaluate):
    assert evaluate([2, 0, None], values.safe_divide(lit(1), "x"), "int") == [
        0.5,
        None,
        None,
    ]


def test_null_view_count_is_flagged_inactive(evaluate):
    assert evaluate([None, -1, 0, 2], inactivity_flag("x"), "int") == [1, 1, 1, 0]


def test_label_trials_matches_countries_exactly_and_treats_null_payments_as_unconverted(
    spark,
):
    cases = [
        ("GB", None, "GB", 0),
        ("UNKNOWN", 0, "UNKNOWN", 0),
        ("EL", 1, "EUROPE", 1),
        ("EU", 7, "EUROPE", 1),
        ("GR", -1, "OTHER", 0),
        ("gb", 1, "OTHER", 1),
        (None, 1, "OTHER", 1),
    ]
    trials_df = create_local_dataframe(
        spark, [case[:2] for case in cases], "country string, payments_made int"
    )
    assert [tuple(row) for row in label_trials(trials_df).collect()] == cases


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    text = "it's `odd` \\ ${x} 日本"
    df = spark.range(1).selectExpr(
        f"{values.text_sql(text)} AS {values.quoted('a.`b')}"
    )
    assert df.first().asDict() == {"a.`b": text}


def test_l2_normalize_preserves_direction(evaluate):
    actual = evaluate(
        [[3.0, -4.0], [0.0, 0.0]], vectors.l2_normalize("x", 2), "array<double>"
    )
    assert actual == [[0.6, -0.8], [0.0, 0.0]]
