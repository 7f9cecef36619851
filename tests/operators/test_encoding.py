"""Tests for dictionary encoding and feature vectors, covering MLlib parity and size-limit fallbacks."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array

from rowcast.frames import create_local_dataframe
from rowcast.operators import lookups
from rowcast.operators.features import dictionaries
from rowcast.operators.features.dictionaries import fit_dictionary
from rowcast.operators.features.encoding import Encoding, Features
from rowcast.operators.features.stages import FeatureEncoder
from tests.support.tables import assert_same_rows, collect_sorted_tuples

FEATURES = Features(("size",), ("colour", "grade"))


@pytest.fixture
def rows(spark):
    return spark.range(0, 600, numPartitions=3).selectExpr(
        "id",
        "id % 4 AS size",
        "if(id % 3 = 0, 'red', 'shade ' || id % 50) AS colour",
        "9 + id % 2 AS grade",
    )


def features_to_arrays(df):
    return df.select("id", vector_to_array("features"))


def test_frequency_ties_are_ordered_lexicographically(rows):
    values = fit_dictionary(rows, ["colour", "grade"]).values()
    assert values["grade"] == ["10", "9"]
    assert values["colour"][:4] == ["red", "shade 0", "shade 1", "shade 10"]


def test_all_vector_formats_match_mllib(rows):
    stages = [
        StringIndexer(inputCols=["colour", "grade"], outputCols=["i", "j"]),
        OneHotEncoder(inputCols=["i", "j"], outputCols=["u", "v"]),
        VectorAssembler(inputCols=["size", "u", "v"], outputCol="features"),
    ]
    expected = collect_sorted_tuples(
        features_to_arrays(Pipeline(stages=stages).fit(rows).transform(rows))
    )
    pipeline_model = Pipeline(stages=[FeatureEncoder(FEATURES)]).fit(rows)
    encoding = pipeline_model.stages[0].encoding
    assert (
        collect_sorted_tuples(features_to_arrays(pipeline_model.transform(rows)))
        == expected
    )
    assert (
        collect_sorted_tuples(encoding.with_dense_vector(rows).select("id", "features"))
        == expected
    )
    sparse_df = encoding.with_sparse_vector(rows).select(
        "id", "positions", "feature_values"
    )
    assert collect_sorted_tuples(sparse_df) == [
        (row_id, np.flatnonzero(vector).tolist(), [x for x in vector if x])
        for row_id, vector in expected
    ]


def test_null_and_unseen_categories_encode_as_zeros(spark):
    schema = "id int, kind string"
    train_df = create_local_dataframe(
        spark, [(0, "a"), (0, "a"), (0, ""), (0, None)], schema
    )
    encoding = Encoding.learn(train_df, Features(("id",), ("kind",), omit_rarest=False))
    test_df = create_local_dataframe(spark, [(1, ""), (2, "A"), (3, None)], schema)
    vectors = collect_sorted_tuples(
        features_to_arrays(encoding.with_ml_vector(test_df))
    )
    assert vectors == [(1, [1, 0, 1]), (2, [2, 0, 0]), (3, [3, 0, 0])]
    unseen_counts_df = encoding.with_sparse_vector(test_df).select("id", "n_unseen")
    assert collect_sorted_tuples(unseen_counts_df) == [(1, 0), (2, 1), (3, 0)]
    assert collect_sorted_tuples(encoding.terms()) == [
        (0, "id"),
        (1, "kind=a"),
        (2, "kind="),
    ]


def test_encoding_is_unchanged_when_dictionary_exceeds_collect_and_broadcast_limits(
    rows, monkeypatch
):
    local_encoding = Encoding.learn(rows, FEATURES)
    expected = local_encoding.with_sparse_vector(rows).toArrow()
    monkeypatch.setattr(dictionaries, "MAX_INLINE_VALUES", 10)
    assert_same_rows(local_encoding.with_sparse_vector(rows), expected)
    monkeypatch.setattr(dictionaries, "MAX_LOCAL_VALUES", 10)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 400)
    distributed_encoding = Encoding.learn(rows, FEATURES)
    assert_same_rows(
        distributed_encoding.dictionary.table, local_encoding.dictionary.table
    )
    assert_same_rows(distributed_encoding.with_sparse_vector(rows), expected)

    encoded_df = distributed_encoding.dictionary.encode(
        rows, {"colour": "code"}
    ).select("id", "code")
    decoded_df = distributed_encoding.dictionary.decode(encoded_df, "code", "colour")
    assert_same_rows(decoded_df.select("id", "colour"), rows.select("id", "colour"))
    with pytest.raises(ValueError, match="too many values"):
        distributed_encoding.dictionary.values()
