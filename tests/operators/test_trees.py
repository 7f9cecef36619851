"""Tests for tree node tables against the MLlib models they are extracted from."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from rowcast.frames import create_local_dataframe
from rowcast.operators.cutoffs import find_best_thresholds
from rowcast.operators.features.encoding import Features
from rowcast.operators.trees import TreeEnsemble, tree_grower
from rowcast.storage import materialize_to_parquet
from tests.support.tables import close_to, collect_sorted_tuples


def test_node_table_predictions_and_feature_importances_match_mllib(spark, monkeypatch):
    mllib_models = []
    original_fit = RandomForestClassifier.fit

    def fit_and_capture(*args):
        mllib_models.append(original_fit(*args))
        return mllib_models[-1]

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_and_capture)
    df = spark.range(500).selectExpr(
        "id % 17 AS a",
        "id % 29 AS b",
        "id % 5 AS c",
        "int(a + b + id % 7 > 25) AS label",
    )
    with tree_grower(df, Features(("a", "b", "c"))) as trainer:
        forest = trainer.forest(n_trees=6, max_depth=3)
    features_df = VectorAssembler(
        inputCols=["a", "b", "c"], outputCol="features"
    ).transform(df)
    predictions_df = (
        mllib_models[0]
        .transform(features_df)
        .select(forest.mean_label().alias("found"), vector_to_array("probability")[1])
    )
    actual, expected = np.array(collect_sorted_tuples(predictions_df)).T
    assert actual == close_to(expected)
    importances = forest.importances()
    assert [importances.get(name, 0) for name in "abc"] == close_to(
        list(mllib_models[0].featureImportances)
    )


def test_categorical_subset_splits_are_preserved_after_save_and_load(spark, tmp_path):
    counts = {"a": 9, "it's": 8, "c": 7, "": 6, "e": 5}
    examples = [
        (kind, int(kind in ("it's", "")))
        for kind, n in counts.items()
        for _ in range(n)
    ]
    df = create_local_dataframe(spark, examples, "kind string, label int")
    with tree_grower(df, Features((), ("kind",))) as trainer:
        trainer.tree(max_depth=1).save(spark, str(tmp_path / "tree"))
    tree = TreeEnsemble.load(spark, str(tmp_path / "tree"))
    assert collect_sorted_tuples(df.select("kind", tree.predicted_class())) == sorted(
        examples
    )


@pytest.mark.parametrize("labels", [[], [1], [0, 0]])
def test_unsplittable_data_produces_single_leaf(spark, labels):
    df = create_local_dataframe(
        spark, [("a", 1, y) for y in labels], "kind string, x int, label int"
    )
    with tree_grower(df, Features(("x",), ("kind",))) as trainer:
        nodes = collect_sorted_tuples(trainer.tree(max_depth=3).to_frame(spark))
    assert nodes == [
        (0, 1, len(labels), max(labels, default=0), None, None, None, None)
    ]


def test_threshold_search_picks_lowest_on_ties_and_skips_constant_features(spark):
    examples = [(1, 7, 1), (2, 7, 0), (3, 7, 0), (4, 7, 1), (None, 7, 1)]
    df = create_local_dataframe(spark, examples, "x int, constant int, label int")
    assert collect_sorted_tuples(find_best_thresholds(df, ["x", "constant"])) == [
        ("x", 1, close_to(1 / 6), 1, 1, 3, 1)
    ]


def train_forest(df):
    with tree_grower(df, Features(("a", "b"), ("kind",)), key=["id"]) as trainer:
        return trainer.forest(n_trees=20, max_depth=3)


@pytest.fixture(scope="module")
def noisy(spark):
    columns = ["hash(id) % 900 AS a", "id % 29 AS b", "string(id % 5) AS kind"]
    return spark.range(15_000).selectExpr(
        "id", *columns, "int(a / 50 + b + id % 17 > 25) AS label"
    )


def test_forest_is_independent_of_input_file_count(spark, noisy, tmp_path):
    node_tables = []
    for n_files in (1, 4):
        df = materialize_to_parquet(
            noisy.repartition(n_files), str(tmp_path / str(n_files))
        )
        node_tables.append(collect_sorted_tuples(train_forest(df).to_frame(spark)))
    assert node_tables[0] == node_tables[1]


def test_forest_scoring_codegen_stays_below_jit_method_size_limit(spark, noisy):
    predictions_df = noisy.select(train_forest(noisy).mean_label())
    debug = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package")
    codegen_stage = debug.codegenStringSeq(
        predictions_df._jdf.queryExecution().executedPlan()
    ).head()
    assert 0 < codegen_stage._3().maxMethodCodeSize() < 8_000
