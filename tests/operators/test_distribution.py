"""Tests for distributed primitives: splits, lookup joins, running totals and multi-pass aggregation."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from rowcast.frames import cached, collect_if_small
from rowcast.operators import lookups, passes
from rowcast.operators.features.encoding import Features
from rowcast.operators.regression.linear import build_linear_problem
from rowcast.operators.running import running_totals
from rowcast.operators.splits import SplitDataset, Split
from tests.support.tables import (
    assert_same_rows,
    count_cached_datasets,
    get_physical_plan,
    collect_sorted_tuples,
)


def test_split_is_exhaustive_disjoint_and_stable_across_partitioning_and_new_rows(
    spark,
):
    split = Split(("id",), train_share=0.8, fit_share=0.75)
    before = {
        name: collect_sorted_tuples(df)
        for name, df in split.sets(spark.range(0, 5_000, 1, 1)).items()
    }
    after = split.sets(spark.range(9_000, -1, -1, 7))
    assert sorted(sum(before.values(), [])) == [(key,) for key in range(5_000)]
    assert [len(rows) for rows in before.values()] == pytest.approx(
        [3_000, 1_000, 1_000], abs=100
    )
    assert {
        name: collect_sorted_tuples(df.filter("id < 5000"))
        for name, df in after.items()
    } == before


def test_split_rejects_invalid_fractions():
    with pytest.raises(ValueError, match="shares"):
        Split(("id",), train_share=80)


def test_null_is_a_valid_split_id(spark):
    dataset = SplitDataset(spark.range(3), expr("nullif(id, 1)"))
    assert set(
        build_linear_problem(dataset.rows, Features(()), "id", dataset.part).parts
    ) == {0, None, 2}
    assert collect_sorted_tuples(dataset.within([None, 2])) == [(1,), (2,)]
    assert dataset.within([]).isEmpty()


def test_collect_if_small_returns_all_rows_or_none(spark):
    assert collect_if_small(spark.range(5), 5).num_rows == 5
    assert collect_if_small(spark.range(6), 5) is None


@pytest.mark.parametrize(
    "hot_key", ["0", "-1", "NULL"], ids=["known", "unknown", "null"]
)
def test_hot_key_is_salted_when_lookup_exceeds_broadcast_limit(
    spark, configure, monkeypatch, hot_key
):
    key_expr = f"if(id % 2 = 0, {hot_key}, nullif(id, 7)) AS key"
    skewed_df = spark.range(0, 6_000, 1, 6).selectExpr(
        "id", key_expr, "map(1, 2) AS unhashable"
    )
    lookup_df = spark.range(5_000).selectExpr("id AS key", "-id AS value")
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 1_000)
    configure("spark.sql.adaptive.enabled", False)
    joined_df = lookups.attach(
        skewed_df, lookup_df, ["key"], n_keys=5_000, row_bytes=16
    ).drop("unhashable")
    assert_same_rows(
        joined_df, skewed_df.join(lookup_df, "key", "left").drop("unhashable")
    )
    assert get_physical_plan(joined_df).count("Arguments: Range (0, 6000") == 1
    tasks_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert tasks_pdf[tasks_pdf.id % 2 == 0].task.nunique() >= 6
    assert tasks_pdf.task.value_counts().max() < 1_500


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3_000).selectExpr(
        "id", "string(least(id % 9, 3)) AS a", "id % 2 AS b"
    )
    lookup_df = spark.range(9).selectExpr(
        "string(id % 3 + 1) AS a", "id % 2 AS b", "id AS _SALT"
    )
    joined_df = lookups.salted_join(skewed_df, lookup_df, ["a", "b"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, ["a", "b"], how))


def test_running_totals_across_range_partitions_match_window_sums(spark, configure):
    df = spark.range(3_000).selectExpr(
        "least(id % 5, 1) AS g", "id", "id * 7 % 11 AS amount"
    )
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    result = running_totals(df, ["g"], [desc("id")], {"so_far": col("amount")})
    window = Window.partitionBy("g")
    window_sums = (
        F.sum("amount").over(window.orderBy(desc("id"))),
        F.sum("amount").over(window),
    )
    assert_same_rows(
        result.select("id", "so_far", "so_far_total"), df.select("id", *window_sums)
    )


def test_passes_tree_aggregate_partial_sums_and_release_cache(spark, monkeypatch):
    monkeypatch.setattr(passes, "MAX_FAN_IN", 2)
    df = spark.range(0, 900, 1, 9)
    with passes.passes_over(df, lambda batch: batch["id"].to_numpy(), 10) as blocks:
        assert (blocks.n_rows, blocks.n_tasks, count_cached_datasets(spark)) == (
            900,
            9,
            1,
        )
        total = blocks.total(lambda block: np.array([len(block), block.sum()]), (2,))
    assert total.tolist() == [900, sum(range(900))]
    assert count_cached_datasets(spark) == 0


def test_passes_recompute_cached_blocks_after_executor_loss(spark):
    n_rows_prepared = spark.sparkContext.accumulator(0)

    def prepare_batch(batch):
        n_rows_prepared.add(batch.num_rows)
        return batch["count"].to_numpy()

    counts_df = spark.range(5_000).groupBy(expr("id % 700")).count()
    with passes.passes_over(counts_df, prepare_batch, 10) as blocks:
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert blocks.total(lambda block: block.sum(keepdims=True), (1,)) == 5_000
    assert n_rows_prepared.value == 2 * 700


def test_unpersist_preserves_other_caches_of_same_data(spark):
    with cached(spark.range(10)) as outer_df:
        with cached(spark.range(10)) as inner_df:
            assert inner_df.count() == outer_df.count()
        assert outer_df.storageLevel.useMemory and not inner_df.storageLevel.useMemory
