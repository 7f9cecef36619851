"""Tests for k-d tree sharding."""

import re
import zlib
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from rowcast.frames import create_local_dataframe
from rowcast.llm import sharding
from rowcast.llm.queries.documents import document_shards, build_training_shards
from rowcast.llm.queries.tables import DOCUMENTS
from rowcast.llm.sharding import assign_kd_shards, write_shards
from tests.llm.support import (
    PYTHON_OPERATOR_PATTERN,
    DOCUMENT_SCHEMA,
    add_conflicting_columns,
)
from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_tuples,
)


def points(spark, x="hash(id, 1) % 1000", y="hash(id, 2) % 1000", group_expr="id"):
    columns = (
        f"{x} AS x",
        f"{y} AS y",
        f"{group_expr} AS g",
        "1 + pmod(hash(id, 3), 50) AS bytes",
    )
    return spark.range(9_000).selectExpr("id", *columns)


def run_sharding(rows, **target):
    columns = {"size": col("bytes"), "identity": col("id"), "group": col("g")}
    return assign_kd_shards(rows, [col("x"), col("y")], **columns, **target)


def assert_contiguous_slots(result):
    for _, slots in result.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_shards_have_target_size_and_disjoint_bounding_boxes(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SORT_BYTES", 5_000)
    result = run_sharding(points(spark), target_bytes=20_000).toPandas()
    sizes = result.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(12))
    assert (sizes - sizes.mean()).abs().max() <= 60
    assert_contiguous_slots(result)
    by_shard = result.groupby("shard")[["x", "y"]]
    lower_bounds = by_shard.min()
    upper_bounds = by_shard.max()
    for left_shard, right_shard in combinations(range(12), 2):
        assert (upper_bounds.loc[left_shard] <= lower_bounds.loc[right_shard]).any()
    assert (upper_bounds - lower_bounds).max().max() < 1_100


def test_splits_single_dimension_at_weighted_median(spark):
    result = (
        run_sharding(points(spark, x="id * id", y="0"), n_shards=2)
        .toPandas()
        .sort_values("id")
    )
    midpoints = result["size"].cumsum() - result["size"] / 2
    assert list(result.shard) == list(
        (midpoints > result["size"].sum() / 2).astype(int)
    )


def test_colocates_small_groups_and_splits_oversized_group(spark):
    group_expr = "if(id % 3 = 0, -1, id DIV 6)"
    points_df = points(spark, f"hash({group_expr}) % 9", "0", group_expr)
    result = run_sharding(points_df, n_shards=9)
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        run_sharding(points_df.repartition(3), n_shards=9)
    )
    result = result.toPandas()
    sizes = result.groupby("shard")["size"].sum()
    shards_per_group = result.groupby("g").shard.nunique()
    assert (sizes / sizes.mean() - 1).abs().max() < 0.025
    assert shards_per_group[-1] >= 3 and shards_per_group.drop(-1).max() == 1


def test_assigns_shards_for_edge_case_dimensions_and_sizes(spark):
    x_values = [None, float("nan"), float("inf"), -1.7e308, 1.7e308, 0.0]
    rows = [
        (row_id, x, None, None, size)
        for row_id, (x, size) in enumerate(zip(x_values, [None, -4, 0, 5, 5, 5]))
    ]
    points_df = create_local_dataframe(
        spark, rows, "id int, x double, y double, g int, bytes int"
    )
    result = run_sharding(points_df, n_shards=3).toPandas()
    assert list(result.groupby("shard")["size"].sum()) == [5, 5, 5] and len(result) == 6
    assert run_sharding(points_df.filter("bytes <= 0"), n_shards=3).count() == 2


def test_edge_case_documents_keep_columns_and_round_trip_through_parquet(
    spark, tmp_path
):
    rows = [(None, None), (1, ""), (2, "é"), (2, "é"), (3, "long " * 500_000)]
    documents_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    result = build_training_shards(documents_df)
    assert_same_rows(result.drop("size", "shard", "slot"), documents_df.drop("size"))
    assert collect_sorted_tuples(result.select("size")) == [
        (16,),
        (16,),
        (18,),
        (18,),
        (2_500_016,),
    ]
    assert_contiguous_slots(result.toPandas())
    write_shards(result, str(tmp_path / "shards"))
    reloaded_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        reloaded_df.select("text", "shard", "slot"),
        result.select("text", "shard", "slot"),
    )


@pytest.mark.parametrize("target", [{"n_shards": 4}, {}])
def test_empty_table_produces_no_shards(spark, target):
    assert run_sharding(points(spark).limit(0), **target).isEmpty()


def test_query_shards_sample_evenly_without_python_operators(spark, corpus_dir):
    query_df = document_shards(spark, corpus_dir)
    assert not re.search(PYTHON_OPERATOR_PATTERN, get_physical_plan(query_df))
    result = query_df.join(
        DOCUMENTS.read(spark, corpus_dir), "doc_id", "full"
    ).toPandas()
    assert list(result["size"]) == [len(text.encode()) + 16 for text in result.text]
    assert list(result.text_crc32) == [
        zlib.crc32(text.encode()) for text in result.text
    ]
    sizes = result.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(40))
    assert (sizes - sizes.mean()).abs().max() <= result["size"].max()
    assert_contiguous_slots(result)
