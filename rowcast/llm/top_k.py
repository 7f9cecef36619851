"""Exact top-k inner product search using the threshold algorithm over sorted lists."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    greatest,
    lit,
    row_number,
    size,
    transform,
    when,
)

from rowcast.llm.kernels.threshold import NO_SCORE, SortedLists

QUERIES_PER_READ = 256


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, clamped to int64; null if any is non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(scale * x.cast("double"))))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_cells: int = 2**21
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Both are
    hash-partitioned into blocks of about ``block_cells`` components. Each task searches the sorted
    lists of one candidate block for one query block, and the per-block results are merged.

    Ties go to the smaller id. A query never matches its own id, and returns fewer than ``k`` rows
    if there are too few candidates. Rows with a null id, vector or component are dropped. Short
    vectors are zero-padded, and scores saturate at the int64 limits. Duplicate candidates count
    separately. Queries are deduplicated, and different vectors with one id are ranked separately.
    """
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    shape_aggs = [count("*"), greatest(F.max(size("vector")), lit(1))]
    n_candidates, width = candidates.agg(*shape_aggs).first()
    n_queries, query_width = queries.agg(*shape_aggs).first()
    width = min(width, query_width)
    # Split even small inputs so that every core gets a block.
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = max(1, math.ceil(n_queries * width / block_cells))
    n_blocks = math.ceil(
        max(n_candidates * width / block_cells, n_cores / n_query_blocks)
    )

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        query_ids = query_block["vec_id"].to_numpy()
        vectors = _to_truncated_matrix(query_block["vector"], width)
        index = SortedLists(
            candidate_block["vec_id"].to_numpy(),
            _to_truncated_matrix(candidate_block["vector"], width),
        )
        batches = np.array_split(
            np.arange(len(query_block)), 1 + len(query_block) // QUERIES_PER_READ
        )
        scores, ids = np.hstack(
            [index.top(query_ids[batch], vectors[batch], k) for batch in batches]
        )
        has_score = scores != NO_SCORE
        query_keys = query_block.select(["vec_id", "row_hash"]).take(
            np.nonzero(has_score)[0]
        )
        columns = [*query_keys.columns, ids[has_score], scores[has_score]]
        return pa.table(columns, names=["query_id", "row_hash", "vec_id", "score"])

    rank_window = Window.partitionBy("query_id", "row_hash").orderBy(
        desc("score"), "vec_id"
    )
    block_keys = ["query_block", "block"]
    return (
        _replicate_blocks(queries, "query_block", n_query_blocks, "block", n_blocks)
        .groupBy(*block_keys)
        .cogroup(
            _replicate_blocks(
                candidates, "block", n_blocks, "query_block", n_query_blocks
            ).groupBy(*block_keys)
        )
        .applyInArrow(
            search_block,
            "query_id bigint, row_hash bigint, vec_id bigint, score bigint",
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _replicate_blocks(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash rows into blocks and replicate each row for every block of the other table."""
    return df.selectExpr("*", "xxhash64(vec_id, vector) AS row_hash").selectExpr(
        "*",
        f"int(pmod(row_hash, {n_blocks})) AS {block_col}",
        f"explode(sequence(0, {n_other_blocks - 1})) AS {other_block_col}",
    )


def _to_truncated_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix, truncating or zero-padding them to ``width`` components.

    Truncation does not affect inner products, as the other table has only zeros beyond ``width``.
    """
    truncated = pc.list_slice(vectors.combine_chunks(), 0, width)
    matrix = np.zeros((len(truncated), width), np.int64)
    has_value = np.arange(width) < truncated.value_lengths().to_numpy()[:, None]
    matrix[has_value] = truncated.flatten().to_numpy()
    return matrix
