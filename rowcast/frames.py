"""DataFrame helpers for caching and for moving small datasets to and from the driver."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 6

T = TypeVar("T")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small driver-side result, such as coefficients or scores.

    Converting through Arrow embeds the rows in the query plan, so no Python worker is needed.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def none_if_nan(value: float) -> float | None:
    """Convert NaN to None (SQL null) and any other value to a Python float."""
    return None if math.isnan(value) else float(value)


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return None if the row count exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run functions that submit Spark jobs in a thread pool to improve cluster utilization."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a cached copy of ``rows``, preserving lineage so lost partitions can be recomputed."""
    # Spark keeps one cache entry per plan. An always-true filter makes this plan unique, so
    # unpersisting it cannot evict data cached by the caller or by a concurrent job.
    cached_df = rows.filter(f"'{uuid.uuid4().hex}' IS NOT NULL").persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
