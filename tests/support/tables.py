"""Run analyses and DuckDB statements on a folder of tables, and compare results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowcast.catalog import Analysis, discover_analyses
from rowcast.sources.tables import ALL_TABLES, Table

CONCURRENT_ANALYSES = 6


class AnalysisRunner:
    """Run analyses on a folder of Parquet tables, caching each result for reuse."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self._results: dict[Analysis, tuple[pa.Table, str]] = {}

    def run_all(self) -> None:
        """Run all analyses concurrently, which is much faster than running them sequentially.

        Failures are not cached, so a failing analysis raises again in the test that requests it.
        """
        with ThreadPoolExecutor(CONCURRENT_ANALYSES) as pool:
            for analysis in discover_analyses().values():
                pool.submit(self.arrow, analysis)

    def arrow(self, analysis: Analysis) -> pa.Table:
        if analysis not in self._results:
            result_df = analysis(self.spark, str(self.folder))
            plan = get_physical_plan(result_df)
            self._results[analysis] = result_df.toArrow(), plan
        return self._results[analysis][0]

    def plan(self, analysis: Analysis) -> str:
        self.arrow(analysis)
        return self._results[analysis][1]

    def run(self, analysis: Analysis) -> pd.DataFrame:
        return self.arrow(analysis).to_pandas()

    def frame(self, table: Table) -> DataFrame:
        return table.read(self.spark, str(self.folder))

    def source(self, table: Table) -> pa.Table:
        return pq.read_table(self.folder / f"{table.name}.parquet")

    def rows(self, table: Table) -> pd.DataFrame:
        return self.source(table).to_pandas()

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in ALL_TABLES:
                if (self.folder / f"{table.name}.parquet").exists():
                    connection.register(table.name, self.source(table))
            return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans executed in the block."""

    def list_executions() -> object:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    prior_executions, plans = list_executions(), []
    last_id = (
        -1 if prior_executions.isEmpty() else prior_executions.last().executionId()
    )
    yield plans
    newest_first = list_executions().reverseIterator()
    while (
        newest_first.hasNext()
        and (query := newest_first.next()).executionId() > last_id
    ):
        plans.append(query.physicalPlanDescription())


def track_row_reads(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts its row evaluations."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def count_cached_datasets(spark: SparkSession) -> int:
    """Count persisted RDDs, excluding the factor RDDs that MLlib's ALS leaves cached."""
    names = [rdd.name() for rdd in spark.sparkContext._jsc.getPersistentRDDs().values()]
    return sum(name not in ("userFactors", "itemFactors") for name in names)


def to_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(table.schema))
    )


def write_table(folder: Path, table: Table, rows: Iterable[Sequence]) -> None:
    pq.write_table(to_arrow_table(table, rows), folder / f"{table.name}.parquet")


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, sorted in a deterministic order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding."""
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = collect_sorted_tuples(expected)
    n_actual = len(actual_rows)
    n_expected = len(expected_rows)
    assert n_actual == n_expected, f"{n_actual} rows instead of {n_expected}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(element) for element in value])
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.7g}"))
    return (0,) if value is None else (2, value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return found == wanted


def close_to(expected: object, tolerance: float = 1e-7) -> object:
    """Wrap ``expected`` in ``pytest.approx``. NaNs, which represent nulls, compare equal."""
    if not np.isscalar(expected):
        expected = np.asarray(expected, float)
    return pytest.approx(expected, rel=tolerance, abs=tolerance, nan_ok=True)
