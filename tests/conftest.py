"""Shared Spark session and table fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rowcast.catalog import discover_analyses
from rowcast.session import build_session
from tests.support import odd_tables
from tests.support.tables import AnalysisRunner


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        action="append",
        metavar="FOLDER",
        help="check the analyses on these tables instead; absolute, or within TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        table_dirs = metafunc.config.getoption("tables") or ["sf0.001", "built"]
        metafunc.parametrize("tables", table_dirs, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("rowcast-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def built(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> AnalysisRunner:
    """Return a runner over small generated tables of edge-case rows."""
    table_dir = tmp_path_factory.mktemp("built")
    odd_tables.write_all_tables(table_dir)
    return AnalysisRunner(spark, table_dir)


@pytest.fixture(scope="session")
def tables(
    request: pytest.FixtureRequest, spark: SparkSession, built: AnalysisRunner
) -> AnalysisRunner:
    """Return a runner for each dataset: by default the sample tables, then the edge-case tables."""
    is_built = request.param == "built"
    runner = (
        built
        if is_built
        else AnalysisRunner(spark, Path(os.environ["TEST_DATA_DIR"]) / request.param)
    )
    if (
        sum("tables" in test.fixturenames for test in request.session.items)
        > len(discover_analyses()) / 2
    ):
        runner.run_all()
    return runner
