"""Discover analyses and their reference SQL queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowcast import plans, streaming

Analysis = Callable[[SparkSession, str], DataFrame]


def discover_analyses() -> dict[str, Analysis]:
    """Return all ``(spark, data_dir)`` functions in ``plans`` and ``streaming``, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def read_analysis_sql(analysis: Analysis) -> str | None:
    """Return the DuckDB query in ``<name>.sql`` next to the analysis module, or None if missing."""
    path = Path(inspect.getfile(analysis)).with_name(f"{analysis.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
