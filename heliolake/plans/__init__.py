"""Predefined queries over a directory of input tables. Each is a function of (spark, data_dir).

Streaming queries run until all available input is processed. Outputs such as feeds, quarantine tables and
models are written to ``target`` if provided, otherwise to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with independent reference queries in DuckDB SQL; the tests
compare their results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "ingest",
    "archive",
    "views",
    "series",
    "energy",
    "windows",
    "features",
    "models",
)


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{area}") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
